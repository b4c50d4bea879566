"""Removing boilerplate: the lines that many documents of one host have in common."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import get_unused_column_name
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.runtime import materialize


@dataclass(frozen=True)
class LineLimits:
    """When a line is too frequent on its host, and when a document has lost too much.

    A line may be in ``min_documents`` of its host's documents, however large the host is. If a ``host_share``
    is given, it may also be in that share of them, up to ``max_documents``. A document that loses a line must
    keep ``min_chars`` letters and digits and ``min_share`` of those it had.
    """

    host_share: float = 0.0
    min_documents: int = 5
    max_documents: int = 1_000
    min_chars: int = 50
    min_share: float = 0.25


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add ``clean_text`` without the frequent lines, ``n_removed_lines``, and whether the rest is ``depleted``.

    Lines are compared in lower case, by their letters and with every number as 0. Lines with neither stay.
    Null and empty texts are returned as they are and are not depleted. A null host is a host of its own.
    Rows equal in id, host and text count as one document and get the same result; ids may be null.

    The counting shuffles only hashes. Texts are shuffled once, and only if the caller uses one.
    """
    document = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(host, "text").alias("content")
    )
    lines = materialize(
        docs.select(
            document.alias("document"),
            F.xxhash64(host).alias("host"),
            F.posexplode(F.split("text", "\n")),
        )
        .select("document", "host", "pos", _normalise_line(F.col("col")).alias("line"))
        .select(
            "document",
            "host",
            "pos",
            F.xxhash64("line").alias("line"),
            F.length("line").alias("chars"),
        )
    )
    marked = lookup_join(
        lines,
        materialize_for_size_estimate(_find_frequent_lines(lines, limits)),
        ["host", "line"],
        "left",
    )
    left = F.sum(F.when(F.col("frequent"), 0).otherwise(F.col("chars")))
    loss = F.struct(
        F.collect_set(F.when(F.col("frequent"), F.col("pos"))).alias("lines"),
        (
            (left < limits.min_chars * F.count_if(F.col("pos") == 0))
            | (left < limits.min_share * F.sum("chars"))
        ).alias("depleted"),
    )
    key = get_unused_column_name(docs, "document")
    outcome = get_unused_column_name(docs, "outcome")
    losses = marked.groupBy(F.col("document").alias(key)).agg(loss.alias(outcome))
    losses = materialize_for_size_estimate(losses.where(F.size(f"{outcome}.lines") > 0))

    keys = lines.where("pos = 0").select(F.col("document").alias(key))
    judged = lookup_join(
        docs.withColumn(key, document), losses, key, "left", keys_from=keys
    ).drop(key)
    removed = F.col(f"{outcome}.lines")
    # Separate columns rather than a struct, so that the text is pruned from the join when nothing uses it.
    results = {
        "clean_text": F.when(removed.isNull(), F.col("text")).otherwise(
            _remove_lines(F.col("text"), removed)
        ),
        "n_removed_lines": F.zeroifnull(F.array_size(removed)).cast("bigint"),
        "depleted": F.coalesce(f"{outcome}.depleted", F.lit(False)),
    }
    return judged.drop(*results).withColumns(results).drop(outcome)


def _normalise_line(line: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", ""), r"\p{N}+", "0"
    )


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """The ``host`` and ``line`` pairs above their limit. Distinct counts are partial first, so hot ones spread."""
    documents = F.count_distinct("document.content", F.xxhash64("document.id"))
    counts = (
        lines.where("chars > 0")
        .groupBy("host", "line")
        .agg(documents.alias("documents"))
    )
    frequent = counts.where(F.col("documents") > limits.min_documents)
    if limits.host_share:
        host_sizes = (
            lines.where("pos = 0")
            .groupBy("host")
            .agg(documents.alias("host_documents"))
        )
        limit = F.least(
            limits.host_share * F.col("host_documents"), F.lit(limits.max_documents)
        )
        frequent = lookup_join(
            materialize_for_size_estimate(frequent),
            materialize_for_size_estimate(host_sizes),
            "host",
        ).where(F.col("documents") > limit)
    return frequent.select("host", "line", F.lit(True).alias("frequent"))


def _remove_lines(text: Column, removed: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    # The one-element array names the split, which the inner lambda would otherwise repeat for every line.
    return F.transform(F.array(F.split(text, "\n")), rest)[0]
