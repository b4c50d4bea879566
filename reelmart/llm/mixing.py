"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in random order, repeated up to the allowed number of epochs. A
document's virtual finish time is the cumulative size of its queue, including itself, divided by the source's
weight. Queues are merged by finish time and truncated at the token budget. Every prefix of the mix therefore
has the target proportions, and when a small source is exhausted its share is redistributed by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import get_unused_column_name, flatten_struct
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.operators.ordering import add_row_numbers, add_running_totals
from reelmart.runtime import materialize


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    numbered_sources = add_row_numbers(
        docs.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "number",
        start=0,
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered_sources.select(
        "source",
        weights[(F.col("number") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``source``, ``size`` in tokens) appears in the mix.

    ``weights`` has columns ``source`` and ``weight``. The budget is ``budget_ratio`` times the total size and is
    never exceeded. Adds ``source_size``; the source's ``target``; ``taken``, the tokens the row contributes,
    including repeats; and ``offsets``, the starting token offset of each copy. Rows are never split, so a source
    can miss its target by about one document. The same ``seed`` gives the same mix on any cluster.

    Null sources form one group, null or negative sizes count as 0, and sources without a positive weight are
    excluded. Duplicate rows are queued separately, and ids may be null. Ties in finish time are broken by
    source. Other columns are carried through one sort, so drop the text first; see ``mix_documents``.
    """
    entries = materialize(
        docs.select(
            F.struct("*").alias("row"),
            _source_sort_key().alias("queue"),
            F.xxhash64("doc_id", F.lit(seed)).alias("lot"),
            F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    budget = budget_ratio * (entries.agg(F.sum("size")).first()[0] or 0)
    source_targets = materialize_for_size_estimate(
        _compute_source_targets(entries, weights, budget, max_repeats)
    )

    # Compute one global running total and subtract each queue's start offset, so a large source spans many tasks.
    running_totals = add_running_totals(
        entries, ["queue", "lot", "size"], through="size"
    )
    queued = lookup_join(running_totals, source_targets, "queue", keys_from=entries)
    queued = materialize(queued.withColumn("entry", F.monotonically_increasing_id()))

    repeated = queued.where("weight > 0").withColumn(
        "lap", F.explode(F.lit(list(range(max_repeats))))
    )
    finish_time = (
        F.col("lap") * F.col("source_size") + F.col("through") - F.col("queue_start")
    ) / F.col("weight")
    scheduled = repeated.select("entry", "size", "through", finish_time.alias("finish"))
    within_budget = add_running_totals(
        scheduled, ["finish", "through", F.desc("size")], end="size"
    ).where(F.col("end") <= budget)
    start_offsets = F.sort_array(F.collect_list(F.col("end") - F.col("size")))
    allocations = within_budget.groupBy("entry").agg(
        F.sum("size").alias("taken"), start_offsets.alias("offsets")
    )

    offsets = F.coalesce("offsets", F.array()).alias("offsets")
    result_col = get_unused_column_name(docs, "outcome")
    result_struct = F.struct(
        "source_size", "target", F.zeroifnull("taken").alias("taken"), offsets
    ).alias(result_col)
    return flatten_struct(
        queued.join(allocations, "entry", "left").select("row.*", result_struct),
        result_col,
    )


def mix_documents(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` in mix order, each repeated as many times as ``plan_mix`` selects it.

    Rows with the same id, source and text are selected together.
    """
    key_col = get_unused_column_name(docs, "document")
    offset_col = get_unused_column_name(docs, "offset")
    keyed_docs = docs.withColumn(
        key_col,
        F.struct(
            F.col("doc_id").alias("id"), F.xxhash64("source", "text").alias("content")
        ),
    )
    doc_sizes = keyed_docs.groupBy(key_col, "doc_id", "source").agg(
        F.sum(size).alias("size")
    )
    plan = plan_mix(doc_sizes, weights, budget_ratio, max_repeats, seed)
    doc_offsets = materialize(
        plan.select(key_col, F.explode("offsets").alias(offset_col))
    )
    return (
        keyed_docs.join(doc_offsets, key_col)
        .orderBy(offset_col)
        .drop(key_col, offset_col)
    )


def _source_sort_key() -> Column:
    """Return a non-null key for ``source`` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _compute_source_targets(
    entries: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute the ``weight``, ``source_size``, ``target`` and starting token offset of each ``queue``."""
    source_weights = weights.groupBy(_source_sort_key().alias("queue")).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    queues = (
        entries.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
    )
    queues = queues.withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "cap": max_repeats * F.col("source_size"),
        }
    )
    queues = materialize(add_running_totals(queues, ["queue"], queue_end="source_size"))
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight")
        * _solve_water_filling_level(queues.where("weight > 0"), budget),
    )
    start_offset = F.col("queue_end") - F.col("source_size")
    return queues.select(
        "queue",
        "weight",
        "source_size",
        target.alias("target"),
        start_offset.alias("queue_start"),
    )


def _solve_water_filling_level(queues: DataFrame, budget: float) -> float:
    """Return the tokens per unit of weight that fill the budget, with each source limited to its cap.

    Sources reach their caps in order of cap / weight. Assuming that only the sources before a given one are
    capped gives a lower bound on the level, and the largest of these bounds is the exact value.
    """
    total_weight = queues.agg(F.sum("weight")).first()[0] or 0.0
    running_totals = add_running_totals(
        queues, [F.col("cap") / F.col("weight"), "queue"], caps="cap", weights="weight"
    )
    uncapped_weight = F.greatest(total_weight - F.col("weights"), F.lit(0.0)) + F.col(
        "weight"
    )
    return (
        running_totals.agg(
            F.max((budget - F.col("caps") + F.col("cap")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
