"""Row numbering, ranking and deduplication without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    has_hot_key,
    lookup_join,
    materialize_for_size_estimate,
)
from reelmart.runtime import checkpoint, materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
POSITION_BITS = 33


def add_row_numbers(
    rows: DataFrame, order: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order``, which must have no ties.

    After a global sort, each partition numbers its own rows and is offset by the row count of the
    preceding partitions. Checkpointing keeps the numbers stable if an executor is lost.
    """
    numbered = checkpoint(
        rows.orderBy(*order).withColumn(output_column, F.monotonically_increasing_id())
    )
    num_partitions = numbered.rdd.getNumPartitions()
    partition_expr = f"shiftright(`{output_column}`, {POSITION_BITS})"
    row_counts = (
        dict(numbered.groupBy(F.expr(partition_expr)).count().collect())
        if num_partitions > 1
        else {}
    )
    partition_starts = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions - 1)), initial=start
    )
    offsets = ", ".join(
        f"{first - (index << POSITION_BITS)}L"
        for index, first in enumerate(partition_starts)
    )
    return numbered.withColumn(
        output_column,
        F.expr(f"`{output_column}` + array({offsets})[int({partition_expr})]"),
    )


def add_running_totals(rows: DataFrame, order: SortOrder, **amounts: str) -> DataFrame:
    """Add cumulative sums by ``order``, including the current row. ``amounts`` maps output names to input columns.

    Sums are computed within each range partition, then offset by the totals of the preceding partitions.
    Null amounts are treated as 0.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        "_range",
        F.struct(*(F.sum(name).over(preceding_window).alias(name) for name in amounts)),
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.zeroifnull(F.sum(amount).over(partition_window))
        + F.zeroifnull(f"_before.{name}")
        for name, amount in amounts.items()
    }
    joined = partitioned.join(F.broadcast(offsets.toDF("_range", "_before")), "_range")
    return joined.withColumns(running_totals).drop("_range", "_before")


def add_group_row_numbers(
    rows: DataFrame, group: Sequence[str], order: SortOrder, output_column: str
) -> DataFrame:
    """Add the equivalent of a windowed ``row_number``, for groups that may be too large for one task."""
    numbered = add_row_numbers(rows, [*group, *order], output_column)
    return _reset_numbering_per_group(numbered, numbered, group, output_column)


def add_group_ranks(
    rows: DataFrame,
    group: Sequence[str],
    score: str,
    id_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add the equivalent of ``rank`` by descending ``score``, for groups and ties that may be too large for one task.

    ``id_columns`` must uniquely identify a row within its group. Group columns and scores must not be null.
    """
    numbered = add_row_numbers(
        rows, [*group, F.desc(score), *id_columns], output_column
    )
    ties = numbered.groupBy(*group, score).agg(
        F.min(output_column).alias("_tie_start"), F.count("*").alias("_tied")
    )
    ranked = lookup_join(
        numbered,
        materialize_for_size_estimate(ties.where("_tied > 1").drop("_tied")),
        [*group, score],
        "left",
    )
    ranked = ranked.withColumn(
        output_column, F.coalesce("_tie_start", output_column)
    ).drop("_tie_start")
    return _reset_numbering_per_group(ranked, numbered, group, output_column)


def _reset_numbering_per_group(
    rows: DataFrame, numbered: DataFrame, group: Sequence[str], output_column: str
) -> DataFrame:
    group_starts = materialize_for_size_estimate(
        numbered.groupBy(*group).agg(F.min(output_column).alias("_group_start"))
    )
    joined = lookup_join(rows, group_starts, group, keys_from=numbered)
    return joined.withColumn(
        output_column, F.col(output_column) - F.col("_group_start") + 1
    ).drop("_group_start")


def top_n(
    rows: DataFrame, order: SortOrder, n: int, group: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, overall or per group, with their ``rank_no``.

    In both cases Spark keeps only ``n`` rows per task and group before the shuffle.
    """
    if not group:
        rows = rows.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def mark_first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    hot_keys: Collection[int] = (),
) -> DataFrame:
    """Flag each key's first row by ``order`` with ``is_first``. Rows that tie on key and order are deduplicated.

    Regular keys use a window. Rows with ``hot_keys`` stay distributed across tasks and are compared with
    their key's minimum, which takes only one broadcast row per hot key. Keys must not be null.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    is_hot = has_hot_key(rows, key, hot_keys) if hot_keys else F.lit(False)
    numbered = rows.where(~is_hot).withColumns(
        {"_number": F.row_number().over(window), "_rank": F.rank().over(window)}
    )
    marked = numbered.where("_number = _rank").selectExpr(
        *rows.columns, "_number = 1 AS is_first"
    )
    if not hot_keys:
        return marked
    min_per_key = (
        rows.where(is_hot).groupBy(*key).agg(F.min(F.struct(*order)).alias("_lowest"))
    )
    hot_rows = (
        rows.where(is_hot)
        .dropDuplicates([*key, *order])
        .join(F.broadcast(min_per_key), list(key))
    )
    return marked.union(
        hot_rows.select(*rows.columns, F.struct(*order) == F.col("_lowest"))
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(rows, key, order, F.min)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _deduplicate_by_key(rows, key, order, F.max)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order)),
    ]
    # A struct forces sort-based aggregation, so avoid it when there is only one value column.
    if len(value_columns) == 1:
        return rows.groupBy(*key).agg(
            agg_func(F.col(value_columns[0])).alias(value_columns[0])
        )
    return (
        rows.groupBy(*key)
        .agg(agg_func(F.struct(*value_columns)).alias("_row"))
        .select(*key, "_row.*")
    )
