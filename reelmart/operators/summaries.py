"""Mergeable sketch aggregations that scale to large numbers of tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of per-task sketches combined in each first-level merge.
FAN_IN = 1_000
# With this many counters, the error in a frequent value's count is below 0.04% of the row count.
TRACKED_VALUES = 10_000
# A larger top-k needs more counters, up to Spark's limit.
COUNTERS_PER_VALUE = 8
MAX_TRACKED_VALUES = 1_000_000


def sketch_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    build_expr: str,
    merge_expr: str,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute a ``sketch`` and the exact number of ``rows`` per group using the given SQL aggregates.

    Each task builds a partial sketch per group. Merging a million of them in a single task would
    overload it, so they are merged with a two-level tree aggregation.
    """
    grouped = df.selectExpr(
        "*", f"spark_partition_id() div {fan_in:d} AS _tier"
    ).groupBy(*group_cols, "_tier")
    partial_sketches = grouped.agg(
        F.expr("count(*) AS rows"), F.expr(f"{build_expr} AS sketch")
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.expr("sum(rows) AS rows"), F.expr(f"{merge_expr} AS sketch")
    )


def estimate_frequent_items(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    n: int,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each group's ``n`` most frequent values as ``item``, with an estimated ``count`` and total ``rows``."""
    num_counters = min(max(TRACKED_VALUES, COUNTERS_PER_VALUE * n), MAX_TRACKED_VALUES)
    build_expr = f"approx_top_k_accumulate({value_expr}, {num_counters})"
    sketches = sketch_per_group(
        df,
        group_cols,
        build_expr,
        f"approx_top_k_combine(sketch, {num_counters})",
        fan_in,
    )
    return sketches.selectExpr(
        *group_cols,
        "rows",
        f"inline(approx_top_k_estimate(sketch, {min(n, num_counters):d}))",
    )
