"""Approximate aggregations over the revenue feed, using fixed-size sketches to minimize shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.summaries import estimate_frequent_items, sketch_per_group
from reelmart.schema import TableSpec
from reelmart.sources.tables import Table

TITLE_SKETCHES = TableSpec(
    "title_sketches", dict(distributor="string", report_year="int", sketch="binary")
)

# 2^14 HyperLogLog registers: a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a maximum rank error of about 0.1%.
KLL_SIZE = 3_000


def append_title_sketches(table: Table, reports: DataFrame) -> None:
    """Append a delivery's HLL title sketches per distributor and year. Replays do not change the estimates."""
    valid_reports = reports.dropna(subset=["title", "distributor", "report_date"])
    titles = valid_reports.selectExpr(
        "distributor", "year(report_date) AS report_year", "title"
    )
    # Hash the titles because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(title), {HLL_BITS})"
    table.append(
        sketch_per_group(
            titles, ["distributor", "report_year"], sketch_expr, "hll_union_agg(sketch)"
        ).drop("rows")
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct title counts per distributor and year, per distributor, per year and overall."""
    level_expr = "array('distributor_year', 'distributor', 'year', 'all')[int(grouping_id())] AS rollup_level"
    estimates = sketches.cube("distributor", "report_year").agg(
        F.expr(level_expr),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS titles"),
    )
    return estimates.select("rollup_level", "distributor", "report_year", "titles")


def estimate_revenue_per_theater_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of revenue per theater across each year's reports."""
    valid_reports = reports.where(
        "report_date IS NOT NULL AND revenue IS NOT NULL AND theaters > 0"
    )
    theater_revenue = valid_reports.selectExpr(
        "year(report_date) AS report_year", "revenue / theaters AS per_theater"
    )
    sketch_expr = f"kll_sketch_agg_double(per_theater, {KLL_SIZE})"
    sketches = sketch_per_group(
        theater_revenue,
        ["report_year"],
        sketch_expr,
        f"kll_merge_agg_double(sketch, {KLL_SIZE})",
    )
    quantiles = ", ".join(
        f"{p:d}, kll_sketch_get_quantile_double(sketch, {p / 100}D)"
        for p in percentiles
    )
    estimates = sketches.selectExpr(
        "*", f"explode(map({quantiles})) AS (percent_no, per_theater)"
    )
    return estimates.selectExpr(
        "report_year", "percent_no", "rows AS reports", "per_theater"
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of each string column's non-null rows, in one scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value").where(
        "value IS NOT NULL"
    )
    return (
        estimate_frequent_items(
            unpivoted, ["column_name"], "value", math.ceil(1 / min_share)
        )
        .where(F.col("count") >= F.col("rows") * min_share)
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )
