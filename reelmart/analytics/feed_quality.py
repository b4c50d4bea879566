"""Data quality reports for the revenue feed: late arrivals, distributor name variants, missing days and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.box_office import (
    MAX_GAP_DAYS,
    FILM_DATE_WINDOW,
    aggregate_daily_film_totals,
)
from reelmart.functions.days import DELAY_DAYS, LATE_AFTER_DAYS
from reelmart.functions.text import title_key
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.star import StarSchema


def compute_timeliness(reports: DataFrame) -> DataFrame:
    """Compute report arrival delay statistics, in days, for each distributor.

    The quantiles are exact. They come from a histogram of delays, which avoids sorting individual reports.
    """
    valid_reports = reports.dropna(subset=["distributor", "report_date"])
    delays = valid_reports.selectExpr(
        "row_no", "distributor", f"{DELAY_DAYS} AS delay"
    ).distinct()
    return (
        delays.groupBy("distributor", "delay")
        .agg(F.expr("count(*) AS arrived"))
        .selectExpr(
            "*",
            "sum(arrived) OVER (PARTITION BY distributor ORDER BY delay) AS so_far",
            "sum(arrived) OVER (PARTITION BY distributor) AS reports",
        )
        .groupBy("distributor", "reports")
        .agg(
            F.expr(f"sum(IF(delay > {LATE_AFTER_DAYS}, arrived, 0)) AS late_reports"),
            F.expr(
                "min(delay) FILTER (WHERE so_far * 100 >= reports * 50) AS median_days"
            ),
            F.expr(
                "min(delay) FILTER (WHERE so_far * 100 >= reports * 95) AS p95_days"
            ),
            F.expr("max(delay) AS max_days"),
        )
    )


def find_distributor_variants(reports: DataFrame, distributors: DataFrame) -> DataFrame:
    """Find names that differ only in periods, surrounding spaces or case, and so split a distributor's revenue.

    ``keep_name`` is the canonical spelling: prefer one already in the dimension, then the most frequent.
    """
    reported = reports.where("distributor IS NOT NULL").selectExpr(
        "distributor AS distributor_name", "false AS stored"
    )
    names = reported.union(distributors.selectExpr("distributor_name", "true")).groupBy(
        "distributor_name"
    )
    names = names.agg(
        F.expr("max(stored) AS is_stored"), F.expr("count_if(NOT stored) AS feed_rows")
    )
    names = materialize_for_size_estimate(
        names.withColumn("name_key", title_key("distributor_name"))
    )
    canonical_names = names.groupBy("name_key").agg(
        F.expr(
            "min(struct(NOT is_stored, -feed_rows, distributor_name)).distributor_name AS keep_name"
        ),
        F.expr("count(*) AS spellings"),
    )
    return lookup_join(names, canonical_names.where("spellings > 1"), "name_key").drop(
        "name_key", "spellings"
    )


def reporting_gaps(star: StarSchema, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Find date gaps within each film's run and estimate the missing revenue by linear interpolation."""
    daily_totals = aggregate_daily_film_totals(star, star.facts).selectExpr(
        "*",
        f"datediff(lead(full_date) {FILM_DATE_WINDOW}, full_date) - 1 AS missing_days",
        f"lead(revenue) {FILM_DATE_WINDOW} AS revenue_after",
    )
    return daily_totals.where(
        F.col("missing_days").between(1, max_gap_days - 1)
    ).selectExpr(
        "movie_id",
        "full_date + 1 AS first_missing_day",
        "missing_days",
        "missing_days * (revenue / 2 + revenue_after / 2) AS estimated_revenue",
    )


def suspect_takings(star: StarSchema, factor: int = 10, reach: int = 3) -> DataFrame:
    """Find outlier days when a film's revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the lower median of up to ``reach`` screening days on each side, and needs at least
    ``reach`` such days in total.
    """
    offsets = (offset for offset in range(-reach, reach + 1) if offset)
    neighbour_revenues = ", ".join(
        f"lead(revenue, {offset}) {FILM_DATE_WINDOW}" for offset in offsets
    )
    return (
        aggregate_daily_film_totals(star, star.facts)
        .selectExpr(
            "*", f"sort_array(array_compact(array({neighbour_revenues}))) AS nearby"
        )
        .where(F.array_size("nearby") >= reach)
        .selectExpr(
            "movie_id",
            "full_date",
            "revenue",
            "get(nearby, int((size(nearby) - 1) div 2)) AS usual_revenue",
        )
        .where("usual_revenue > 0")
        .where(
            f"revenue / {factor:d} > usual_revenue OR revenue < usual_revenue / {factor:d}"
        )
    )
