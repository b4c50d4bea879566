"""Streaming aggregates over the revenue feed: daily totals per distributor and the weekly top titles.

Per-id state is kept in the state store. Tables are partitioned by quarter, and a batch reads
and writes only the partitions that it changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.analytics.rankings import RANKING_LENGTH
from reelmart.functions.days import DELAY_DAYS, LATE_AFTER_DAYS, week_start
from reelmart.operators.joins import prefilter_by_keys
from reelmart.operators.ordering import top_n
from reelmart.runtime import run_in_parallel, materialize
from reelmart.schema import Partitioning, TableSpec
from reelmart.streaming.batches import deduplicate_stream, start
from reelmart.warehouse import Warehouse

_DAILY_PARTITIONING = Partitioning(
    "quarter", "10 * year(report_date) + quarter(report_date)"
)
_WEEKLY_PARTITIONING = Partitioning(
    "quarter", "10 * year(week_start) + quarter(week_start)"
)

_MEASURES = ("reports", "total_revenue", "late_reports", "late_revenue")
DAILY_TOTALS = TableSpec(
    "daily_totals",
    dict(
        report_date="date", distributor="string", **dict.fromkeys(_MEASURES, "bigint")
    ),
    partitioning=_DAILY_PARTITIONING,
)

_FIGURE_COLUMNS = dict(
    row_no="bigint", week_start="date", title="string", revenue="bigint"
)
# Append-only log of every revenue figure applied to the totals, with its batch number.
FIGURE_JOURNAL = TableSpec(
    "figure_journal",
    dict(id="string", **_FIGURE_COLUMNS, batch_no="bigint"),
    partitioning=_WEEKLY_PARTITIONING,
)
WEEKLY_TOTALS = TableSpec(
    "weekly_totals",
    dict(week_start="date", title="string", total_revenue="bigint", reports="bigint"),
    partitioning=_WEEKLY_PARTITIONING,
)
WEEKLY_TOP_TITLES = TableSpec(
    "weekly_top_titles",
    dict(week_start="date", rank_no="int", title="string", total_revenue="bigint"),
    partitioning=_WEEKLY_PARTITIONING,
)


def keep_daily_totals(
    warehouse: Warehouse, reports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per day and distributor. Each id is counted once, using its first complete report."""
    is_late_sql = f"{DELAY_DAYS} > {LATE_AFTER_DAYS}"
    complete_reports = reports.dropna(
        subset=["id", "report_date", "revenue", "distributor"]
    )
    figures = complete_reports.selectExpr(
        "id",
        "row_no",
        "report_date",
        "distributor",
        "revenue",
        f"{is_late_sql} AS late",
    )
    return start(
        deduplicate_stream(figures, ["id"], ["row_no"]),
        warehouse,
        "daily_totals",
        _update_daily_totals,
        interval,
    )


def _update_daily_totals(warehouse: Warehouse, figures: DataFrame) -> None:
    def aggregate_daily(df: DataFrame) -> DataFrame:
        grouped = df.toDF(*DAILY_TOTALS.columns).groupBy("report_date", "distributor")
        return grouped.agg(*(F.expr(f"sum({name}) AS {name}") for name in _MEASURES))

    measures = figures.selectExpr(
        "report_date",
        "distributor",
        "1",
        "revenue",
        "int(late)",
        "IF(late, revenue, 0)",
    )
    # Materialize even if the table has already committed this batch, because evaluating it saves the streaming state.
    deltas = materialize(aggregate_daily(measures))
    warehouse.rewrite(
        DAILY_TOTALS,
        lambda totals: aggregate_daily(totals.union(deltas)),
        _DAILY_PARTITIONING.values_in(deltas),
    )


def keep_weekly_top_titles(
    warehouse: Warehouse,
    reports: DataFrame,
    n: int = RANKING_LENGTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each week's top titles. Only an id's highest ``row_no`` is counted, regardless of arrival order."""
    complete_reports = reports.dropna(subset=["id", "report_date", "title", "revenue"])
    figures = complete_reports.select(
        "id",
        "row_no",
        week_start("report_date").alias("week_start"),
        "title",
        "revenue",
    )
    latest = figures.groupBy("id").agg(
        F.max(F.struct(*_FIGURE_COLUMNS)).alias("new"),
        F.expr("count(*) > 1 AS is_repeated"),
        F.expr(f"collect_set({_WEEKLY_PARTITIONING.expression}) AS quarters"),
    )
    return start(
        latest, warehouse, "top_titles", partial(_rank_changed_weeks, n=n), interval
    )


def _rank_changed_weeks(warehouse: Warehouse, latest: DataFrame, n: int) -> None:
    def aggregate_weekly(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("week_start", "title")
            .sum("total_revenue", "reports")
            .toDF(*WEEKLY_TOTALS.columns)
        )

    changes = materialize(_get_changed_figures(warehouse, materialize(latest)))
    signed_figures = changes.selectExpr(
        "stack(2, new, 1L, old, -1L) AS (figure, reports)"
    ).where("figure IS NOT NULL")
    deltas = signed_figures.selectExpr(
        "figure.week_start", "figure.title", "reports * figure.revenue", "reports"
    )
    quarters = _WEEKLY_PARTITIONING.values_in(deltas)
    journal_entries = changes.select(
        "id", "new.*", F.lit(warehouse.delivery.number).alias("batch_no")
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(FIGURE_JOURNAL, journal_entries),
        lambda: warehouse.rewrite(
            WEEKLY_TOTALS,
            lambda existing: aggregate_weekly(existing.union(deltas)).where(
                "reports > 0"
            ),
            quarters,
        ),
    )
    totals = warehouse.table(WEEKLY_TOTALS).read_partitions(quarters).drop("reports")
    ranked = top_n(totals, [F.desc("total_revenue"), "title"], n, ["week_start"])
    warehouse.rewrite(WEEKLY_TOP_TITLES, lambda _: ranked, quarters)


def _get_changed_figures(warehouse: Warehouse, latest: DataFrame) -> DataFrame:
    """Return each changed id's ``new`` and ``old`` figures. Only repeated ids are looked up, in their own partitions."""
    repeated = latest.where("is_repeated")
    quarters = [
        quarter
        for (quarter,) in repeated.select(F.explode("quarters")).distinct().collect()
    ]
    journal = warehouse.table(FIGURE_JOURNAL).read_partitions(quarters)
    history = prefilter_by_keys(
        journal.where(F.col("batch_no") < warehouse.delivery.number), repeated, ["id"]
    )
    previous = history.groupBy("id").agg(F.max(F.struct(*_FIGURE_COLUMNS)).alias("old"))
    return (
        latest.join(previous, "id", "left")
        .where("NOT new <=> old")
        .select("id", "new", "old")
    )
