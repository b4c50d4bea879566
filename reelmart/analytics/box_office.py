"""Revenue reports over time: market share, trends, the daily chart, theatrical runs and decay.

Windows partitioned by film or genre run on daily or monthly aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.rankings import aggregate_revenue_by_film_year
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import add_group_ranks
from reelmart.runtime import checkpoint
from reelmart.star import StarSchema

OPENING_WEEK_DAYS = 7
# A longer gap between screening dates starts a new theatrical run.
MAX_GAP_DAYS = 30
# The half-life is null unless log revenue falls by more than this per day.
FLAT_SLOPE = 0.000001

FILM_DATE_WINDOW = "OVER (PARTITION BY movie_id ORDER BY full_date)"
_GAP_DAYS = f"datediff(full_date, lag(full_date) {FILM_DATE_WINDOW})"


def aggregate_daily_film_totals(star: StarSchema, facts: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``theaters`` by ``movie_id`` and ``full_date``."""
    by_day = star.dated(facts).groupBy("movie_id", "full_date")
    return by_day.agg(
        F.expr("sum(revenue) AS revenue"), F.expr("sum(theaters) AS theaters")
    )


def distributor_market_share(star: StarSchema) -> DataFrame:
    """Return each distributor's revenue, film count, market share and rank by year."""
    facts = star.facts
    with_distributors = lookup_join(
        star.dated(facts), star.distributors, "distribution_id", keys_from=facts
    )
    totals = with_distributors.groupBy("revenue_year", "distributor_name").agg(
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("count(DISTINCT movie_id) AS films"),
    )
    return totals.selectExpr(
        "*",
        "try_divide(total_revenue, sum(total_revenue) OVER (PARTITION BY revenue_year)) AS market_share",
        "rank() OVER (PARTITION BY revenue_year ORDER BY total_revenue DESC) AS rank_no",
    )


def genre_revenue_allocated(star: StarSchema) -> DataFrame:
    """Return revenue by year and genre, both in full and split evenly across each film's genres to be additive."""
    links = star.genre_links()
    genre_counts = links.groupBy("movie_id").agg(F.expr("count(*) AS genres"))
    return (
        aggregate_revenue_by_film_year(star, star.facts)
        .join(links.join(genre_counts, "movie_id"), "movie_id", "left")
        .groupBy("revenue_year", "genre_name")
        .agg(
            F.expr("sum(revenue) AS full_revenue"),
            F.expr("sum(revenue / coalesce(genres, 1)) AS allocated_revenue"),
        )
    )


def monthly_revenue_trend(star: StarSchema) -> DataFrame:
    """Return zero-filled monthly revenue by genre, with a trailing 12-month total and year-over-year ratio."""
    month = F.expr("trunc(full_date, 'month') AS month_start")
    per_film = (
        star.dated(star.facts)
        .groupBy("movie_id", month)
        .agg(F.expr("sum(revenue) AS revenue"))
    )
    by_month = per_film.join(star.genre_links(), "movie_id").groupBy(
        "genre_name", "month_start"
    )
    monthly_revenue = checkpoint(by_month.agg(F.expr("sum(revenue) AS revenue")))

    months = monthly_revenue.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    ).scalar()
    date_spine = (
        monthly_revenue.select("genre_name").distinct().withColumn("months", months)
    )
    date_spine = date_spine.selectExpr("genre_name", "explode(months) AS month_start")
    month_window = "PARTITION BY genre_name ORDER BY month_start"
    return (
        date_spine.join(monthly_revenue, ["genre_name", "month_start"], "left")
        .fillna({"revenue": 0})
        .selectExpr(
            "*",
            f"sum(revenue) OVER ({month_window} ROWS 11 PRECEDING) AS trailing_12m",
            f"try_divide(revenue, lag(revenue, 12) OVER ({month_window})) AS ratio_to_last_year",
        )
    )


def daily_chart(star: StarSchema) -> DataFrame:
    """Return each film's daily revenue, rank, day-over-day ratio and running total."""
    entries = aggregate_daily_film_totals(star, star.facts).selectExpr(
        "*",
        f"IF({_GAP_DAYS} = 1, try_divide(revenue, lag(revenue) {FILM_DATE_WINDOW}), NULL) AS ratio_to_previous_day",
        f"sum(revenue) {FILM_DATE_WINDOW} AS revenue_to_date",
    )
    # Avoid ranking in a window, because each day's partition would grow with the number of films.
    return add_group_ranks(
        entries, ["full_date"], "revenue", ["movie_id"], "rank_no"
    ).selectExpr(
        "full_date AS chart_date",
        "movie_id",
        "revenue",
        "theaters",
        "int(rank_no) AS rank_no",
        "ratio_to_previous_day",
        "revenue_to_date",
    )


def film_runs(star: StarSchema, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionize each film's screening dates into theatrical runs; a gap over ``max_gap_days`` starts a new run."""
    return (
        aggregate_daily_film_totals(star, star.facts)
        .selectExpr("*", f"coalesce({_GAP_DAYS} > {max_gap_days:d}, true) AS opens")
        .selectExpr(
            "*",
            f"int(count_if(opens) {FILM_DATE_WINDOW}) AS run_no",
            f"max(IF(opens, full_date, NULL)) {FILM_DATE_WINDOW} AS first_day",
        )
        .groupBy("movie_id", "run_no", "first_day")
        .agg(
            F.expr("max(full_date) AS last_day"),
            F.expr("int(count(*)) AS screen_days"),
            F.expr("sum(revenue) AS total_revenue"),
            F.expr(
                f"sum(IF(full_date < first_day + {OPENING_WEEK_DAYS}, revenue, 0)) AS opening_week_revenue"
            ),
            F.expr("max(theaters) AS peak_theaters"),
        )
    )


def revenue_decay(star: StarSchema, min_points: int = 14) -> DataFrame:
    """Fit a least-squares line to each film's log daily revenue and derive its half-life."""
    points = aggregate_daily_film_totals(star, star.facts).where("revenue > 0")
    return (
        points.selectExpr("movie_id", "unix_date(full_date) AS x", "ln(revenue) AS y")
        .groupBy("movie_id")
        .agg(
            F.expr("int(count(*)) AS points"),
            F.expr("avg(y) - regr_slope(y, x) * (avg(x) - min(x)) AS intercept"),
            F.expr("regr_slope(y, x) AS slope"),
        )
        .where(F.col("points") >= min_points)
        .selectExpr(
            "*", f"IF(slope < -{FLAT_SLOPE}D, ln(2) / -slope, NULL) AS half_life_days"
        )
    )
