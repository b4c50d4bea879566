"""Analytics jobs: reports, graph analysis, approximate aggregations and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    box_office,
    documents,
    models,
    people,
    plot_genres,
    sketches,
)
from reelmart.runtime import new_scratch_path
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from reelmart.warehouse import Warehouse


def ratings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode document ratings into rows and normalize the scores to a common scale.

    Unlike staging, this keeps every rating. "7.3/10" and "73%" both score 73; grades like "B+" get a null
    score.
    """
    return documents.ratings_long(Snapshot(spark, data_dir).documents)


def typed_film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the documents' numeric and date attributes into typed columns.

    The warehouse stores the raw strings. Malformed values become null instead of raising an error.
    """
    return documents.parse_attributes(Snapshot(spark, data_dir).documents)


def ratings_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between viewer ratings and film revenue per genre.

    Revenue is log-transformed so that a single blockbuster doesn't dominate the correlation.
    """
    snapshot = Snapshot(spark, data_dir)
    return documents.ratings_vs_revenue(snapshot, snapshot.documents)


def distributor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's revenue, market share and rank per year.

    Shares sum to 1 within each year, and ties get the same rank.
    """
    return box_office.distributor_market_share(Snapshot(spark, data_dir))


def genre_revenue_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocated (additive) and fully attributed revenue per genre and year.

    Allocation splits each film's revenue evenly across its genres. Films with no genre are grouped under null.
    """
    return box_office.genre_revenue_allocated(Snapshot(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly revenue per genre with a trailing 12-month total.

    The trailing total and the year-over-year ratio remove seasonality from the trend.
    """
    return box_office.monthly_revenue_trend(Snapshot(spark, data_dir))


def daily_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily box office chart.

    Returns one row per day and film, with its rank, day-over-day ratio and cumulative revenue.
    """
    return box_office.daily_chart(Snapshot(spark, data_dir))


def film_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each film's theatrical runs, treating re-releases as separate runs.

    A gap of more than 30 days between screening dates starts a new run.
    """
    return box_office.film_runs(Snapshot(spark, data_dir))


def fit_revenue_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decay rate of each film's daily revenue.

    Fits exponential decay to films with at least 14 days of positive revenue and returns the half-life in days.
    """
    return box_office.revenue_decay(Snapshot(spark, data_dir))


def top_people_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-grossing people per role: director, writer and actor.

    A film's full revenue is attributed to each credited person. Placeholder names are excluded.
    """
    return people.top_people(Snapshot(spark, data_dir))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directors and actors who worked together more than once.

    Returns one row per pair, with the count and total revenue of their shared films.
    """
    return people.director_actor_pairs(Snapshot(spark, data_dir))


def similar_films_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all film pairs whose credits have a Jaccard similarity of at least 0.5.

    Detects sequels and duplicate film rows. Films with fewer than three credits are too sparse to compare.
    """
    return people.similar_films(Snapshot(spark, data_dir))


def actor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph.

    Each component is identified by its lowest ``person_id``; an actor without co-stars forms a singleton.
    """
    return people.find_actor_components(Snapshot(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph.

    Unlike a film count, this rewards working with well-connected actors. Scores sum to 1.
    """
    return people.compute_actor_pagerank(Snapshot(spark, data_dir))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films.

    ``via_person_id`` is the predecessor on a shortest path. Unreachable actors get nulls.
    """
    return people.compute_degrees_of_separation(Snapshot(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches of the reported titles and estimate distinct counts at four aggregation levels.

    Unlike exact distinct counts, sketches can be combined across groups or batches.
    """
    snapshot = Snapshot(spark, data_dir)
    table = Warehouse.scratch(spark).table(sketches.TITLE_SKETCHES)
    sketches.append_title_sketches(table, snapshot.reports)
    return sketches.estimate_distinct_titles(table.read())


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of revenue per theater for each year.

    Provides a baseline for evaluating individual reports that is robust to outliers.
    """
    return sketches.estimate_revenue_per_theater_quantiles(
        Snapshot(spark, data_dir).reports
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles and distributors: all with at least 0.5% of the feed's rows, none under 0.4%.

    These hot keys cause join skew. They are found in a single pass without counting every value.
    """
    return sketches.estimate_frequent_values(
        Snapshot(spark, data_dir).reports, ["title", "distributor"]
    )


def predict_film_gross(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each film's total revenue from its opening week, and save the model.

    Every fifth film is ``held_out`` of training, so the output can be used to evaluate the model.
    """
    return models.predict_gross(
        Snapshot(spark, data_dir),
        model_folder or new_scratch_path(spark, "gross-model"),
    )


def predict_genre_from_plot(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict a genre for each title from its plot, and save the model.

    Useful because rankings exclude films without a genre. Rows in the test split are held out of training.
    """
    model_table = Table(
        spark,
        model_folder or new_scratch_path(spark, "genre-model"),
        plot_genres.GENRE_VOTES,
    )
    return plot_genres.predict_genre(Snapshot(spark, data_dir).documents, model_table)


def cluster_run_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into four clusters by their weekly revenue distribution.

    Separates front-loaded runs from slow-building ones, regardless of total revenue. Cluster IDs are arbitrary.
    """
    return models.cluster_run_shapes(Snapshot(spark, data_dir))
