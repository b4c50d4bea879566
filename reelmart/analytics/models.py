"""MLlib models that predict a film's gross from its opening week and cluster films by weekly revenue profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.box_office import OPENING_WEEK_DAYS, aggregate_daily_film_totals
from reelmart.functions.values import parse_minutes
from reelmart.runtime import run_in_parallel, materialize
from reelmart.star import StarSchema

# Rows whose id is a multiple of this are held out of training as the test set. All rows are still scored.
HOLDOUT_MODULUS = 5
SHAPE_WEEKS = 8


def _with_days_since_opening(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "datediff(full_date, min(full_date) OVER (PARTITION BY movie_id)) AS age"
    )


def _has_multiple_values(df: DataFrame, column: str) -> bool:
    """Return whether a column has at least two distinct values; MLlib's estimators raise errors otherwise."""
    return bool(df.selectExpr(f"min({column}) < max({column})").first()[0])


def build_opening_features(star: StarSchema) -> DataFrame:
    """Return ``opening_revenue``, ``total_revenue`` and model features for films with positive opening revenue.

    The features are ``measures`` (opening-week metrics and runtime) and ``genres`` (ids); none uses later data.
    """
    opening_filter = f"FILTER (WHERE age < {OPENING_WEEK_DAYS})"
    films = (
        _with_days_since_opening(aggregate_daily_film_totals(star, star.facts))
        .groupBy("movie_id")
        .agg(
            F.expr(f"sum(revenue) {opening_filter} AS opening_revenue"),
            F.expr("sum(revenue) AS total_revenue"),
            F.expr(f"count(*) {opening_filter} AS screen_days"),
            F.expr(f"max(age) {opening_filter} AS last_age"),
            F.expr(f"max(theaters) {opening_filter} AS theaters"),
            F.expr(f"regr_slope(ln(revenue), age) {opening_filter} AS trend"),
        )
        .where("opening_revenue > 0")
    )
    genres = star.film_genres.groupBy("movie_id").agg(
        F.expr("collect_set(string(genre_id)) AS genres")
    )
    enriched = films.join(genres, "movie_id", "left").join(
        star.films.select("movie_id", parse_minutes("runtime").alias("minutes")),
        "movie_id",
        "left",
    )
    feature_exprs = [
        "ln(opening_revenue)",
        "ln(screen_days)",
        "last_age",
        "ln(theaters)",
        "theaters > 0",
        "tanh(5 * trend)",
        "ln(minutes)",
        "minutes > 0",
    ]
    measures = array_to_vector(
        F.expr(
            f"array({', '.join(f'coalesce(double({expr}), 0)' for expr in feature_exprs)})"
        )
    )
    feature_columns = [
        measures.alias("measures"),
        F.expr("coalesce(genres, array('none')) AS genres"),
    ]
    return enriched.select(
        "movie_id", "opening_revenue", "total_revenue", *feature_columns
    )


def score_gross(films: DataFrame, model_path: str) -> DataFrame:
    """Score ``build_opening_features`` output with a saved model, replacing the features with ``predicted_revenue``."""
    prediction_expr = "opening_revenue * exp(greatest(least(prediction, 40), -40)) AS predicted_revenue"
    scored = PipelineModel.load(model_path).transform(films)
    return scored.selectExpr(*films.drop("measures", "genres").columns, prediction_expr)


def predict_gross(star: StarSchema, model_path: str) -> DataFrame:
    """Fit a regression on the log ratio of total to opening-week revenue, save the model, and score every film.

    Genres are multi-hot encoded, and their vocabulary is saved with the model. If the training set is empty,
    no model is saved and the prediction falls back to opening-week revenue.
    """
    holdout_expr = f"movie_id % {HOLDOUT_MODULUS} = 0 AS held_out"
    films = build_opening_features(star).where("total_revenue > 0")
    films = materialize(
        films.selectExpr("movie_id", holdout_expr, *films.drop("movie_id").columns)
    )
    training = films.where("NOT held_out").selectExpr(
        "*", "ln(total_revenue / opening_revenue) AS label"
    )
    if training.isEmpty():
        return films.drop("measures", "genres").selectExpr(
            "*", "double(opening_revenue) AS predicted_revenue"
        )
    n_genres = training.select(F.explode("genres")).distinct().count()
    stages = [
        CountVectorizer(inputCol="genres", outputCol="genre_flags", vocabSize=n_genres),
        VectorAssembler(inputCols=["measures", "genre_flags"], outputCol="features"),
        LinearRegression(
            regParam=0.01 if _has_multiple_values(training, "label") else 0.0
        ),
    ]
    Pipeline(stages=stages).fit(training).save(model_path)
    return score_gross(films, model_path)


def compute_weekly_revenue_shares(star: StarSchema) -> DataFrame:
    """Compute each film's revenue share per week since opening as ``shape``; the last bucket includes later weeks."""
    daily_totals = _with_days_since_opening(
        aggregate_daily_film_totals(star, star.facts.where("revenue > 0"))
    )
    shares = ", ".join(
        f"sum(IF(week = {week}, revenue, 0)) / sum(revenue)"
        for week in range(SHAPE_WEEKS)
    )
    with_week = daily_totals.selectExpr(
        "*", f"least(age div 7, {SHAPE_WEEKS - 1}) AS week"
    )
    return with_week.groupBy("movie_id").agg(F.expr(f"array({shares}) AS shape"))


def cluster_run_shapes(
    star: StarSchema, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Cluster films by weekly revenue share with k-means, keeping the lowest-cost model of several seeded runs."""
    shapes = materialize(compute_weekly_revenue_shares(star)).withColumn(
        "features", array_to_vector("shape")
    )
    if _has_multiple_values(shapes, "shape"):
        estimators = [
            KMeans(k=n_clusters, seed=seed, tol=0.001, maxIter=50)
            for seed in range(n_restarts)
        ]
        models = run_in_parallel(
            star.spark, *(partial(estimator.fit, shapes) for estimator in estimators)
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            shapes
        )
    else:
        clustered = shapes.withColumn("prediction", F.lit(0))
    return clustered.selectExpr(
        "movie_id", "shape[0] AS opening_share", "prediction + 1 AS cluster_no"
    )
