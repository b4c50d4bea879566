import math
from datetime import date, timedelta

import numpy as np
import pytest

from reelmart.analytics import models, plot_genres
from reelmart.plans import analysis, analysis_sql
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    document,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


def make_revenue_facts(
    movie_id: int, revenue_by_day_offset: dict[int, int]
) -> list[tuple]:
    """Build a film's fact rows from a mapping of days since opening to revenue."""
    revenue_by_date = {
        date(2016, 1, 1) + timedelta(offset): revenue
        for offset, revenue in revenue_by_day_offset.items()
    }
    return [
        (f"{movie_id} {day}", movie_id, int(f"{day:%Y%m%d}"), 1, revenue, None)
        for day, revenue in revenue_by_date.items()
    ]


def test_gross_model_beats_mean_baseline_and_matches_after_reload(spark, tmp_path):
    folder = data_folder("sf0.01")
    model_path = str(tmp_path / "model")
    predictions_df = analysis.predict_film_gross(spark, folder, model_path)
    assert_matches_sql(
        predictions_df.drop("predicted_revenue"),
        folder,
        analysis_sql.OPENING_AND_TOTAL_REVENUE,
    )

    films = predictions_df.toPandas()
    log_actual = np.log(films.total_revenue)
    is_holdout = films.held_out
    error = np.linalg.norm((np.log(films.predicted_revenue) - log_actual)[is_holdout])
    assert is_holdout.sum() >= 30
    assert error <= 0.6 * np.linalg.norm(
        log_actual[is_holdout] - log_actual[~is_holdout].mean()
    )

    features_df = models.build_opening_features(Snapshot(spark, folder)).where(
        "total_revenue > 0"
    )
    scored_df = models.score_gross(features_df, model_path)
    assert_same_rows(
        collect_sorted_rows(scored_df, "movie_id", "predicted_revenue"),
        zip(films.movie_id, films.predicted_revenue),
    )


def test_each_genre_is_encoded_as_separate_feature(spark, tmp_path):
    movie_ids = range(1, 21)
    folder = write_data_folder(
        tmp_path,
        stored_revenue=[
            fact
            for movie_id in movie_ids
            for fact in make_revenue_facts(
                movie_id, {0: 100, 9: 900 if movie_id % 2 else 1}
            )
        ],
        stored_film_genres=[
            (movie_id, 1 if movie_id % 2 else 33) for movie_id in movie_ids
        ],
    )
    scored_df = models.predict_gross(Snapshot(spark, folder), str(tmp_path / "model"))
    predictions = dict(collect_sorted_rows(scored_df, "movie_id", "predicted_revenue"))
    assert (predictions[5], predictions[10]) == pytest.approx((1_000, 101), rel=0.05)


def test_future_revenue_does_not_leak_into_holdout_prediction(spark, tmp_path):
    training_facts = [
        fact
        for movie_id in range(1, 5)
        for fact in make_revenue_facts(
            movie_id, {0: 100 * movie_id, 3: 90, 9: movie_id**3}
        )
    ]
    predictions = []
    for future_revenue in (1, 10_000):
        facts = training_facts + make_revenue_facts(
            5, {0: 80, 6: 20, 7: future_revenue}
        )
        predictions_df = analysis.predict_film_gross(
            spark,
            write_data_folder(tmp_path / str(future_revenue), stored_revenue=facts),
        )
        predictions.append(
            predictions_df.select("movie_id", "predicted_revenue").collect()
        )
    assert_same_rows(*predictions)


@pytest.mark.parametrize("movie_ids", [[], [5], [1], [1, 2, 5]])
def test_models_handle_too_few_or_identical_films(spark, tmp_path, movie_ids):
    facts = [
        fact
        for movie_id in movie_ids
        for fact in make_revenue_facts(movie_id, {0: 100, 1: -5, 2: 0, 30: 50})
    ]
    folder = write_data_folder(tmp_path, stored_revenue=facts)
    predictions = collect_sorted_rows(
        analysis.predict_film_gross(spark, folder), "movie_id", "predicted_revenue"
    )
    assert [
        movie_id for movie_id, revenue in predictions if 0 < revenue < math.inf
    ] == movie_ids
    clusters = collect_sorted_rows(
        analysis.cluster_run_shapes(spark, folder), "cluster_no"
    )
    assert clusters == clusters[:1] * len(movie_ids)


def test_genre_model_meets_holdout_accuracy_and_matches_after_reload(spark, tmp_path):
    folder = data_folder("sf0.01")
    model_path = str(tmp_path / "model")
    predictions = collect_sorted_rows(
        analysis.predict_genre_from_plot(spark, folder, model_path)
    )
    true_genres = {
        (doc_no, split): genres
        for doc_no, split, genres in run_sql(folder, analysis_sql.PLOT_GENRES)[1]
    }
    assert [row[:2] for row in predictions] == sorted(true_genres)
    hits = [
        genre in true_genres[doc_no, split]
        for doc_no, split, genre in predictions
        if split == "test"
    ]
    assert len(hits) >= 50 and np.mean(hits) >= 0.75

    votes_df = Table(spark, model_path, plot_genres.GENRE_VOTES).read()
    scored_df = plot_genres.score_genre(
        plot_genres.get_labelled_plots(Snapshot(spark, folder).documents), votes_df
    )
    assert (
        collect_sorted_rows(scored_df, "doc_no", "data_split", "predicted_genre")
        == predictions
    )


@pytest.mark.parametrize("taught", [None, "War"])
def test_predicts_only_genres_seen_in_training(spark, tmp_path, taught):
    film_documents = [
        document(1, title="A", plot="The siege ends.", genre=taught),
        document(5, title="B", plot="A ghost waits.", genre="Horror"),
        document(6, title="C", plot="...", genre="N/A, "),
    ]
    predictions_df = analysis.predict_genre_from_plot(
        spark, write_data_folder(tmp_path, film_documents=film_documents)
    )
    assert collect_sorted_rows(predictions_df, "doc_no", "predicted_genre") == [
        (1, taught),
        (5, taught),
        (6, taught),
    ]


def test_run_shapes_form_four_compact_clusters(spark):
    folder = data_folder("sf0.01")
    actual = collect_sorted_rows(analysis.cluster_run_shapes(spark, folder))
    expected = run_sql(folder, analysis_sql.RUN_SHAPES)[1]
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])

    features = np.array(sorted(expected))[:, 1:]
    labels = np.array([cluster_no - 1 for *_, cluster_no in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_centroid == labels) >= 0.95
