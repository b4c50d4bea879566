from datetime import datetime

import pytest

from reelmart import model
from reelmart.loads import dimensions, marts, merges
from reelmart.model import DIM_MOVIES, FACT_REVENUE, GENRES
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Delivery
from tests.support import (
    Crash,
    fail_next_write,
    document,
    documents,
    report,
    reports,
    collect_sorted_rows,
    work_of,
    write_data_folder,
)

FACTS = [("a", 1, 20100101, 1, 10, 5), ("b", 1, 20110101, 1, 20, None)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = write_data_folder(
        tmp_path_factory.mktemp("stored"),
        stored_revenue=FACTS,
        stored_films=[(1, "Kiln", "2019", "R"), (4, "Amber", None, "G")],
        stored_distributors=[(1, "Acme")],
        stored_genres=[(1, "Drama"), (2, "N/A")],
        stored_film_genres=[(1, 1), (1, 2), (4, 2)],
    )
    return Snapshot(spark, folder)


@pytest.fixture
def star(stored):
    tables = [model.DIM_DATE, DIM_MOVIES, model.DIM_DISTRIBUTION, GENRES.dimension]
    return stored.copy([*tables, GENRES.bridge, FACT_REVENUE])


def test_corrections_merge_atomically_into_affected_year_partitions_only(
    spark, star, monkeypatch
):
    fact_table = star.table(FACT_REVENUE)
    fact_table.rewrite(lambda df: df)
    (unaffected_path,) = (path for path in fact_table.paths() if path.endswith("2011"))
    corrections_df = reports(
        spark,
        report(1, id="a"),
        report(2, id="a", revenue=11, theaters=None, title=None),
        report(3),
    )

    fail_next_write(monkeypatch, star.table(FACT_REVENUE))
    with pytest.raises(Crash):
        merges.merge_revenue_corrections(star, corrections_df)
    assert collect_sorted_rows(star.facts) == FACTS

    merges.merge_revenue_corrections(star, corrections_df)
    assert collect_sorted_rows(star.facts) == [
        ("a", 1, 20100101, 1, 11, None),
        FACTS[1],
        ("r3", 1, 20200302, 1, 100, 1),
    ]
    assert unaffected_path in fact_table.paths()
    version = fact_table.version
    assert merges.merge_revenue_corrections(star, corrections_df).isEmpty()
    assert fact_table.version == version


def test_insert_only_merge_does_not_rewrite_existing_files(spark, star):
    paths_before = star.table(FACT_REVENUE).paths()
    with work_of(spark) as metrics:
        merges.merge_revenue_corrections(star, reports(spark, report(3)))
    assert (
        metrics["wrote"] == 2
        and star.table(FACT_REVENUE).paths()[:-1] == paths_before
        and star.facts.count() == 3
    )


def test_surrogate_key_of_purged_member_is_not_reused(spark, star):
    merges.purge_placeholders(star, GENRES)
    assert collect_sorted_rows(
        dimensions.load_members(
            star, documents(spark, document(1, genre="Noir")), GENRES
        )
    ) == [(3, "Noir")]


def test_films_are_upserted_from_latest_document(spark, star, monkeypatch):
    latest_document = document(1, runtime="98 min", fetched_at=datetime(2021, 1, 1))
    documents_df = documents(
        spark, latest_document, document(2, rated="PG"), document(3, title="B.irch")
    )
    films_before = collect_sorted_rows(star.films)
    fail_next_write(monkeypatch, star.table(DIM_MOVIES))
    with pytest.raises(Crash):
        merges.merge_current_films(star, documents_df)
    assert collect_sorted_rows(star.films) == films_before

    merges.merge_current_films(star, documents_df)
    assert collect_sorted_rows(star.films, "movie_id", "title", "rated", "runtime") == [
        (1, "Kiln", None, "98 min"),
        (4, "Amber", "G", None),
        (5, "Birch", None, None),
    ]
    assert merges.merge_current_films(star, documents_df).isEmpty()


def test_genre_sync_uses_latest_document_and_skips_films_without_documents(spark, star):
    documents_df = documents(
        spark,
        document(1, genre="War"),
        document(2, genre="Drama, Noir"),
        document(3, genre=None),
    )
    assert collect_sorted_rows(merges.sync_genre_bridge(star, documents_df)) == [
        (1, "N/A", "remove"),
        (1, "Noir", "add"),
    ]
    assert collect_sorted_rows(star.genre_links()) == [
        (1, "Drama"),
        (1, "Noir"),
        (4, "N/A"),
    ]
    assert merges.sync_genre_bridge(star, documents_df).isEmpty()


def test_new_genre_can_reuse_key_of_orphaned_bridge_row(spark, star):
    star.rewrite(GENRES.bridge, lambda df: df.union(spark.sql("SELECT 1, 3")))
    documents_df = documents(spark, document(1, genre="Drama, N/A, Noir"))
    assert collect_sorted_rows(merges.sync_genre_bridge(star, documents_df)) == [
        (1, "Noir", "add")
    ]
    assert collect_sorted_rows(star.film_genres) == [(1, 1), (1, 2), (1, 3), (4, 2)]


def test_interrupted_purge_leaves_no_orphans_and_is_resumable(star, monkeypatch):
    fail_next_write(monkeypatch, star.table(GENRES.dimension))
    with pytest.raises(Crash):
        merges.purge_placeholders(star, GENRES)
    assert collect_sorted_rows(star.film_genres) == [(1, 1)]
    merges.purge_placeholders(star, GENRES)
    assert collect_sorted_rows(star.genres) == [(1, "Drama")]


def test_mart_update_is_idempotent_per_delivery(stored, warehouse):
    mart = warehouse.table(marts.GENRE_YEAR_REVENUE)
    for name in ["first", "second", "second", "first"]:
        marts.add_to_genre_year_mart(
            mart, stored, stored.facts_of_year(2010), Delivery(name)
        )
    assert collect_sorted_rows(mart.read()) == [
        ("Drama", 2010, 10, 10, 20),
        ("N/A", 2010, 10, 10, 20),
    ]


def test_single_year_export_overwrites_only_that_partition(spark, star, tmp_path):
    def export_and_read(*year):
        marts.export_wide_revenue(str(target), star, *year)
        exported_df = spark.read.parquet(str(target))
        assert len(list(target.rglob("*.parquet"))) == exported_df.count()
        return collect_sorted_rows(
            exported_df, "revenue_id", "revenue_year", "revenue", "genres", "directors"
        )

    target = tmp_path / "export"
    target.mkdir()
    (target / "_notes").write_text("not part of the export")
    expected_arrays = (["Drama", "N/A"], [])
    assert export_and_read() == [
        ("a", 2010, 10, *expected_arrays),
        ("b", 2011, 20, *expected_arrays),
    ]
    star.rewrite(FACT_REVENUE, lambda df: df.withColumn("revenue", df.revenue + 1))
    assert export_and_read(2011) == [
        ("a", 2010, 10, *expected_arrays),
        ("b", 2011, 21, *expected_arrays),
    ]
    star.rewrite(FACT_REVENUE, lambda df: df.where("revenue_id = 'a'"))
    assert export_and_read(2011) == [("a", 2010, 10, *expected_arrays)]
    assert (
        export_and_read() == [("a", 2010, 11, *expected_arrays)]
        and (target / "_notes").exists()
    )
