import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators import ordering
from reelmart.operators.joins import find_hot_keys
from tests.support import make_df, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def scores(cluster_like):
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice("aaaaaabcdefgh"), rng.randrange(12))
        for row_id in range(300)
    ]
    return make_df(
        cluster_like, "id bigint, team string, score bigint", rows
    ).repartition(3)


def test_row_numbers_are_consecutive_and_ordered_across_partitions(scores):
    numbered_df = ordering.add_row_numbers(scores, ["score", "id"], "place", start=101)
    assert numbered_df.rdd.getNumPartitions() > 1
    expected_df = scores.withColumn(
        "place", 100 + F.row_number().over(Window.orderBy("score", "id"))
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)


def test_row_numbers_order_strings_by_code_point(spark):
    names = ["", "Z", "a", "é", "Ａ", "🎈", None]
    df = make_df(spark, "name string", [(name,) for name in reversed(names)])
    numbered_df = ordering.add_row_numbers(df, [F.asc_nulls_last("name")], "place")
    assert collect_sorted_rows(numbered_df, "place", "name") == list(
        enumerate(names, start=1)
    )


def test_group_row_numbers_match_window_function(scores):
    expected_df = scores.withColumn(
        "place", F.row_number().over(Window.partitionBy("team").orderBy("id"))
    )
    assert collect_sorted_rows(
        ordering.add_group_row_numbers(scores, ["team"], ["id"], "place"),
        *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_group_ranks_match_window_function(scores):
    expected_df = scores.withColumn(
        "place", F.rank().over(Window.partitionBy("team").orderBy(F.desc("score")))
    )
    ranked_df = ordering.add_group_ranks(scores, ["team"], "score", ["id"], "place")
    assert collect_sorted_rows(ranked_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_top_n_applies_limit_before_shuffle(scores):
    assert "TakeOrderedAndProject" in get_physical_plan(
        ordering.top_n(scores, ["id"], 2)
    )
    per_team_df = ordering.top_n(scores, ["id"], 2, ["team"])
    assert "row_number(), 2, Partial" in get_physical_plan(per_team_df)
    assert collect_sorted_rows(per_team_df, "team", "rank_no") == [
        (team, rank) for team in "abcdefgh" for rank in (1, 2)
    ]


def test_first_and_last_per_key_return_whole_rows(scores):
    rows = collect_sorted_rows(scores)
    for deduplicate, ordered_rows in [
        (ordering.last_per_key, rows),
        (ordering.first_per_key, reversed(rows)),
    ]:
        expected = sorted({row[1]: row for row in ordered_rows}.values())
        assert (
            collect_sorted_rows(deduplicate(scores, ["team"], ["id"]), *scores.columns)
            == expected
        )


@pytest.mark.parametrize("look_for_hot_keys", [False, True])
def test_marks_first_row_per_key_and_removes_duplicates(scores, look_for_hot_keys):
    hot_keys = find_hot_keys(scores, ["team"]) if look_for_hot_keys else []
    assert bool(hot_keys) == look_for_hot_keys
    first_id_by_team = {
        team: row_id for row_id, team, _ in reversed(collect_sorted_rows(scores))
    }
    marked_df = ordering.mark_first_per_key(
        scores.union(scores), ["team"], ["id"], hot_keys
    )
    assert collect_sorted_rows(marked_df) == [
        (*row, first_id_by_team[row[1]] == row[0])
        for row in collect_sorted_rows(scores)
    ]


def test_running_totals_accumulate_across_partitions(cluster_like):
    df = cluster_like.range(500, numPartitions=3).selectExpr(
        "id", "nullif(id % 7, 3) AS amount"
    )
    totals_df = ordering.add_running_totals(df, [F.desc("id")], total="amount")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.selectExpr("*", "sum(amount) OVER (ORDER BY id DESC)")
    )
