import pytest
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    many_to_many_join,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
    salted_join,
    split_singleton_keys,
)
from reelmart.runtime import setting
from tests.support import get_physical_plan, collect_sorted_rows, new_session, work_of


def make_skewed_df(spark):
    """Return a DataFrame where about half the rows have key 7 and a few have a null key."""
    return spark.range(4000, numPartitions=16).selectExpr(
        "id", "int(IF(id % 2 = 0, 7, nullif(id % 501, 3))) AS key"
    )


def names(spark):
    return spark.range(400).selectExpr("id AS key", "string(id) AS name")


def test_find_hot_keys_returns_only_skewed_key(cluster_like):
    assert find_hot_keys(make_skewed_df(cluster_like), ["key"]) == {
        cluster_like.sql("SELECT xxhash64(7)").first()[0]: 32
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    skewed_df = make_skewed_df(cluster_like)
    lookup_df = names(cluster_like)
    assert collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(cluster_like):
    joined_df = lookup_join(make_skewed_df(cluster_like), names(cluster_like), "key")
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_ids = [
        pid
        for key, pid in joined_df.select("key", F.spark_partition_id()).collect()
        if key == 7
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_many_to_many_join_handles_skew_on_either_side(cluster_like):
    left_df = make_skewed_df(cluster_like)
    right_df = left_df.selectExpr(
        "id AS other", "int(IF(key = 7, 8, IF(key = 8, 7, key))) AS key"
    )
    joined_df = many_to_many_join(left_df, right_df, "key").withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(joined_df.drop("task")) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert (
        len(
            collect_sorted_rows(
                joined_df.where("key IN (7, 8, 9)").select("key", "task").distinct()
            )
        )
        == 4 + 4 + 1
    )


def test_lookup_replication_scales_with_key_frequency_not_cluster_size(spark):
    session = new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.reelmart.minHotRows": "100",
        },
    )
    df = session.range(300_000, numPartitions=2).selectExpr("id % 1500 AS key")
    with setting(session, "spark.sql.shuffle.partitions", "20000"):
        hot_keys = find_hot_keys(df, ["key"])
    assert (len(hot_keys), set(hot_keys.values())) == (1_500, {8})
    with work_of(session) as metrics:
        assert (
            salted_join(df, session.range(1_500).toDF("key"), ["key"], hot_keys).count()
            == 300_000
        )
    assert metrics["shuffled"] < 300_000 + 9 * 1_500


def test_hot_key_on_both_sides_yields_each_pair_once(cluster_like):
    left_df = cluster_like.range(60, numPartitions=8).selectExpr(
        "id", "id div 50 AS key"
    )
    right_df = left_df.withColumnRenamed("id", "other")
    assert collect_sorted_rows(
        many_to_many_join(left_df, right_df, "key")
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_small_lookup_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(make_skewed_df(spark), names(spark), "key")
    )


def test_prefilter_prunes_rows_when_delivery_is_too_large_to_broadcast(spark):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"})
    target_df = session.range(100_000).selectExpr("nullif(id, 0) AS key")
    delivery_df = session.range(500).selectExpr("int(nullif(id, 0)) AS key")
    assert not fits_broadcast(delivery_df)
    filtered_rows = set(
        collect_sorted_rows(prefilter_by_keys(target_df, delivery_df, ["key"]))
    )
    assert (
        set(collect_sorted_rows(delivery_df)) <= filtered_rows
        and len(filtered_rows) < 5_000
    )
    assert prefilter_by_keys(target_df, target_df, ["key"]) is target_df


@pytest.mark.parametrize(("filter_bytes", "least_lone"), [(16, 0), (2000, 3000)])
def test_splits_off_only_singleton_keys_regardless_of_filter_saturation(
    spark, filter_bytes, least_lone
):
    session = new_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(filter_bytes)}
    )
    source_df = session.range(4000).selectExpr(
        "id", "int(IF(id < 400, nullif(id % 100, 0), id)) AS key"
    )
    target_df = session.range(3900, 5000).selectExpr("id AS key")
    singletons_df, remaining_df, candidate_matches_df = split_singleton_keys(
        source_df, target_df, ["key"]
    )
    assert collect_sorted_rows(
        singletons_df.union(remaining_df)
    ) == collect_sorted_rows(source_df)
    singleton_ids = {row_id for (row_id,) in collect_sorted_rows(singletons_df, "id")}
    assert singleton_ids <= set(range(400, 3900)) and len(singleton_ids) >= least_lone
    assert {key for (key,) in collect_sorted_rows(candidate_matches_df)} >= set(
        range(3900, 4000)
    )
