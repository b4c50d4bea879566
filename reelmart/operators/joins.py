"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.summaries import estimate_frequent_items
from reelmart.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# A key is hot if it fills half an average shuffle partition and has at least this many rows.
MIN_HOT_ROWS_SETTING = "spark.reelmart.minHotRows"
MIN_HOT_ROWS = 10_000
# Salts per multiple of the hot-key threshold. More than one, since some salts hash to the same partition.
SALT_FACTOR = 4
# A Bloom filter still rejects most non-matching keys when built from data this many times its own size.
BLOOM_REACH = 32


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get a reliable size estimate, unless it is already small enough to broadcast.

    The planner assumes that a filtered or aggregated large table is still large. Materializing reveals
    the actual size, which often avoids shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with one or a few rows per key.

    The table is broadcast if it is small enough. Otherwise the hot keys of ``df`` are detected and
    salted. ``keys_from`` is an optional DataFrame with the same join keys that is cheaper to scan.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return df.join(F.broadcast(table), on, how)
    keys = df if keys_from is None else keys_from
    return salted_join(
        df, prefilter_by_keys(table, keys, on), on, find_hot_keys(keys, on), how
    )


def many_to_many_join(
    df: DataFrame, table: DataFrame, on: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Inner join like ``lookup_join``, but also handle hot keys in ``table``."""
    if fits_broadcast(table):
        return df.join(F.broadcast(table), on)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, [on])
    return salted_join(
        df, table, [on], hot_keys, hot_in_table=find_hot_keys(table, [on])
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a task to a salt count that scales with its frequency.

    Frequencies come from a sketch of all rows. Returns at most twice as many keys as shuffle partitions.
    """
    keys = df.select(*on)
    if fits_broadcast(keys):
        return {}
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    min_rows = int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    hashes = keys.selectExpr("true AS everything", f"{_key_hash(df, on)} AS key")
    key_loads = estimate_frequent_items(
        hashes, ["everything"], "key", max_hot_keys
    ).selectExpr("item", f"count / greatest({min_rows}, rows / {max_hot_keys}) AS load")
    # Round up to powers of two, so that a few IN predicates are enough to find any row's salt count.
    return dict(
        key_loads.where("load >= 1")
        .selectExpr("item", f"1 << int(ceil(log2({SALT_FACTOR} * load)))")
        .collect()
    )


def has_hot_key(df: DataFrame, on: Sequence[str], hot_keys: Collection[int]) -> Column:
    """Return a predicate that matches the ``hot_keys`` of ``df``. It can also be applied to another table."""
    return F.expr(
        f"{_key_hash(df, on)} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_keys: Mapping[int, int],
    how: JoinType = "inner",
    hot_in_table: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join by salting the ``hot_keys`` of ``df`` and replicating the matching ``table`` rows once per salt.

    For inner joins, keys in ``hot_in_table`` are also salted, with the two sides swapped.
    The salt is derived from the input partition ID, so even exact duplicate rows are distributed.
    """

    def add_salt(
        skewed: DataFrame,
        replicated: DataFrame,
        salt_counts: Mapping[int, int],
        salt_column: str,
    ) -> list[DataFrame]:
        num_salts = F.lit(1)
        for count in set(salt_counts.values()):
            num_salts = F.when(
                has_hot_key(
                    df, on, [key for key in salt_counts if salt_counts[key] == count]
                ),
                count,
            ).otherwise(num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        return [
            skewed.withColumn(salt_column, F.spark_partition_id() % num_salts),
            replicated.withColumn(salt_column, all_salts),
        ]

    left, right = add_salt(df, table, hot_keys, "_salt") if hot_keys else (df, table)
    if hot_in_table:
        right, left = add_salt(right, left, hot_in_table, "_table_salt")
    salt_columns = left.columns[len(df.columns) :]
    return left.join(right, [*on, *salt_columns], how).drop(*salt_columns)


def anti_join_aggregated(aggregated: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Return the ``aggregated`` rows whose key is not in ``table``.

    Spark may push an anti join below the aggregation, where it would process every row of a hot key.
    A left outer join is used instead because it is not pushed down.
    """
    matches = table.select(on, F.lit(True).alias("_matched"))
    return (
        aggregated.join(matches, on, "left").where("_matched IS NULL").drop("_matched")
    )


def prefilter_by_keys(table: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a superset of the ``table`` rows whose key is in ``df``. Nulls compare equal.

    When ``table`` is much larger than ``df``, this drops most non-matching rows during the scan, so a
    downstream join or aggregation doesn't shuffle the whole table. The keys are broadcast as a Bloom
    filter that sets three bits in one 64-bit word per key and is sized to fit the broadcast threshold.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    table_size = estimate_size_bytes(table)
    if table_size <= threshold or estimate_size_bytes(df.select(*on)) >= min(
        table_size / 2, BLOOM_REACH * threshold
    ):
        return table
    bloom_filter, might_contain = _build_bloom_filter(
        df, _key_hash(table, on), _key_hash(table, on)
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def split_singleton_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """Split off rows whose key is unique in ``df`` and absent from ``table``, so they can skip the shuffle by key.

    Returns the singleton rows, the remaining rows, and a superset of the ``table`` rows matching the latter.
    Only key hashes are shuffled, and the duplicated ones populate a Bloom filter of bounded size. A false
    positive leaves a singleton among the remaining rows, which costs time but does not affect the result.

    The first DataFrame is None when a second scan is not worthwhile: ``df`` is small, or much smaller than ``table``.
    """
    prefiltered = prefilter_by_keys(table, df, on)
    is_small = (
        fits_broadcast(df.select(*on))
        or estimate_size_bytes(df) < estimate_size_bytes(table) / 2
    )
    if is_small or get_broadcast_threshold(df.sparkSession) <= 0:
        return None, df, prefiltered
    hash_expr = _key_hash(table, on)
    hashes = df.selectExpr(f"{hash_expr} AS _hash").union(
        prefiltered.selectExpr(hash_expr)
    )
    bloom_filter, might_contain = _build_bloom_filter(
        hashes.groupBy("_hash").count().where("count > 1"), "_hash", hash_expr
    )
    bloom_filter = F.broadcast(materialize(bloom_filter))
    singletons, remaining = (
        df.join(bloom_filter, might_contain, how) for how in ("left_anti", "left_semi")
    )
    return (
        singletons,
        remaining,
        prefiltered.join(bloom_filter, might_contain, "left_semi"),
    )


def _build_bloom_filter(
    keys: DataFrame, build_hash: str, probe_hash: str
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter words for ``build_hash`` over ``keys``, and a join condition testing ``probe_hash``."""
    num_words = max(get_broadcast_threshold(keys.sparkSession) // 16, 1)

    def word_index(hash_expr: str) -> str:
        return f"pmod(shiftright({hash_expr}, 18), {num_words})"

    def bit_mask(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )

    words = keys.groupBy(F.expr(f"{word_index(build_hash)} AS _word")).agg(
        F.expr(f"bit_or({bit_mask(build_hash)}) AS _bits")
    )
    return words, F.expr(
        f"_word = {word_index(probe_hash)} AND (~_bits & ({bit_mask(probe_hash)})) = 0"
    )


def _key_hash(df: DataFrame, on: Sequence[str]) -> str:
    # Equal int and bigint values hash differently, so keys are always cast to the column types of ``df``.
    cast_exprs = (
        f"try_cast(`{name}` AS {df.schema[name].dataType.simpleString()})"
        for name in on
    )
    return f"xxhash64({', '.join(cast_exprs)})"
