"""Format the rows appended by a load for output by resolving surrogate keys to names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from reelmart.model import MultiValuedAttribute
from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import union_all
from reelmart.star import StarSchema


def with_distributor_names(
    star: StarSchema, facts: DataFrame, *extra_columns: str
) -> DataFrame:
    joined = lookup_join(facts, star.distributors, "distribution_id")
    return joined.select(
        "revenue_id",
        "movie_id",
        "date_id",
        "distributor_name",
        "revenue",
        "theaters",
        *extra_columns,
    )


def with_member_names(
    star: StarSchema, members: MultiValuedAttribute, pairs: DataFrame
) -> DataFrame:
    return lookup_join(pairs, star.read(members.dimension), members.id_column)


def union_attribute_frames(
    lists: Sequence[MultiValuedAttribute],
    dfs: Iterable[DataFrame],
    label_column: str,
    prefix: str,
) -> DataFrame:
    """Union one DataFrame per attribute, adding the attribute name as ``label_column``.

    Each attribute's id and name columns are renamed to ``<prefix>_id`` and ``<prefix>_name``.
    """
    return union_all(
        df.selectExpr(f"'{attribute.name}' AS {label_column}", "*").withColumnsRenamed(
            {
                attribute.id_column: f"{prefix}_id",
                attribute.name_column: f"{prefix}_name",
            }
        )
        for attribute, df in zip(lists, dfs, strict=True)
    )
