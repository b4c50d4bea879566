"""Bridge table loads: many-to-many links between films and the members of their multi-valued attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelmart.functions.text import clean_name, title_key
from reelmart.loads.dimensions import explode_list_members, load_films, load_members
from reelmart.model import MultiValuedAttribute
from reelmart.operators.joins import (
    many_to_many_join,
    fits_broadcast,
    lookup_join,
    materialize_for_size_estimate,
    prefilter_by_keys,
)
from reelmart.runtime import run_in_parallel
from reelmart.schema import TableSpec
from reelmart.warehouse import Warehouse


def build_film_member_pairs(
    documents: DataFrame,
    films: DataFrame,
    dimension: DataFrame,
    members: MultiValuedAttribute,
) -> DataFrame:
    """Return the distinct (film id, member id) pairs derived from the documents.

    A document matches all films with its title key, and a list item matches all members with its cleaned
    name. Rows are deduplicated before the joins fan them out, which also makes the result distinct.
    """
    exploded = explode_list_members(
        documents.where("title IS NOT NULL").withColumn(
            "title_key", title_key("title")
        ),
        members,
    )
    exploded = exploded.select(
        "title_key", clean_name(members.name_column).alias("member_key")
    )
    member_keys = dimension.select(
        members.id_column, clean_name(members.name_column).alias("member_key")
    )
    film_keys = films.select("movie_id", title_key("title").alias("title_key"))
    with_member_ids = lookup_join(
        exploded.distinct(), member_keys, "member_key", keys_from=exploded
    )
    return many_to_many_join(
        with_member_ids, film_keys, "title_key", keys_from=exploded
    ).select("movie_id", members.id_column)


def append_pairs(
    warehouse: Warehouse, bridge: TableSpec, pairs: DataFrame
) -> DataFrame:
    """Append and return the pairs not yet in the bridge table. ``pairs`` must already be deduplicated."""
    existing = warehouse.read(bridge)
    if not fits_broadcast(existing):
        pairs = materialize_for_size_estimate(pairs)
        existing = prefilter_by_keys(existing, pairs, bridge.key)
    return warehouse.append(bridge, pairs.join(existing, list(bridge.key), "left_anti"))


def load_bridge(
    warehouse: Warehouse, documents: DataFrame, members: MultiValuedAttribute
) -> DataFrame:
    """Append new pairs to an attribute's bridge table. Its dimension and the film dimension must be loaded first."""
    pairs = build_film_member_pairs(
        documents, warehouse.films, warehouse.read(members.dimension), members
    )
    return append_pairs(warehouse, members.bridge, pairs)


def load_dimensions_and_bridges(
    warehouse: Warehouse, documents: DataFrame, lists: Sequence[MultiValuedAttribute]
) -> list[DataFrame]:
    """Load the film and attribute dimensions, then the bridge tables. Return the rows appended to each bridge."""
    spark = warehouse.spark
    member_loads = (
        partial(load_members, warehouse, documents, attribute) for attribute in lists
    )
    run_in_parallel(spark, partial(load_films, warehouse, documents), *member_loads)
    return run_in_parallel(
        spark,
        *(partial(load_bridge, warehouse, documents, attribute) for attribute in lists),
    )


def load_title_list(
    warehouse: Warehouse, documents: DataFrame, members: MultiValuedAttribute
) -> DataFrame:
    """Load an attribute's dimension and its title-key bridge table. Return the rows appended to the bridge."""
    titled_documents = documents.where("title IS NOT NULL").select(
        title_key("title").alias("title_key"), members.column
    )
    load_members(warehouse, titled_documents, members)
    exploded = explode_list_members(titled_documents, members).select(
        "title_key", members.name_column
    )
    pairs = lookup_join(
        exploded.distinct(),
        warehouse.read(members.dimension),
        members.name_column,
        keys_from=exploded,
    )
    return append_pairs(
        warehouse, members.title_bridge, pairs.drop(members.name_column)
    )
