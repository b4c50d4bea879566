"""Queries over the credit bridge tables: top-grossing people, collaborations and the co-star graph."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.documents import compute_film_gross
from reelmart.analytics.rankings import RANKING_LENGTH, film_totals
from reelmart.functions.text import clean_name, is_placeholder
from reelmart.operators import networks
from reelmart.operators.components import cluster_by_shared_groups
from reelmart.operators.distances import compute_shortest_paths
from reelmart.operators.joins import (
    many_to_many_join,
    lookup_join,
    materialize_for_size_estimate,
)
from reelmart.operators.ordering import top_n
from reelmart.operators.similarity import find_similar_sets
from reelmart.runtime import run_in_parallel, materialize
from reelmart.star import StarSchema

# Person ids are only unique within a role.
PERSON_KEY = ["credit_role", "person_id"]


def get_valid_people(star: StarSchema, *roles: str) -> DataFrame:
    """Return people whose names are not placeholders, optionally filtered to ``roles``."""
    people = star.people.where(~is_placeholder("person_name"))
    return people.where(F.col("credit_role").isin(*roles)) if roles else people


def get_valid_credits(star: StarSchema, *roles: str) -> DataFrame:
    """Return the credits for ``get_valid_people``, deduplicated so crew and shared-film counts are correct."""
    credits = (
        star.credits.where(F.col("credit_role").isin(*roles)) if roles else star.credits
    )
    return lookup_join(
        credits,
        get_valid_people(star, *roles).select(PERSON_KEY),
        PERSON_KEY,
        "left_semi",
    ).distinct()


def top_people(star: StarSchema, n: int = RANKING_LENGTH) -> DataFrame:
    """Return the top ``n`` directors, writers and actors by the total revenue of their films."""
    by_person = lookup_join(
        star.credits, materialize_for_size_estimate(film_totals(star)), "movie_id"
    ).groupBy(PERSON_KEY)
    totals = by_person.agg(
        F.expr("sum(revenue) AS total_revenue"), F.expr("count(*) AS films")
    )
    order = [F.desc("total_revenue"), "person_name", "person_id"]
    ranked = top_n(
        totals.join(get_valid_people(star), PERSON_KEY), order, n, ["credit_role"]
    )
    return ranked.select(
        "credit_role", "rank_no", "person_id", "person_name", "total_revenue", "films"
    )


def find_spelling_variants(star: StarSchema) -> DataFrame:
    """Find people stored under multiple spellings and map each variant to the lowest id in its group."""
    match_key = ["credit_role", "name_key"]
    people = star.people.withColumn("name_key", clean_name("person_name"))
    groups = people.groupBy(match_key).agg(
        F.expr("min(person_id) AS keep_person_id"), F.expr("count(*) AS spellings")
    )
    variants = materialize_for_size_estimate(
        lookup_join(people, groups.where("spellings > 1"), match_key)
    )

    canonical_key = ["credit_role", "keep_person_id"]
    variant_credits = lookup_join(
        star.credits, variants.select(*PERSON_KEY, "keep_person_id"), PERSON_KEY
    )
    film_counts = variant_credits.groupBy(canonical_key).agg(
        F.expr("count(DISTINCT movie_id) AS group_films")
    )
    return lookup_join(variants, film_counts, canonical_key, "left").selectExpr(
        *PERSON_KEY,
        "person_name",
        "keep_person_id",
        "coalesce(group_films, 0) AS group_films",
    )


def director_actor_pairs(star: StarSchema) -> DataFrame:
    """Return director-actor pairs with at least two shared films, and the total revenue of those films.

    Of two shared films, the one with the smaller crew cannot be either person's largest. Excluding each
    person's largest film therefore still finds every qualifying pair, and one huge crew cannot explode the join.
    """
    credits = get_valid_credits(star, "director", "actor")
    crew_sizes = credits.groupBy("movie_id").agg(F.expr("count(*) AS crew"))
    films = materialize_for_size_estimate(
        crew_sizes.join(compute_film_gross(star), "movie_id", "left").fillna(
            {"gross": 0}
        )
    )
    credits = materialize(
        lookup_join(credits, films, "movie_id", keys_from=star.credits)
    )

    pairs = _add_excluded_film(
        _aggregate_pairs_excluding_largest_films(credits), credits
    )
    named_pairs = repeat_pairs = materialize_for_size_estimate(
        pairs.where("films >= 2")
    )
    for role in ("director", "actor"):
        names = get_valid_people(star, role).selectExpr(
            f"person_id AS {role}_id", f"person_name AS {role}_name"
        )
        named_pairs = lookup_join(
            named_pairs, names, f"{role}_id", keys_from=repeat_pairs
        )
    return named_pairs.select(
        "director_id",
        "actor_id",
        "director_name",
        "actor_name",
        "films",
        "total_revenue",
    )


def _aggregate_pairs_excluding_largest_films(credits: DataFrame) -> DataFrame:
    """Compute ``films`` and ``total_revenue`` per pair, excluding each person's largest film by crew size."""
    largest_films = credits.groupBy(PERSON_KEY).agg(
        F.expr("max(struct(crew, movie_id)) AS largest")
    )
    pruned_credits = materialize(
        lookup_join(credits, largest_films, PERSON_KEY).where(
            "movie_id != largest.movie_id"
        )
    )
    actors, directors = (
        pruned_credits.where(F.col("credit_role") == role).selectExpr(
            "movie_id", "gross", f"person_id AS {role}_id", f"largest AS {role}_largest"
        )
        for role in ("actor", "director")
    )
    return (
        many_to_many_join(actors, directors.drop("gross"), "movie_id")
        .groupBy("director_id", "actor_id", "director_largest", "actor_largest")
        .agg(F.expr("count(*) AS films"), F.expr("sum(gross) AS total_revenue"))
    )


def _add_excluded_film(pairs: DataFrame, credits: DataFrame) -> DataFrame:
    """Add back the smaller of a pair's two largest films if both are credited on it. Only that one can be shared."""
    candidates = pairs.selectExpr(
        "*",
        "least(director_largest, actor_largest).movie_id AS movie_id",
        "IF(director_largest < actor_largest, 'actor', 'director') AS credit_role",
        "IF(director_largest < actor_largest, actor_id, director_id) AS person_id",
    )
    return lookup_join(
        materialize_for_size_estimate(candidates),
        credits,
        [*PERSON_KEY, "movie_id"],
        "left",
    ).selectExpr(
        "director_id",
        "actor_id",
        "films + int(gross IS NOT NULL) AS films",
        "total_revenue + coalesce(gross, 0) AS total_revenue",
    )


def similar_films(
    star: StarSchema, threshold: Fraction = Fraction(1, 2), min_crew: int = 3
) -> DataFrame:
    """Find all pairs of films whose crews have a Jaccard similarity of at least ``threshold``."""
    crews = get_valid_credits(star).selectExpr(
        "movie_id AS set_id", "concat(person_id, ' ', credit_role) AS item"
    )
    return find_similar_sets(crews, threshold, min_crew).selectExpr(
        "set_a AS movie_a",
        "set_b AS movie_b",
        "int(shared) AS shared_people",
        "similarity",
    )


def _get_actors_and_casts(star: StarSchema) -> tuple[DataFrame, DataFrame]:
    actors = get_valid_people(star, "actor").selectExpr("person_id AS node")
    return actors, materialize_for_size_estimate(
        get_valid_credits(star, "actor").selectExpr(
            "person_id AS node", "movie_id AS group"
        )
    )


def find_actor_components(star: StarSchema) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return cluster_by_shared_groups(*_get_actors_and_casts(star)).toDF(
        "person_id", "network_id", "network_size"
    )


def compute_actor_pagerank(star: StarSchema, iterations: int = 20) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph and their number of co-stars."""
    actors, casts = _get_actors_and_casts(star)
    casts_with_sizes = networks.with_group_sizes(casts)
    scores, neighbour_counts = run_in_parallel(
        star.spark,
        lambda: networks.pagerank(actors, casts_with_sizes, iterations),
        lambda: materialize(networks.count_neighbours(casts_with_sizes)),
    )
    return scores.join(neighbour_counts, "node", "left").selectExpr(
        "node AS person_id", "score", "coalesce(neighbours, 0) AS co_stars"
    )


def compute_degrees_of_separation(star: StarSchema) -> DataFrame:
    """Compute each actor's hop count and predecessor on a shortest path from the most-credited actor."""
    actors, casts = _get_actors_and_casts(star)
    source_node = (
        casts.select("node")
        .union(actors)
        .groupBy("node")
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    return actors.join(
        compute_shortest_paths(source_node, casts), "node", "left"
    ).selectExpr("node AS person_id", "hops AS degrees", "via AS via_person_id")
