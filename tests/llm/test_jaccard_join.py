"""Test the Jaccard join against a brute-force all-pairs comparison. The texts and their near-duplicates are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import jaccard_join
from reelmart.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    make_corpus,
    words,
)
from tests.support import make_df, collect_sorted_rows


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(shingle_sets, percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def brute_force_components(num_nodes, edges):
    components = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
    return components


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


@pytest.fixture(scope="module")
def texts():
    """Generate clusters of near-duplicates by successive random edits, all starting from a shared passage."""
    rng = Random(1)
    shared_passage, corpus = words(rng, 20), []
    for length in (5, 10, 30, 60, 60, 100, 200, 600):
        variants = [shared_passage + words(rng, length)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 2 + length // 30)
                )
            )
        corpus += map(" ".join, variants)
    corpus += [
        *EDGE_CASE_TEXTS * 2,
        "Two\nWORDS",
        "É",
        "é",
        "a a",
        "a a a",
        "a a a a a a",
        " ".join(shared_passage),
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_groups_match_brute_force(
    cluster_like, texts, width, percent, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE", 5)
    shingle_sets = [get_shingles(text, width) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            brute_force_components(
                len(texts), brute_force_similar_pairs(shingle_sets, percent)
            ),
        )
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(make_corpus(cluster_like, texts), width, percent)
        )
        == expected
    )


def test_class_links_cover_each_similar_pair_exactly_once(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 7)
    shingle_sets = [get_shingles(text, 5) for text in texts]
    pairs = find_similar_pairs(make_corpus(spark, texts))
    class_ids = column(pairs.members, "class_id")
    actual = []
    for link in pairs.links.collect():
        endpoints = {link.class_id, link.other_class_id}
        members = [
            doc_id for doc_id, class_id in enumerate(class_ids) if class_id in endpoints
        ]
        actual += [
            (a, b, link.jaccard)
            for a, b in combinations(members, 2)
            if {class_ids[a], class_ids[b]} == endpoints
        ]
    expected_pairs = brute_force_similar_pairs(shingle_sets, 80)
    assert sorted(actual) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected_pairs
    ]
    assert (
        column(count_links(pairs), "n_links")
        == np.bincount(np.ravel(expected_pairs), minlength=len(texts)).tolist()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    texts = [
        make_text("a", 100),
        make_text("a", 90),
        make_text("b", 100),
        make_text("b", 89),
    ]
    texts += [
        make_text("c", 60_000),
        make_text("c", 59_000),
        f"{make_text('c', 50_000)} {make_text('d', 10_000)}",
    ]
    assert column(
        find_near_duplicate_groups(make_corpus(spark, texts), 1, 90), "component_id"
    ) == [0, 0, 2, 3, 4, 4, 6]


def test_large_group_verifies_few_candidate_pairs_and_none_twice(spark, monkeypatch):
    original_verify = jaccard_join._verified
    verified_pairs = []

    def verify_spy(pairs, *args):
        verified_pairs.extend(collect_sorted_rows(pairs))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng = Random(2)
    base_tokens = words(rng, 400)
    texts = [
        " ".join(apply_random_edits(rng, base_tokens, num_edits))
        for num_edits in (0, 3) * 1_500
    ]
    assert set(
        column(find_near_duplicate_groups(make_corpus(spark, texts)), "component_id")
    ) == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(texts)


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, "same text", "x"),
        *[(3, "Same  text", "y")] * 2,
        (None, "same text"),
        (7, None),
        (8, ""),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    assert [
        group for *_, group in collect_sorted_rows(find_near_duplicate_groups(docs))
    ] == [3, 3, 3, 3, 7, 8]
    assert collect_sorted_rows(
        drop_near_duplicates(docs), "doc_id", "text", "lang"
    ) == [rows[1], (7, None, None), (8, "", None)]


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_lower_bound_converges_monotonically_to_exact_distance(left, right):
    sorted_arrays = [
        np.array(sorted(values), np.int64).data for values in (left, right)
    ]
    bounds = [
        jaccard_join._suffix_distance_lower_bound(*sorted_arrays, depth)
        for depth in range(8)
    ]
    assert bounds == sorted(bounds) and bounds[-1] == len(left ^ right)
