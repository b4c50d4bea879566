"""Tests comparing similarity joins with brute-force Python reference implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelmart.analytics.titles import suggest_matches
from reelmart.operators.similarity import find_nearest_texts, find_similar_sets
from tests.support import assert_same_rows, make_df, new_session

ALPHABET = "ab 🎈"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for position, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[position] + (left_char != right_char),
                    prev_costs[position + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text = (
            text[:position]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [1, 2])
def test_nearest_texts_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    known_texts = {
        "".join(rng.choices(ALPHABET, k=length % 40)) for length in range(120)
    }
    queries = {add_typos(rng, text) for text in sorted(known_texts) for _ in range(4)}
    expected = []
    for text in queries:
        candidates = (
            candidate
            for candidate in known_texts
            if abs(len(candidate) - len(text)) <= max_edits
        )
        distance, nearest = min(
            ((edit_distance(text, candidate), candidate) for candidate in candidates),
            default=(99, None),
        )
        expected.append(
            (text, nearest, distance) if distance <= max_edits else (text, None, None)
        )
    input_dfs = (
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (queries, known_texts)
    )
    assert_same_rows(find_nearest_texts(*input_dfs, max_edits).collect(), expected)


def test_titles_are_matched_when_signatures_exceed_broadcast_limit(spark):
    session = new_session(spark, {"spark.sql.maxBroadcastTableSize": "1m"})
    rng = random.Random(3)
    # The titles and their typos are synthetic.
    known_titles = [
        "the tale of " + "".join(rng.choices("abcdefghijklmnop", k=20))
        for _ in range(600)
    ]
    expected = [(title[:-2] + "zz", title, 2) for title in known_titles[:100]] + [
        ("the tale of nobody", None, None)
    ]
    reported_df = make_df(
        session, "title string", [(title,) for title, _, _ in expected]
    )
    films_df = make_df(session, "title string", [(title,) for title in known_titles])
    assert_same_rows(
        suggest_matches(reported_df, films_df, films_df).collect(), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(7)
    sets = [{0, *rng.sample(range(25), rng.randrange(1, 9))} for _ in range(60)]
    sets += [items ^ {rng.randrange(200)} for items in sets[:30]] + sets[:10]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    items_df = make_df(
        spark,
        "set_id bigint, item bigint",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    assert_same_rows(
        find_similar_sets(items_df, threshold, min_size=3).collect(), expected
    )
