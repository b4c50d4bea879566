from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.llm.columns import word_count
from reelmart.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import make_df, collect_sorted_rows

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {"B": 3, "a": 1, "empty": 2, "hot": 3, "é": 1, None: 2}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    counts = {"B": 5, "a": 150, "hot": 300, "é": 45, None: 100}
    sizes = [
        (source, rng.randint(0, 40))
        for source, count in counts.items()
        for _ in range(count)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate([*sizes, ("empty", 0)])]


def build_mix_plan(spark, rows, **options):
    docs = make_df(spark, SIZES_SCHEMA, rows)
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        budget_ratio=1.5,
        max_repeats=2,
        **options,
    )


@pytest.fixture(scope="module")
def plan(cluster_like, rows):
    return (
        build_mix_plan(cluster_like, rows)
        .withColumn("lot", F.xxhash64("doc_id", F.lit(0)))
        .orderBy("lot")
        .collect()
    )


def test_targets_are_capped_and_excess_budget_is_redistributed(plan):
    sizes, capped = {row.source: row.source_size for row in plan}, {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        budget_per_weight = (
            1.5 * sum(row.size for row in plan) - sum(capped.values())
        ) / sum(uncapped.values())
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if budget_per_weight * uncapped[source] > 2 * sizes[source]
            }
        ):
            break
        capped |= newly_capped
    assert len(capped) > 2
    assert {row.source: row.target for row in plan} == pytest.approx(
        capped | {s: budget_per_weight * uncapped[s] for s in uncapped}
    )
    for source, target in {(row.source, row.target) for row in plan}:
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 80
        )


def test_mix_matches_simulated_weighted_fair_queue(plan):
    cumulative_sizes, queue = Counter(), []
    for row in filter(lambda row: row.size, plan * 2):
        cumulative_sizes[row.source] += row.size
        queue.append(
            (
                cumulative_sizes[row.source] / WEIGHTS[row.source],
                list(WEIGHTS).index(row.source),
                row,
            )
        )
    next_offset, expected = 0, []
    for *_, row in sorted(queue):
        if next_offset + row.size > 0.75 * cumulative_sizes.total():
            break
        expected.append((next_offset, row.doc_id))
        next_offset += row.size
    assert (
        sorted(
            (offset, row.doc_id) for row in plan for offset in row.offsets if row.size
        )
        == expected
    )
    assert all(row.taken == row.size * len(row.offsets) for row in plan)


def test_mix_depends_on_seed_but_not_row_order_or_session_config(spark, rows, plan):
    baseline = sorted((row.doc_id, row.taken, row.offsets) for row in plan)
    assert (
        collect_sorted_rows(
            build_mix_plan(spark, rows[::-1]), "doc_id", "taken", "offsets"
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            build_mix_plan(spark, rows, seed=1), "doc_id", "taken", "offsets"
        )
        != baseline
    )


def test_plan_handles_duplicates_nulls_negative_sizes_and_unweighted_sources(spark):
    docs = make_df(
        spark,
        SIZES_SCHEMA,
        [
            (1, "a", 5),
            (1, "a", 5),
            (None, "a", 2),
            (2, "a", None),
            (3, "a", -4),
            (4, "b", 9),
        ],
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("a", None), ("unused", 7.0)],
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights, budget_ratio=5), "doc_id", "target", "taken"
    ) == [
        (None, 12, 2),
        *[(1, 12, 5)] * 2,
        (2, 12, 0),
        (3, 12, 0),
        (4, 0, 0),
    ]


def test_mix_documents_interleaves_sources_and_preserves_columns(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "one two", None, "ab"[doc_id % 2]) for doc_id in range(12)],
    )
    mixed = mix_documents(
        docs, word_count("text"), assign_cyclic_weights(docs, (3, 1)), max_repeats=2
    )
    assert (
        mixed.columns == docs.columns
        and "".join(row.source for row in mixed.collect()) == "aaab" * 3
    )
