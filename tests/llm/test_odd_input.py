"""Test text operators and pipeline stages on nulls, duplicates, column collisions and empty input. Texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.llm.columns import word_count
from reelmart.llm.language_id import fit_languages, identify_languages
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.line_frequency import remove_frequent_lines
from reelmart.llm.mixing import assign_cyclic_weights, plan_mix
from reelmart.llm.piece_codec import round_trip
from reelmart.llm.quality_crf import fit_quality, score_quality
from reelmart.llm.text_statistics import text_statistics
from reelmart.llm.token_counts import count_tokens
from reelmart.llm.toxicity import fit_toxicity, score_toxicity
from reelmart.llm.vocabulary import Vocabulary
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, labels, prose
from tests.support import (
    CLUSTER_LIKE_CONF,
    data_folder,
    make_df,
    collect_sorted_rows,
    new_session,
)

PASSTHROUGH_COLUMNS = "label line pos col host row key block lot turn digest weight document _computed0 _outcome0 a.b".split()
OVERWRITTEN_COLUMNS = "SCORE n_tokens ids decoded lang_pred license n_words depleted taken size component_id".split()
ROWS = [
    *(
        (doc_id, text, None, ["a", None][doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(50, prose(Random(1), 2_000), "en", "a")] * 2,
    *[(None, prose(Random(2)), "en", "b"), (None,)],
]


def make_fit_apply_operator(fit, apply, label_values=(0, 1, None), label_type="int"):
    return lambda docs_df: apply(
        docs_df,
        fit(docs_df, labels(docs_df.sparkSession, label_values * 20, label_type)),
    )


OPERATORS = {
    "n_tokens": lambda docs_df: count_tokens(docs_df, Vocabulary.read()),
    "decoded": lambda docs_df: round_trip(docs_df, Vocabulary.read()),
    "line_scores": make_fit_apply_operator(fit_quality, score_quality),
    "score": make_fit_apply_operator(fit_toxicity, score_toxicity),
    "lang_pred": make_fit_apply_operator(
        fit_languages, identify_languages, ["de", "nl", None], "string"
    ),
    "n_words": text_statistics,
    "depleted": remove_frequent_lines,
    "licenses": scan_licenses,
    "taken": lambda docs_df: plan_mix(
        docs_df.withColumn("size", word_count("text")),
        assign_cyclic_weights(docs_df, [1]),
    ),
}
STAGES = {
    name: lambda docs_df, stage=stage: stage(
        docs_df.sparkSession, docs_df, data_folder("sf0.001")
    )
    for name, stage in corpus_pipeline.STAGES
}


@pytest.fixture(scope="module")
def results(spark):
    """Run all cases concurrently, since small jobs are dominated by single-threaded query planning."""

    def run_case(operator, rows):
        docs_df = make_df(new_session(spark, CLUSTER_LIKE_CONF), DOCUMENTS_SCHEMA, rows)
        text_with_invalid_utf8 = F.when(
            F.col("doc_id") == 5, F.unhex(F.lit("61ff62")).cast("string")
        ).otherwise(F.col("text"))
        docs_df = docs_df.withColumns(
            {"text": text_with_invalid_utf8}
            | dict.fromkeys(PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS, F.lit("mine"))
        )
        result_df = operator(docs_df)
        return (
            docs_df.columns,
            result_df.columns,
            collect_sorted_rows(docs_df, "doc_id"),
            [row.asDict() for row in result_df.collect()],
        )

    with ThreadPoolExecutor(6) as pool:
        cases = (
            (name, operator, rows)
            for name, operator in (OPERATORS | STAGES).items()
            for rows in (ROWS, [])
        )
        yield {
            (name, bool(rows)): pool.submit(run_case, operator, rows)
            for name, operator, rows in cases
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_populates_every_row_and_preserves_passthrough_columns(results, name):
    _, columns, input_ids, rows = results[name, True].result()
    assert len({column.lower() for column in columns}) == len(columns)
    assert sorted(row["doc_id"] or 0 for row in rows) == [
        doc_id or 0 for (doc_id,) in input_ids
    ]
    assert all(
        row[name] not in (None, "mine")
        and {row[col_name] for col_name in PASSTHROUGH_COLUMNS} == {"mine"}
        for row in rows
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_returns_unmodified_input_rows(results, name):
    input_columns, columns, input_ids, rows = results[name, True].result()
    assert rows and columns == input_columns
    assert all(
        (row["doc_id"],) in input_ids
        and {row[col_name] for col_name in PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS}
        == {"mine"}
        for row in rows
    )


def test_final_stage_encodes_every_row(results):
    *_, rows = results["sentencepiece", True].result()
    assert len(rows) == len(ROWS) and all(
        row["n_tokens"] == len(row["ids"]) for row in rows
    )


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_empty_output_with_same_columns(results, name):
    _, columns, _, rows = results[name, False].result()
    assert (columns, rows) == (results[name, True].result()[1], [])
