"""Test the built-in corpus jobs and the pipeline on the sample data."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelmart.llm import queries, queries_sql
from reelmart.llm.vocabulary import DEFAULT_MODEL
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, column, make_corpus
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    data_folder,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def read_column_by_id(folder, table_name, column_name):
    arrow_table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.quality_rules, queries_sql.QUALITY_RULES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["quality_rules", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, folder, tmp_path, job, statement, data):
    if data == "odd":
        folder = str(tmp_path)
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS * 6)),
            tmp_path / "documents.parquet",
        )
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(Path(folder, "documents.parquet")))
        assert_same_rows(
            job(spark, folder).collect(), conn.execute(statement).fetchall()
        )


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "fold", "accuracy"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.93),
        (queries.languages, "documents", "lang", "lang_pred", (3, 1), 0.98),
    ],
)
def test_classifier_meets_held_out_accuracy_without_label_leakage(
    spark, folder, tmp_path, job, table, truth, guess, fold, accuracy
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % fold[0] == fold[1]

    true_labels = read_column_by_id(folder, table, truth)
    rows = sorted(job(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id))
        for doc_id in read_column_by_id(folder, "documents", "text")
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row[guess] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= accuracy

    for name in ("documents", "labels"):
        arrow_table = pq.read_table(Path(folder, f"{name}.parquet"))
        if name == table:
            masked_labels = [
                None if is_held_out(doc_id) else true_labels[doc_id]
                for doc_id in arrow_table["doc_id"].to_pylist()
            ]
            arrow_table = arrow_table.drop_columns(truth).append_column(
                truth, pa.array(masked_labels, arrow_table[truth].type)
            )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)).collect(), rows)


def test_round_trip_digests_match_sentencepiece(spark, folder, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )
        return doc_id, len(ids), *digests

    texts = read_column_by_id(folder, "documents", "text")
    assert collect_sorted_rows(queries.piece_round_trip(spark, folder)) == [
        build_expected_row(*row) for row in texts.items()
    ]


def test_token_count_is_bounded_by_word_and_byte_counts(spark, folder):
    texts = read_column_by_id(folder, "documents", "text").values()
    counts = column(queries.token_counts(spark, folder), "n_tokens")
    assert all(
        len(text.split()) <= count <= len(text.encode()) + 1
        for text, count in zip(texts, counts, strict=True)
    )


def test_license_is_detected_only_in_documents_with_notice(spark, folder):
    has_notice = [
        "Licens" in text or "rights reserved" in text
        for text in read_column_by_id(folder, "documents", "text").values()
    ]
    assert list(
        map(bool, column(queries.license_matches(spark, folder), "license"))
    ) == has_notice and any(has_notice)


def test_neighbours_have_high_recall_against_brute_force(spark, folder):
    points = np.array(
        list(read_column_by_id(folder, "embeddings", "embedding").values())
    )
    query_ids = range(0, len(points), 100)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(((points - points[query_id]) ** 2).sum(1))[1:11]
    }
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, folder), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_source_mix_fills_budget(spark, folder):
    rows = sorted(queries.source_mix(spark, folder).collect())
    texts = read_column_by_id(folder, "documents", "text")
    assert [row.size for row in rows] == [
        len(text.encode().split()) for text in texts.values()
    ]
    assert 1.49 < sum(row.taken for row in rows) / sum(row.size for row in rows) <= 1.5


def test_language_stage_keeps_known_languages_and_drops_unknown(spark, folder):
    # Synthetic test data.
    unknown_texts = [
        "Сегодня мы пойдём в лес за грибами.",
        "今天天气很好我们去公园",
        "Σήμερα ο καιρός είναι καλός.",
        "42",
        None,
    ]
    known_texts = list(read_column_by_id(folder, "documents", "text").values())
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, known_texts + unknown_texts), folder
    )
    assert column(filtered_df, "text") == known_texts


def test_pipeline_outputs_tokenized_deduplicated_high_quality_documents(
    spark, folder, library
):
    texts = read_column_by_id(folder, "documents", "text")
    quality = read_column_by_id(folder, "labels", "quality")
    rows = corpus_pipeline.run(spark, folder).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert set(doc_counts.values()) == {1, 2} and len(
        {texts[doc_id] for doc_id in doc_counts}
    ) == len(doc_counts) > 0.7 * len(texts)
    assert all(quality.get(doc_id, 1) for doc_id in doc_counts)
    assert all(row.ids == library.encode(texts[row.doc_id]) for row in rows)
