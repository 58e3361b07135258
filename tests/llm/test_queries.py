"""Validate corpus reports on the sample tables against SQL, reference libraries or held-out rows."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from sensorloom.llm import queries, sql
from sensorloom.runtime.concurrent import run_concurrently
from sensorloom.sources.tables import table_path

REPORTS = (
    queries.byte_bpe_round_trip,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.token_store_round_trip,
    queries.language_model_scores,
    queries.texts_without_boilerplate,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.benchmark_overlap,
)


@pytest.fixture(scope="module")
def tables(sample_dir):
    names = ("documents", "labels", "benchmark")
    return {name: pd.read_parquet(table_path(sample_dir, name)) for name in names}


@pytest.fixture(scope="module")
def docs(tables):
    return (
        tables["documents"]
        .merge(tables["labels"], how="left")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def reports(spark, sample_dir):
    def run_report(report):
        return (
            report(spark, sample_dir)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )

    return run_concurrently(spark, run_report, REPORTS)


def assign_folds(docs, n_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in docs.index]
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_every_report_has_one_row_per_document(reports, docs):
    assert all(report.index.equals(docs.index) for report in reports.values())


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.texts_without_boilerplate, sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["boilerplate", "overlap"],
)
def test_matches_sql(reports, tables, report, statement):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(statement).df().set_index("doc_id").sort_index()
    pd.testing.assert_frame_equal(reports[report], expected)


def test_byte_level_ids_match_tiktoken(reports, docs, library_encoding):
    ids = [
        np.array(library_encoding.encode_ordinary(text), "<u4") for text in docs.text
    ]
    expected = [
        [len(row), sha256(row), sha256(text.encode())]
        for row, text in zip(ids, docs.text)
    ]
    assert reports[queries.byte_bpe_round_trip].to_numpy().tolist() == expected


def test_stored_ids_match_reference_tokenizer(reports, docs):
    reference_tokenizer = Tokenizer.from_file(
        queries.vocabulary_path(queries.WORD_VOCABULARY_FILE)
    )
    offset, expected = 0, []
    for encoding in reference_tokenizer.encode_batch(
        list(docs.text), add_special_tokens=False
    ):
        ids = np.array([*encoding.ids, queries.END_OF_DOCUMENT], "<u4")
        expected.append([offset, len(ids), zlib.crc32(ids)])
        offset += len(ids)
    assert reports[queries.token_store_round_trip].to_numpy().tolist() == expected


def test_exact_and_near_duplicates_share_a_component(reports, docs):
    groups = reports[queries.near_duplicate_components].query("n_shingles > 0")
    components_per_text = groups.groupby(docs.text).component_id.nunique()
    assert components_per_text.max() == 1
    assert groups.kept.sum() == groups.component_id.nunique() < len(components_per_text)


def test_toxicity_model_generalizes_to_held_out_documents(reports, docs):
    scores = reports[queries.toxicity_scores]
    assert (scores.held_out == (assign_folds(docs, 3) == 1)).all()
    positive_rate_by_label = (
        scores[scores.held_out].groupby(docs.toxic).predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.75 and positive_rate_by_label[0] < 0.03


def test_language_id_generalizes_to_held_out_documents(reports, docs):
    predictions = reports[queries.predicted_languages]
    assert (predictions.held_out == (assign_folds(docs, 4) == 2)).all()
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() > 0.98


def test_language_model_outperforms_baseline_on_held_out_documents(reports, docs):
    scores = reports[queries.language_model_scores]
    assert (scores.held_out == (assign_folds(docs, 7) == 2)).all()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_reported_email_spans_contain_email_addresses(reports, docs):
    email_rows = reports[queries.personal_data_spans].query("n_email > 0")
    for text, spans in zip(docs.text[email_rows.index], email_rows.spans):
        _, start, end = next(
            span.split(":") for span in spans.split(",") if "email" in span
        )
        assert (
            "@" in text[int(start) : int(end)]
            and " " not in text[int(start) : int(end)]
        )
    assert (
        email_rows.base_sha256 == email_rows.spans.str.encode("ascii").map(sha256)
    ).any()
