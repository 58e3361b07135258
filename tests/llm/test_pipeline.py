"""Each stage of the corpus pipeline removes exactly the expected content."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import length, lit

import corpus_pipeline
from sensorloom.runtime.scratch import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    random_text,
    to_row_counter,
)

BANNER = "Accept all cookies"
QUESTION = "Which of the following planets is closest to the sun in most years?"
TOXIC, CLEAN = range(20), range(20, 60)
BANNER_ONLY, COPY, NEAR_COPY, QUOTING = range(60, 64)
MIRRORED_DOC_IDS = range(64, 72)


def write_corpus(
    spark, output_dir: str, rows: list[tuple], labels: list[tuple]
) -> None:
    rows_with_source = [
        (doc_id, text, doc_id and f"site{doc_id % 8}") for doc_id, text in rows
    ]
    docs = documents(spark, rows_with_source, "source string")
    tables = {
        "documents": docs.withColumns(
            {"n_chars": length("text"), "n_removed": lit("extra")}
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{output_dir}/{name}.parquet")


def test_each_stage_drops_expected_documents(spark, target, library_encoding):
    rows = [
        # The insult is synthetic test data.
        *(
            (n, f"{random_text(n, 20)} blockhead {random_text(-n - 100, 20)} blockhead")
            for n in TOXIC
        ),
        *((n, f"{BANNER}\n{random_text(n, 90)}") for n in CLEAN),
        (BANNER_ONLY, BANNER),
        (COPY, random_text(20, 90)),
        (NEAR_COPY, f"{random_text(21, 90)} and more"),
        (QUOTING, f"{random_text(63, 30)} {QUESTION.upper()}"),
        *((n, f"{BANNER}\n{random_text(64, 90)}") for n in MIRRORED_DOC_IDS),
        *EDGE_CASE_ROWS,
    ]
    write_corpus(
        spark, target, rows, [(n, int(n in TOXIC)) for n in [*TOXIC[2:], *CLEAN]]
    )
    docs = original = spark.read.parquet(f"{target}/documents.parquet")

    dropped_ids_by_stage = [
        TOXIC,
        [BANNER_ONLY],
        [COPY, NEAR_COPY, *MIRRORED_DOC_IDS[1:], 9008],
        [QUOTING],
    ]
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        ids_before = to_row_counter(docs, "doc_id")
        docs = materialize_to_parquet(stage(spark, docs, target))
        assert docs.dtypes == original.dtypes, name
        assert to_row_counter(docs, "doc_id") == ids_before - Counter(
            (doc_id,) for doc_id in dropped_ids
        ), name

    retained_rows = docs.collect()
    assert preserves_extra_columns(retained_rows) and all(
        row.n_removed == "extra" for row in retained_rows
    )
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text)
        for row in retained_rows
        if row.text
    )
    assert to_row_counter(encode(spark, docs, target), "doc_id", "ids") == Counter(
        (row.doc_id, tuple(library_encoding.encode_ordinary(row.text or "")))
        for row in retained_rows
    )


def test_empty_corpus_passes_through_all_stages(spark, target):
    write_corpus(spark, target, [], [])
    assert corpus_pipeline.run(spark, target).collect() == []
