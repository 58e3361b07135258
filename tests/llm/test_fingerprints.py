"""Fingerprints depend only on the text, and their similarity decreases with larger edits."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    random_text,
)


def fingerprint(text: str | None) -> str:
    return fingerprint_texts(pa.array([text], pa.string()))[0].as_py()


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    df = spark.createDataFrame(pairs, "left string, right string")
    return [
        row[0] for row in df.select(fingerprint_similarity("left", "right")).collect()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=300) | st.integers(0, 400).map(lambda n: random_text(n, n)),
        max_size=5,
    )
)
def test_batched_fingerprints_match_individual_fingerprints(texts):
    batched = fingerprint_texts(pa.array(texts, pa.string())).to_pylist()
    assert batched == [fingerprint(text) for text in texts]


def test_similarity_decreases_with_larger_edits(spark):
    text = random_text(1, 800)
    half = len(text) // 2
    edits = [
        text,
        f"A new opening. {text}",
        text[:half] + random_text(2, 800)[:half],
        random_text(3, 800),
    ]
    identical, shifted, half_replaced, unrelated = compute_similarities(
        spark, [(fingerprint(text), fingerprint(edited)) for edited in edits]
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.3 < half_replaced < 0.7
        and unrelated < 0.2
    )


def test_edit_after_repetitive_prefix_lowers_similarity(spark):
    prefix = "offer 1 " * 200
    text = prefix * 2
    edited = prefix + random_text(2, 800)[: len(prefix)]
    [similarity] = compute_similarities(
        spark, [(fingerprint(text), fingerprint(edited))]
    )
    assert 0.3 < similarity < 0.7


def test_repetitive_prefix_preserves_later_chunk_hashes():
    text = random_text(1, 1_300)
    block_size, signature, _ = fingerprint(text).split(":")
    prefixed_block_size, prefixed_signature, _ = fingerprint(
        "offer 1 " * 200 + text
    ).split(":")
    assert block_size == prefixed_block_size and prefixed_signature.endswith(
        signature[1:]
    )


def test_signatures_are_compared_at_a_common_block_size(spark):
    pairs = [
        ("6:abcd:xy", "6:abXd:zz"),
        ("6:abcd:xy", "12:xz:q"),
        ("12:xy:q", "6:abcd:xy"),
        ("6:abcd:xy", "24:abcd:xy"),
        ("3::", "3::"),
        ("3::", "3:a:a"),
        (None, "3::"),
    ]
    assert compute_similarities(spark, pairs) == [0.75, 0.5, 1.0, 0.0, 1.0, 0.0, None]


def test_fingerprint_length_is_bounded_for_edge_case_rows(spark):
    rows = with_fingerprints(
        documents(spark, [*EDGE_CASE_ROWS, (1, "ab" * 9_000)])
    ).collect()
    assert preserves_extra_columns(rows) and [row.fingerprint for row in rows[:2]] == [
        "3::",
        "3::",
    ]
    assert all(row.fingerprint == fingerprint(row.text) for row in rows)
    assert max(len(part) for row in rows for part in row.fingerprint.split(":")) <= 128
    assert with_fingerprints(documents(spark, [])).collect() == []
