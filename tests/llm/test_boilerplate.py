"""Boilerplate removal drops a line if and only if it appears on enough distinct sites."""

from __future__ import annotations

from collections import Counter

import pytest

from sensorloom.llm.boilerplate import remove_boilerplate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    to_row_counter,
)
from tests.support.session import get_physical_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_counts_distinct_sites_not_occurrences(spark):
    cases = [
        (1, "Menu\nown one\n\nMenu", "a", "own one\n", 2),
        (2, " Menu\r\nown two\n\ntwo sites", "b", "own two\n\ntwo sites", 1),
        (3, "Menu", "", "", 1),
        (3, "Menu", "", "", 1),
        (3, "same id\n", "c", "same id\n", 0),
        (None, "two sites\nMenu", None, "two sites", 1),
        (4, "two sites\n" * 50 + "menu", "a", "two sites\n" * 50 + "menu", 0),
        (5, "Menu\nlong\n" * 30_000, "a", "long\n" * 30_000, 30_000),
        *((doc_id, text, "d", text, 0) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = documents(spark, [case[:3] for case in cases], "source string")
    cleaned = remove_boilerplate(docs, min_sites=3)
    rows = cleaned.collect()
    assert Counter(
        (row.doc_id, row.text, row.n_removed, row.n_lines) for row in rows
    ) == Counter(
        (doc_id, expected_text, n_removed, text.count("\n") + 1 if text else 0)
        for doc_id, text, _, expected_text, n_removed in cases
    )
    assert preserves_extra_columns(rows) and "Python" not in get_physical_plan(cleaned)


@pytest.mark.usefixtures("without_broadcasts")
def test_copies_count_once_treats_mirrors_as_one_site(spark):
    mirrors = [
        (n, "Menu\nthe article", site)
        for n, site in enumerate(["a", "b", "c", "d", None])
    ]
    pages = [
        (5, "Menu\nown one", "b"),
        (6, "Menu\nown two", "c"),
        (7, None, "a"),
        (8, None, "b"),
    ]
    docs = documents(spark, [*mirrors, *pages], "source string")
    expected_pages = {("own one",): 1, ("own two",): 1, (None,): 2}
    assert to_row_counter(remove_boilerplate(docs, min_sites=3), "text") == {
        ("",): 5,
        **expected_pages,
    }
    cleaned = remove_boilerplate(docs, min_sites=3, copies_count_once=True)
    assert to_row_counter(cleaned, "text") == {("the article",): 5, **expected_pages}


def test_removes_banner_found_only_in_mirrored_texts(spark):
    mirrored = [(n, f"Banner\narticle {n}", site) for n in range(3) for site in "abc"]
    two_site_rows = [
        (n, f"Two sites\nnote {n}", site) for n in range(3, 9) for site in "ab"
    ]
    docs = documents(spark, [*mirrored, *two_site_rows], "source string")
    cleaned = remove_boilerplate(docs, min_sites=3, copies_count_once=True)
    assert to_row_counter(cleaned, "text") == Counter(
        (text.removeprefix("Banner\n"),) for _, text, _ in [*mirrored, *two_site_rows]
    )


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [1, 20, *range(190, 211), 600]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(600)
    ]
    docs = documents(
        spark, [(n, text, str(n)) for n, text in enumerate(texts)], "source string"
    )
    first_doc = remove_boilerplate(docs, min_sites=200, sketch_bits=6).where(
        "doc_id = 0"
    )
    assert to_row_counter(first_doc, "text") == {
        ("\n".join(f"on {n} sites" for n in site_counts if n < 200),): 1
    }
