"""PII seed spans match reference regexes, and their contexts bootstrap further matches.

All addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import random
import re

from sensorloom.llm.personal_data import find_personal_data
from tests.llm.support import EDGE_CASE_ROWS, documents, preserves_extra_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- 1\U0001f642\n",
    "ann@example.org",
    "10.0.0.255",
    "10.0.0.256",
    "0001.02.3.4",
    "4111 1111-1111 1111",
    "4111111111111112",
    "+1 (555) 010-0199",
    "+411111111117",
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_seed_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9))) for _ in range(600)
    ]
    texts += [
        "7" * 20_000,
        "1 " * 30_000,
        "a@b" + ".c" * 20_000,
        "host 10.0.0.1, " * 3_000,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "a@b.c"),
        (None, "a@b.c"),
        (0, "x 1.2.3.4"),
    ]
    result = find_personal_data(documents(spark, rows)).collect()
    assert len(result) == len(rows) and preserves_extra_columns(result)
    for row in result:
        seeds = [span[:3] for span in row.personal_data if span.is_seed]
        assert seeds == reference_seed_spans(row.text or ""), row.text


def test_trusted_patterns_iteratively_discover_new_identifiers(spark):
    local_numbers = [f"(555) 010-01{n:02d}" for n in range(16)]
    texts = [
        *(f"Please call +1 555 010 02{n:02d} today" for n in range(90)),
        *(f"Please call {number} today" for number in local_numbers),
        *(f"Fax: {number}" for number in local_numbers),
        "Fax: 010/0177-x9",
        *(f"the +1 555 010 03{n:02d} line" for n in range(10)),
        *(f"the 2021-09-{n:02d} issue" for n in range(1, 30)),
        "Please call mother today",
    ]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    discovered = {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.personal_data
        if not span.is_seed
    }
    assert discovered == {("phone", value) for value in [*local_numbers, "010/0177-x9"]}


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
