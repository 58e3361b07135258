"""Small synthetic corpora and helpers for the text operator tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "we")

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_hash",
    "count",
    "word",
    "lines",
    "node",
    "position",
    "id",
    "value",
    "a.b",
)


def random_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate a reproducible text of ``num_words`` random words."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "One"),
    (9005, "Grüße, 世界! \U0001f642 ΣΑΣ İ é́ \x00 it's  we'll   12,5\r\n<|endoftext|>"),
    (9006, random_text(1, 40_000)),
    (9007, "x" * 20_000),
    (9008, "a row that comes twice"),
    (9008, "a row that comes twice"),
    (9009, "one id with"),
    (9009, "two different texts"),
    (None, "a row without an id"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``.

    The ``CONFLICTING_COLUMN_NAMES`` columns are added to expose name collisions.
    """
    docs = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return (
        docs.coalesce(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        .checkpoint()
    )


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset of row tuples, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the extra columns added by :func:`documents` are unchanged in every row."""
    return all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Lowercase ASCII letters and split the text into words (naive reference implementation)."""
    return re.findall(pattern, (text or "").encode().lower().decode())
