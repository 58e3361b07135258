"""Remove boilerplate lines shared by many sites, such as menus, banners and licence notices.

A line repeated within one site is that site's own content, so the threshold applies to distinct
sites, not occurrences. Sites are counted with one HyperLogLog sketch per line hash. Sketches have a
fixed size and merge before the shuffle, so neither a very common line nor a very large site creates
a hot key. Exact counts are computed only for lines whose estimate is too close to the threshold to
be reliable. No Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from sensorloom.llm.corpus import (
    ROW_KEY,
    pack_row_struct,
    select_with_row_key,
    unpack_row_struct,
)
from sensorloom.operators.joins import lookup_join
from sensorloom.runtime.scratch import staged, materialize_to_parquet

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates within this many standard errors (plus one site) of the threshold are recounted exactly.
STANDARD_ERRORS = 6

# The two hashes form a 96-bit key, making collisions unlikely even across trillions of lines.
_LINE_KEY = ("line_hash", "line_check")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``text``.

    Adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and trimmed for comparison.
    Blank lines are never removed. Documents with a null site are cleaned but do not contribute to
    site counts. Null and empty texts have zero lines and are unchanged; a text with all its lines
    removed becomes empty. All rows are preserved, including duplicates.

    With ``copies_count_once``, a line must also occur in at least ``min_sites`` distinct texts. This
    prevents a mirrored document from being treated as boilerplate, so downstream deduplication can
    keep one copy of it.
    """
    with staged(hash_lines(docs, site_col)) as lines:
        boilerplate_keys = find_boilerplate_lines(lines, min_sites, sketch_bits)
        if copies_count_once:
            boilerplate_keys = _filter_by_min_texts(
                lines, boilerplate_keys, min_sites, sketch_bits
            )
        lines_to_remove = lookup_join(lines, boilerplate_keys, _LINE_KEY, "left_semi")
        removals = lines_to_remove.groupBy(*ROW_KEY).agg(
            collect_set("line_no").alias("removed")
        )
        joined = lookup_join(pack_row_struct(docs), removals, ROW_KEY, null_safe=True)

    text = col("row.text")
    all_lines = col("lines")
    removed = col("removed")
    retained_indices = array_except(
        sequence(lit(0), array_size(all_lines) - 1), removed
    )
    cleaned = array_join(
        transform(retained_indices, lambda index: all_lines[index]), "\n"
    )
    return unpack_row_struct(
        joined.withColumn("lines", _split_lines(text)),
        text=when(removed.isNull(), text).otherwise(cleaned),
        n_lines=when(text != "", array_size(all_lines)).otherwise(0).cast("bigint"),
        n_removed=coalesce(array_size(removed), lit(0)).cast("bigint"),
    )


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line with the row key, ``site``, ``line_no`` and line hashes."""
    texts = select_with_row_key(
        docs, col(site_col).cast("string").alias("site"), "text"
    )
    lines = texts.select(
        *ROW_KEY, "site", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    trimmed_line = btrim("line", lit(" \t\x0b\x0c\r"))
    return lines.where(col("line").rlike(r"\S")).select(
        *ROW_KEY,
        "site",
        "line_no",
        xxhash64(trimmed_line).alias("line_hash"),
        F.hash(trimmed_line).alias("line_check"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the line keys from :func:`hash_lines` that occur on at least ``min_sites`` sites."""
    if min_sites < 2:
        raise ValueError("boilerplate needs at least two sites")
    margin = 1 + min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    lines_with_site = lines.where(col("site").isNotNull())
    # Hash the site name because the sketch ignores empty strings.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    approx_counts = lines_with_site.groupBy(*_LINE_KEY).agg(estimate.alias("sites"))

    with staged(approx_counts.where(col("sites") >= min_sites - margin)) as candidates:
        above_margin = col("sites") >= min_sites + margin
        borderline_keys = candidates.where(~above_margin).select(*_LINE_KEY)
        grouped = lookup_join(
            lines_with_site, borderline_keys, _LINE_KEY, "left_semi"
        ).groupBy(*_LINE_KEY)
        exact_counts = grouped.agg(count_distinct("site").alias("sites"))
        confirmed = exact_counts.where(col("sites") >= min_sites)
        return materialize_to_parquet(
            candidates.where(above_margin).unionByName(confirmed).select(*_LINE_KEY)
        )


def _filter_by_min_texts(
    lines: DataFrame, candidates: DataFrame, min_texts: int, sketch_bits: int
) -> DataFrame:
    """Keep ``candidates`` found in at least ``min_texts`` distinct texts, counted like sites."""
    occurrences = lookup_join(lines, candidates, _LINE_KEY, "left_semi")
    return find_boilerplate_lines(
        occurrences.withColumn("site", col("text_hash")), min_texts, sketch_bits
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")
