"""Detect benchmark contamination in documents using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from sensorloom.llm.corpus import ROW_KEY, pack_row_struct, unpack_row_struct
from sensorloom.llm.phrase_index import (
    DOCUMENT_KEY,
    WINDOW_WORDS,
    build_index,
    indexed_documents,
    search,
)
from sensorloom.operators.joins import lookup_join
from sensorloom.runtime.scratch import staged, materialize_to_parquet


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Returns the row key, ``n_words``, ``matches`` as (start, end, item_id) in word offsets, ``n_hit``
    (the number of words covered by any match), the sorted ``item_ids`` and ``contaminated``.

    Null and empty texts have zero words, and an empty benchmark flags no documents. Items that
    share an id count as one. Items with a null id count towards ``n_hit`` but are omitted from
    ``item_ids``. Other input columns are ignored.
    """
    with staged(build_index(docs)) as index:
        return materialize_to_parquet(
            measure_contamination_from_index(index, benchmark, window, slop)
        )


def measure_contamination_from_index(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Like :func:`measure_contamination`, but use a prebuilt index reusable across benchmarks."""
    grouped_matches = search(index, benchmark, window, slop).groupBy(*DOCUMENT_KEY)
    matches_by_doc = grouped_matches.agg(
        sort_array(collect_set(struct("start", "end", "item_id"))).alias("matches"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    joined = indexed_documents(index).join(matches_by_doc, list(DOCUMENT_KEY), "left")
    return joined.select(
        *ROW_KEY,
        "n_words",
        coalesce("matches", array()).alias("matches"),
        coalesce(_count_covered_words(col("matches")), lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("matches").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, leaving the rest unchanged."""
    contaminated = measure_contamination(docs, benchmark, window, slop).where(
        "contaminated"
    )
    keys = contaminated.select(*ROW_KEY).distinct()
    return unpack_row_struct(
        lookup_join(pack_row_struct(docs), keys, ROW_KEY, "left_anti", null_safe=True)
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one span. ``matches`` must be sorted by start."""

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        newly_covered = max_end - greatest(acc["reach"], match["start"])
        return struct(
            max_end.alias("reach"), (acc["words"] + newly_covered).alias("words")
        )

    initial_value = struct(lit(0), lit(0)).cast("struct<reach:bigint,words:bigint>")
    return aggregate(matches, initial_value, merge_span)["words"]
