"""Pivot values into columns and aggregate the string values that share a pivot cell."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    floor,
    sort_array,
    struct,
    when,
)

from sensorloom.functions.text import decimal_number

Aggregate = Callable[[Column], Column]

CELL_AGGREGATES: Mapping[str, Aggregate] = {
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
}

# Strings are concatenated in chunks spanning this many row numbers before the chunks are merged.
CONCAT_CHUNK_ROWS = 65_536


def pivot_by_label(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
    aggregate: Aggregate = F.max,
) -> DataFrame:
    """Pivot to one row per key, with one aggregated column per listed label.

    ``output_cols`` maps labels to column names. Conditional aggregation needs one shuffle, whereas
    ``pivot`` needs two and chained outer joins need one per label.
    """
    return df.groupBy(*keys).agg(
        *(
            aggregate(when(col(label_col) == label, col(value_col))).alias(name)
            for label, name in output_cols.items()
        )
    )


def aggregate_numeric_cells(
    df: DataFrame,
    cell_keys: Sequence[str],
    column_mapping: Mapping[str, str],
    aggregate: Aggregate = F.sum,
) -> DataFrame:
    """Parse and aggregate each cell's numeric strings; ``measurands`` counts all rows in the cell."""
    return df.groupBy(*cell_keys).agg(
        *(
            aggregate(decimal_number(source)).alias(name)
            for source, name in column_mapping.items()
        ),
        count("*").alias("measurands"),
    )


def concat_text_cells(
    df: DataFrame,
    cell_keys: Sequence[str],
    column_mapping: Mapping[str, str],
    order: Sequence[str],
) -> DataFrame:
    """Concatenate each cell's strings sorted by ``order``, which must start with a row number.

    Large cells are concatenated in chunks across many tasks. Only the concatenated chunks, which
    are no larger than the result itself, are merged in a single task.
    """
    chunked_df = df.withColumn("_stretch", floor(col(order[0]) / CONCAT_CHUNK_ROWS))
    partials_df = _concat_ordered_values(
        chunked_df, [*cell_keys, "_stretch"], list(column_mapping), order
    )
    merged_df = _concat_ordered_values(
        partials_df, cell_keys, list(column_mapping), ["_stretch"]
    )
    return merged_df.withColumnsRenamed(dict(column_mapping))


def _concat_ordered_values(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sorted_parts = sort_array(collect_list(struct(*order, *value_cols)))
    concatenated = (
        array_join(col("_parts")[name], "").alias(name) for name in value_cols
    )
    return (
        df.groupBy(*keys).agg(sorted_parts.alias("_parts")).select(*keys, *concatenated)
    )
