"""Ordered window operations on series that may be too large for one task.

A window over a whole series would send all rows of a high-volume sensor to a single task. Each
series is therefore split into consecutive blocks (``assign_hour_blocks`` or
``assign_balanced_blocks``). A per-block window resolves the interior rows, and only the boundary
rows are merged in a per-series window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sensorloom.functions.times import tumbling_window_start
from sensorloom.runtime.scratch import checkpoint

BLOCK = "_block"
LOCAL_RUN_ID = "_run_in_block"


def assign_hour_blocks(points_df: DataFrame, time_col: str) -> DataFrame:
    """Assign hourly blocks, without a shuffle, to series that have one row per timestamp.

    Sensor timestamps have one-second resolution, so a block has at most 3,600 rows. Use
    ``assign_balanced_blocks`` when the number of rows per hour is unbounded.
    """
    return points_df.withColumn(BLOCK, tumbling_window_start(time_col))


def assign_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition series into blocks of about one partition each, regardless of skew.

    Range boundaries are sampled, so the result is checkpointed to keep blocks stable across reads.
    """
    return checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(BLOCK, spark_partition_id())
    )


def with_lead_columns(
    blocks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``next_<name>`` columns with the time and values of the next row in the series."""
    lead_cols = [time_col, *value_cols]
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(time_col)
    local_leads_df = blocks_df.withColumns(
        {
            "_next": lead(struct(*lead_cols)).over(block_window),
            "_opens": row_number().over(block_window) == 1,
        }
    )
    partitioned_df = _with_merge_partition(
        local_leads_df, at_edge=col("_opens") | col("_next").isNull()
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    merged_df = partitioned_df.withColumn(
        "_next", coalesce("_next", lead(struct(*lead_cols)).over(merge_window))
    )
    return merged_df.select(
        *(name for name in blocks_df.columns if name != BLOCK),
        *(col("_next")[name].alias(f"next_{name}") for name in lead_cols),
    )


def with_row_numbers(
    blocks_df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each series from 1, offsetting in-block row numbers by the size of earlier blocks."""
    cumulative_window = Window.partitionBy(*keys).orderBy(BLOCK)
    offsets_df = (
        blocks_df.groupBy(*keys, BLOCK)
        .count()
        .select(
            *keys,
            BLOCK,
            (F.sum("count").over(cumulative_window) - col("count")).alias("_offset"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, BLOCK).orderBy(*order)
    )
    numbered_df = blocks_df.join(offsets_df, [*keys, BLOCK]).withColumn(
        output_col, col("_offset") + local_row_number
    )
    return numbered_df.drop("_offset", BLOCK)


def collapse_runs(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    same: Sequence[str] = (),
    gap_below: Column | None = None,
    summaries: Mapping[str, Callable[[str], Column]] | None = None,
    min_points: int = 1,
) -> DataFrame:
    """Collapse each series into maximal runs of consecutive points (gaps and islands).

    ``order`` must start with the time column. Consecutive points share a run if their ``same``
    columns match and, when ``gap_below`` is set, they are less than that interval apart. Each
    output row has the keys, the ``same`` columns, ``first_time``, ``last_time``, ``point_count``
    and ``next_time`` (the start of the next run). ``summaries`` maps additional columns to
    aggregates that can be reapplied to partial results, such as ``F.min``. Sort by ``BLOCK`` and
    ``LOCAL_RUN_ID`` to order the runs within a series.
    """
    run_aggregates = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("point_count").alias("point_count"),
        when(every(col("next_time").isNotNull()), F.max("next_time")).alias(
            "next_time"
        ),
        *(aggregate(name).alias(name) for name, aggregate in (summaries or {}).items()),
    ]
    has_min_points = col("point_count") >= min_points

    time = col(order[0])
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    points_df = blocks_df.withColumns(
        {"first_time": time, "last_time": time, "point_count": lit(1)}
    )
    local_runs_df = (
        points_df.withColumns(
            {
                "_starts": _is_run_start(block_window, same, gap_below),
                "next_time": lead(time).over(block_window),
            }
        )
        .withColumn(LOCAL_RUN_ID, _cumulative_run_starts(block_window))
        .groupBy(*keys, BLOCK, LOCAL_RUN_ID, *same)
        .agg(*run_aggregates)
    )

    is_first_in_block = col(LOCAL_RUN_ID) == 1
    at_edge = is_first_in_block | col("next_time").isNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(BLOCK, LOCAL_RUN_ID)
    return (
        _with_merge_partition(local_runs_df.where(at_edge | has_min_points), at_edge)
        .withColumns(
            {
                "_starts": ~is_first_in_block
                | _is_run_start(merge_window, same, gap_below),
                "next_time": coalesce(
                    "next_time", lead("first_time").over(merge_window)
                ),
            }
        )
        .withColumn("_run", _cumulative_run_starts(merge_window))
        .groupBy(*keys, "_lane", "_run", *same)
        .agg(
            *run_aggregates,
            F.min(BLOCK).alias(BLOCK),
            min_by(LOCAL_RUN_ID, BLOCK).alias(LOCAL_RUN_ID),
        )
        .where(has_min_points)
        .drop("_lane", "_run")
    )


def _with_merge_partition(df: DataFrame, at_edge: Column) -> DataFrame:
    """Add the ``_lane`` partition key: null for boundary rows, the block ID for interior rows."""
    return df.withColumn("_lane", when(~at_edge, col(BLOCK)))


def _is_run_start(
    window: WindowSpec, same: Sequence[str], gap_below: Column | None
) -> Column:
    """Return whether a row starts a new run."""
    previous_end = lag("last_time").over(window)
    is_start = previous_end.isNull()
    for name in same:
        is_start |= ~col(name).eqNullSafe(lag(name).over(window))
    if gap_below is not None:
        is_start |= col("first_time") >= previous_end + gap_below
    return is_start


def _cumulative_run_starts(window: WindowSpec) -> Column:
    return count_if("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0))
