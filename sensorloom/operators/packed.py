"""Repair and split the delimited strings that hold a message's measurands.

All transformations are row-level and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_like,
    replace,
    size,
    split,
    when,
)

from sensorloom.functions import ColumnOrName
from sensorloom.functions.text import literal_alternation
from sensorloom.settings import (
    DELIMITERS,
    PACKED_COLUMNS,
    PARTICLE_LABELS,
    TRAILING_VALUE_PREFIXES,
    MessageSettings,
    RepairOrder,
)

# Vendor formats: the spurious suffix, and the particle sensors' raw data and type encodings.
_TRAILING_VALUE = "%7c0"
_RAW_SEPARATOR = "%7c"
_THREE_PARTICLE_TYPES = "Micrograms|Micrograms|Micrograms"
_FOUR_PARTICLE_TYPES = "Micrograms|Micrograms|Micrograms|Micrograms"


def split_packed(
    packed_col: ColumnOrName, delimiters: Sequence[str] = DELIMITERS
) -> Column:
    """Split a string on literal delimiters, keeping empty tokens. Null yields one empty token."""
    if not delimiters or not all(delimiters):
        raise ValueError("give at least one delimiter, and no empty one")
    text = coalesce(packed_col, lit(""))
    *longer, shortest = sorted(delimiters, key=len, reverse=True)
    if len(shortest) > 1 or any(shortest in delimiter for delimiter in longer):
        return split(text, literal_alternation([*longer, shortest]))
    # Splitting on a single character bypasses the regex engine and is more than twice as fast.
    for delimiter in longer:
        text = replace(text, lit(delimiter), lit(shortest))
    return split(text, literal_alternation([shortest]))


def split_rows(
    messages: DataFrame,
    columns: Mapping[str, str] = PACKED_COLUMNS,
    delimiters: Sequence[str] = DELIMITERS,
) -> DataFrame:
    """Split, zip and explode packed columns into one row per ``measurand_pos``.

    ``columns`` maps each packed column to its output column. A message produces one row per
    element of its longest array; shorter arrays are padded with ``''``.
    """
    passthrough_cols = [
        name for name in messages.columns if name not in {*columns, *columns.values()}
    ]
    arrays = (
        split_packed(packed_col, delimiters).alias(output_col)
        for packed_col, output_col in columns.items()
    )
    exploded_df = messages.select(
        *passthrough_cols,
        posexplode(arrays_zip(*arrays)).alias("measurand_pos", "_pieces"),
    )
    padded_values = (
        coalesce(col("_pieces")[name], lit("")).alias(name) for name in columns.values()
    )
    return exploded_df.select(*passthrough_cols, "measurand_pos", *padded_values)


def has_listed_prefix(name_col: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Return whether a name starts with any of ``prefixes``, ignoring ASCII case. Never null."""
    if not prefixes:
        return lit(False)
    pattern = rf"(?i)\A(?:{literal_alternation(prefixes)})"
    return coalesce(regexp_like(name_col, lit(pattern)), lit(False))


def strip_trailing_value(
    messages: DataFrame, prefixes: Sequence[str] = TRAILING_VALUE_PREFIXES
) -> DataFrame:
    """Strip the last four characters of ``raw_data`` where the sensor name has a listed prefix."""
    raw = col("raw_data")
    stripped = left(raw, length(raw) - len(_TRAILING_VALUE))
    has_prefix = has_listed_prefix("sensor_name", prefixes)
    return messages.withColumn("raw_data", when(has_prefix, stripped).otherwise(raw))


def repair_air_quality(
    messages: DataFrame, labels: Sequence[str] = PARTICLE_LABELS
) -> DataFrame:
    """Align a particle sensor's three values with its four labels.

    The first label is only a unit, so it gets a placeholder zero. The raw data, which has PM1
    last, is reordered to match the labels. Raw data with fewer than three tokens is left unchanged
    and flagged as ``aq_malformed``.
    """
    raw = col("raw_data")
    value = col("data_value")
    data_type = col("data_type")
    is_particle_sensor = coalesce(col("plot_labels").isin(list(labels)), lit(False))
    raw_tokens = split_packed(raw, [_RAW_SEPARATOR])
    is_complete = size(raw_tokens) >= 3
    pm2_5, pm10, pm1 = (get(raw_tokens, position) for position in range(3))
    reordered = concat_ws(_RAW_SEPARATOR, lit("0"), pm1, pm2_5, pm10)
    has_three_types = data_type == _THREE_PARTICLE_TYPES
    return messages.withColumns(
        {
            "raw_data": when(is_particle_sensor & is_complete, reordered).otherwise(
                raw
            ),
            "data_value": when(is_particle_sensor, concat(lit("0|"), value)).otherwise(
                value
            ),
            "data_type": when(has_three_types, _FOUR_PARTICLE_TYPES).otherwise(
                data_type
            ),
            "aq_malformed": is_particle_sensor & ~is_complete,
        }
    )


def repair_messages(messages: DataFrame, settings: MessageSettings) -> DataFrame:
    """Apply the vendor-specific repairs in the configured order."""
    if settings.repair_order is RepairOrder.STRIP_FIRST:
        messages = strip_trailing_value(messages, settings.name_prefixes)
        messages = repair_air_quality(messages, settings.particle_labels)
    elif settings.repair_order is RepairOrder.AIR_QUALITY_FIRST:
        messages = repair_air_quality(messages, settings.particle_labels)
        messages = strip_trailing_value(messages, settings.name_prefixes)
    return messages.drop("aq_malformed")


def explode_measurands(messages: DataFrame, settings: MessageSettings) -> DataFrame:
    """Repair messages and explode them into one row per measurand."""
    return split_rows(
        repair_messages(messages, settings), delimiters=settings.delimiters
    )
