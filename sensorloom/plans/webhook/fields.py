"""Profile the vendor's JSON payloads to detect schema drift that declared schemas would hide."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)

from sensorloom.operators.flatten import json_fields
from sensorloom.operators.frames import union_all
from sensorloom.runtime.scratch import staged
from sensorloom.runtime.session import setting_by_default
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.json_payloads import parse_as_variant

PAYLOAD_SOURCES = ("webhook_posts", "history_pages", "device_lists")
PROFILE_TABLE_NAME = "field_profile"

# Up to this many of the most frequent fields get their own column; the rest go in a map column.
MAX_FIELD_COLUMNS = 500

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_RECORD_KEY = ("payload_id", "record_pos")
_OTHER_FIELDS = "other_fields"


def write_payload_profiles(sources: Mapping[str, DataFrame], target: str) -> TableSet:
    """Write a combined ``field_profile`` table and a flat ``<source>_records`` table per source.

    Each source needs an id as its first column and a ``payload`` column. Payloads that are not a
    single complete JSON object are skipped, and duplicate keys keep their last value. Rerunning
    overwrites the output.
    """
    payloads = union_all(
        df.select(lit(name).alias("source_table"), df[0].alias("payload_id"), "payload")
        for name, df in sources.items()
    )
    spark = payloads.sparkSession
    with setting_by_default(spark, _ALLOW_DUPLICATE_KEYS_SETTING, "true"):
        field_values = json_fields(
            parse_as_variant(payloads), ["source_table", "payload_id"]
        )
    with staged(field_values) as fields:
        output_dfs = {PROFILE_TABLE_NAME: profile_fields(fields)}
        for name in sources:
            output_dfs[f"{name}_records"] = flatten_records(
                fields.where(col("source_table") == name)
            )
        tables = {
            name: Table(df.schema, export=True) for name, df in output_dfs.items()
        }
        output = TableSet(spark, target, tables)
        output.commit(replace=output_dfs)
    return output


def profile_fields(fields: DataFrame) -> DataFrame:
    """Return occurrence, empty and payload counts and id range per source, field and JSON type."""
    group_keys = ["source_table", "field_path", "json_type"]
    per_payload = (
        fields.where("is_member")
        .groupBy(*group_keys, "payload_id")
        .agg(
            count("*").alias("occurrences"), count_if("is_empty").alias("empty_values")
        )
    )
    return per_payload.groupBy(*group_keys).agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("empty_values").alias("empty_values"),
        count("*").alias("payloads"),
        F.min("payload_id").alias("first_id"),
        F.max("payload_id").alias("last_id"),
    )


def flatten_records(fields: DataFrame) -> DataFrame:
    """Flatten the elements of a payload's outermost arrays to string columns named by dotted path.

    Fields outside any array form a row with a null ``record_pos``. Multiple values for one path
    become a JSON array. A path that differs only in case from a more frequent one goes into
    ``other_fields``.
    """
    leaves = fields.where(~col("json_type").isin("object", "array"))
    path_counts = (
        leaves.groupBy("field_path").count().orderBy(desc("count"), "field_path")
    )
    canonical_paths = dict.fromkeys(["", *_RECORD_KEY, _OTHER_FIELDS])
    for path, _ in path_counts.take(MAX_FIELD_COLUMNS):
        canonical_paths.setdefault(path.lower(), path)
    columns = sorted(filter(None, canonical_paths.values()))

    ordered_values = sort_array(collect_list(struct("places", "text")))["text"]
    cell_value = when(count("*") == 1, F.max("text")).otherwise(to_json(ordered_values))
    records = (
        leaves.withColumn("record_pos", get("places", 0))
        .repartition(*_RECORD_KEY)
        .groupBy(*_RECORD_KEY, "field_path")
        .agg(cell_value.alias("cell"))
        .groupBy(*_RECORD_KEY)
        .agg(
            map_from_entries(collect_list(struct("field_path", "cell"))).alias("cells")
        )
    )
    other_fields = map_filter("cells", lambda path, _: ~path.isin(columns)).alias(
        _OTHER_FIELDS
    )
    return records.select(
        *_RECORD_KEY,
        *(col("cells")[path].alias(path) for path in columns),
        other_fields,
    )
