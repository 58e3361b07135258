"""Flatten nested columns for consumers that only read flat files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from sensorloom.operators.frames import union_all
from sensorloom.runtime.scratch import checkpoint


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays are left intact."""

    def iter_leaves(column: Column, data_type: DataType, path: str) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    column[child.name], child.dataType, path + separator + child.name
                )
        else:
            yield column.alias(path)

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in iter_leaves(df[field.name], field.dataType, field.name)
        ]
    )


def flatten_to_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot nested columns into one (``column_name``, ``cell_value``) row per non-null field.

    Every column except ``keys`` must be a struct or an array of structs. ``column_name`` is the
    field's path joined with ``_``. Array indices are zero-based and index 0 is omitted, so a
    single-element array produces the same names as a plain struct.
    """
    leaf_arrays = [
        _struct_leaves(field) for field in df.schema if field.name not in keys
    ]
    cells = df.select(*keys, inline(concat(*leaf_arrays))).select(
        "*", explode("_leaves")
    )
    return cells.where(isnotnull("value")).select(
        *keys,
        concat_ws("_", "_path", "key").alias("column_name"),
        col("value").alias("cell_value"),
    )


def json_fields(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the variant column ``document`` into one row per value at any depth.

    Documents that are not JSON objects are skipped. ``field_path`` is the dot-separated key path,
    ``is_member`` distinguishes object members from array elements, and ``places`` holds the array
    indices along the path. Each row also has ``json_type``, ``is_empty`` and, for non-null scalars,
    ``text``. No schema is required: each iteration expands one nesting level and passes only
    non-empty objects and arrays to the next.
    """
    value = col("value")
    path = col("field_path")
    indices = col("places")
    nested = documents.select(
        *keys,
        lit(None).cast("string").alias("field_path"),
        array().cast("array<int>").alias("places"),
        _variant_to_map(col("document")).alias("members"),
        lit(None).cast("array<variant>").alias("elements"),
    )
    null_key = lit(None).alias("key")
    is_member = isnotnull("key")
    array_entries = transform(
        "elements", lambda element: struct(null_key, element.alias("value"))
    )
    entries = posexplode(coalesce(map_entries("members"), array_entries)).alias(
        "place", "entry"
    )
    child_indices = when(is_member, indices).otherwise(
        array_append(indices, col("place"))
    )
    levels = []
    while not levels or not nested.isEmpty():
        children = nested.select(*keys, path, indices, entries).select("*", "entry.*")
        parsed = children.select(
            *keys,
            concat_ws(".", path, "key").alias("field_path"),
            child_indices.alias("places"),
            is_member.alias("is_member"),
            _variant_to_map(value).alias("members"),
            try_variant_get(value, "$", "array<variant>").alias("elements"),
            value,
        )
        level = checkpoint(parsed.withColumns(_describe_variant(value)).drop("value"))
        levels.append(level.drop("members", "elements"))
        nested = level.where(
            col("json_type").isin("object", "array") & ~col("is_empty")
        )
    return union_all(levels)


def _variant_to_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _describe_variant(value: Column) -> dict[str, Column]:
    is_object = isnotnull("members")
    is_array = isnotnull("elements")
    variant_schema = schema_of_variant(value)
    json_type = (
        when(is_object, "object")
        .when(is_array, "array")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .otherwise("number")
    )
    text = when(~is_object & ~is_array, try_variant_get(value, "$", "string"))
    size = coalesce(
        array_size(map_keys("members")), array_size("elements"), length(text)
    )
    return {"json_type": json_type, "is_empty": size.eqNullSafe(0), "text": text}


def _struct_leaves(field: StructField) -> Column:
    """Convert a struct or array of structs to an array with one (path, leaf map) entry per struct."""
    is_array = isinstance(field.dataType, ArrayType)
    field_names = (field.dataType.elementType if is_array else field.dataType).names
    records = coalesce(field.name, array()) if is_array else array(field.name)

    def build_entry(record: Column, index: Column) -> Column:
        path = concat_ws("_", lit(field.name), when(index > 0, index.cast("string")))
        values = array(*(record[name].cast("string") for name in field_names))
        return struct(
            path.alias("_path"),
            map_from_arrays(lit(field_names), values).alias("_leaves"),
        )

    return transform(records, build_entry)
