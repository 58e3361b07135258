"""Parsing a ``payload`` column that should hold one JSON object, but may hold anything."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from sensorloom.schemas import BOOLEAN, STRING, struct

_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# A field name that is drawn anew in every process, so that no payload can hold it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_payloads(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add ``is_json`` and one column for each field of ``schema``.

    ``is_json`` tells whether the payload is exactly one JSON object, in double or single quotes.
    A field that is missing or of another type is null and leaves the other fields readable.
    """
    opened = _parse_with_sentinels(rows, struct(schema, **{_SENTINEL: BOOLEAN}))
    before, content, after = (get("_sealed", place) for place in range(3))
    document = when(before[_SENTINEL] & after[_SENTINEL], content)
    return opened.select(
        *rows.columns,
        document.isNotNull().alias("is_json"),
        *(_extract_field(document, field).alias(field.name) for field in schema),
    )


def parse_as_variant(rows: DataFrame) -> DataFrame:
    """Add ``document``: the payload as a variant if it is exactly one JSON value, else null."""
    before, content, after = (get("_sealed", place) for place in range(3))
    first, last = (
        try_variant_get(end, f"$.{_SENTINEL}", "boolean") for end in (before, after)
    )
    document = when(first & last, content).alias("document")
    return _parse_with_sentinels(rows, VariantType()).select(*rows.columns, document)


def _parse_with_sentinels(rows: DataFrame, kind: DataType) -> DataFrame:
    """Add ``_sealed``: the payload parsed as the middle of an array that has a seal at each end.

    On its own the parser ignores whatever follows a value. Here the seals come out first and third
    only if the payload ends exactly where its value does.
    """
    seal = f'{{"{_SENTINEL}":true}}'
    envelope = concat(lit(f'{{"documents":[{seal},'), "payload", lit(f",{seal}]}}"))
    parsed = from_json(envelope, struct(documents=ArrayType(kind)), _OPTIONS)[
        "documents"
    ]
    # Filters are not pushed through a generator, so each payload is parsed only once.
    return rows.withColumn("_sealed", explode(array(parsed)))


def _extract_field(document: Column, field: StructField) -> Column:
    """One field of the document.

    A single element that is no object makes the parser give up a whole array. Such arrays are
    read again element by element, so that the sound elements keep their positions.
    """
    if not isinstance(field.dataType, ArrayType):
        return document[field.name]
    loose = from_json("payload", struct(**{field.name: ArrayType(STRING)}), _OPTIONS)[
        field.name
    ]
    elements = transform(
        loose, lambda text: from_json(text, field.dataType.elementType, _OPTIONS)
    )
    return coalesce(document[field.name], when(document.isNotNull(), elements))
