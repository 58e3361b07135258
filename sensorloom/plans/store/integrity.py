"""Store-wide batch validation of the constraints a database would enforce on every write."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from sensorloom import schemas
from sensorloom.functions.text import true_condition_names
from sensorloom.operators.frames import union_all
from sensorloom.plans.store.twins import find_duplicate_dimension_rows
from sensorloom.runtime.concurrent import run_concurrently
from sensorloom.sinks.star import (
    FOREIGN_KEYS,
    NAMED_DIMENSIONS,
    PRIMARY_KEYS,
    READING_KEY,
    NamedDimension,
)

REQUIRED_COLUMNS = {
    "applications": ("application_id",),
    "networks": ("network_id",),
    "sensors": ("sensor_id", "application_id", "network_id"),
    "data_types": tuple(schemas.DATA_TYPES.names),
    "plot_labels": tuple(schemas.PLOT_LABELS.names),
    "readings": tuple(name for name in schemas.READINGS.names if name != "raw_data"),
}


class StoreIntegrityError(ValueError):
    """Raised for duplicate primary keys or null required values, which invalidate other checks."""


def check_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``violation`` with its ``table_name`` and ``row_key``; empty for a valid store.

    ``tables`` maps star table names to DataFrames; applications and networks are optional.
    Raises ``StoreIntegrityError`` if a primary key or not-null constraint is violated.
    """
    verify_keys(tables)
    readings = tables["readings"]

    def find_duplicate_names(dimension: NamedDimension) -> DataFrame:
        duplicates = find_duplicate_dimension_rows(tables[dimension.table], dimension)
        return _report_violations(
            duplicates, dimension.table, dimension.id_column, {"twin_name": lit(True)}
        )

    child_tables = [
        name
        for name in ("sensors", "readings")
        if FOREIGN_KEYS[name].keys() <= set(tables)
    ]
    null_name_rule = {"null_name": col("sensor_name").isNull()}
    status_tables = {
        name: df for name, df in tables.items() if name not in REQUIRED_COLUMNS
    }
    return union_all(
        [
            *(_find_foreign_key_violations(tables, child) for child in child_tables),
            *(
                _find_status_mismatches(readings, name, df)
                for name, df in status_tables.items()
            ),
            *run_concurrently(
                readings.sparkSession, find_duplicate_names, NAMED_DIMENSIONS
            ).values(),
            _report_violations(
                tables["sensors"], "sensors", "sensor_id", null_name_rule
            ),
        ]
    ).distinct()


def verify_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``StoreIntegrityError`` listing all primary key and not-null violations, if any."""
    violations = []
    for table, df in tables.items():
        required = REQUIRED_COLUMNS.get(table, READING_KEY)
        null_rules = {
            f"rows with a null {table}.{name}": col(name).isNull() for name in required
        }
        violations.append(_find_violations(df, null_rules).select("violation"))
        if primary_key := PRIMARY_KEYS.get(table):
            duplicate_rule = {
                f"repeated values of {table}.{primary_key}": col("count") > 1
            }
            violations.append(
                _find_violations(
                    df.groupBy(primary_key).count(), duplicate_rule
                ).select("violation")
            )
    if counts := sorted(union_all(violations).groupBy("violation").count().collect()):
        raise StoreIntegrityError(
            "; ".join(f"{violation}: {count}" for violation, count in counts)
        )


def _find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and ``violation``; drop valid rows before building arrays."""
    invalid_rows = df.where(greatest(lit(False), *rules.values()))
    return invalid_rows.withColumn("violation", explode(true_condition_names(rules)))


def _report_violations(
    df: DataFrame, table: str, key_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    return _find_violations(df, rules).select(
        lit(table).alias("table_name"), "violation", col(key_column).alias("row_key")
    )


def _find_foreign_key_violations(
    tables: Mapping[str, DataFrame], child: str
) -> DataFrame:
    df, rules = tables[child], {}
    for parent, (id_column,) in FOREIGN_KEYS[child].items():
        parent_ids = tables[parent].select(id_column, lit(True).alias(f"_in_{parent}"))
        df = df.join(parent_ids, id_column, "left")
        rules[f"unknown_{id_column.removesuffix('_id')}"] = isnull(f"_in_{parent}")
    return _report_violations(df, child, PRIMARY_KEYS[child], rules)


def _find_status_mismatches(
    readings: DataFrame, table: str, status: DataFrame
) -> DataFrame:
    """Find missing, duplicate and orphaned status rows in a single shuffle."""
    tagged_keys = [
        df.select(*READING_KEY, lit(is_status).alias("is_status"))
        for df, is_status in ((readings, False), (status, True))
    ]
    counts = (
        union_all(tagged_keys)
        .groupBy(*READING_KEY)
        .agg(
            count_if("is_status").alias("status_rows"),
            every("is_status").alias("orphaned"),
        )
    )
    rules = {
        "no_status": col("status_rows") == 0,
        "repeated_status": col("status_rows") > 1,
        "unknown_reading": col("orphaned"),
    }
    violating_table = when(col("violation") == "no_status", "readings").otherwise(table)
    return _report_violations(counts, table, "reading_id", rules).withColumn(
        "table_name", violating_table
    )
