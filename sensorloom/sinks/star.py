"""The star schema store: five dimensions, the readings fact table and per-reading status tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorloom import schemas
from sensorloom.operators.frames import union_all
from sensorloom.runtime import files
from sensorloom.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, struct, string_struct
from sensorloom.sinks.table_set import Load, Snapshot, Table, TableSet
from sensorloom.sources.tables import STORED_TABLES, read_table, table_path

READING_KEY = ("reading_id", "data_message_guid")

# Two readings are duplicates if they match on all of these columns.
READING_CONTENT_COLUMNS = tuple(
    name for name in schemas.READINGS.names if name != "reading_id"
)

STATUS_TABLES = {
    "signal_status": Table(struct(string_struct(*READING_KEY), signal_strength=DOUBLE)),
    "battery_status": Table(struct(string_struct(*READING_KEY), battery_level=INT)),
    "pending_changes": Table(
        struct(string_struct(*READING_KEY), pending_change=BOOLEAN)
    ),
    "sensor_voltage": Table(struct(string_struct(*READING_KEY), voltage=DOUBLE)),
}

# Extra columns populated by this library's loads; readings written by other tools lack them.
LOAD_DETAILS = struct(measurand_pos=INT, vendor_sensor_id=LONG)

# In dependency order: parent tables before their children.
STAR_TABLES = {
    "applications": Table(struct(application_id=LONG, application_name=STRING)),
    "networks": Table(struct(network_id=LONG, network_name=STRING)),
    "sensors": Table(schemas.SENSORS),
    "data_types": Table(schemas.DATA_TYPES),
    "plot_labels": Table(schemas.PLOT_LABELS),
    "readings": Table(struct(schemas.READINGS, LOAD_DETAILS)),
    **STATUS_TABLES,
}

# A store may combine its four status tables into this one, matching the input layout.
COMBINED_STATUS_TABLE_NAME = "reading_status"

PRIMARY_KEYS = {
    "applications": "application_id",
    "networks": "network_id",
    "sensors": "sensor_id",
    "data_types": "data_type_id",
    "plot_labels": "plot_label_id",
    "readings": "reading_id",
}

# Dimensions keyed by the vendor's numeric ID.
NUMERIC_ID_DIMENSIONS = ("applications", "networks")


class NamedDimension(NamedTuple):
    """A dimension that is looked up by name and has surrogate keys generated by the store."""

    table: str
    id_column: str
    name_column: str
    key_column: str


SENSORS = NamedDimension("sensors", "sensor_id", "sensor_name", "sensor_key")
DATA_TYPES = NamedDimension("data_types", "data_type_id", "data_type", "type_key")
PLOT_LABELS = NamedDimension("plot_labels", "plot_label_id", "plot_label", "label_key")
NAMED_DIMENSIONS = (SENSORS, DATA_TYPES, PLOT_LABELS)

# Child table -> parent table -> foreign key columns.
FOREIGN_KEYS = {
    "sensors": {name: [PRIMARY_KEYS[name]] for name in NUMERIC_ID_DIMENSIONS},
    "readings": {
        dimension.table: [dimension.id_column] for dimension in NAMED_DIMENSIONS
    },
    **{
        name: {"readings": list(READING_KEY)}
        for name in (*STATUS_TABLES, COMBINED_STATUS_TABLE_NAME)
    },
}


def build_numeric_dimension_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Build application or network rows from the distinct non-null IDs in ``df``, with null names."""
    id_column, name_column = STAR_TABLES[table_name].schema.names
    ids_df = df.select(id_column).where(col(id_column).isNotNull()).distinct()
    return ids_df.withColumn(name_column, lit(None).cast("string"))


class StarStore(TableSet):
    """The star schema tables under one root, plus any job-specific side tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        side_tables: Mapping[str, Table] | None = None,
    ) -> None:
        combined_status = {COMBINED_STATUS_TABLE_NAME: Table(schemas.READING_STATUS)}
        super().__init__(
            spark, root, {**STAR_TABLES, **combined_status, **(side_tables or {})}
        )

    @property
    def status_tables(self) -> list[str]:
        """The names of the tables that hold this store's status values."""
        return (
            [COMBINED_STATUS_TABLE_NAME]
            if self.exists(COMBINED_STATUS_TABLE_NAME)
            else list(STATUS_TABLES)
        )

    @property
    def star_tables(self) -> list[str]:
        """The names of this store's star schema tables, parents first."""
        return [*PRIMARY_KEYS, *self.status_tables]

    def status_values(self) -> DataFrame:
        """Return all four status columns, aggregating separate tables to one row per reading."""
        if self.exists(COMBINED_STATUS_TABLE_NAME):
            return self.read(COMBINED_STATUS_TABLE_NAME)
        max_exprs = (F.max(name).alias(name) for name in schemas.STATUS_VALUES.names)
        return (
            union_all(map(self.read, STATUS_TABLES))
            .groupBy(*READING_KEY)
            .agg(*max_exprs)
        )

    def start_from(self, data_dir: str, *, joint_status: bool = False) -> Snapshot:
        """Initialize a store with no readings as a writable shallow clone of the stored input tables.

        The clone reads the source files in place until a job replaces a table, so its cost does
        not depend on the data size. ``joint_status`` keeps the four status tables combined in one.
        Cloning the same source again is a no-op, and a store with other readings raises
        ``ValueError``. Returns the resulting snapshot.
        """
        clone_load = Load(f"copy of {files.qualify_path(self.spark, data_dir)}")
        if self.paths("readings"):
            if not self.has_load(clone_load):
                raise ValueError(
                    f"{self.root} already has readings that are no copy of {data_dir}"
                )
            return self.snapshot
        sensors_df = read_table(self.spark, data_dir, "sensors")
        self.commit(
            replace={
                name: build_numeric_dimension_rows(sensors_df, name)
                for name in NUMERIC_ID_DIMENSIONS
            }
        )
        sources = {name: name for name in STORED_TABLES}
        if not joint_status:
            sources |= dict.fromkeys(
                STATUS_TABLES, sources.pop(COMBINED_STATUS_TABLE_NAME)
            )
        self.link(
            {name: table_path(data_dir, source) for name, source in sources.items()},
            clone_load,
        )
        return self.snapshot
