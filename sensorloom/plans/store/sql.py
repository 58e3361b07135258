"""DuckDB reference queries used to test the store jobs."""

from __future__ import annotations

from sensorloom.plans import sql
from sensorloom.plans.webhook.sql import TYPED_MESSAGES

_CONTENT_COLUMNS = """data_message_guid, sensor_id, data_type_id, plot_label_id, message_date, raw_data,
    data_value, plot_value"""


def _derived_guid(namespace: str, key: str) -> str:
    return f"left(sha256('{namespace}' || chr(31) || {key}), 32)::UUID::VARCHAR"


def _with_canonical_ids(table: str, id_column: str, name_column: str) -> str:
    return f"""(
    SELECT {id_column} AS id, min({id_column}) OVER alike AS kept_id,
           count(*) OVER alike AS namesakes
    FROM {table} WHERE {name_column} IS NOT NULL WINDOW alike AS (PARTITION BY {sql.normalise_name(name_column)}))"""


_CANONICAL_SENSOR_IDS = _with_canonical_ids("sensors", "sensor_id", "sensor_name")
_CANONICAL_TYPE_IDS = _with_canonical_ids("data_types", "data_type_id", "data_type")
_CANONICAL_LABEL_IDS = _with_canonical_ids("plot_labels", "plot_label_id", "plot_label")

_DENORMALISED_READINGS = """
    SELECT reading_id, sensor_name, message_date, raw_data, data_value, data_type, plot_value,
           plot_label
    FROM readings JOIN sensors USING (sensor_id) JOIN data_types USING (data_type_id)
    JOIN plot_labels USING (plot_label_id)"""

FLAT_READINGS = f"SELECT * EXCLUDE (reading_id) FROM ({_DENORMALISED_READINGS})"

LATEST_READINGS = (
    f"{_DENORMALISED_READINGS} ORDER BY message_date DESC, reading_id LIMIT 1000"
)

DUPLICATE_READINGS = f"""
    SELECT reading_id, min(reading_id) OVER alike AS kept_id,
           row_number() OVER (alike ORDER BY reading_id) AS copy_no, count(*) OVER alike AS copies,
           data_message_guid, sensor_id, message_date
    FROM readings WINDOW alike AS (PARTITION BY {_CONTENT_COLUMNS}) QUALIFY copy_no > 1"""

DEDUPLICATED_READINGS = f"""
    SELECT *, (
        SELECT count(*) FROM reading_status s
        WHERE s.reading_id = r.reading_id
            AND s.data_message_guid = r.data_message_guid) AS status_rows
    FROM (
        FROM readings
        QUALIFY row_number() OVER (PARTITION BY {_CONTENT_COLUMNS} ORDER BY reading_id) = 1) r"""

RESOLVED_SENSORS = f"""
    WITH incoming AS (
        SELECT {sql.normalise_name("sensor_name")} AS sensor_key, * FROM legacy_messages
        WHERE sensor_name IS NOT NULL AND application_id IS NOT NULL AND network_id IS NOT NULL),
    candidates AS (
        FROM incoming
        UNION ALL BY NAME
        SELECT {sql.normalise_name("sensor_name")} AS sensor_key, * RENAME (sensor_id AS existing_id)
        FROM sensors)
    SELECT sensor_key, coalesce(existing_id, {_derived_guid("sensors", "sensor_key")}) AS sensor_id,
           existing_id, sensor_name, application_id, network_id
    FROM candidates WHERE sensor_key IN (SELECT sensor_key FROM incoming)
    QUALIFY row_number() OVER (
        PARTITION BY sensor_key ORDER BY existing_id NULLS LAST, row_id) = 1"""


def _resolve_terms(dimension: str, packed_column: str) -> str:
    return f"""(
    WITH incoming AS (
        SELECT *, {sql.normalise_name("term_name")} AS term_key
        FROM (
            SELECT row_id, left(unnest(terms), 20) AS term_name,
                   generate_subscripts(terms, 1) AS place
            FROM (SELECT row_id, {sql.split_packed_text(packed_column)} AS terms FROM legacy_messages))),
    candidates AS (
        FROM incoming
        UNION ALL BY NAME
        SELECT {dimension}_id AS existing_id, {dimension} AS term_name,
               {sql.normalise_name(dimension)} AS term_key
        FROM {dimension}s)
    SELECT '{dimension}' AS dimension, term_key,
           coalesce(existing_id, {_derived_guid(f"{dimension}s", "term_key")}) AS term_id,
           existing_id, term_name, count(row_id) OVER (PARTITION BY term_key) AS uses
    FROM candidates
    QUALIFY uses > 0 AND row_number() OVER (
        PARTITION BY term_key ORDER BY existing_id NULLS LAST, row_id, place) = 1)"""


RESOLVED_TERMS = f"""
    {_resolve_terms("data_type", "data_type")}
    UNION ALL {_resolve_terms("plot_label", "plot_labels")}"""

NETWORKS_AND_APPLICATIONS = """
    SELECT dimension, dimension_id, NOT bool_or(is_stored) AS created,
           count(*) FILTER (NOT is_stored) AS messages
    FROM (
        SELECT network_id AS network, application_id AS application, true AS is_stored FROM sensors
        UNION ALL SELECT network_id, application_id, false FROM legacy_messages)
    UNPIVOT (dimension_id FOR dimension IN (network, application))
    GROUP BY ALL"""

INTEGRITY_VIOLATIONS = f"""
    SELECT 'readings' AS table_name, 'unknown_sensor' AS violation, reading_id AS row_key
    FROM readings ANTI JOIN sensors USING (sensor_id)
    UNION SELECT 'readings', 'unknown_data_type', reading_id
    FROM readings ANTI JOIN data_types USING (data_type_id)
    UNION SELECT 'readings', 'unknown_plot_label', reading_id
    FROM readings ANTI JOIN plot_labels USING (plot_label_id)
    UNION SELECT 'readings', 'no_status', reading_id
    FROM readings ANTI JOIN reading_status USING (reading_id, data_message_guid)
    UNION SELECT 'reading_status', 'unknown_reading', reading_id
    FROM reading_status ANTI JOIN readings USING (reading_id, data_message_guid)
    UNION SELECT 'reading_status', 'repeated_status', reading_id
    FROM reading_status GROUP BY reading_id, data_message_guid HAVING count(*) > 1
    UNION SELECT 'sensors', 'twin_name', id FROM {_CANONICAL_SENSOR_IDS} WHERE namesakes > 1
    UNION SELECT 'data_types', 'twin_name', id FROM {_CANONICAL_TYPE_IDS} WHERE namesakes > 1
    UNION SELECT 'plot_labels', 'twin_name', id FROM {_CANONICAL_LABEL_IDS} WHERE namesakes > 1
    UNION SELECT 'sensors', 'null_name', sensor_id FROM sensors WHERE sensor_name IS NULL"""

CASCADED_DELETIONS = """
    WITH gone_sensors AS (SELECT sensor_id FROM sensors WHERE application_id = 206),
    gone_labels AS (SELECT plot_label_id FROM plot_labels WHERE plot_label = ''),
    gone_readings AS (
        FROM readings WHERE sensor_id IN (FROM gone_sensors) OR plot_label_id IN (FROM gone_labels))
    SELECT *, count(*) AS deleted_rows
    FROM (
        SELECT 'sensors' AS table_name, sensor_id AS row_key FROM gone_sensors
        UNION ALL SELECT 'plot_labels', plot_label_id FROM gone_labels
        UNION ALL SELECT 'readings', reading_id FROM gone_readings
        UNION ALL SELECT 'reading_status', reading_id
        FROM reading_status SEMI JOIN gone_readings USING (reading_id, data_message_guid))
    GROUP BY ALL"""

SENSORS_AFTER_ID_REMAP = """
    SELECT * REPLACE (if(application_id = 202, 9202, application_id) AS application_id)
    FROM sensors"""

IDS_AFTER_DIMENSION_MERGE = f"""
    SELECT reading_id, coalesce(s.kept_id, r.sensor_id) AS sensor_id,
           coalesce(t.kept_id, r.data_type_id) AS data_type_id,
           coalesce(l.kept_id, r.plot_label_id) AS plot_label_id,
           coalesce(s.id <> s.kept_id OR t.id <> t.kept_id OR l.id <> l.kept_id, false) AS changed
    FROM readings r
    LEFT JOIN {_CANONICAL_SENSOR_IDS} s ON s.id = r.sensor_id
    LEFT JOIN {_CANONICAL_TYPE_IDS} t ON t.id = r.data_type_id
    LEFT JOIN {_CANONICAL_LABEL_IDS} l ON l.id = r.plot_label_id"""

ROW_COUNTS_BY_PHASE = f"""
    WITH loaded AS (FROM readings WHERE reading_id IN (SELECT reading_id FROM ({_DENORMALISED_READINGS}))),
    sizes(table_name, size) AS (
        SELECT 'applications', count(DISTINCT application_id) FROM sensors
        UNION ALL SELECT 'networks', count(DISTINCT network_id) FROM sensors
        UNION ALL SELECT 'sensors', count(*) FROM sensors
        UNION ALL SELECT 'data_types', count(*) FROM data_types
        UNION ALL SELECT 'plot_labels', count(*) FROM plot_labels
        UNION ALL SELECT 'readings', count(*) FROM loaded
        UNION ALL
        SELECT unnest(['signal_status', 'battery_status', 'pending_changes', 'sensor_voltage']),
               count(*)
        FROM reading_status SEMI JOIN loaded USING (reading_id, data_message_guid))
    SELECT unnest(['created', 'loaded', 'emptied', 'dropped']) AS phase, table_name,
           unnest([0, size, 0, NULL]) AS row_count
    FROM sizes"""

MESSAGE_STATUS = f"""
    SELECT data_message_guid, count(*) AS status_rows, max(s.signal_strength) AS signal_strength,
           max(s.battery_level) AS battery_level, max(s.pending_change) AS pending_change,
           max(s.voltage) AS voltage,
           count(DISTINCT (s.signal_strength, s.battery_level, s.pending_change, s.voltage)) = 1
               AS uniform
    FROM {sql.MATCHED_STATUS} s GROUP BY ALL"""

_OBSERVATION_COLUMNS = "vendor_sensor_id, data_message_guid, sensor_name, message_date"

RECOVERED_VENDOR_IDS = f"""
    WITH sightings AS (
        SELECT *, {sql.normalise_name("sensor_name")} AS name
        FROM (SELECT {_OBSERVATION_COLUMNS} FROM legacy_messages
              UNION ALL SELECT {_OBSERVATION_COLUMNS} FROM {TYPED_MESSAGES})
        WHERE vendor_sensor_id IS NOT NULL AND message_date IS NOT NULL),
    senders AS (
        SELECT lower(data_message_guid) AS guid, min(vendor_sensor_id) AS sender
        FROM sightings GROUP BY 1),
    bearers AS (
        SELECT name, message_date AS seen, min(vendor_sensor_id) AS bearer
        FROM sightings WHERE name <> '' GROUP BY 1, 2)
    SELECT reading_id, sensor_id, coalesce(sender, bearer) AS vendor_sensor_id,
           CASE WHEN sender IS NOT NULL THEN 'guid' WHEN bearer IS NOT NULL THEN 'name'
                ELSE 'none' END AS matched_by
    FROM readings LEFT JOIN sensors USING (sensor_id)
    LEFT JOIN senders ON guid = lower(data_message_guid)
    ASOF LEFT JOIN bearers ON name = {sql.normalise_name("sensor_name")} AND message_date >= seen"""
