"""DuckDB reference queries that compute the expected results for the legacy job tests."""

from __future__ import annotations

from sensorloom.plans import sql


def deduplicate_valid_messages(condition: str = "true") -> str:
    """Build SQL keeping the lowest ``row_id`` per GUID among valid rows matching ``condition``."""
    return f"""(
    FROM legacy_messages
    WHERE regexp_full_match(data_message_guid, {sql.GUID_PATTERN}) AND sensor_name IS NOT NULL
      AND application_id IS NOT NULL AND network_id IS NOT NULL AND message_date IS NOT NULL
      AND {condition}
    QUALIFY row_number() OVER (PARTITION BY lower(data_message_guid) ORDER BY row_id) = 1)"""


STRIPPED_RAW_DATA = f"""
    SELECT row_id, {sql.IS_LISTED_SENSOR} AS matched, raw_data FROM {sql.strip_trailing_values("legacy_messages")}"""

REPAIRED_AIR_QUALITY = f"""
    WITH flagged AS (
        SELECT *, {sql.IS_PARTICLE_MESSAGE}
            AND coalesce(len(string_split(raw_data, '%7c')), 0) < 3 AS aq_malformed
        FROM legacy_messages)
    SELECT row_id, raw_data, data_value, data_type, aq_malformed
    FROM {sql.repair_air_quality("flagged")}"""

SPLIT_MEASURANDS = f"""
    SELECT row_id, measurand_pos, data_message_guid, vendor_sensor_id, message_date, raw_data,
           data_value, data_type, plot_value, plot_label
    FROM {sql.split("legacy_messages")}"""

_TO_MIGRATE = deduplicate_valid_messages(f"network_id = 4100 AND {sql.NOT_STORED}")

MIGRATED_READINGS = sql.to_stored_readings(
    sql.split(sql.repair_air_quality(sql.strip_trailing_values(_TO_MIGRATE))),
    sql.STRICT_FLAG,
)

NORMALISED_READINGS = sql.to_stored_readings(
    sql.split(deduplicate_valid_messages()), "pending_change IS DISTINCT FROM 'False'"
)

_TO_EXPORT = """(
    FROM legacy_messages
    WHERE network_id = 4100 AND sensor_name IS NOT NULL AND raw_data IS NOT NULL
      AND vendor_sensor_id IS NOT NULL)"""

SENSOR_ROWS = f"""
    SELECT row_id, measurand_pos, vendor_sensor_id, sensor_name, data_message_guid, message_date,
           raw_data, data_value, data_type, plot_value, plot_label,
           ({sql.STRICT_FLAG})::INTEGER AS pending_change
    FROM {sql.split(sql.strip_trailing_values(sql.repair_air_quality(_TO_EXPORT)))}"""

TEXT_PIVOT_CELLS = f"""
    SELECT vendor_sensor_id, message_date, data_type, plot_label, sensor_name,
           string_agg(raw_data, '' ORDER BY row_id, measurand_pos) AS raw_text,
           string_agg(data_value, '' ORDER BY row_id, measurand_pos) AS value_text,
           string_agg(plot_value, '' ORDER BY row_id, measurand_pos) AS plot_text
    FROM ({SENSOR_ROWS}) WHERE message_date IS NOT NULL GROUP BY ALL"""

ROW_PROBLEMS = f"""
    WITH checked AS (
        SELECT *, coalesce(regexp_full_match(data_message_guid, {sql.GUID_PATTERN}), false)
            AS well_formed,
               min(row_id) OVER (PARTITION BY lower(data_message_guid)) AS first_row_id
        FROM legacy_messages)
    FROM (
        SELECT row_id, unnest([
            CASE WHEN NOT well_formed THEN 'bad_guid' END,
            CASE WHEN well_formed AND row_id > first_row_id THEN 'repeated_guid' END,
            CASE WHEN vendor_sensor_id IS NULL OR application_id IS NULL OR network_id IS NULL
                 THEN 'null_id' END,
            CASE WHEN sensor_name IS NULL THEN 'null_name' END,
            CASE WHEN message_date IS NULL THEN 'null_date' END,
            CASE WHEN raw_data IS NULL THEN 'null_raw_data' END,
            CASE WHEN ({sql.STRICT_FLAG}) IS NULL THEN 'bad_flag' END]) AS problem
        FROM checked)
    WHERE problem IS NOT NULL"""

REPAIR_ORDER_CONFLICTS = f"""
    SELECT row_id, a.sensor_name, a.raw_data AS strip_first, b.raw_data AS repair_first
    FROM {sql.repair_air_quality(sql.strip_trailing_values("legacy_messages"))} a
    JOIN {sql.strip_trailing_values(sql.repair_air_quality("legacy_messages"))} b USING (row_id)
    WHERE a.raw_data <> b.raw_data"""

PACKED_LENGTHS = f"""
    SELECT *, raw_pieces = value_pieces AND value_pieces = type_pieces
              AND type_pieces = plot_pieces AND plot_pieces = label_pieces AS aligned
    FROM (
        SELECT application_id, len({sql.split_packed_text("raw_data")})::INTEGER AS raw_pieces,
               len({sql.split_packed_text("data_value")})::INTEGER AS value_pieces,
               len({sql.split_packed_text("data_type")})::INTEGER AS type_pieces,
               len({sql.split_packed_text("plot_values")})::INTEGER AS plot_pieces,
               len({sql.split_packed_text("plot_labels")})::INTEGER AS label_pieces,
               count(*) AS messages, count(DISTINCT vendor_sensor_id) AS sensor_count
        FROM {sql.repair_air_quality(sql.strip_trailing_values("legacy_messages"))} GROUP BY ALL)"""

TRUNCATION_LOSSES = f"""
    WITH lengths AS (
        SELECT application_id, field_name, length(unnest({sql.split_packed_text("packed")})) AS size,
               CASE WHEN field_name IN ('data_type', 'plot_labels') THEN 20 ELSE 10 END AS width
        FROM legacy_messages UNPIVOT INCLUDE NULLS (
            packed FOR field_name IN (raw_data, data_value, data_type, plot_values, plot_labels)))
    SELECT application_id, field_name, count(*) AS pieces,
           count(*) FILTER (size > width) AS cut_pieces,
           sum(greatest(size - width, 0))::BIGINT AS lost_characters, max(size)::INTEGER AS longest
    FROM lengths GROUP BY ALL"""

NAME_PERIODS = f"""
    WITH marked AS (
        SELECT vendor_sensor_id, message_date, row_id, {sql.normalise_name("sensor_name")} AS sensor_key,
               sensor_key IS DISTINCT FROM lag(sensor_key) OVER (
                   PARTITION BY vendor_sensor_id ORDER BY message_date, row_id) AS renamed
        FROM legacy_messages
        WHERE vendor_sensor_id IS NOT NULL AND sensor_name IS NOT NULL
            AND message_date IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (renamed) OVER (
            PARTITION BY vendor_sensor_id ORDER BY message_date, row_id) AS version_no
        FROM marked)
    SELECT vendor_sensor_id, version_no, sensor_key, min(message_date) AS valid_from,
           lead(min(message_date)) OVER (PARTITION BY vendor_sensor_id ORDER BY version_no)
               AS valid_to,
           count(*) AS messages
    FROM numbered GROUP BY vendor_sensor_id, version_no, sensor_key"""

_DEVICE_NAMES = f"""
    SELECT DISTINCT vendor_sensor_id, {sql.normalise_name("sensor_name")} AS sensor_key
    FROM legacy_messages WHERE vendor_sensor_id IS NOT NULL AND sensor_key <> ''"""

IDENTITY_GROUPS = f"""{sql.connected_components_ctes(_DEVICE_NAMES)}
    SELECT DISTINCT member AS vendor_sensor_id, group_id,
           count(DISTINCT member) OVER (PARTITION BY group_id) AS device_count,
           count(DISTINCT link) OVER (PARTITION BY group_id) AS name_count
    FROM grouped"""
