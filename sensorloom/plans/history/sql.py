"""DuckDB reference queries that compute the expected results for the history job tests."""

from __future__ import annotations

from sensorloom.plans import sql
from sensorloom.plans.webhook.sql import ACCEPTED_MESSAGES, TYPED_MESSAGES


def _parse_pages(table: str) -> str:
    return f"""(
    SELECT * EXCLUDE (doc, payload),
           CASE WHEN http_status = 200 AND json_type(doc, 'Result') = 'ARRAY'
                THEN json_extract(doc, '$.Result[*]') END AS records
    FROM {sql.documents(table)})"""


def _explode_records(table: str) -> str:
    return f"""(
    SELECT * EXCLUDE (records), unnest(records) AS r,
           (generate_subscripts(records, 1) - 1)::INTEGER AS record_pos
    FROM {_parse_pages(table)})"""


def _extract_json_number(field: str, data_type: str) -> str:
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if data_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"""CASE WHEN json_type(r, '{field}') IN ({json_types})
        THEN try_cast(r->>'{field}' AS {data_type}) END"""


_ALL_RECORDS = f"""(
    SELECT page_id, record_pos, pull_no, request_day, r->>'DataMessageGUID' AS data_message_guid,
           {_extract_json_number("SensorID", "BIGINT")} AS vendor_sensor_id,
           make_timestamp(1000000 * try_cast(
               regexp_extract(r->>'MessageDate', '^[^(]*[(]([0-9]{{10}})', 1) AS BIGINT))
                   AS message_date,
           {_extract_json_number("State", "INTEGER")} AS sensor_state,
           {_extract_json_number("SignalStrength", "DOUBLE")} AS signal_strength,
           {_extract_json_number("Voltage", "DOUBLE")} AS voltage, {_extract_json_number("Battery", "INTEGER")} AS battery,
           r->>'Data' AS raw_data, r->>'DisplayData' AS display_data, r->>'PlotValue' AS plot_value,
           CASE WHEN json_type(r, 'MetNotificationRequirements') = 'BOOLEAN'
                THEN (r->>'MetNotificationRequirements')::BOOLEAN END
                    AS met_notification_requirements,
           {_extract_json_number("GatewayID", "BIGINT")} AS gateway_id, r->>'DataValues' AS data_value,
           r->>'DataTypes' AS data_type, r->>'PlotValues' AS plot_values,
           r->>'PlotLabels' AS plot_labels
    FROM {_explode_records("history_pages")})"""

EXPORTED_RECORDS = f"""
    SELECT * EXCLUDE (request_day) FROM {_ALL_RECORDS}
    WHERE request_day >= DATE '2019-09-03' AND request_day < DATE '2022-01-13'"""

LISTED_SENSORS = f"""
    SELECT {_extract_json_number("SensorID", "BIGINT")} AS vendor_sensor_id,
           {_extract_json_number("ApplicationID", "BIGINT")} AS application_id, r->>'SensorName' AS sensor_name,
           {_extract_json_number("AccountID", "BIGINT")} AS account_id
    FROM {_explode_records("device_lists")}
    WHERE endpoint = 'SensorList' AND vendor_sensor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_sensor_id ORDER BY list_page_id DESC, record_pos DESC) = 1"""

LISTED_GATEWAYS = f"""
    SELECT {_extract_json_number("GatewayID", "BIGINT")} AS gateway_id,
           {_extract_json_number("NetworkID", "BIGINT")} AS network_id, r->>'Name' AS gateway_name
    FROM {_explode_records("device_lists")}
    WHERE endpoint = 'GatewayList' AND gateway_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gateway_id ORDER BY list_page_id DESC, record_pos DESC) = 1"""

MERGED_MESSAGES = f"""
    WITH listed_sensors AS ({LISTED_SENSORS}), listed_gateways AS ({LISTED_GATEWAYS})
    SELECT lower(data_message_guid) AS data_message_guid,
           m.* EXCLUDE (page_id, record_pos, pull_no, data_message_guid),
           pull_no, application_id, sensor_name, account_id, network_id, gateway_name
    FROM (
        FROM ({EXPORTED_RECORDS}) WHERE data_message_guid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY lower(data_message_guid) ORDER BY pull_no, page_id, record_pos) = 1) m
    LEFT JOIN listed_sensors USING (vendor_sensor_id)
    LEFT JOIN listed_gateways USING (gateway_id)"""

_MAIN_NETWORK_MESSAGES = f"""
    SELECT * EXCLUDE (plot_value), battery AS battery_level FROM ({MERGED_MESSAGES})
    WHERE network_id = 4100 AND sensor_name IS NOT NULL AND message_date IS NOT NULL"""

_TO_PIVOT = f"({_MAIN_NETWORK_MESSAGES} AND raw_data IS NOT NULL)"

SUM_PIVOT_CELLS = f"""
    SELECT vendor_sensor_id, message_date, data_type, plot_label, sensor_name,
           sum({sql.parse_decimal("raw_data")}) AS raw_sum, sum({sql.parse_decimal("data_value")}) AS value_sum,
           sum({sql.parse_decimal("plot_value")}) AS plot_sum, count(*) AS measurands
    FROM {sql.split(sql.strip_trailing_values(sql.repair_air_quality(_TO_PIVOT)))} GROUP BY ALL"""

_TO_BACKFILL = f"""(
    {_MAIN_NETWORK_MESSAGES} AND application_id IS NOT NULL AND {sql.NOT_STORED}
      AND regexp_full_match(data_message_guid, {sql.GUID_PATTERN})
      AND data_message_guid
          NOT IN (SELECT lower(w.data_message_guid) FROM {ACCEPTED_MESSAGES} w))"""

BACKFILLED_READINGS = sql.to_stored_readings(
    sql.split(sql.repair_air_quality(sql.strip_trailing_values(_TO_BACKFILL))), "false"
)

PULL_COMPARISON = f"""
    WITH firsts AS (
        SELECT lower(data_message_guid) AS guid, * FROM {_ALL_RECORDS} WHERE guid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY guid, pull_no ORDER BY page_id, record_pos) = 1)
    SELECT guid AS data_message_guid, unnest(merged), origin,
           origin = 'both' AND merged::VARCHAR <> base::VARCHAR AS changed
    FROM (
        SELECT guid,
               {{sensor_state: coalesce(n.sensor_state, o.sensor_state),
                battery: coalesce(n.battery, o.battery), voltage: coalesce(n.voltage, o.voltage),
                raw_data: coalesce(n.raw_data, o.raw_data),
                gateway_id: coalesce(n.gateway_id, o.gateway_id)}} AS merged,
               {{sensor_state: o.sensor_state, battery: o.battery, voltage: o.voltage,
                raw_data: o.raw_data, gateway_id: o.gateway_id}} AS base,
               CASE WHEN n.pull_no IS NULL THEN 'older' WHEN o.pull_no IS NULL THEN 'newer'
                    ELSE 'both' END AS origin
        FROM (FROM firsts WHERE pull_no = 1) o
        FULL JOIN (FROM firsts WHERE pull_no = 2) n USING (guid))"""

DAY_COVERAGE = f"""
    WITH days AS (
        SELECT pull_no,
               unnest(generate_series(min(request_day), max(request_day), INTERVAL 1 DAY))::DATE
                   AS request_day
        FROM history_pages GROUP BY pull_no),
    calendar AS (
        SELECT *, unnest((SELECT list(DISTINCT network_id) FROM history_pages)) AS network_id
        FROM days)
    SELECT pull_no, network_id, request_day, count(page_id) AS page_count,
           count(page_id) - count(records) AS bad_pages,
           coalesce(sum(len(records)), 0)::BIGINT AS record_count,
           CASE WHEN page_count = 0 THEN 'missing' WHEN bad_pages = page_count THEN 'failed'
                WHEN bad_pages > 0 THEN 'partial' ELSE 'complete' END AS coverage
    FROM calendar LEFT JOIN {_parse_pages("history_pages")} USING (pull_no, network_id, request_day)
    GROUP BY pull_no, network_id, request_day"""

SENSOR_REGISTRY_AUDIT = f"""
    WITH heard AS (
        SELECT vendor_sensor_id, count(DISTINCT lower(data_message_guid)) AS guids
        FROM {_ALL_RECORDS} WHERE vendor_sensor_id IS NOT NULL GROUP BY ALL)
    SELECT vendor_sensor_id, sensor_name, application_id, account_id,
           coalesce(guids, 0) AS messages,
           CASE WHEN listed.vendor_sensor_id IS NULL THEN 'unlisted'
                WHEN guids IS NULL THEN 'silent' ELSE 'active' END AS standing
    FROM ({LISTED_SENSORS}) listed FULL JOIN heard USING (vendor_sensor_id)"""

_GATEWAY_SENSOR_PAIRS = f"""
    SELECT DISTINCT gateway_id, vendor_sensor_id FROM {_ALL_RECORDS}
    WHERE vendor_sensor_id IS NOT NULL AND gateway_id > 0"""

COVERAGE_ZONES = f"""{sql.connected_components_ctes(_GATEWAY_SENSOR_PAIRS)}
    SELECT DISTINCT member AS gateway_id, group_id AS zone_id,
           count(DISTINCT member) OVER (PARTITION BY group_id) AS zone_gateways,
           count(DISTINCT link) OVER (PARTITION BY group_id) AS zone_sensors,
           count(*) FILTER (gateways = 1) OVER (PARTITION BY member) AS sole_sensors
    FROM (SELECT *, count(*) OVER (PARTITION BY link) AS gateways FROM grouped)"""

RADIO_LINKS = f"""
    SELECT vendor_sensor_id, gateway_id, count(*) AS messages, min(signal) AS min_signal,
           avg(signal) AS mean_signal
    FROM (
        SELECT vendor_sensor_id, gateway_id, lower(data_message_guid),
               max(signal_strength) AS signal
        FROM {_ALL_RECORDS}
        WHERE vendor_sensor_id IS NOT NULL AND gateway_id > 0 AND data_message_guid IS NOT NULL
        GROUP BY ALL)
    GROUP BY ALL"""

RECONCILED_MESSAGES = f"""
    SELECT lower(data_message_guid) AS data_message_guid,
           count(*) FILTER (from_webhook) AS webhook_copies,
           count(*) FILTER (NOT from_webhook) AS history_copies,
           CASE WHEN history_copies = 0 THEN 'webhook_only'
                WHEN webhook_copies = 0 THEN 'history_only'
                WHEN count(DISTINCT [raw_data]) = 1 THEN 'same' ELSE 'different' END AS outcome
    FROM (
        SELECT data_message_guid, raw_data, true AS from_webhook FROM {TYPED_MESSAGES}
        UNION ALL SELECT data_message_guid, raw_data, false FROM {_ALL_RECORDS})
    WHERE data_message_guid IS NOT NULL GROUP BY 1"""

MESSAGE_LOG = f"""
    WITH united AS (
        SELECT *, 'legacy' AS origin, [1, row_id] AS place FROM legacy_messages
        UNION ALL BY NAME
        SELECT *, 'webhook' AS origin, [2, post_id, message_pos] AS place FROM {TYPED_MESSAGES}
        UNION ALL BY NAME
        SELECT *, 'history' AS origin, [3, pull_no, page_id, record_pos] AS place
        FROM ({EXPORTED_RECORDS}))
    SELECT lower(data_message_guid) AS data_message_guid, origin, vendor_sensor_id, message_date,
           raw_data, data_value, data_type, plot_values, plot_labels,
           count(*) OVER (PARTITION BY lower(data_message_guid)) AS copies
    FROM united
    WHERE message_date IS NOT NULL AND regexp_full_match(data_message_guid, {sql.GUID_PATTERN})
    QUALIFY row_number() OVER (PARTITION BY lower(data_message_guid) ORDER BY place) = 1"""
