"""DuckDB reference queries for the final output of the streaming jobs, used in tests."""

from __future__ import annotations

from sensorloom.plans import sql
from sensorloom.plans.access.sql import BLOCKED_LOGONS
from sensorloom.plans.webhook.sql import (
    IS_FIRST_OCCURRENCE,
    TYPED_MESSAGES,
    USABLE_POSTS,
)

DEDUPLICATED_MESSAGES = f"""
    SELECT lower(data_message_guid) AS data_message_guid, post_id, message_date, sensor_name,
           raw_data, plot_values, plot_labels
    FROM {TYPED_MESSAGES}
    WHERE regexp_full_match(data_message_guid, {sql.GUID_PATTERN}) AND message_date IS NOT NULL
    QUALIFY {IS_FIRST_OCCURRENCE}"""

SENSOR_STATES = f"""
    SELECT vendor_sensor_id, message_date, sensor_name, data_message_guid, sensor_state,
           battery_level, signal_strength, voltage, pending_change
    FROM {TYPED_MESSAGES} WHERE vendor_sensor_id IS NOT NULL AND message_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_sensor_id ORDER BY message_date DESC, post_id DESC,
        message_pos DESC) = 1"""

HOURLY_MEASURANDS = f"""
    WITH firsts AS (
        FROM {TYPED_MESSAGES}
        WHERE network_id = '4100' AND vendor_sensor_id IS NOT NULL AND data_message_guid IS NOT NULL
          AND message_date IS NOT NULL
        QUALIFY {IS_FIRST_OCCURRENCE}),
    pairs AS (
        SELECT vendor_sensor_id, message_date, unnest({sql.split_packed_text("plot_labels")}) AS plot_label,
               unnest({sql.split_packed_text("plot_values")}) AS piece
        FROM firsts)
    SELECT vendor_sensor_id, plot_label, date_trunc('hour', message_date) AS hour_start,
           count(*) AS value_count, min(value) AS min_value, avg(value) AS mean_value,
           max(value) AS max_value
    FROM (SELECT *, {sql.parse_decimal("piece")} AS value FROM pairs)
    WHERE plot_label <> '' AND value IS NOT NULL GROUP BY ALL"""

SILENCE_ALERTS = f"""
    WITH signs AS (
        SELECT DISTINCT doc->>'$.gatewayMessage.gatewayID' AS gateway_id, received_at AS last_seen
        FROM {USABLE_POSTS} WHERE gateway_id IS NOT NULL)
    SELECT *, lead(last_seen) OVER (PARTITION BY gateway_id ORDER BY last_seen) AS resumed_at
    FROM signs
    QUALIFY coalesce(resumed_at, max(last_seen) OVER ()) > last_seen + INTERVAL 3 HOURS"""

HOURLY_WEATHER = f"""
    SELECT device_guid, metric, date_trunc('hour', poll_time) AS hour_start, count(*) AS poll_count,
           avg(value) AS mean_value
    FROM {sql.VALID_POLLS} GROUP BY ALL"""

ATTEMPT_COUNTERS = f"""
    SELECT client_ip, count(*) AS attempts, min(logon_at) AS first_seen, max(logon_at) AS last_seen
    FROM {BLOCKED_LOGONS} GROUP BY ALL"""

TEMPERATURE_PAIRS = f"""
    SELECT reading_id, sensor_id, message_date, i.value AS indoor_temperature, poll_time,
           o.value AS outdoor_temperature
    FROM {sql.NUMERIC_VALUES} i JOIN {sql.SITE_POLLS} o
      ON poll_time BETWEEN message_date - INTERVAL 15 MINUTES AND message_date + INTERVAL 15 MINUTES
    WHERE plot_label = 'Celsius' AND metric = 'temperature'"""
