"""DuckDB reference queries that give the expected results of the analytics reports in tests."""

from __future__ import annotations

from sensorloom.plans import sql

_POINTS = f"""(
    SELECT sensor_id, plot_label, message_date, max(value) AS value
    FROM {sql.NUMERIC_VALUES} GROUP BY ALL)"""

_SERIES_WINDOW = "(PARTITION BY sensor_id, plot_label ORDER BY message_date)"

_HOURLY_VALUES = f"""(
    SELECT *, date_trunc('hour', message_date) AS hour_start FROM {sql.DISTINCT_VALUES})"""

HOURLY_MEANS = f"""(
    SELECT sensor_id, plot_label, hour_start, count(*) AS value_count, avg(value) AS mean_value
    FROM {_HOURLY_VALUES} GROUP BY ALL)"""

SITE_WEATHER = f"""(
    SELECT date_trunc('hour', poll_time) AS hour_start,
           avg(value) FILTER (metric = 'temperature') AS outdoor_temperature,
           avg(value) FILTER (metric = 'humidity') AS outdoor_humidity,
           avg(value) FILTER (metric = 'solar') AS solar
    FROM {sql.SITE_POLLS} GROUP BY ALL)"""


def _with_run_ids(points_sql: str, state_column: str) -> str:
    return f"""(
    SELECT *, count(*) FILTER (starts) OVER {_SERIES_WINDOW} AS run
    FROM (
        SELECT *, {state_column} IS DISTINCT FROM lag({state_column}) OVER {_SERIES_WINDOW} AS starts,
               lead(message_date) OVER {_SERIES_WINDOW} AS next_date
        FROM {points_sql}))"""


RESAMPLED_HOURS = f"""
    WITH grid AS (
        SELECT sensor_id, plot_label,
               unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM {HOURLY_MEANS} GROUP BY sensor_id, plot_label)
    SELECT * REPLACE (coalesce(value_count, 0) AS value_count)
    FROM grid LEFT JOIN {HOURLY_MEANS} USING (sensor_id, plot_label, hour_start)"""

DAILY_ROLLUP = f"""
    SELECT ['sensor', 'network', NULL, 'all'][grouping(network_id, sensor_id) + 1] AS rollup_level,
           plot_label, message_date::DATE AS reading_day, network_id, sensor_id,
           count(DISTINCT sensor_id) AS sensor_count, count(*) AS value_count,
           min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
    FROM {sql.DISTINCT_VALUES} JOIN sensors USING (sensor_id)
    GROUP BY plot_label, reading_day, ROLLUP (network_id, sensor_id)"""

MESSAGE_QUANTITIES = f"""
    FROM (
        SELECT data_message_guid, sensor_id, message_date, plot_label, value
        FROM {sql.NUMERIC_VALUES})
    PIVOT (max(value) FOR plot_label IN (
        'Humidity' AS humidity, 'Celsius' AS celsius, 'DewPoint' AS dew_point,
        'GramsPerKilogram' AS grams_per_kilogram, 'Lux' AS lux, 'Light' AS light,
        'Motion' AS motion, 'PM1' AS pm1, 'PM2.5' AS pm2_5, 'PM10' AS pm10, 'CO2' AS co2,
        'CO2TimeWeightedAvera' AS co2_average, 'AirVelocity' AS air_velocity))
    WHERE coalesce(humidity, celsius, dew_point, grams_per_kilogram, lux, light, motion, pm1, pm2_5,
                   pm10, co2, co2_average, air_velocity) IS NOT NULL"""

_CLASSIFIED_HUMIDITY = f"""(
    SELECT *, CASE WHEN value < 40 THEN 'low' WHEN value > 60 THEN 'high' ELSE 'inside' END AS side
    FROM {_POINTS} WHERE plot_label = 'Humidity')"""

HUMIDITY_EXCURSIONS = f"""
    SELECT sensor_id, min(message_date) AS first_time, max(message_date) AS last_time,
           last(next_date ORDER BY message_date) AS ended_at, side, count(*) AS point_count,
           CASE side WHEN 'low' THEN min(value) ELSE max(value) END AS extreme_value
    FROM {_with_run_ids(_CLASSIFIED_HUMIDITY, "side")} WHERE side <> 'inside' GROUP BY sensor_id, run, side"""

ROLLING_HUMIDITY = f"""
    SELECT DISTINCT ON (sensor_id, hour_start) sensor_id, hour_start,
           count(*) OVER period AS value_count,
           (count(DISTINCT hour_start) OVER period)::INTEGER AS hours_covered,
           min(value) OVER period AS min_value, max(value) OVER period AS max_value,
           avg(value) OVER period AS mean_value
    FROM {_HOURLY_VALUES} WHERE plot_label = 'Humidity'
    WINDOW period AS (
        PARTITION BY sensor_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)"""

_VALUE_DURATIONS = f"""(
    WITH spans AS (
        SELECT *, least(next_date, message_date + INTERVAL 2 HOURS) AS held_until
        FROM (SELECT *, lead(message_date) OVER {_SERIES_WINDOW} AS next_date FROM {_POINTS})
        WHERE next_date IS NOT NULL)
    SELECT sensor_id, plot_label, value, day::DATE AS reading_day,
           date_diff('microsecond', greatest(message_date, day),
                     least(held_until, day + INTERVAL 1 DAY)) / 3600e6 AS hours
    FROM (
        SELECT *,
               unnest(generate_series(message_date::DATE, held_until::DATE, INTERVAL 1 DAY)) AS day
        FROM spans)
    WHERE hours > 0)"""

DAILY_LIGHT_EXPOSURE = f"""
    SELECT *, sum(lux_hours) OVER (PARTITION BY sensor_id ORDER BY reading_day) AS total_lux_hours
    FROM (
        SELECT sensor_id, reading_day, sum(hours) AS covered_hours, sum(value * hours) AS lux_hours
        FROM {_VALUE_DURATIONS} WHERE plot_label = 'Lux' GROUP BY ALL)"""

DAILY_CO2_EXPOSURE = f"""
    SELECT sensor_id, reading_day, sum(hours) AS covered_hours,
           weighted_avg(value, hours) AS mean_ppm, max(value) AS peak_ppm,
           coalesce(sum(hours) FILTER (value > 1000), 0) AS stuffy_hours,
           coalesce(sum(hours) FILTER (value > 1500), 0) AS poor_hours
    FROM {_VALUE_DURATIONS} WHERE plot_label = 'CO2' GROUP BY sensor_id, reading_day"""

MOTION_SESSIONS = f"""
    WITH detections AS (
        SELECT DISTINCT sensor_id, plot_label, message_date
        FROM readings JOIN plot_labels USING (plot_label_id)
        WHERE plot_label = 'Motion' AND plot_value = '1'),
    marked AS (
        SELECT *, message_date >= lag(message_date) OVER {_SERIES_WINDOW} + INTERVAL 45 MINUTES AS starts
        FROM detections)
    SELECT sensor_id, min(message_date) AS session_start, max(message_date) AS session_end,
           count(*) AS detections
    FROM (SELECT *, count(*) FILTER (starts) OVER {_SERIES_WINDOW} AS run FROM marked)
    GROUP BY sensor_id, run"""

DAILY_HEALTH = f"""
    SELECT sensor_id, message_date::DATE AS reading_day, count(*) AS messages,
           count(*) FILTER (pending) AS pending_messages, min(battery) AS min_battery,
           min(volts) AS min_voltage, avg(signal) AS mean_signal
    FROM (
        SELECT sensor_id, data_message_guid, message_date, bool_or(pending_change) AS pending,
               max(battery_level) AS battery, max(voltage) AS volts, max(signal_strength) AS signal
        FROM {sql.MATCHED_STATUS} GROUP BY ALL)
    GROUP BY ALL"""

OUTAGES = """
    WITH times AS (
        SELECT DISTINCT sensor_id, date_trunc('second', message_date) AS time FROM readings),
    gaps AS (
        SELECT sensor_id, time AS last_before,
               lead(time) OVER (PARTITION BY sensor_id ORDER BY time) AS first_after,
               date_diff('second', last_before, first_after) AS gap_seconds
        FROM times QUALIFY first_after IS NOT NULL),
    usual AS (
        SELECT sensor_id, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_seconds
        FROM gaps GROUP BY ALL)
    FROM gaps JOIN usual USING (sensor_id) WHERE gap_seconds > greatest(3 * usual_seconds, 3600)"""

STUCK_RUNS = f"""
    SELECT sensor_id, plot_label, min(message_date) AS first_time, max(message_date) AS last_time,
           count(*) AS point_count, min(value) AS stuck_value
    FROM {_with_run_ids(_POINTS, "value")} WHERE plot_label IN ('Celsius', 'Humidity')
    GROUP BY sensor_id, plot_label, run HAVING count(*) >= 6"""

OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(value) OVER (PARTITION BY sensor_id, plot_label) AS median_value
        FROM {sql.DISTINCT_VALUES})
    SELECT reading_id, sensor_id, plot_label, message_date, value AS reading_value, median_value,
           (value - median_value) / (1.4826 * nullif(
               median(abs(value - median_value)) OVER (PARTITION BY sensor_id, plot_label), 0)
           ) AS score
    FROM centred QUALIFY abs(score) > 3.5"""

INDOOR_OUTDOOR_HOURLY = f"""
    FROM (
        SELECT sensor_id, hour_start,
               avg(value) FILTER (plot_label = 'Celsius') AS indoor_temperature,
               avg(value) FILTER (plot_label = 'Humidity') AS indoor_humidity
        FROM {_HOURLY_VALUES} WHERE plot_label IN ('Celsius', 'Humidity') GROUP BY ALL)
    LEFT JOIN {SITE_WEATHER} USING (hour_start)"""

DAILY_CONDENSATION_RISK = f"""
    SELECT sensor_id, hour_start::DATE AS reading_day, count(*) AS covered_hours,
           count(*) FILTER (margin <= 0) AS risk_hours, min(margin) AS min_margin
    FROM (
        SELECT sensor_id, hour_start,
               round((avg(value) FILTER (plot_label = 'Celsius') + max(outdoor_temperature)) / 2
                     - avg(value) FILTER (plot_label = 'DewPoint'), 9) AS margin
        FROM {_HOURLY_VALUES} JOIN {SITE_WEATHER} USING (hour_start) GROUP BY ALL)
    WHERE margin IS NOT NULL GROUP BY ALL"""

LAGGED_CORRELATIONS = f"""
    SELECT sensor_id, date_diff('hour', w.hour_start, i.hour_start)::INTEGER AS lag_hours,
           count(*) AS pair_count,
           CASE WHEN max(mean_value) - min(mean_value) >= 0.000001
                 AND max(outdoor_temperature) - min(outdoor_temperature) >= 0.000001
                THEN corr(mean_value, outdoor_temperature) END AS correlation
    FROM {HOURLY_MEANS} i
    JOIN {SITE_WEATHER} w ON w.hour_start BETWEEN i.hour_start - INTERVAL 12 HOURS AND i.hour_start
    WHERE plot_label = 'Celsius' AND outdoor_temperature IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 3"""

LATEST_OUTDOOR_TEMPERATURES = f"""
    WITH polls AS (
        SELECT poll_time AS stamp, max(value) AS value
        FROM {sql.SITE_POLLS} WHERE metric = 'temperature' GROUP BY ALL)
    SELECT reading_id, sensor_id, message_date,
           CASE WHEN stamp >= message_date - INTERVAL 2 HOURS THEN stamp END AS poll_time,
           CASE WHEN poll_time IS NOT NULL THEN value END AS outdoor_temperature
    FROM readings ASOF LEFT JOIN polls ON message_date >= stamp"""
