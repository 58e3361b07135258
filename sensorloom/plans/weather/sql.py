"""DuckDB reference queries that compute the expected results for the weather job tests."""

from __future__ import annotations

from sensorloom.plans import sql
from sensorloom.settings import WEATHER_METRICS

_METRICS = list(WEATHER_METRICS)
_METRIC_MEANS = ", ".join(
    f"avg(value) FILTER (metric = '{name}') AS {name}" for name in _METRICS
)

HOURLY_WIDE = f"""
    WITH polls AS (
        SELECT *, date_trunc('hour', poll_time) AS hour_start FROM {sql.PARSED_POLLS}
        WHERE metric IN {_METRICS} AND poll_time >= '2021-03-01' AND poll_time < '2021-09-08'),
    spans AS (
        SELECT device_guid,
               unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM polls GROUP BY device_guid, metric)
    SELECT device_guid, hour_start, {_METRIC_MEANS}
    FROM (SELECT DISTINCT * FROM spans) LEFT JOIN polls USING (device_guid, hour_start)
    GROUP BY ALL"""

HOURLY_MEANS_AFTER_MERGE = f"""
    SELECT device_guid, metric, date_trunc('hour', poll_time) AS hour_start, count(*) AS poll_count,
           avg(value) AS mean_value,
           CASE WHEN max(request_day) < '2021-09-07' THEN 'kept'
                WHEN min(request_day) >= '2021-09-07' THEN 'inserted'
                    ELSE 'updated' END AS merge_action
    FROM {sql.VALID_POLLS} GROUP BY ALL"""

REQUEST_COVERAGE = f"""
    WITH days AS (
        SELECT device_guid,
               unnest(generate_series(min(request_day), max(request_day), INTERVAL 1 DAY))::DATE
                   AS request_day
        FROM weather_polls GROUP BY device_guid)
    SELECT device_guid, metric, request_day, count(rec_id) AS polls,
           count(value) FILTER (poll_time::DATE = request_day) AS usable_polls, polls = 0 AS missing
    FROM (SELECT *, unnest({_METRICS}) AS metric FROM days)
    LEFT JOIN {sql.PARSED_POLLS} USING (device_guid, metric, request_day)
    GROUP BY device_guid, metric, request_day"""

DAILY_SUMMARY = f"""
    SELECT * EXCLUDE (east, north),
           CASE WHEN sqrt(east * east + north * north) >= 0.000001
                THEN (round(degrees(atan2(east, north)), 9) + 360) % 360 END AS wind_direction
    FROM (
        SELECT device_guid, poll_time::DATE AS poll_day, count(*) AS poll_count,
               min(value) FILTER (metric = 'temperature') AS min_temperature,
               avg(value) FILTER (metric = 'temperature') AS mean_temperature,
               max(value) FILTER (metric = 'temperature') AS max_temperature,
               sum(value) FILTER (metric = 'rainfall') AS total_rainfall,
               max(value) FILTER (metric = 'wind_speed') AS max_wind_speed,
               avg(sin(radians(value))) FILTER (metric = 'wind_direction') AS east,
               avg(cos(radians(value))) FILTER (metric = 'wind_direction') AS north
        FROM (SELECT DISTINCT device_guid, metric, poll_time, value FROM {sql.VALID_POLLS})
        GROUP BY ALL)"""

GAP_FILLED_HOURS = f"""
    WITH means AS (
        SELECT device_guid, metric, date_trunc('hour', poll_time) AS hour_start,
               avg(value) AS hourly_value
        FROM {sql.VALID_POLLS} WHERE metric <> 'wind_direction' GROUP BY ALL),
    gaps AS (
        SELECT *, lead(hourly_value) OVER series AS next_value,
               date_diff('hour', hour_start, lead(hour_start) OVER series) AS hours
        FROM means WINDOW series AS (PARTITION BY device_guid, metric ORDER BY hour_start))
    SELECT *, false AS filled FROM means
    UNION ALL
    SELECT device_guid, metric, hour_start + to_hours(step),
           (hourly_value * (hours - step) + next_value * step) / hours, true
    FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours <= 7)"""
