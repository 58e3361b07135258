"""DuckDB SQL reference implementations of the least-squares models, used by the tests."""

from __future__ import annotations

from sensorloom.plans import sql
from sensorloom.plans.analytics.sql import HOURLY_MEANS, SITE_WEATHER

TEMPERATURE_FITS = f"""
    WITH cases AS (
        SELECT sensor_id, mean_value AS y, outdoor_temperature AS t, solar AS s,
               hour_start < '2021-09-07' AS trains
        FROM {HOURLY_MEANS} JOIN {SITE_WEATHER} USING (hour_start)
        WHERE plot_label = 'Celsius' AND t IS NOT NULL AND s IS NOT NULL),
    fits AS (
        SELECT sensor_id, var_pop(t) * var_pop(s) - covar_pop(t, s) ** 2 AS determinant,
               (covar_pop(t, y) * var_pop(s) - covar_pop(s, y) * covar_pop(t, s)) / determinant
                   AS temperature_weight,
               (covar_pop(s, y) * var_pop(t) - covar_pop(t, y) * covar_pop(t, s)) / determinant
                   AS solar_weight,
               avg(y) - temperature_weight * avg(t) - solar_weight * avg(s) AS intercept
        FROM cases WHERE trains GROUP BY sensor_id
        HAVING count(*) >= 12 AND max(t) > min(t) AND max(s) > min(s) AND abs(corr(t, s)) < 0.999)
    SELECT sensor_id, count(*) FILTER (trains) AS train_hours,
           count(*) FILTER (NOT trains) AS test_hours,
           intercept, temperature_weight, solar_weight,
           sqrt(avg((y - intercept - temperature_weight * t - solar_weight * s) ** 2)
                FILTER (NOT trains)) AS test_rmse
    FROM cases JOIN fits USING (sensor_id) GROUP BY ALL"""

BATTERY_FORECASTS = f"""
    WITH levels AS (
        SELECT sensor_id, message_date, max(battery_level)::DOUBLE AS level
        FROM {sql.MATCHED_STATUS} WHERE battery_level IS NOT NULL GROUP BY ALL),
    rises AS (
        SELECT *, level - lag(level) OVER (PARTITION BY sensor_id ORDER BY message_date) AS rise
        FROM levels),
    current_battery AS (
        SELECT *,
               epoch(message_date - max(message_date) OVER (PARTITION BY sensor_id)) / 86400 AS day
        FROM rises
        QUALIFY message_date >= max(message_date) FILTER (rise IS NULL OR rise > 20)
                                OVER (PARTITION BY sensor_id))
    SELECT sensor_id, count(*) AS point_count, min(message_date) AS fitted_from,
           CASE WHEN min(level) = max(level) THEN 0
               ELSE -regr_slope(level, day) END AS drain_per_day,
           CASE WHEN drain_per_day > 0.001
                THEN greatest(regr_intercept(level, day), 0) / drain_per_day END AS days_left
    FROM current_battery GROUP BY sensor_id HAVING count(*) >= 10"""
