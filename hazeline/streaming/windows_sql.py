"""DuckDB reference queries for the final output of the windowed streams."""

from hazeline.plans.shared_sql import FEED, READINGS, WEATHER_MEANS, period_start

FIVE_HOUR_SUMMARY = f"""
WITH {FEED}
SELECT station_id, window_start, window_start + INTERVAL 5 HOUR AS window_end,
    count(*) AS n_readings, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi, max(aqi) AS max_aqi
FROM (SELECT DISTINCT *, {period_start("ts", 5)} AS window_start FROM feed WHERE ts IS NOT NULL)
GROUP BY station_id, window_start"""

SLIDING_MEANS = f"""
WITH {READINGS},
placed AS (
    SELECT *, {period_start("ts", 5)} - to_hours(5 * back) AS window_start
    FROM (SELECT *, unnest(range(16)) AS back FROM readings)
)
SELECT station_id, window_start, window_start + INTERVAL 72 HOUR AS window_end,
    count(*) AS n_readings, {WEATHER_MEANS}
FROM placed WHERE ts < window_start + INTERVAL 72 HOUR GROUP BY station_id, window_start"""
