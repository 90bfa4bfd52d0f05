"""DuckDB SQL equivalents of the hourly feed jobs."""

from hazeline.plans.shared_sql import FEED, period_start

SLOT_SAMPLES = f"""
WITH {FEED}
SELECT station_id, {period_start("ts", 5)} AS slot, reading_id, ts, provider_aqi, pm2_5, pm10
FROM feed WHERE ts < slot + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY ts, reading_id) = 1"""

INTERVAL_REPEATS = f"""
WITH {FEED},
hours AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, aqi FROM feed WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, hour_start ORDER BY ts, reading_id) = 1
)
SELECT a.station_id, lag_hours, count(*) AS n_pairs, count(*) FILTER (a.aqi = b.aqi) AS n_same,
    n_same / n_pairs AS same_share, avg(abs(a.aqi - b.aqi)) AS mean_abs_change
FROM (SELECT *, unnest([1, 5, 24]) AS lag_hours FROM hours) a
JOIN hours b ON a.station_id = b.station_id AND b.hour_start = a.hour_start - to_hours(lag_hours)
GROUP BY a.station_id, lag_hours"""

HOURLY_TREND = f"""
WITH {FEED},
hours AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
        avg(aqi) AS mean_aqi
    FROM (SELECT * FROM feed WHERE ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id) = 1)
    GROUP BY station_id, hour_start
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY hour_start DESC) <= 7
)
SELECT station_id, hour_start,
    row_number() OVER (PARTITION BY station_id ORDER BY hour_start)::INT AS point_no,
    n_readings, mean_aqi, strftime(hour_start, '%I:%M %p') AS time_label
FROM hours"""
