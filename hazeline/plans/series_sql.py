"""DuckDB reference queries for the time-series jobs."""

from hazeline.plans.shared_sql import READINGS, WEATHER_MEANS, changes, finite

SERIES_ENDS = f"""
WITH {READINGS}
SELECT station_id, side, row_number() OVER (
    PARTITION BY station_id, side ORDER BY direction * epoch_us(ts))::INT AS place,
    ts, pm2_5, pm10, aqi
FROM (SELECT *, unnest(['head', 'tail']) AS side, unnest([1, -1]) AS direction FROM readings)
QUALIFY place <= 5"""

RECENT_WEATHER = f"""
WITH {READINGS}
SELECT station_id, span, max(ts) AS last_ts, count(*) AS n_readings, {WEATHER_MEANS}
FROM (
    SELECT *, 'last_3_days' AS span FROM readings
    QUALIFY ts > max(ts) OVER (PARTITION BY station_id) - INTERVAL 72 HOUR
    UNION ALL
    SELECT *, 'last_3_readings' FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) <= 3
)
GROUP BY ALL"""

ROLLING_MEANS = f"""
WITH {READINGS}
SELECT station_id, ts, count(*) OVER span AS n_readings, avg(aqi) OVER span AS mean_aqi,
    avg({finite("temperature")}) OVER span AS mean_temperature,
    avg(humidity) OVER span AS mean_humidity,
    avg({finite("wind_speed")}) OVER span AS mean_wind_speed
FROM readings
WINDOW span AS (
    PARTITION BY station_id ORDER BY epoch_us(ts)
    RANGE BETWEEN 259199999999 PRECEDING AND CURRENT ROW
)"""

NETWORK_SERIES = f"""
WITH {READINGS}
SELECT ts, n_stations, worst_aqi, {changes("worst_aqi", "p")}
FROM (
    SELECT ts, count(*) AS n_stations, max(aqi) AS worst_aqi, lag(max(aqi)) OVER (ORDER BY ts) AS p
    FROM readings GROUP BY ts
)"""
