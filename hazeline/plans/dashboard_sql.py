"""DuckDB SQL equivalents of the dashboard jobs."""

from hazeline.plans.shared_sql import (
    READINGS,
    health_band,
    health_status,
    try_parse_timestamp,
)

_LATEST_FORECAST_LINES = f"""
latest_files AS (
    SELECT * REPLACE ({try_parse_timestamp("forecast_date", fraction=True)} AS forecast_date)
    FROM published_forecasts QUALIFY issued_at = max(issued_at) OVER (PARTITION BY station_id)
),
current_lines AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line_id)::INT AS card_no
    FROM latest_files
    QUALIFY bool_and(forecast_date IS NOT NULL AND day_name IS NOT NULL AND aqi_min IS NOT NULL
        AND aqi_max IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
        AND wind_speed IS NOT NULL) OVER (PARTITION BY station_id)
)"""

_LATEST = f"""{READINGS},
latest AS (
    SELECT station_id, ts, aqi,
        coalesce(aqi - lag(aqi) OVER (PARTITION BY station_id ORDER BY ts), 0) AS aqi_change
    FROM readings QUALIFY ts = max(ts) OVER (PARTITION BY station_id)
)"""

CURRENT_TILES = f"""
WITH {_LATEST_FORECAST_LINES},
tiles AS (
    SELECT s.station_id, station_name, card_no IS NOT NULL AS has_forecast,
        coalesce(trunc((aqi_min::BIGINT + aqi_max) / 2), 0)::INT AS current_aqi,
        coalesce(temperature, 0) AS temperature, coalesce(humidity, 0) AS humidity,
        coalesce(wind_speed, 0) AS wind_speed, {health_status("current_aqi")} AS health_status
    FROM stations s LEFT JOIN current_lines c ON s.station_id = c.station_id AND card_no = 1
)
SELECT tiles.*, recommendations FROM tiles LEFT JOIN health_advice USING (health_status)"""

FORECAST_CARDS = f"""
WITH {_LATEST_FORECAST_LINES}
SELECT station_id, card_no, card_no = 1 AS is_highlighted, day_name, forecast_date,
    strftime(forecast_date, '%b %d, %Y') AS date_label, aqi_min, aqi_max
FROM current_lines WHERE card_no <= 3"""

STATION_STATUS = f"""
WITH {_LATEST}
SELECT station_id, station_name, ts, aqi, aqi_change, {health_band("aqi")} AS band,
    strftime(ts, '%I:%M %p') AS time_label
FROM stations LEFT JOIN latest USING (station_id)"""

HEALTH_TIPS = f"""
WITH {_LATEST}
SELECT station_id, generate_subscripts(recommendations, 1)::INT AS tip_no, ts, aqi, health_status,
    unnest(recommendations) AS tip
FROM latest JOIN health_advice ON health_status = {health_status("aqi")}"""
