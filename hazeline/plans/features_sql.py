"""DuckDB SQL equivalents of the feature engineering jobs."""

from hazeline.plans.collection_sql import MERGED_STORE
from hazeline.plans.shared_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURES,
    FEATURES_FROM_READINGS,
    READINGS,
    SPLIT,
    calendar_features,
    clip,
)

UNCAPPED_FEATURES = f"""
WITH {READINGS}
SELECT station_id, ts, aqi, pm2_5, pm10, temperature, humidity, wind_speed, {calendar_features("ts")},
    coalesce(aqi - p, 0) AS aqi_change,
    CASE WHEN p <> 0 THEN {clip("aqi / p - 1", "-10", "10")} WHEN p = 0 AND aqi <> 0 THEN 0 END
    AS aqi_change_rate
FROM (SELECT *, lag(aqi) OVER (PARTITION BY station_id ORDER BY ts) AS p FROM readings)"""

FEATURE_ROWS = f"WITH {FEATURES} SELECT * FROM features"

UPSERTED_FEATURE_ROWS = f"""
WITH readings AS (SELECT * FROM ({MERGED_STORE}) WHERE ts IS NOT NULL), {FEATURES_FROM_READINGS}
SELECT features.*, origin = 'incoming' AS is_new
FROM features JOIN readings USING (station_id, ts)"""

SPLIT_ROWS = (
    f"WITH {SPLIT} SELECT station_id, ts, data_split, aqi, {FEATURE_LIST} FROM split"
)

LABEL_COUNTS = f"""
WITH {SPLIT}
SELECT aqi, count(*) FILTER (data_split = 'train') AS train_rows,
    count(*) FILTER (data_split = 'test') AS test_rows, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (ORDER BY aqi) AS share FROM split) GROUP BY aqi"""

_SCALED = ", ".join(f"""({name} - (SELECT avg({name}) FROM train)) / (
        SELECT CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END FROM train
    ) AS z_{name}""" for name in FEATURE_NAMES)

SCALED_ROWS = f"""
WITH {SPLIT}, train AS (SELECT * FROM split WHERE data_split = 'train')
SELECT station_id, ts, data_split, aqi, {_SCALED} FROM split"""

FUTURE_ROWS = f"""
WITH {FEATURES},
latest AS (SELECT * FROM features QUALIFY ts = max(ts) OVER (PARTITION BY station_id)),
ahead AS (
    SELECT station_id, ts + to_days(days_ahead) AS ts, days_ahead,
        pm2_5, pm10, temperature, humidity, wind_speed
    FROM (SELECT *, unnest([1, 2, 3]) AS days_ahead FROM latest)
)
SELECT *, {calendar_features("ts")}, 0::DOUBLE AS aqi_change, 0::DOUBLE AS aqi_change_rate FROM ahead"""
