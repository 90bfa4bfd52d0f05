"""DuckDB reference queries for the outlier jobs."""

from hazeline.plans.shared_sql import (
    CAPPED,
    READINGS,
    SIX_MEASURES,
    finite,
    round_half_even,
    lower_fence,
    melt,
    upper_fence,
)

_CAPPED_MEASURES = ("temperature", "wind_speed", "pm2_5", "pm10")

OUTLIER_COUNTS = f"""
WITH {READINGS}, cells AS ({melt("readings", "station_id", SIX_MEASURES)}),
fences AS (
    SELECT station_id, measure, {lower_fence("x")} AS lower_fence, {upper_fence("x")} AS upper_fence
    FROM cells GROUP BY station_id, measure
)
SELECT station_id, measure, count(x) AS n_values, lower_fence, upper_fence,
    count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_outliers
FROM cells JOIN fences USING (station_id, measure) GROUP BY ALL"""

_CAPPED_COUNT = " + ".join(
    f"(c.{name} IS DISTINCT FROM r.{name})::INT" for name in _CAPPED_MEASURES
)

CAPPED_READINGS = f"""
WITH {READINGS}, {CAPPED}
SELECT c.* EXCLUDE (aqi), r.aqi AS aqi_before, c.aqi, {_CAPPED_COUNT} AS n_capped
FROM capped c JOIN readings r USING (station_id, ts)"""

_AUDIT_METRICS = ", ".join(
    f"CASE WHEN measure LIKE 'pm%' THEN {name} ELSE {round_half_even(name, 100)} END AS {name}"
    for name in (
        "before_min",
        "before_max",
        "after_min",
        "after_max",
        "lower_cap",
        "upper_cap",
    )
)

CAPPING_AUDIT = f"""
WITH {READINGS}, {CAPPED},
earlier AS (
    SELECT station_id, measure, min(x) AS before_min, max(x) AS before_max,
        CASE WHEN measure LIKE 'pm%' THEN 0 ELSE {lower_fence("x")} END AS lower_cap,
        CASE measure WHEN 'pm2_5' THEN 500.4 WHEN 'pm10' THEN 604 ELSE {upper_fence("x")} END
        AS upper_cap
    FROM ({melt("readings", "station_id", _CAPPED_MEASURES)}) GROUP BY station_id, measure
),
later AS (
    SELECT station_id, measure, min(x) AS after_min, max(x) AS after_max
    FROM ({melt("capped", "station_id", _CAPPED_MEASURES)}) GROUP BY station_id, measure
)
SELECT station_id, measure, {_AUDIT_METRICS} FROM earlier JOIN later USING (station_id, measure)"""

BOX_PLOTS = f"""
WITH {READINGS}, {CAPPED},
cells AS (
    SELECT station_id, stage, measure, {finite("x")} AS x
    FROM ({melt("readings", "station_id, 'before' AS stage", SIX_MEASURES)}
          UNION ALL {melt("capped", "station_id, 'after' AS stage", SIX_MEASURES)})
),
fences AS (
    SELECT station_id, stage, measure, {lower_fence("x")} AS low, {upper_fence("x")} AS high
    FROM cells GROUP BY station_id, stage, measure
)
SELECT station_id, stage, measure, count(x) AS n_values,
    min(x) FILTER (x BETWEEN low AND high) AS whisker_low, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN low AND high) AS n_fliers
FROM cells JOIN fences USING (station_id, stage, measure) GROUP BY ALL"""
