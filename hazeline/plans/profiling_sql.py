"""DuckDB reference queries for the profiling jobs."""

from hazeline.plans.features_sql import UNCAPPED_FEATURES
from hazeline.plans.shared_sql import (
    FEATURE_NAMES,
    READINGS,
    SIX_MEASURES,
    aqi,
    finite,
    melt,
    summary_statistics,
)

_OBSERVATIONS_WITH_AQI = f"indexed AS (SELECT *, {aqi()} AS aqi FROM observations)"

_FEATURE_VALUES = f"""
uncapped AS ({UNCAPPED_FEATURES}),
cells AS ({melt("uncapped", "station_id, ts", ["aqi", *FEATURE_NAMES])}),
pairs AS (
    SELECT station_id, a.measure AS feature_a, b.measure AS feature_b,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN a.x END AS u,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN b.x END AS v
    FROM cells a JOIN cells b USING (station_id, ts)
)"""
_PEARSON = "CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END"

NETWORK_PROFILE = f"""
WITH {_OBSERVATIONS_WITH_AQI}
SELECT measure, count(*) AS n_rows, count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing,
    count(*) FILTER (isinf(x)) AS n_infinite, count(*) FILTER (isfinite(x)) AS n_finite,
    {summary_statistics(finite("x"))}
FROM ({melt("indexed", "obs_id", SIX_MEASURES)}) GROUP BY measure"""

STATION_STATISTICS = f"""
WITH {READINGS}
SELECT station_id, measure, count(*) - count(x) AS n_missing,
    count(*) FILTER (isfinite(x)) AS n_finite, {summary_statistics(finite("x"))}
FROM ({melt("readings", "station_id", SIX_MEASURES)}) GROUP BY station_id, measure"""

VALUE_FREQUENCIES = f"""
WITH {_OBSERVATIONS_WITH_AQI}
SELECT measure, x + 0 AS measure_value, count(*) AS n_rows,
    row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, x) AS frequency_rank
FROM ({melt("indexed", "obs_id", ("aqi", "pm2_5", "pm10"))})
WHERE NOT isnan(x) GROUP BY measure, x"""

CORRELATION_MATRIX = f"""
WITH {_FEATURE_VALUES}
SELECT feature_a, feature_b, count(u) AS n_pairs, {_PEARSON} AS correlation
FROM pairs GROUP BY feature_a, feature_b"""

TOP_CORRELATIONS = f"""
WITH {_FEATURE_VALUES}
SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(r, 6) DESC, feature)::INT AS place,
    feature, n_pairs, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation
FROM (SELECT station_id, feature_b AS feature, count(u) AS n_pairs, {_PEARSON} AS r
      FROM pairs WHERE feature_a = 'aqi' GROUP BY station_id, feature_b)
WHERE r IS NOT NULL QUALIFY place <= 10"""
