"""DuckDB SQL equivalents of the AQI jobs."""

from hazeline.plans.shared_sql import (
    READINGS,
    aqi,
    calendar_features,
    health_band,
    melt,
    nan_to_null,
)

INDEX_PER_OBSERVATION = (
    f"SELECT obs_id, station_id, ts, {aqi()} AS aqi FROM observations"
)

TRUNCATED_INDEX = f"""
SELECT *, aqi = 500 AND aqi_truncated < 500 AS rescued
FROM (
    SELECT obs_id, station_id, ts, {aqi()} AS aqi,
        {aqi("(floor(pm2_5 * 10) / 10)", "floor(pm10)")} AS aqi_truncated
    FROM observations
)"""

SUB_INDICES = f"""
WITH amounts AS ({melt("observations", "obs_id, station_id", ("pm2_5", "pm10"))}),
banded AS (
    SELECT obs_id, measure AS pollutant, station_id, {nan_to_null("x")} AS concentration, band_id,
        coalesce(((i_hi - i_lo) / (c_hi - c_lo)) * (x - c_lo) + i_lo, 500) AS sub_index
    FROM amounts LEFT JOIN aqi_breakpoints b
        ON b.pollutant = measure AND x BETWEEN c_lo AND c_hi AND c_lo < c_hi
    QUALIFY row_number() OVER (PARTITION BY obs_id, measure ORDER BY band_id) = 1
)
SELECT *, round(sub_index, 6) = max(round(sub_index, 6)) OVER (PARTITION BY obs_id) AS is_dominant
FROM banded"""

FALLBACK_CAUSES = f"""
WITH {READINGS},
amounts AS ({melt("readings", "station_id", ("pm2_5", "pm10"))}),
placed AS (
    SELECT station_id, measure AS pollutant, CASE WHEN x IS NULL THEN 'missing'
        WHEN EXISTS (FROM aqi_breakpoints b WHERE b.pollutant = measure AND x BETWEEN c_lo AND c_hi)
            THEN 'in_band'
        WHEN x < (SELECT min(c_lo) FROM aqi_breakpoints b WHERE b.pollutant = measure) THEN 'below'
        WHEN x > (SELECT max(c_hi) FROM aqi_breakpoints b WHERE b.pollutant = measure) THEN 'above'
        ELSE 'between' END AS place
    FROM amounts
)
SELECT station_id, pollutant, count(*) AS n_readings,
    count(*) FILTER (place = 'missing') AS n_missing,
    count(*) FILTER (place = 'in_band') AS n_in_band,
    count(*) FILTER (place = 'below') AS n_below, count(*) FILTER (place = 'above') AS n_above,
    count(*) FILTER (place = 'between') AS n_between
FROM placed GROUP BY ALL"""

BAND_SHARES = f"""
WITH {READINGS}
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY station_id) AS share
FROM (SELECT station_id, {health_band("aqi")} AS band, count(*) AS n_readings
      FROM readings GROUP BY ALL)"""

PROVIDER_CROSSTAB = f"""
WITH {READINGS}
SELECT provider_aqi, band, n_readings,
    n_readings / sum(n_readings) OVER (PARTITION BY provider_aqi) AS share, mean_aqi
FROM (SELECT provider_aqi, {health_band("aqi")} AS band,
        count(*) AS n_readings, avg(aqi) AS mean_aqi
      FROM readings WHERE provider_aqi IS NOT NULL GROUP BY ALL)"""

CALENDAR_PROFILE = f"""
WITH {READINGS}, dated AS (SELECT station_id, aqi, {calendar_features("ts")} FROM readings)
SELECT station_id, measure AS feature, x::INT AS feature_value, count(*) AS n_readings,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM ({melt("dated", "station_id, aqi", ("hour", "day", "month", "weekday", "is_weekend"))})
GROUP BY ALL"""
