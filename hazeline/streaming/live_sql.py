"""DuckDB reference queries for the final output of the enrichment streams."""

from hazeline.plans.shared_sql import FEED, changes, health_status

READINGS_WITH_ADVICE = f"""
WITH {FEED}, rated AS (SELECT *, {health_status("aqi")} AS health_status FROM feed)
SELECT reading_id, station_id, ts, aqi, health_status,
    CASE WHEN recommendations IS NOT NULL THEN coalesce(array_to_string(recommendations, '; '), '')
    END AS advice
FROM rated LEFT JOIN health_advice USING (health_status)"""

LIVE_CHANGES = f"""
WITH {FEED},
arrivals AS (
    SELECT reading_id, station_id, ts, aqi, coalesce(ts <= max(ts) OVER (
        PARTITION BY station_id ORDER BY received_at, reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
    FROM (SELECT DISTINCT * FROM feed WHERE ts IS NOT NULL)
)
SELECT * EXCLUDE (p), {changes("aqi", "p")}
FROM (SELECT *, lag(aqi) OVER (PARTITION BY station_id ORDER BY ts) AS p
      FROM arrivals WHERE NOT is_late)
UNION ALL SELECT *, NULL, NULL FROM arrivals WHERE is_late"""
