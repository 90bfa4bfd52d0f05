"""DuckDB reference queries for the data quality jobs."""

from hazeline.plans.shared_sql import CLEAN_MEASURES, MEASURES, READINGS

NUMBERED_READINGS = f"""
WITH {READINGS}
SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS seq_no, obs_id,
    {MEASURES}
FROM readings"""

DUPLICATE_COUNTS = f"""
WITH raw AS (SELECT station_id, ts, {CLEAN_MEASURES} FROM observations),
versions AS (SELECT DISTINCT * FROM raw)
SELECT station_id, count(*) AS n_rows, count(*) - count(ts) AS no_ts,
    count(*) - (SELECT count(*) FROM versions v WHERE v.station_id = r.station_id) AS extra_copies,
    (SELECT count(ts) FROM (SELECT ts FROM raw o WHERE o.station_id = r.station_id
        GROUP BY ts HAVING count(*) > 1)) AS repeated_times,
    (SELECT count(ts) FROM (SELECT ts FROM versions v WHERE v.station_id = r.station_id
        GROUP BY ts HAVING count(*) > 1)) AS conflicting_times
FROM raw r GROUP BY station_id"""

OUTAGES = """
SELECT station_id, last_before, ts AS first_after,
    len(range(last_before + INTERVAL 5 HOUR, ts, INTERVAL 5 HOUR)) AS missing_slots
FROM (
    SELECT *, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS last_before
    FROM (SELECT DISTINCT station_id, ts FROM observations WHERE ts IS NOT NULL)
)
WHERE ts > last_before + INTERVAL 5 HOUR"""
