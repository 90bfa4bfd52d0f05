"""DuckDB reference queries for the final output of the ingestion streams."""

from hazeline.plans.collection_sql import MERGED_STORE
from hazeline.plans.shared_sql import MEASURES

APPENDED_RECORDS = f"""
SELECT source_id AS record_id, station_id, ts, {MEASURES}
FROM ({MERGED_STORE}) WHERE origin = 'incoming'"""

RESUME_MARKS = """
SELECT station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS mark,
    max(ts) + INTERVAL 5 HOUR AS next_slot
FROM observations GROUP BY station_id"""
