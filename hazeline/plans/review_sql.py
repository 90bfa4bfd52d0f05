"""DuckDB reference query for the post-ingestion store review, built from the reports it summarises."""

from hazeline.plans.collection_sql import COLLECTED_RECORDS, HIGH_WATER_MARKS
from hazeline.plans.dashboard_sql import STATION_STATUS
from hazeline.plans.evaluation_sql import FORECAST_ACCURACY
from hazeline.plans.outliers_sql import OUTLIER_COUNTS
from hazeline.plans.profiling_sql import STATION_STATISTICS
from hazeline.plans.quality_sql import OUTAGES
from hazeline.plans.shared_sql import MEASURES


def _query_merged_store(query: str) -> str:
    return f"(WITH observations AS (FROM grown) FROM ({query}))"


def _station_total(column: str, table: str) -> str:
    subquery = f"SELECT sum({column}) FROM {table} WHERE station_id = marked.station_id"
    return f"coalesce(({subquery}), 0)::BIGINT AS {column}"


STORE_REVIEW = f"""
WITH grown AS MATERIALIZED (
    FROM (
        SELECT 0 AS turn, obs_id, station_id, ts, {MEASURES} FROM observations
        UNION ALL SELECT 1, 0, station_id, ts, {MEASURES} FROM ({COLLECTED_RECORDS})
        UNION ALL SELECT 2, record_id, station_id, ts, {MEASURES} FROM incoming_records
    )
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY turn, obs_id) = 1
),
sources AS (
    SELECT station_id, (turn = 0)::INT AS n_initial, (turn = 1)::INT AS n_collected,
        (turn = 2)::INT AS n_queued
    FROM grown
),
marked AS {_query_merged_store(HIGH_WATER_MARKS)}, outages AS {_query_merged_store(OUTAGES)},
statuses AS {_query_merged_store(STATION_STATUS)}, described AS {_query_merged_store(STATION_STATISTICS)},
outlying AS {_query_merged_store(OUTLIER_COUNTS)}, accuracy AS {_query_merged_store(FORECAST_ACCURACY)}
SELECT station_id, {_station_total("n_initial", "sources")}, {_station_total("n_collected", "sources")},
    {_station_total("n_queued", "sources")}, mark, due_slots, {_station_total("missing_slots", "outages")},
    aqi AS latest_aqi, band, mean AS mean_aqi, median AS median_aqi,
    {_station_total("n_missing", "described")}, {_station_total("n_outliers", "outlying")},
    {_station_total("n_scored", "accuracy")}, {_station_total("n_hits", "accuracy")}
FROM marked JOIN statuses USING (station_id)
LEFT JOIN (FROM described WHERE measure = 'aqi') USING (station_id)"""
