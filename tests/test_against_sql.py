"""Compare every SQL-expressible job with its reference query on typical and edge-case data."""

import pytest

from hazeline.operators import skew
from hazeline.plans import (
    archive,
    archive_sql,
    collection_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    index,
    index_sql,
    outliers,
    outliers_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    review,
    review_sql,
    series,
    series_sql,
)
from hazeline.session import BROADCAST_BYTES, GROUP_ROWS
from hazeline.streaming import collection as collection_streams
from hazeline.streaming import collection_sql as collection_streams_sql
from hazeline.streaming import live, live_sql, windows, windows_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    archive.import_csv_archive: archive_sql.IMPORTED_LINES,
    archive.validate_csv_archive: archive_sql.FILE_VALIDATION_RESULTS,
    archive.backfill_from_archive: archive_sql.BACKFILLED_READINGS,
    archive.export_observations_csv: archive_sql.EXPORTED_OBSERVATIONS,
    quality.clean_observations: quality_sql.NUMBERED_READINGS,
    quality.duplicate_report: quality_sql.DUPLICATE_COUNTS,
    quality.observation_gaps: quality_sql.OUTAGES,
    index.epa_index: index_sql.INDEX_PER_OBSERVATION,
    index.pollutant_sub_indices: index_sql.SUB_INDICES,
    index.epa_index_truncated: index_sql.TRUNCATED_INDEX,
    index.index_fallback_audit: index_sql.FALLBACK_CAUSES,
    index.time_in_band: index_sql.BAND_SHARES,
    index.provider_scale_crosstab: index_sql.PROVIDER_CROSSTAB,
    index.calendar_aqi_profile: index_sql.CALENDAR_PROFILE,
    series.series_head_tail: series_sql.SERIES_ENDS,
    series.recent_weather_means: series_sql.RECENT_WEATHER,
    series.rolling_three_day_means: series_sql.ROLLING_MEANS,
    series.network_series_change: series_sql.NETWORK_SERIES,
    feed.sample_feed_to_slots: feed_sql.SLOT_SAMPLES,
    feed.sampling_interval_repeats: feed_sql.INTERVAL_REPEATS,
    feed.recent_hourly_trend: feed_sql.HOURLY_TREND,
    profiling.profile_observations: profiling_sql.NETWORK_PROFILE,
    profiling.describe_stations: profiling_sql.STATION_STATISTICS,
    profiling.value_frequencies: profiling_sql.VALUE_FREQUENCIES,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.top_aqi_correlations: profiling_sql.TOP_CORRELATIONS,
    outliers.iqr_outlier_counts: outliers_sql.OUTLIER_COUNTS,
    outliers.cap_outliers: outliers_sql.CAPPED_READINGS,
    outliers.capping_summary: outliers_sql.CAPPING_AUDIT,
    outliers.boxplot_before_after: outliers_sql.BOX_PLOTS,
    features.exploration_features: features_sql.UNCAPPED_FEATURES,
    features.build_feature_table: features_sql.FEATURE_ROWS,
    features.upsert_feature_table: features_sql.UPSERTED_FEATURE_ROWS,
    features.holdout_split: features_sql.SPLIT_ROWS,
    features.label_distribution: features_sql.LABEL_COUNTS,
    features.standardize_features: features_sql.SCALED_ROWS,
    features.future_feature_rows: features_sql.FUTURE_ROWS,
    dashboard.dashboard_current: dashboard_sql.CURRENT_TILES,
    dashboard.dashboard_forecast_cards: dashboard_sql.FORECAST_CARDS,
    dashboard.latest_station_status: dashboard_sql.STATION_STATUS,
    dashboard.health_advice_tips: dashboard_sql.HEALTH_TIPS,
    review.report_collected_history: review_sql.STORE_REVIEW,
    collection_streams.stream_collect_records: collection_sql.SLOT_RECORDS,
    collection_streams.stream_append_records: collection_streams_sql.APPENDED_RECORDS,
    collection_streams.stream_resume_marks: collection_streams_sql.RESUME_MARKS,
    windows.stream_five_hour_summary: windows_sql.FIVE_HOUR_SUMMARY,
    windows.stream_sliding_means: windows_sql.SLIDING_MEANS,
    live.stream_aqi_change: live_sql.LIVE_CHANGES,
    live.stream_health_status: live_sql.READINGS_WITH_ADVICE,
}

# Jobs that use a different code path when a station or group is too large for one task.
SIZE_AWARE = (
    quality.clean_observations,
    quality.duplicate_report,
    quality.observation_gaps,
    index.time_in_band,
    series.series_head_tail,
    series.recent_weather_means,
    series.rolling_three_day_means,
    series.network_series_change,
    feed.recent_hourly_trend,
    profiling.profile_observations,
    profiling.describe_stations,
    profiling.value_frequencies,
    profiling.top_aqi_correlations,
    outliers.iqr_outlier_counts,
    outliers.capping_summary,
    outliers.boxplot_before_after,
    features.upsert_feature_table,
    live.stream_aqi_change,
)
# Jobs that compute table-level statistics and therefore return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    profiling.profile_observations: 6,
    profiling.correlation_matrix: 169,
}


def each(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@each(REFERENCE_SQL)
def test_matches_sql_on_typical_data(spark, medium_dir, job):
    assert_same_rows(job(spark, medium_dir), run_sql(medium_dir, REFERENCE_SQL[job]))


@each(REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, job):
    expected = run_sql(odd_dir, REFERENCE_SQL[job])
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_dir), expected)


@each(REFERENCE_SQL)
def test_row_count_on_empty_input(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


@each(SIZE_AWARE)
def test_matches_sql_when_large_groups_are_split(spark, odd_dir, configure, job):
    configure(GROUP_ROWS.key, 25)
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL[job]))


@each([features.build_feature_table])
def test_matches_sql_when_skewed_keys_exceed_limit(
    spark, odd_dir, configure, monkeypatch, job
):
    configure(GROUP_ROWS.key, 10)
    configure(BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_LISTED", 1)
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL[job]))
