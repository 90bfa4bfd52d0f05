"""Tests for physical plans: scans, shuffles, and partitioning of skewed stations."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from hazeline.operators.running import MAX, with_sliced_running_aggregates
from hazeline.operators.stations import filter_affected_stations
from hazeline.plans import (
    features,
    index,
    outliers,
    profiling,
    quality,
    series,
)
from hazeline.session import BROADCAST_BYTES, GROUP_ROWS, TASK_ROWS
from hazeline.sources import sizes
from hazeline.sources.folders import materialize
from hazeline.sources.tables import read_table
from hazeline.sources.workspace import Workspace
from hazeline.streaming.live import arrival_order
from tests.support import get_physical_plan, to_pandas


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_max_partition_size(df):
    return (
        to_pandas(df.withColumn("task", F.spark_partition_id()))
        .task.value_counts()
        .max()
    )


def each(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@each(index.epa_index, index.epa_index_truncated, index.pollutant_sub_indices)
def test_aqi_plan_has_no_shuffle_join_or_python_udf(spark, small_dir, job):
    assert set(get_plan_operators(job(spark, small_dir))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
    }


def test_filter_is_pushed_down_when_few_stations_are_affected(spark, small_dir):
    history_df = read_table(spark, small_dir, "observations")
    affected_df = filter_affected_stations(
        history_df, spark.range(2, 4).toDF("station_id")
    )
    assert "PushedFilters: [In(station_id, [2,3])]" in get_physical_plan(affected_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_threshold(spark, configure, limit, join):
    configure(BROADCAST_BYTES.key, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = sizes.broadcast_if_small(materialize(spark.range(10)))
    assert join in get_plan_operators(spark.range(1_000).join(lookup_df, "id"))


@each(quality.clean_observations, outliers.cap_outliers, series.rolling_three_day_means)
def test_skewed_station_is_split_across_partitions(spark, tables, configure, job):
    configure(GROUP_ROWS.key, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    start = datetime(2024, 1, 1)
    rows = [
        (n, 1, start + timedelta(seconds=n), 1, 9, 9, n % 30, 50, 2)
        for n in range(3_000)
    ]
    assert get_max_partition_size(job(spark, tables(observations=rows))) < len(rows) / 3


@each(
    series.rolling_three_day_means,
    outliers.boxplot_before_after,
    profiling.describe_stations,
    outliers.iqr_outlier_counts,
)
def test_partition_count_scales_with_input_beyond_session_setting(
    spark, tables, configure, job
):
    configure(TASK_ROWS.key, 100)
    configure("spark.sql.shuffle.partitions", 2)
    start = datetime(2024, 1, 1)
    rows = [
        (n, n % 400, start + timedelta(hours=n), 1, 9, 9, n % 30, 50, 2)
        for n in range(2_000)
    ]
    result_df = job(spark, tables(observations=rows))
    assert get_max_partition_size(result_df) < result_df.count() / 8


def test_readings_with_same_arrival_time_are_split_across_partitions(spark, configure):
    configure(GROUP_ROWS.key, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = "id AS reading_id", "1 AS station_id", "1706659200000000 AS arrival"
    df = spark.range(3_000).selectExpr(*columns)
    result_df = with_sliced_running_aggregates(
        df, arrival_order(df), MAX, {"top": F.col("reading_id")}
    )
    assert get_max_partition_size(result_df) < 1_000
    assert result_df.where("top = reading_id - 1").count() == 2_999


def test_reading_training_data_does_not_recompute_split(spark, odd_dir, work_dir):
    features.build_feature_table(spark, odd_dir, work_dir=work_dir)
    data = features.load_training_data(Workspace(spark, work_dir), odd_dir)
    assert "md5(" not in get_physical_plan(data.train)
    split_df = features.holdout_split(spark, odd_dir, work_dir=work_dir)
    assert data.train_rows == split_df.where("data_split = 'train'").count() > 0


def test_iqr_bounds_and_lagged_aqi_share_one_window(spark, small_dir):
    assert (
        get_plan_operators(
            features.compute_feature_rows(Workspace(spark), small_dir)
        ).count("Window")
        == 1
    )


def test_training_data_respects_max_records_per_file(spark, small_dir, configure):
    workspace = Workspace(spark)
    features.current_features(workspace, small_dir)
    configure(TASK_ROWS.key, 100)
    df = features.load_training_data(workspace, small_dir).table
    assert to_pandas(df.select(F.input_file_name())).value_counts().max() == 100
