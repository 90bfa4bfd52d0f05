"""Tests for storage: commits, interrupted writes, reruns, and exports for downstream consumers."""

from datetime import datetime
from math import inf, nan
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.plans import archive, archive_sql, dashboard, features
from hazeline.plans.features_sql import FEATURE_ROWS, UPSERTED_FEATURE_ROWS
from hazeline.sources import versioned
from hazeline.sources.feature_table import PrimaryKeyError
from hazeline.sources.folders import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    short_lived_tables,
)
from hazeline.sources.tables import create_local_dataframe
from hazeline.sources.versioned import AggregateTable, KeyedTable, Table
from hazeline.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    stopped_before_commit,
    to_pandas,
)

PAIR_SCHEMA = "id int, n bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(
        spark, ({"id": key, "n": n} for key, n in rows), PAIR_SCHEMA
    )


def test_interrupted_replace_preserves_previous_version(spark, work_dir, pairs):
    table = Table(spark, work_dir, PAIR_SCHEMA)
    assert table.read().isEmpty()
    table.replace(pairs((1, 1)))
    with stopped_before_commit(work_dir):
        table.replace(pairs((2, 2)))
    assert table.read().collect() == [(1, 1)]

    table.replace(pairs((3, 3)))
    assert table.read().collect() == [(3, 3)]
    assert len(table.obsolete()) == 2


def test_append_is_idempotent_per_batch(spark, work_dir, pairs):
    table = Table(spark, work_dir, PAIR_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(pairs((batch_id, 7)), batch_id)
    assert sorted(table.read().collect()) == [(0, 7), (1, 7)]
    assert table.read(before=1).collect() == [(0, 7)]


@pytest.mark.parametrize(("kind", "merge"), [(KeyedTable, max), (AggregateTable, sum)])
def test_upsert_handles_compaction_and_replays(
    spark, work_dir, pairs, monkeypatch, kind, merge
):
    monkeypatch.setattr(versioned, "MAX_DELTAS", 2)
    table = kind(spark, work_dir, PAIR_SCHEMA, ["id"])
    for batch_id in (1, 2, 3, 3, 4):
        table.upsert(pairs((0, batch_id), (batch_id, 9)), batch_id)

    assert len(table.commits()) == 2
    assert dict(table.read().collect()) == {
        0: merge([1, 2, 3, 4]),
        1: 9,
        2: 9,
        3: 9,
        4: 9,
    }
    assert dict(table.read(before=3).collect()) == {0: merge([1, 2]), 1: 9, 2: 9}


def test_materialize_writes_to_shared_folder(spark, pairs):
    files = materialize(pairs((1, 1))).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_temp_table_scope_cleans_up_only_its_own_tables(spark, pairs):
    existing_df = materialize(pairs((1, 1)))
    mtimes_before = get_file_mtimes(spark.conf.get(SHARED_FOLDER_SETTING))
    with short_lived_tables():
        outer_df = materialize(existing_df)
        with short_lived_tables():
            materialize(outer_df)
        assert outer_df.collect() == [(1, 1)]
    assert get_file_mtimes(spark.conf.get(SHARED_FOLDER_SETTING)) == mtimes_before


def test_cluster_requires_shared_folder_config():
    session = mock.Mock(**{"conf.get.return_value": None})
    session.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(session, "stage")


def test_adding_records_prunes_other_month_partitions(spark, tables, work_dir):
    march = datetime(2023, 3, 5)
    june = datetime(2023, 6, 5)
    data_dir = tables(
        observations=[(1, 1, march), (2, 1, june)],
        incoming_records=[(3, 1, june), (4, 2, june)],
    )
    store = Workspace(spark, work_dir).observation_store()
    store.create_from(Workspace(spark).history(data_dir))
    (march_file,) = Path(work_dir).rglob("ts_month=202303/*.parquet")
    # Deliberately corrupt the file so that any job reading it fails.
    march_file.write_bytes(b"not a table")

    incoming_df = spark.read.parquet(f"{data_dir}/incoming_records.parquet")
    assert store.add(incoming_df, "incoming", "record_id").select(
        "source_id"
    ).collect() == [(4,)]


def test_feature_table_is_documented_and_enforces_primary_key(spark, odd_dir, work_dir):
    expected = run_sql(odd_dir, FEATURE_ROWS)
    catalog = to_pandas(
        features.feature_catalog(spark, odd_dir, work_dir=work_dir), "column_no"
    )
    assert list(catalog.column_name) == expected.column_names
    assert list(catalog.column_name[catalog.is_key]) == ["station_id", "ts"]
    assert list(catalog.data_type[:3]) == ["bigint", "timestamp_ntz", "double"]
    assert set(catalog.n_filled) == {expected.num_rows}
    assert catalog.description.is_unique

    table = Workspace(spark, work_dir).feature_table()
    assert table.properties()["version"] == 1
    df = table.read()
    for invalid_df in (df.limit(1), df.limit(1).withColumn("ts", F.lit(None))):
        with pytest.raises(PrimaryKeyError):
            table.replace(df.union(invalid_df))
    assert_same_rows(table.read(), expected)


def test_upsert_recovers_from_failure_and_is_idempotent(spark, odd_dir, work_dir):
    def upsert():
        return features.upsert_feature_table(spark, odd_dir, work_dir=work_dir)

    with stopped_before_commit("aqi_features", occurrence=2):
        upsert()
    assert_same_rows(upsert(), run_sql(odd_dir, UPSERTED_FEATURE_ROWS))
    mtimes_before = get_file_mtimes(work_dir)
    upsert()
    assert get_file_mtimes(work_dir) == mtimes_before


def test_csv_export_format(spark, tables, work_dir):
    rows = [
        (1, 2, datetime(2023, 3, 12, 2, 30), 3, nan, inf, -0.1, None, 1 / 3),
        (2, 2, datetime(2023, 1, 1, 0, 0, 0, 250_000)),
    ]
    archive.export_observations_csv(spark, tables(observations=rows), work_dir=work_dir)
    (file,) = Path(work_dir).rglob("*.csv")
    assert file.read_text().splitlines() == [
        "obs_id,station_id,ts,provider_aqi,pm2_5,pm10,temperature,humidity,wind_speed",
        "1,2,2023-03-12 02:30:00,3,,Infinity,-0.1,,0.3333333333333333",
        "2,2,2023-01-01 00:00:00.25,,,,,,",
    ]


def test_every_rejected_file_and_line_is_quarantined(spark, odd_dir, work_dir):
    archive.import_csv_archive(spark, odd_dir, work_dir=work_dir)
    reasons = to_pandas(
        Workspace(spark, work_dir).read_table("archive_quarantine")
    ).reason
    validation_results = to_pandas(
        run_sql(odd_dir, archive_sql.FILE_VALIDATION_RESULTS)
    )
    assert reasons.value_counts().to_dict() == {
        "empty": (validation_results.verdict == "empty").sum(),
        "bad_header": (validation_results.verdict == "bad_header").sum(),
        "wrong_width": validation_results.wrong_width.sum(),
        "bad_time": validation_results.bad_times.sum(),
    }


def test_csv_files_are_imported_from_disk(spark, empty_dir, tmp_path):
    folder = tmp_path / "station_id=7"
    folder.mkdir()
    (folder / "history.csv").write_text("PM10,Timestamp\n41.5,2023-05-01 10:00:00\n")
    (row,) = archive.import_csv_archive(
        spark, empty_dir, csv_dir=str(tmp_path)
    ).collect()
    assert (row.station_id, row.ts) == (7, datetime(2023, 5, 1, 10))
    assert (row.pm10, row.pm2_5) == (41.5, None)


def test_dashboard_shows_zeros_for_missing_or_corrupt_forecast(spark, tables, work_dir):
    data_dir = tables(stations=[(1,), (2,)])

    def collect_tiles():
        tiles_df = dashboard.dashboard_current(spark, data_dir, work_dir=work_dir)
        return sorted(
            tiles_df.select("station_id", "has_forecast", "current_aqi").collect()
        )

    assert collect_tiles() == [(1, False, 0), (2, False, 0)]
    forecast_files = Workspace(spark, work_dir).forecast_files()
    rows = [
        (station, datetime(2024, 1, 31), "Today", 10, 20, 20, 50, 3)
        for station in (1, 2)
    ]
    forecast_df = spark.createDataFrame(rows, forecast_files.schema)
    forecast_files.replace(forecast_df)
    forecast_files.upsert(
        forecast_df.where("station_id = 2").withColumn("aqi_max", F.lit(30))
    )
    assert collect_tiles() == [(1, True, 15), (2, True, 20)]

    # Deliberately corrupt the published files, then add a truncated one.
    for file in Path(forecast_files.path).glob("*.csv"):
        file.write_bytes(b"\xff garbage")
    assert collect_tiles() == [(1, False, 0), (2, False, 0)]
    Path(forecast_files.path, "forecast.csv").write_text(
        "station_id,forecast_date,day_name,aqi_min,aqi_max,temperature,humidity,wind_speed\n"
        "1,2024-01-31 00:00:00,Today,40,51,20,50,3\n"
        "2,2024-01-31 00:00:00,Today,4"
    )
    assert collect_tiles() == [(1, True, 45), (2, False, 0)]


def test_export_overwrites_previous_output_and_old_versions_expire(
    spark, tables, work_dir
):
    def export(n_rows):
        data_dir = tables(observations=[(n, 1) for n in range(n_rows)])
        archive.export_observations_csv(spark, data_dir, work_dir=work_dir)

    def count_published_rows():
        return len(
            pd.concat(
                map(pd.read_csv, Path(work_dir, "observations_csv").rglob("*.csv"))
            )
        )

    export(1)
    with stopped_before_commit("observations_csv"):
        export(2)
    assert count_published_rows() == 1
    with stopped_before_commit("observations_csv", occurrence=3):
        export(3)
    export(4)
    assert count_published_rows() == 4

    workspace = Workspace(spark, work_dir)
    for _ in range(3):
        workspace.write_table("report", spark.range(1))
    expired = [path.removeprefix(work_dir)[:36] for path in workspace.expired(keep=1)]
    assert expired[0].startswith("/tables/report/0000000001")
    assert expired[1:] == ["/archive/observations_csv/0000000001"]


def test_backfill_deduplication_prefers_first_file_by_name(spark, empty_dir, tmp_path):
    folder = tmp_path / "station_id=7"
    folder.mkdir()
    for i in range(8):
        (folder / f"part-{i}.csv").write_text(
            f"pm10,timestamp\n{i},2023-05-01 10:00:00"
        )
    (row,) = archive.backfill_from_archive(
        spark, empty_dir, csv_dir=str(tmp_path)
    ).collect()
    assert row.pm10 == 0
