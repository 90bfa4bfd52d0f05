"""Test that streaming results are consistent across micro-batch sizes, failures and restarts."""

from datetime import datetime
from pathlib import Path

import pytest

from hazeline.plans.collection_sql import SLOT_RECORDS
from hazeline.session import REPLAY_BATCH_ROWS, STREAM_BATCH_BYTES
from hazeline.sources import versioned
from hazeline.sources.tables import read_table
from hazeline.sources.versioned import Table
from hazeline.sources.workspace import Workspace
from hazeline.streaming import (
    collection,
    collection_sql,
    live,
    live_sql,
    windows,
    windows_sql,
)
from hazeline.streaming.replay import StreamJob
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    stopped_before_commit,
)

# Job -> (reference SQL, table whose second write fails, batch size giving about three batches).
RESTART_CASES = {
    collection.stream_collect_records: (SLOT_RECORDS, "/records/", 50),
    collection.stream_append_records: (
        collection_sql.APPENDED_RECORDS,
        "/observations/",
        40,
    ),
    collection.stream_resume_marks: (collection_sql.RESUME_MARKS, "/marks/", 250),
    windows.stream_five_hour_summary: (windows_sql.FIVE_HOUR_SUMMARY, "/summary/", 400),
    windows.stream_sliding_means: (windows_sql.SLIDING_MEANS, "/sums/", 250),
    live.stream_aqi_change: (live_sql.LIVE_CHANGES, "/latest/", 400),
}


def uncommit_last_batch(work_dir):
    """Delete the last checkpoint commit to simulate a crash just after its batch was written."""
    (commits_dir,) = Path(work_dir).rglob("checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    assert last_batch_id >= 2
    for file in (
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ):
        file.unlink()


@pytest.mark.parametrize("job", RESTART_CASES, ids=lambda job: job.__name__)
def test_stream_writes_exactly_once_across_restarts(
    spark, odd_dir, work_dir, configure, job
):
    sql, failing_table, batch_rows = RESTART_CASES[job]
    configure(REPLAY_BATCH_ROWS.key, batch_rows)
    configure("spark.sql.shuffle.partitions", 2)
    with stopped_before_commit(failing_table, occurrence=2):
        job(spark, odd_dir, work_dir=work_dir)
    assert_same_rows(job(spark, odd_dir, work_dir=work_dir), run_sql(odd_dir, sql))

    uncommit_last_batch(work_dir)
    assert_same_rows(job(spark, odd_dir, work_dir=work_dir), run_sql(odd_dir, sql))


def test_health_status_append_is_idempotent(spark, odd_dir, work_dir, configure):
    configure(REPLAY_BATCH_ROWS.key, 400)
    live.stream_health_status(spark, odd_dir, work_dir=work_dir)
    uncommit_last_batch(work_dir)
    result_df = live.stream_health_status(spark, odd_dir, work_dir=work_dir)
    assert_same_rows(result_df, run_sql(odd_dir, live_sql.READINGS_WITH_ADVICE))


def test_join_matches_records_when_one_source_arrives_entirely_first(
    spark, odd_dir, work_dir
):
    job = StreamJob(Workspace(spark, work_dir), "pairing")
    records = Table(spark, job.path("records"), collection.RECORD_SCHEMA)
    sources = job.source("weather_responses"), job.source("pollution_responses")

    def ingest_table(table):
        read_table(spark, odd_dir, table).write.parquet(
            job.path("landing", table, "all")
        )
        job.catch_up(collection.records_writer(records, *sources))

    ingest_table("pollution_responses")
    assert records.read().isEmpty()
    ingest_table("weather_responses")
    assert_same_rows(records.read(), run_sql(odd_dir, SLOT_RECORDS))


def test_batch_does_not_read_or_write_other_month_partitions(
    spark, tables, work_dir, configure, monkeypatch
):
    def write_observations(*times):
        return tables(
            observations=[(n, 1, ts, 1, 9, 9, 20, 50, 2) for n, ts in enumerate(times)]
        )

    data_dir = write_observations(datetime(2023, 3, 15), datetime(2023, 6, 15))
    windows.stream_sliding_means(spark, data_dir, work_dir=work_dir)
    stream_dir = Path(work_dir, "streams", "sliding_means")
    # Deliberately corrupt the March files so that any batch that reads them fails.
    for file in stream_dir.glob("*/202303/*/*.parquet"):
        file.write_bytes(b"not a table")
    march_mtimes = [
        get_file_mtimes(stream_dir / table / "202303") for table in ("sums", "seen")
    ]

    configure(STREAM_BATCH_BYTES.key, 1)
    monkeypatch.setattr(versioned, "MAX_DELTAS", 1)
    for day in (15, 16):
        landing_path = f"{stream_dir}/landing/observations/day-{day}"
        read_table(
            spark, write_observations(datetime(2023, 6, day)), "observations"
        ).write.parquet(landing_path)
    n_batches = len(list(stream_dir.glob("checkpoint/commits/[0-9]*")))
    windows.stream_sliding_means(spark, data_dir, work_dir=work_dir)

    assert len(list(stream_dir.glob("checkpoint/commits/[0-9]*"))) == n_batches + 2
    assert all(march_mtimes) and march_mtimes == [
        get_file_mtimes(stream_dir / t / "202303") for t in ("sums", "seen")
    ]
    june_sums = Table(spark, f"{stream_dir}/sums/202306", windows.SUMS_SCHEMA)
    assert len(june_sums.commits()) == 1
    assert {row.n_readings for row in june_sums.read().collect()} == {1, 2}


def test_replay_rejects_source_table_with_new_rows(spark, tables, work_dir):
    collection.stream_resume_marks(
        spark, tables(observations=[(1, 1)]), work_dir=work_dir
    )
    updated_data_dir = tables(observations=[(1, 1), (2, 1)])
    with pytest.raises(ValueError, match="land new rows under"):
        collection.stream_resume_marks(spark, updated_data_dir, work_dir=work_dir)
