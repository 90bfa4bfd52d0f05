"""Tests for large-group operators and sketches against brute-force results."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.operators.quantiles import exact_quartiles
from hazeline.operators.running import (
    MAX,
    LAST_NON_NULL,
    SUM,
    Ordering,
    with_sliced_running_aggregates,
)
from hazeline.operators.stations import apply_per_station
from hazeline.operators.statistics import compute_gram_matrix
from hazeline.plans import index_sql, outliers, profiling, quality_sql
from hazeline.session import GROUP_ROWS
from hazeline.sources.tables import create_local_dataframe
from tests.support import run_sql, to_pandas

few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def grouped_rows_strategy(values):
    return st.lists(
        st.tuples(st.sampled_from([0, 0, 0, 1, 2]), values), min_size=12, max_size=60
    )


@pytest.mark.parametrize(
    ("fold", "plain"),
    [
        (LAST_NON_NULL, lambda values: values[-1] if values else None),
        (SUM, sum),
        (MAX, lambda values: max(values, default=None)),
    ],
    ids=["previous", "sum", "max"],
)
@few_examples
@given(
    rows=grouped_rows_strategy(st.integers(-9, 9) | st.none()), descending=st.booleans()
)
def test_running_aggregates_carry_across_slices(
    spark, configure, fold, plain, rows, descending
):
    configure(GROUP_ROWS.key, 4)
    records = [
        {"n": n, "key": key, "value": value} for n, (key, value) in enumerate(rows)
    ]
    df = create_local_dataframe(
        spark, records, "n int, key int, value bigint"
    ).repartition(3)
    ordering = Ordering(["key"], [F.col("n")], F.col("n"), descending)
    actual = sorted(
        with_sliced_running_aggregates(
            df, ordering, fold, {"so_far": F.col("value")}
        ).collect()
    )

    assert len(actual) == len(rows)
    for n, key, _, running_value in actual:
        preceding = rows[:n:-1] if descending else rows[:n]
        assert running_value == plain(
            [value for k, value in preceding if k == key and value is not None]
        )


@few_examples
@given(
    rows=grouped_rows_strategy(
        st.floats(-1e6, 1e6) | st.sampled_from([None, nan, inf, -inf, -0.0, 7.0])
    )
)
def test_exact_quartiles_match_numpy_interpolation(spark, configure, rows):
    configure(GROUP_ROWS.key, 4)
    df = create_local_dataframe(
        spark, ({"key": k, "x": x} for k, x in rows), "key int, x double"
    )
    actual = dict(exact_quartiles(df, ["key"], ["x"]).collect())

    finite_rows = [(key, x) for key, x in rows if x is not None and np.isfinite(x)]
    assert actual.keys() == {key for key, _ in finite_rows}
    for key, quartiles in actual.items():
        expected = np.quantile(
            [x for k, x in finite_rows if k == key], [0.25, 0.5, 0.75]
        )
        assert quartiles == pytest.approx(expected, abs=1e-9)


def test_gram_matrix_matches_numpy(spark):
    values = np.random.default_rng(0).normal(size=(40, 2))
    df = create_local_dataframe(
        spark, ({"a": a, "b": b} for a, b in values), "a double, b double"
    )
    (gram_matrix,) = compute_gram_matrix(df.repartition(3), [], ["a", "b"]).first()
    design_matrix = np.column_stack([np.ones(len(values)), values])
    assert gram_matrix == pytest.approx((design_matrix.T @ design_matrix).ravel())


def assert_near_quantile(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_profile_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"FROM observations JOIN (SELECT obs_id, aqi FROM ({index_sql.INDEX_PER_OBSERVATION}))"
    raw = to_pandas(run_sql(data_dir, f"{sql} USING (obs_id)"))
    profile = profiling.profile_approx(spark, data_dir).collect()

    assert len(profile) == 6
    for row in profile:
        values = raw[row.measure][np.isfinite(raw[row.measure])]
        assert row.n_finite == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_caps_outliers_using_approx_quartiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = to_pandas(
        run_sql(data_dir, quality_sql.NUMBERED_READINGS), "station_id", "ts"
    )
    capped = to_pandas(
        outliers.cap_outliers_approx(spark, data_dir), "station_id", "ts"
    )

    for measure in ("temperature", "wind_speed"):
        rows = capped[capped.measure == measure]
        values = readings[measure]
        ((q1, q3),) = set(zip(rows.q1, rows.q3))
        assert_near_quantile(q1, values[np.isfinite(values)], 0.25)
        assert_near_quantile(q3, values[np.isfinite(values)], 0.75)
        np.testing.assert_array_equal(rows.raw_value, values)
        iqr_margin = 1.5 * (q3 - q1)
        np.testing.assert_allclose(
            rows.capped_value, values.clip(q1 - iqr_margin, q3 + iqr_margin)
        )


def test_approx_jobs_handle_empty_input(spark, empty_dir):
    profile = (
        profiling.profile_approx(spark, empty_dir).drop("measure").distinct().collect()
    )
    assert profile == [(0, 0, None, None, None, None, None)]
    assert outliers.cap_outliers_approx(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("group_rows", [20, 50_000])
def test_cumulative_quartiles_include_all_earlier_steps(spark, configure, group_rows):
    configure(GROUP_ROWS.key, group_rows)
    rows = [(1, (0, 0, 1, 4)[n % 4], n * 7 % 11 / 3) for n in range(30)]
    rows += [(1, 2, inf), (2, 1, None), (2, 3, 5.0), (2, 5, 8.0), (3, 0, nan)]
    input_df = spark.createDataFrame(rows, "station_id bigint, step bigint, x double")
    result_df = apply_per_station(
        input_df, lambda df, stations: stations.quartiles_so_far(df, "step", 5, ["x"])
    )

    expected = {}
    for station, step in np.ndindex(4, 6):
        history = np.array(
            [
                x
                for row_station, row_step, x in rows
                if row_station == station and row_step <= step
            ],
            float,
        )
        if len(values := history[np.isfinite(history)]):
            expected[station, step] = pytest.approx(
                np.quantile(values, [0.25, 0.5, 0.75])
            )
    assert {
        (station, step): quartiles
        for station, step, quartiles in result_df.collect()
        if quartiles
    } == expected
