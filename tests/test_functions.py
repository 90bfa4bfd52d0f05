"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime, timedelta, timezone
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from hazeline.functions import aqi, clock, numeric
from hazeline.sources.tables import create_local_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against (input, expected) pairs."""

    def assert_cases(expression, data_type, cases):
        input_df = create_local_dataframe(
            spark, ({"x": x} for x, _ in cases), f"x {data_type}"
        )
        actual = [value for (value,) in input_df.select(expression).collect()]
        assert [(x, value) for (x, _), value in zip(cases, actual)] == cases

    return assert_cases


def test_aqi_at_breakpoints(check):
    pm2_5 = [
        (0, 0),
        (12, 50),
        (12.1, 51),
        (35.4, 100),
        (35.5, 101),
        (250.5, 301),
        (500.4, 500),
    ]
    pm10 = [(54, 50), (55, 51), (154, 100), (355, 201), (604, 500), (1, 0.9)]
    cases = [((x, 0), index) for x, index in pm2_5] + [
        ((0, x), index) for x, index in pm10
    ]
    check(aqi.air_quality_index("x.a", "x.b"), "struct<a: double, b: double>", cases)


def test_aqi_falls_back_for_breakpoint_gaps_and_out_of_range_or_missing_values(check):
    pm2_5 = [((x, 0), 500) for x in (12.05, 55.45, 500.5, -1, inf, nan, None)]
    pm10 = [((0, x), 500) for x in (54.5, 605, -inf, nan, None)]
    check(
        aqi.air_quality_index("x.a", "x.b"),
        "struct<a: double, b: double>",
        pm2_5 + pm10,
    )


def test_health_band_upper_bounds_are_inclusive(check):
    shared = [
        (0, "Good"),
        (50, "Good"),
        (50.1, "Moderate"),
        (150, "Unhealthy for Sensitive"),
    ]
    check(
        aqi.health_status("x"), "double", [*shared, (150.1, "Hazardous"), (None, None)]
    )
    upper_bands = [(200, "Unhealthy"), (300, "Very Unhealthy"), (300.1, "Hazardous")]
    check(aqi.health_band("x"), "double", shared + upper_bands)


@pytest.mark.parametrize(("fill", "undefined"), [(True, 0), (False, None)])
def test_change_rate(check, fill, undefined):
    rate = aqi.change_features("x.now", "x.before", fill=fill)["aqi_change_rate"]
    cases = [
        ((None, 5), undefined),
        ((0, 0), undefined),
        ((0, 5), 0),
        ((5, 100), 10),
        ((8, 0), -1),
    ]
    check(rate, "struct<before: double, now: double>", cases)


def test_rounds_half_to_even(check):
    cases = [(0.25, 0.2), (0.35, 0.4), (-0.05, 0), (inf, inf), (None, None)]
    check(numeric.round_half_even("x", 1), "double", cases)


def test_clip_preserves_nulls(check):
    check(
        numeric.clip("x", 0.0, 604.0),
        "double",
        [(None, None), (-inf, 0), (3, 3), (605, 604)],
    )


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = [
        (text, None) for text in ("", "NaN", "inf", "n/a", "1d", "0x10", "1e999", None)
    ]
    cases = [(" 7 ", 7), ("55.0", 55), ("-1e2", -100), (".5", 0.5), *invalid]
    check(numeric.parse_number(F.col("x")), "string", cases)


def test_calendar_features_start_week_on_monday(check):
    cases = [
        (datetime(2024, 1, 1, 23, 59), [23, 1, 1, 0, 0]),
        (datetime(2024, 1, 6), [0, 6, 1, 5, 1]),
        (datetime(2023, 3, 12, 2, 30), [2, 12, 3, 6, 1]),
        (None, [None, None, None, None, 0]),
    ]
    check(F.array(*clock.calendar_features("x").values()), "timestamp_ntz", cases)


def test_formats_time_and_date_labels(check):
    labels = F.array(clock.time_label("x"), clock.date_label("x"))
    cases = [
        (datetime(2024, 1, 5), ["12:00 AM", "Jan 05, 2024"]),
        (datetime(2023, 9, 30, 12, 1), ["12:01 PM", "Sep 30, 2023"]),
        (datetime(2023, 3, 12, 2, 30), ["02:30 AM", "Mar 12, 2023"]),
        (None, [None, None]),
    ]
    check(labels, "timestamp_ntz", cases)


def test_period_start_rounds_down_before_and_after_epoch(check):
    tick = timedelta(microseconds=1)
    slot = timedelta(hours=5)
    cases = [
        (clock.EPOCH + slot - tick, clock.EPOCH),
        (clock.EPOCH - tick, clock.EPOCH - slot),
    ]
    check(clock.period_start("x", clock.MICROS_PER_SLOT), "timestamp_ntz", cases)


def test_invalid_timestamp_returns_null_or_raises_in_strict_mode(check):
    valid = [("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)), (None, None)]
    invalid = [
        ("2023-02-29 00:00:00", None),
        ("2024-01-01", None),
        ("2024-01-01 00:00:00.5", None),
    ]
    check(clock.parse_timestamp("x"), "string", valid + invalid)
    check(clock.parse_timestamp("x", strict=True), "string", valid)
    with pytest.raises(Exception, match="unreadable time: 2023-02-29"):
        check(clock.parse_timestamp("x", strict=True), "string", invalid)


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no zone"):
        clock.timestamp_ntz_lit(datetime(2024, 1, 1, tzinfo=timezone.utc))
