"""Arithmetic, parsing and formatting for timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's epoch and formatting functions convert through the session time zone, which shifts
timestamps that fall in a DST gap. These helpers avoid that conversion, so their results do not
depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numeric import as_column

# Durations, in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_SLOT = 5 * MICROS_PER_HOUR
RECENT_WINDOW_MICROS = 3 * MICROS_PER_DAY

EPOCH = datetime(1970, 1, 1)
# Default run timestamp for jobs, fixed so that reruns are reproducible.
DEFAULT_NOW = datetime(2024, 1, 31)

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive datetime."""
    if dt.tzinfo is not None:
        raise ValueError(f"times carry no zone, but got {dt.isoformat()}")
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return (
        (as_column(end) - as_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    return micros_between(timestamp_ntz_lit(EPOCH), ts)


def shift(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return as_column(ts) + F.expr("INTERVAL '0.000001' SECOND") * micros


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return shift(timestamp_ntz_lit(EPOCH), micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(ts: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return floor_div(epoch_micros(ts), period_micros)


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Floor ``ts`` to the start of its epoch-aligned period."""
    return shift(ts, -F.pmod(epoch_micros(ts), F.lit(period_micros)))


def slots_between(start: Column | str, end: Column | str) -> Column:
    """Count the slots at ``start`` + 5, 10, 15... hours that fall strictly before ``end``."""
    return F.greatest(
        floor_div(micros_between(start, end) - 1, MICROS_PER_SLOT), F.lit(0)
    )


def parse_timestamp(
    text: Column | str, *, fraction: bool = False, strict: bool = False
) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing up to six fractional digits if ``fraction`` is set.

    Malformed or invalid timestamps return null, or fail the job if ``strict`` is set.
    """
    text = as_column(text)
    pattern = _TIMESTAMP_PATTERN + (_FRACTION_PATTERN if fraction else "") + r"\z"
    parsed = F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def calendar_features(ts: Column | str) -> dict[str, Column]:
    """Extract the hour, day of month, month, weekday (Monday is 0) and weekend flag."""
    weekday = F.weekday(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "weekday": weekday,
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
    }


def time_label(ts: Column | str) -> Column:
    """Format a timestamp as 12-hour time, e.g. ``03:07 PM``."""
    hour = F.hour(ts)
    am_pm = F.when(hour < 12, "AM").otherwise("PM")
    label = F.format_string("%02d:%02d %s", (hour + 11) % 12 + 1, F.minute(ts), am_pm)
    return F.when(hour.isNotNull(), label)


def date_label(ts: Column | str) -> Column:
    """Format a timestamp as an English date, e.g. ``Jan 05, 2024``."""
    return F.date_format(as_column(ts).cast("date"), "MMM dd, yyyy")


def month_number(ts: Column | str) -> Column:
    """Return the month of ``ts`` as a yyyymm integer, or 0 if ``ts`` is null."""
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))
