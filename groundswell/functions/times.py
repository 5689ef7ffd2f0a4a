"""Epoch time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999


def truncating_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward zero; exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity; exact over the full 64-bit range."""
    return truncating_div(value, divisor) - (value % divisor < 0).cast("long")


def to_instant(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(
        F.when(epoch_ms.between(EARLIEST_MS, LATEST_MS), epoch_ms)
    )


def slot_start(slot_no: Column, duration_ms: int) -> Column:
    """Return the start timestamp of a slot, a tumbling window of `duration_ms`."""
    return to_instant(F.try_multiply(slot_no, F.lit(duration_ms)))


def arrival_slot(duration_ms: int) -> Column:
    """Return the index, from the epoch, of the `duration_ms` window in which a row arrived."""
    return floor_div(F.unix_millis("arrived_at"), duration_ms)


def utc_day(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_hour(epoch_ms: Column) -> Column:
    return F.pmod(floor_div(epoch_ms, HOUR_MS), F.lit(24)).cast("int")


def hour_label(day: Column, hour: Column) -> Column:
    """Format a date and an hour of the day as 'yyyy-MM-dd HH'."""
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))
