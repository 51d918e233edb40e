"""Time conversions: epoch milliseconds and fixed-format date-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond magnitude that still fits a microsecond timestamp.
_MAX_MS = 9_223_372_036_854_775

# The first millisecond of year 1 and the last of year 9999, in UTC.
_CALENDAR_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms: Column | str) -> Column:
    """Timestamp from epoch milliseconds; null when it would overflow."""
    c = _col(ms)
    return F.when(c.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(c))


def in_calendar(ms: Column | str) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999 (UTC)."""
    return _col(ms).between(*_CALENDAR_MS)


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / 1000).cast("bigint")


def utc_datetime(text: Column | str) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` read as UTC, else null.

    The text must have exactly that form; impossible dates such as Feb 30 and
    other layouts give null. The session time zone does not matter.
    """
    c = _col(text)
    ok = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z")

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(c, 18, 2).cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(ok, ts)
