"""Time windows, sessions and event-time lateness.

Tumbling and sliding windows are Spark's ``window`` (epoch aligned, half
open), so the same grouping serves batch tables and streams. Lateness is
replayed row by row in arrival order: the watermark seen by a row is the
largest event time of the rows before it, minus a delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import max_before, sessions


def window_sum(
    df: DataFrame,
    *,
    keys: Sequence[str],
    ts: str,
    size: str,
    slide: str | None = None,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and tumbling (or sliding) window of ``ts``.

    Returns the keys, ``window_start``, ``window_end`` and ``aggs``. Empty
    windows give no row. Windows are epoch aligned and half open, as Spark's
    ``window``; the start is computed with integer arithmetic on epoch
    microseconds, and a sliding window repeats each row once per window
    that holds it. Streams use ``F.window`` itself, which carries the
    watermark (see :mod:`eventide.streaming.jobs`).
    """
    size_us = _micros(size)
    slide_us = _micros(slide) if slide else size_us
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    t = F.unix_micros(F.col(ts))
    last = t - F.pmod(t, F.lit(slide_us))
    if slide_us == size_us:
        start = last
    else:
        steps = F.sequence(F.lit(0), F.lit(size_us // slide_us - 1))
        start = F.explode(F.transform(steps, lambda k: last - k * F.lit(slide_us)))
    # Rows without a time form a null group that is dropped after the
    # aggregate; filtering first would make Catalyst re-derive the time
    # inside the pushed-down filter.
    grouped = df.withColumn("__ws", start).groupBy(*keys, "__ws").agg(*aggs).where(F.col("__ws").isNotNull())
    rest = [c for c in grouped.columns if c not in (*keys, "__ws")]
    return grouped.select(
        *keys,
        F.timestamp_micros(F.col("__ws")).alias("window_start"),
        F.timestamp_micros(F.col("__ws") + F.lit(size_us)).alias("window_end"),
        *rest,
    )


_UNITS = {"millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _micros(duration: str) -> int:
    """Microseconds of a duration such as ``"10 seconds"`` or ``"1 hour"``."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unsupported duration unit: {duration}")
    return int(amount) * _UNITS[unit]


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``; null below the 64-bit range."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def window_end_ms(start: Column, size_ms: int) -> Column:
    """End of the window that begins at ``start``; null beyond the 64-bit range, where no row is late."""
    return F.try_add(start, F.lit(size_ms))


def with_watermark_replay(
    df: DataFrame, *, event_ms: str, order: Sequence[str], chunk: Column, out: str = "watermark_ms", delay_ms: int = 0,
    distinct_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add the watermark each row meets when rows arrive in ``order``.

    It is the largest ``event_ms`` of the earlier rows minus ``delay_ms``,
    null for the first row. ``distinct_by`` drops exact copies on the way.
    """
    res = max_before(df, order=order, value=F.col(event_ms), out=out, chunk=chunk, distinct_by=distinct_by)
    return res.withColumn(out, F.col(out) - F.lit(delay_ms)) if delay_ms else res


def is_late(end_ms: Column, watermark_ms: Column) -> Column:
    """A window is closed once the watermark reaches its last millisecond."""
    return F.coalesce(end_ms - F.lit(1) <= watermark_ms, F.lit(False))


def _after_gap(start: Column, last_end: Column, gap_us: int) -> Column:
    """1 where a session starts: more than the gap after the last one's end. Nothing is beyond the 64-bit range."""
    return F.coalesce((F.try_add(last_end, F.lit(gap_us)) < start).cast("int"), F.lit(0))


def session_sums(
    df: DataFrame, *, keys: Sequence[str], ts: str, gap_us: int, chunk: Column, sums: dict[str, Column]
) -> DataFrame:
    """Sums per key and session: rows at most ``gap_us`` apart (exactly the gap joins).

    Returns the keys, ``session_start`` (first ``ts``), ``session_end`` (last
    ``ts`` plus the gap) and ``sums``; rows without a time are left out.

    Rows are shuffled once, by key and ``chunk`` (a range of ``ts``), and summed to
    sessions there. Only the first and the last session of a chunk can go on in
    another one, so only these are gathered by key: a hot key brings two rows a
    chunk to one task.
    """
    rows = df.select(*keys, F.unix_micros(ts).alias("t"), chunk.alias("chunk"), F.struct(
        *[value.alias(name) for name, value in sums.items()]).alias("v"))
    by_time = Window.partitionBy(*keys, "chunk").orderBy("t")
    starts = rows.withColumn("starts", _after_gap(F.col("t"), F.lag("t").over(by_time), gap_us))
    parts = starts.withColumn("no", F.sum("starts").over(by_time)).groupBy(*keys, "chunk", "no").agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), *[F.sum(f"v.{name}").alias(name) for name in sums]
    ).where("lo is not null")
    last = F.max("no").over(Window.partitionBy(*keys, "chunk"))
    inner = F.when((F.col("no") > 0) & (F.col("no") < last), F.struct("chunk", "no"))
    by_start = Window.partitionBy(*keys, "inner").orderBy("lo")
    joined = parts.withColumn("inner", inner).withColumn(
        "starts", _after_gap(F.col("lo"), F.lag("hi").over(by_start), gap_us)
    ).withColumn("session", F.sum("starts").over(by_start))
    whole = joined.groupBy(*keys, "inner", "session").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), *[F.sum(name).alias(name) for name in sums]
    )
    return whole.select(
        *keys, F.timestamp_micros("lo").alias("session_start"),
        F.timestamp_micros(F.col("hi") + F.lit(gap_us)).alias("session_end"), *sums,
    )


def session_windows(
    df: DataFrame,
    *,
    keys: Sequence[str],
    ts: str,
    gap_us: int,
    chunk: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    """Sessions per key: rows at most ``gap_us`` apart (exactly the gap joins).

    Returns the keys, ``session_start`` (first ``ts``), ``session_end`` (last
    ``ts`` plus the gap) and ``aggs``. The session number is found with a
    chunked scan, so a hot key is spread over many tasks. Where all ``aggs`` are
    sums, :func:`session_sums` moves less data.
    """
    numbered = sessions(df, keys=keys, ts=ts, gap_us=gap_us, out="__session", chunk=chunk)
    return (
        numbered.groupBy(*keys, "__session")
        .agg(
            F.min(ts).alias("session_start"),
            F.timestamp_micros(F.unix_micros(F.max(ts)) + F.lit(gap_us)).alias("session_end"),
            *aggs,
        )
        .drop("__session")
    )
