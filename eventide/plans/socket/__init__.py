"""Jobs over landed socket lines of four small comma-separated layouts.

The ``channel`` column tells the layouts apart: ``numbers`` (n),
``word_counts`` (word, n), ``counters`` (key1, key2, n) and ``timed_words``
(ts_ms, word, n). ``arrived_at`` is the recorded processing time and
``line_id`` the arrival order. Malformed lines are skipped by the aggregates
and flagged by :func:`parse_socket_channels`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_ms
from eventide.operators.count_windows import count_windows
from eventide.operators.layouts import CHANNELS, parse_channels, parse_layout
from eventide.operators.ordered import chunking, running_sum
from eventide.operators.windows import (
    is_late, session_sums, window_end_ms, window_start_ms, window_sum, with_watermark_replay,
)
from eventide.sources.tables import read_table

TABLE = "socket_lines"


def channel_lines(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    """Valid lines of one channel, typed by its layout (the filter reaches the scan)."""
    df = read_table(spark, folder, TABLE, ["line_id", "channel", "arrived_at", "line"]).where(
        F.col("channel") == channel
    )
    return parse_layout(df, "line", CHANNELS[channel]).where("valid").drop("valid", "reason", "line")


def _line_chunks(spark: SparkSession, folder: str):
    return chunking(read_table(spark, folder, TABLE, ["line_id"]), "line_id")


def parse_socket_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Every line typed by the layout of its channel, with ``valid``."""
    df = read_table(spark, folder, TABLE, ["line_id", "channel", "line"])
    return parse_channels(df).select("line_id", "channel", "valid", "word", "key1", "key2", "ts_ms", "n")


def socket_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines with their channel and the reason."""
    df = read_table(spark, folder, TABLE, ["line_id", "channel", "arrived_at", "line"])
    return parse_channels(df).where(~F.col("valid")).select("line_id", "channel", "arrived_at", "line", "reason")


def double_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid number and twice its value, without 32-bit overflow."""
    nums = channel_lines(spark, folder, "numbers")
    return nums.select("line_id", "n", (F.col("n").cast("bigint") * 2).alias("doubled"))


def keyed_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running 64-bit total of n per (key1, key2), one row per valid line."""
    chunks = _line_chunks(spark, folder)
    df = running_sum(
        channel_lines(spark, folder, "counters"),
        keys=["key1", "key2"],
        order=["line_id"],
        value=F.col("n").cast("bigint"),
        out="running_sum",
        chunk=chunks.of(F.col("line_id")),
    )
    return df.select("line_id", "key1", "key2", "n", "running_sum")


def _total():
    return F.sum(F.col("n").cast("bigint")).alias("total")


def tumbling_keyed_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word and 5 s window of arrival time."""
    return window_sum(channel_lines(spark, folder, "word_counts"), keys=["word"], ts="arrived_at", size="5 seconds", aggs=[_total()])


def tumbling_global_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of the numbers per 5 s window of arrival time."""
    return window_sum(
        channel_lines(spark, folder, "numbers"), keys=[], ts="arrived_at", size="5 seconds",
        aggs=[_total(), F.count(F.lit(1)).alias("lines")],
    )


def sliding_keyed_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word over 10 s windows of arrival time sliding every 5 s."""
    return window_sum(
        channel_lines(spark, folder, "word_counts"), keys=["word"], ts="arrived_at", size="10 seconds",
        slide="5 seconds", aggs=[_total()],
    )


def sliding_global_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the numbers over 10 s windows of arrival time sliding every 5 s."""
    return window_sum(
        channel_lines(spark, folder, "numbers"), keys=[], ts="arrived_at", size="10 seconds",
        slide="5 seconds", aggs=[_total()],
    )


def session_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word over arrival-time sessions closed by 5 s of silence."""
    lines = channel_lines(spark, folder, "word_counts").select("word", "arrived_at", "n")
    chunks = chunking(read_table(spark, folder, TABLE, ["arrived_at"]), "arrived_at", is_time=True)
    return session_sums(
        lines, keys=["word"], ts="arrived_at", gap_us=5_000_000, chunk=chunks.of_time(F.col("arrived_at")),
        sums={"total": F.col("n").cast("bigint"), "lines": F.lit(1)},
    )


def _timed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Valid timed words with the zero-delay watermark each one meets."""
    chunks = _line_chunks(spark, folder)
    return with_watermark_replay(
        channel_lines(spark, folder, "timed_words"), event_ms="ts_ms", order=["line_id"],
        chunk=chunks.of(F.col("line_id")),
    )


def session_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word over event-time sessions (5 s gap), late lines dropped.

    A line whose own 5 s session span is behind the watermark is late unless
    an earlier line of its word, still open under that watermark, lies within
    5 s after it: that open session would absorb it. The check is a join of
    the few late candidates with the lines of their word in neighbouring 5 s
    buckets, so no word is gathered in one place.
    """
    gap = 5_000
    lines = _timed_words(spark, folder)
    behind = F.coalesce(F.try_add("ts_ms", F.lit(gap - 1)) <= F.col("watermark_ms"), F.lit(False))
    bucket = F.floor(F.col("ts_ms") / gap)
    late = lines.where(behind).withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))
    # Of lines with equal word and time the earliest decides, so a bucket holds at most ``gap`` lines of a word.
    others = channel_lines(spark, folder, "timed_words").groupBy(
        F.col("word").alias("o_word"), F.col("ts_ms").alias("o_ts")
    ).agg(F.min("line_id").alias("o_line")).withColumn("o_bucket", F.floor(F.col("o_ts") / gap))
    rescued = late.join(
        others,
        (F.col("word") == F.col("o_word")) & (F.col("bucket") == F.col("o_bucket"))
        & (F.col("o_line") < F.col("line_id")) & (F.col("o_ts") > F.col("ts_ms"))
        & (F.col("o_ts") <= F.try_add("ts_ms", F.lit(gap))) & (F.try_add("o_ts", F.lit(gap - 1)) > F.col("watermark_ms")),
        "left_semi",
    ).select("line_id", "word", "n", "ts_ms").distinct()
    kept = lines.where(~behind).select("line_id", "word", "n", "ts_ms").union(rescued).select(
        "word", "n", from_epoch_ms(F.col("ts_ms")).alias("ts")
    )
    times = channel_lines(spark, folder, "timed_words").select(from_epoch_ms(F.col("ts_ms")).alias("ts"))
    chunks = chunking(times, "ts", is_time=True)
    return session_sums(
        kept, keys=["word"], ts="ts", gap_us=gap * 1000, chunk=chunks.of_time(F.col("ts")),
        sums={"total": F.col("n").cast("bigint")},
    )


def closed_tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word 5 s event-time sums of the windows the watermark has closed.

    Lines behind the watermark are dropped; windows that end after the
    largest event time seen are still open and not emitted.
    """
    lines = _timed_words(spark, folder)
    start = window_start_ms(F.col("ts_ms"), 5_000)
    kept = lines.where(~is_late(window_end_ms(start, 5_000), F.col("watermark_ms"))).withColumn("ws", start)
    final_mark = channel_lines(spark, folder, "timed_words").agg(F.max("ts_ms")).scalar()
    out = kept.groupBy("word", "ws").agg(_total()).where(window_end_ms(F.col("ws"), 5_000) <= final_mark)
    return out.select(
        "word", from_epoch_ms(F.col("ws")).alias("window_start"), from_epoch_ms(window_end_ms(F.col("ws"), 5_000)).alias("window_end"),
        "total",
    )


def sliding_event_time_words(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word over 10 s event-time windows sliding every 5 s.

    A line counts only in those of its two windows that were still open
    under the watermark when it arrived.
    """
    lines = _timed_words(spark, folder)
    first = window_start_ms(F.col("ts_ms"), 5_000)
    both = lines.withColumn("ws", F.explode(F.array(F.try_subtract(first, F.lit(5_000)), first)))
    kept = both.where(~is_late(window_end_ms(F.col("ws"), 10_000), F.col("watermark_ms")))
    out = kept.groupBy("word", "ws").agg(_total())
    return out.select(
        "word", from_epoch_ms(F.col("ws")).alias("window_start"), from_epoch_ms(window_end_ms(F.col("ws"), 10_000)).alias("window_end"),
        "total",
    )


def count_window_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n over each complete run of 5 lines of a word."""
    chunks = _line_chunks(spark, folder)
    out = count_windows(
        channel_lines(spark, folder, "word_counts"), keys=["word"], seq="line_id", n=5,
        chunk=chunks.of(F.col("line_id")), aggs=[_total()],
    )
    return out.select("word", "window_no", "first_line_id", "last_line_id", "total")


def count_window_global(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each complete run of 5 numbers over the whole channel."""
    chunks = _line_chunks(spark, folder)
    out = count_windows(
        channel_lines(spark, folder, "numbers"), keys=[], seq="line_id", n=5,
        chunk=chunks.of(F.col("line_id")), aggs=[_total()],
    )
    return out.select("window_no", "first_line_id", "last_line_id", "total")


def socket_channel_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Landed and malformed lines per channel and hour of arrival."""
    df = parse_channels(read_table(spark, folder, TABLE, ["line_id", "channel", "arrived_at", "line"]))
    out = window_sum(
        df, keys=["channel"], ts="arrived_at", size="1 hour",
        aggs=[F.count(F.lit(1)).alias("lines"), F.count(F.when(~F.col("valid"), 1)).alias("malformed")],
    )
    return out.select("channel", F.col("window_start").alias("hour_start"), "lines", "malformed")
