"""Jobs that depend on the clock: what they return adds up to the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F
from eventide.plans.socket import channel_lines
from eventide.streaming import live
from tests.frames import data_dir


def _totals(df, *sums):
    return sorted(map(tuple, df.groupBy("word").agg(*[F.sum(c) for c in sums]).collect()))


def test_clock_windows_and_sessions_cover_every_line(spark):
    folder = data_dir("sf0.001")
    lines = channel_lines(spark, folder, "word_counts").select("word", F.col("n").cast("bigint").alias("total"), F.lit(1).alias("lines"))
    windows = live.live_clock_tumbling_words(spark, folder)
    assert _totals(windows, "total") == _totals(lines, "total")
    assert windows.where("window_end != window_start + INTERVAL 5 SECONDS").count() == 0
    sessions = live.live_clock_session_timeout(spark, folder)
    assert _totals(sessions, "total", "lines") == _totals(lines, "total", "lines")
    assert sessions.where("session_end < session_start + INTERVAL 5 SECONDS").count() == 0
