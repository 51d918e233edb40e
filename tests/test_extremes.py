"""Extreme but valid times and amounts, made up for these tests, keep their totals."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from eventide.plans import orders, socket
from eventide.streaming import jobs
from eventide.streaming.tables import BatchTables

LOW, HIGH = -(2**63), 2**63 - 1
SCHEMA = "line_id long, arrived_at timestamp, line string"
AT = datetime.datetime(2026, 3, 2)
LINES = [f"{LOW},a,p1,1", f"{HIGH},a,p1,1", "1000,b,p1,1e30", "2000,b,p1,1", "3000,c,p2,0.00000000004", "4000,c,p2,0.00000000004"]


def _land(spark, folder):
    spark.createDataFrame([(i, AT, line) for i, line in enumerate(LINES)], SCHEMA).write.parquet(f"{folder}/order_lines.parquet")


def _totals(df, key, value):
    return {r[0]: r[1] for r in df.where(f"{key} is not null").groupBy(key).agg(F.max(value)).collect()}


def test_orders(spark, scratch):
    _land(spark, scratch)
    by_user = {"b": 1e30, "c": 8e-11}
    running = {r.line_id: r.running_total for r in orders.user_running_spend(spark, scratch).collect()}
    assert running == {0: 1.0, 1: 2.0, 2: 1e30, 3: 1e30, 4: 4e-11, 5: 8e-11}
    for job in (orders.user_spend_sliding, orders.user_spend_sessions):
        got = _totals(job(spark, scratch), "uid", "total")
        assert {k: got[k] for k in by_user} == by_user, job
    assert _totals(orders.product_hourly_revenue(spark, scratch).where("window_start >= '1970-01-01'"), "pid", "revenue") == {"p1": 1e30, "p2": 8e-11}
    assert _totals(orders.top_products_daily(spark, scratch).where("day = '1970-01-01'"), "pid", "revenue") == {"p1": 1e30, "p2": 8e-11}
    # line 1 closes every window, so only what came before it is on time
    assert _totals(orders.user_spend_windows(spark, scratch), "uid", "total").keys() <= {"a"}
    assert sorted(r.line_id for r in orders.late_order_lines(spark, scratch).select("line_id").collect()) == [2, 3, 4, 5]
    assert orders.parse_order_lines(spark, scratch).where("valid").agg(F.sum("money")).first()[0] == 1e30
    assert orders.order_count_windows(spark, scratch).agg(F.count("total")).first()[0] == 0


def test_late_lines_on_a_stream(spark, scratch):
    _land(spark, scratch)
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/order_lines.parquet")
    jobs.late_lines_job(stream, f"{scratch}/out", f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    tables = BatchTables(f"{scratch}/out")
    late = tables.read(spark, "late").select("line_id", "behind_ms").collect()
    assert sorted(map(tuple, late)) == [(i + 1, HIGH - i * 1000) for i in range(1, 5)]
    assert sorted(r.line_id for r in tables.read(spark, "on_time").collect()) == [0, 1]


def test_timed_words(spark, scratch):
    rows = [(i, "timed_words", AT, f"{ms},w,1") for i, ms in enumerate([0, LOW, 5000, HIGH, 9000])]
    spark.createDataFrame(rows, "line_id long, channel string, arrived_at timestamp, line string").write.parquet(f"{scratch}/socket_lines.parquet")
    # both extremes lie outside all timestamps, and the highest makes the last line late
    for job, start, total in ((socket.closed_tumbling_windows, "window_start", 2), (socket.sliding_event_time_words, "window_start", 4),
                              (socket.session_event_time, "session_start", 2)):
        assert job(spark, scratch).where(f"{start} is not null").agg(F.sum("total")).first()[0] == total, job
