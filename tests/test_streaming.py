"""Streaming jobs: stream output equals the batch definition, and a restart on
the same checkpoint continues without loss or repeat. Inputs are small rows
made up for each test and landed as files."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.operators.layouts import ACTIVITY
from eventide.sources import tail
from eventide.sources.landing import landed_table_stream
from eventide.streaming import jobs
from eventide.streaming.tables import BatchTables, Carried, ChangeTable, added, newest_totals
from tests.landing import land, lines_table, run_once

NOW = {"availableNow": True}
SOCKET_SCHEMA = "line_id bigint, channel string, arrived_at timestamp, line string"
TEXT_SCHEMA = "line_id bigint, arrived_at timestamp, line string"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tail_resumes_at_the_last_complete_line(spark, scratch):
    tail.register(spark)
    shards = os.path.join(scratch, "shards")
    os.makedirs(shards)
    with open(os.path.join(shards, "0.txt"), "wb") as f:
        f.write(b"a\nb")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start():
        return jobs.to_files(spark.readStream.format("shard_tail").load(shards), out, ck, NOW)

    run_once(start())
    assert _rows(spark.read.parquet(out), "shard", "byte_offset", "line") == [("0", 0, "a")]
    with open(os.path.join(shards, "0.txt"), "ab") as f:
        f.write(b"c\n")
    run_once(start())
    assert _rows(spark.read.parquet(out), "shard", "byte_offset", "line") == [("0", 0, "a"), ("0", 2, "bc")]


def test_tail_pieces_split_anywhere(spark, scratch):
    tail.register(spark)
    shards = os.path.join(scratch, "shards")
    os.makedirs(shards)
    body = "x,1\r\n\nö" * 3 + "\nlong line here\nrest"
    with open(os.path.join(shards, "7.txt"), "w", encoding="utf-8") as f:
        f.write(body)
    want = []
    pos = 0
    for part in body.split("\n")[:-1]:
        want.append(("7", pos, part[:-1] if part.endswith("\r") else part))
        pos += len(part.encode("utf-8")) + 1
    for piece in (1, 2, 3, 5, 1000):
        got = spark.read.format("shard_tail").option("maxBytesPerPartition", piece).load(shards)
        assert _rows(got, "shard", "byte_offset", "line") == sorted(want), piece


def test_tail_fails_when_a_file_shrinks(scratch):
    shards = os.path.join(scratch, "s")
    os.makedirs(shards)
    path = os.path.join(shards, "1.txt")
    with open(path, "w") as f:
        f.write("a\nb\n")
    seen = tail.ready_offsets(shards, {})
    with open(path, "w") as f:
        f.write("a\n")
    with pytest.raises(RuntimeError):
        tail.ready_offsets(shards, seen)
    # After a restart the reader only knows the stored start offsets.
    with pytest.raises(RuntimeError):
        tail.pieces(shards, seen, tail.ready_offsets(shards, {}), 1024)


def test_line_counts_resume_on_one_checkpoint(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    land(landing, "p0", lines_table([(0, "a"), (1, "b"), (2, "a"), (3, "stop now")]))

    def start():
        stream = landed_table_stream(spark, landing, TEXT_SCHEMA, max_files_per_trigger=1)
        return jobs.resumable_line_counts_job(stream, out, ck, NOW)

    run_once(start())
    assert _rows(jobs.read_totals(spark, out), "line", "total") == [("a", 2), ("b", 1)]
    land(landing, "p1", lines_table([(4, "a")]))
    run_once(start())
    assert _rows(jobs.read_totals(spark, out), "line", "total") == [("a", 3), ("b", 1)]
    assert _rows(BatchTables(out).read(spark, "quarantine"), "line_id") == [(3,)]


def test_keyed_running_sum_continues_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = [(0, "bigdata1,hadoop,1"), (1, "bigdata1,flink,1"), (2, "bigdata1,spark,1"), (3, "bigdata1,hadoop,2147483647")]
    land(landing, "p0", lines_table(first, "counters"))

    def start():
        stream = landed_table_stream(spark, landing, SOCKET_SCHEMA, max_files_per_trigger=1)
        return jobs.keyed_running_sum_job(stream, out, ck, NOW)

    run_once(start())
    land(landing, "p1", lines_table([(4, "bigdata1,hadoop,1"), (5, "bad"), (6, "bigdata2,hive,x")], "counters"))
    run_once(start())
    sums = BatchTables(out).read(spark, "running_sums")
    assert _rows(sums, "line_id", "running_sum") == [(0, 1), (1, 1), (2, 1), (3, 2147483648), (4, 2147483649)]
    assert _rows(BatchTables(out).read(spark, "quarantine"), "line_id") == [(5,), (6,)]


def test_count_windows_stream_keeps_partial_runs_in_state(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    words = [("spark", i) for i in range(1, 12)]
    words = words[:3] + [("hadoop", i) for i in range(1, 5)] + words[3:]
    rows = [(i, f"{w},{n}") for i, (w, n) in enumerate(words)]
    land(landing, "p0", lines_table(rows[:7], "word_counts"))
    land(landing, "p1", lines_table(rows[7:], "word_counts"))
    stream = jobs.parse_channel(landed_table_stream(spark, landing, SOCKET_SCHEMA, 1), "word_counts").where("valid")
    run_once(jobs.count_windows_job(stream.select("line_id", "word", F.col("n").cast("bigint").alias("n")),
                                    keys=["word"], seq="line_id", value="n", n=5, out_root=out, checkpoint=ck, trigger=NOW))
    got = BatchTables(out).read(spark, "windows")
    assert _rows(got, "word", "window_no", "total") == [("spark", 0, 15), ("spark", 1, 40)]


def test_threshold_alerts_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    a = [50, 80, 400, 100, 200, 200]
    b = [100, 200, 200, 500, 600, 700]
    rows = [(i, "a", v) for i, v in enumerate(a)] + [(10 + i, "b", v) for i, v in enumerate(b)]
    table = pa.table({"reading_id": [r[0] for r in rows], "device": [r[1] for r in rows], "reading": [r[2] for r in rows]})
    land(landing, "p0", table)
    stream = landed_table_stream(spark, landing, "reading_id bigint, device string, reading bigint")
    run_once(jobs.threshold_alerts_job(stream, keys=["device"], seq="reading_id", value="reading", threshold=100, n=3,
                                       values_out="readings", out_root=out, checkpoint=ck, trigger=NOW))
    got = BatchTables(out).read(spark, "alerts")
    assert _rows(got, "device", "alert_no", "readings") == [
        ("a", 1, [400, 100, 200]), ("b", 1, [100, 200, 200]), ("b", 2, [500, 600, 700])
    ]


def test_user_spend_windows_stream_appends_closed_windows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    orders = [(1000, "u1", 5), (2000, "u1", 5), (2000, "u2", 3), (3000, "u1", 5), (9999, "u2", 3), (19999, "u1", 5), (35000, "u3", 1)]
    for i, (t, u, m) in enumerate(orders):
        land(landing, f"p{i}", lines_table([(i, f"{t},{u},p1,{m}")]))
    stream = landed_table_stream(spark, landing, TEXT_SCHEMA, max_files_per_trigger=1)
    run_once(jobs.user_spend_windows_job(stream, out, ck, NOW))
    got = spark.read.parquet(out).select("uid", F.unix_millis("window_start").alias("s"), F.unix_millis("rowtime").alias("r"), "total")
    assert _rows(got, "uid", "s", "r", "total") == [("u1", 0, 9999, 15.0), ("u1", 10000, 19999, 5.0), ("u2", 0, 9999, 6.0)]


def test_word_changelog_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    land(landing, "p0", lines_table([(0, "hadoop spark flink"), (1, "hadoop")]))
    land(landing, "p1", lines_table([(2, "flink")]))
    stream = landed_table_stream(spark, landing, TEXT_SCHEMA, 1)
    toks = stream.select("line_id", F.posexplode(F.split("line", " ")).alias("pos", "word"))
    run_once(jobs.word_changelog_job(toks, out, ck, NOW))
    log = BatchTables(out).read(spark, "changelog")
    assert _rows(log, "word", "is_add", "counts") == sorted([
        ("hadoop", True, 1), ("spark", True, 1), ("flink", True, 1), ("hadoop", False, 1),
        ("hadoop", True, 2), ("flink", False, 1), ("flink", True, 2),
    ])
    assert BatchTables(out).read(spark, "upserts").count() == 5


def test_a_replayed_micro_batch_changes_nothing(spark, scratch):
    table = ChangeTable(os.path.join(scratch, "t"), added("word", sums=("counts",), largest=("last_line_id",)))
    assert table.read(spark) is None
    b0 = spark.createDataFrame([("a", 2, 1), ("b", 1, 1), (None, 4, 0)], "word string, counts long, last_line_id long")
    b1 = spark.createDataFrame([("a", 1, 5)], "word string, counts long, last_line_id long")
    table.write(b0, 0)
    table.write(b1, 1)
    table.write(b1, 1)
    assert _rows(table.read(spark).where("word is not null"), "word", "counts", "last_line_id") == [("a", 3, 5), ("b", 1, 1)]
    totals = ChangeTable(os.path.join(scratch, "t"), newest_totals("word", total="counts")).read(spark)
    assert {r.word: r.counts for r in totals.collect()} == {"a": 1, "b": 1, None: 4}


def test_carried_state_keeps_the_last_two_micro_batches(spark, scratch):
    state = Carried(f"{scratch}/state")
    assert state.before(spark, 0) is None
    for batch in range(4):
        state.write(spark.createDataFrame([(batch,)], "n int"), batch)
    assert state.before(spark, 3).first().n == 2
    assert sorted(p for p in os.listdir(f"{scratch}/state/run=none")) == ["batch_id=2", "batch_id=3"]


def test_dimension_merge_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target, ck = os.path.join(scratch, "dim"), os.path.join(scratch, "ck")
    ts = pa.timestamp("us", tz="UTC")
    land(landing, "p0", pa.table({"aid": ["A1", "A2"], "name": ["old", None], "version": pa.array([1, 1], pa.int32()),
                                  "updated_at": pa.array([1, 2], ts)}))
    land(landing, "p1", pa.table({"aid": ["A1", "A1"], "name": ["new", "new"], "version": pa.array([2, 2], pa.int32()),
                                  "updated_at": pa.array([3, 3], ts)}))
    stream = landed_table_stream(spark, landing, "aid string, name string, version int, updated_at timestamp", 1)
    run_once(jobs.merge_dimension_stream(stream, target, ck, NOW))
    snap = jobs.current_dimension(target).read(spark)
    assert _rows(snap, "aid", "name", "version") == [("A1", "new", 2), ("A2", None, 1)]


def test_a_new_checkpoint_goes_on_from_the_table(spark, scratch):
    target, names = os.path.join(scratch, "dim"), ["first", "second", "third"]
    for i, name in enumerate(names):
        landing = os.path.join(scratch, f"landing{i}")
        land(landing, "p0", pa.table({"aid": [f"A{i}"], "name": [name], "version": pa.array([1], pa.int32()),
                                      "updated_at": pa.array([i], pa.timestamp("us", tz="UTC"))}))
        stream = landed_table_stream(spark, landing, "aid string, name string, version int, updated_at timestamp", 1)
        run_once(jobs.merge_dimension_stream(stream, target, os.path.join(scratch, f"ck{i}"), NOW))
    assert _rows(jobs.current_dimension(target).read(spark), "aid", "name") == [("A0", "first"), ("A1", "second"), ("A2", "third")]


def test_feed_ingest_lands_each_record_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    ts = pa.timestamp("us", tz="UTC")

    def feed(rows):
        return pa.table({
            "topic": ["t"] * len(rows), "kafka_partition": pa.array([r[0] for r in rows], pa.int32()),
            "kafka_offset": pa.array([r[1] for r in rows], pa.int64()), "kafka_ts": pa.array([r[2] for r in rows], ts),
            "msg_key": pa.array([None] * len(rows), pa.string()), "msg_value": pa.array([r[3] for r in rows], pa.string()),
        })

    land(landing, "p0", feed([(0, 1, 10, "a"), (0, 2, 11, None), (0, 1, 10, "a")]))
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, msg_value string"

    def start():
        return jobs.feed_ingest_job(landed_table_stream(spark, landing, schema, 1), out, ck, NOW)

    run_once(start())
    land(landing, "p1", feed([(0, 1, 10, "a"), (1, 1, 12, "a")]))
    run_once(start())
    assert _rows(spark.read.parquet(out), "kafka_partition", "kafka_offset", "msg_value") == [
        (0, 1, "a"), (0, 2, None), (1, 1, "a")
    ]


def test_guard_fail_fast_fails_after_bounded_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, "p0", lines_table([(0, "go"), (1, "stopwatch x")]))
    attempts = []

    def start():
        attempts.append(1)
        stream = landed_table_stream(spark, landing, TEXT_SCHEMA)
        return jobs.to_files(jobs.guard_fail_fast(stream), os.path.join(scratch, "out"), os.path.join(scratch, "ck"), NOW)

    with pytest.raises(Exception, match="line_id=1"):
        jobs.run_with_restarts(start, attempts=2, delay_s=0.1, timeout_s=60)
    assert len(attempts) == 3


def test_enrich_stream_rereads_the_dimension(spark, scratch):
    landing = os.path.join(scratch, "landing")
    dim_path = os.path.join(scratch, "dim")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    ts = pa.timestamp("us", tz="UTC")
    state = {"name": "old"}

    def load():
        return spark.createDataFrame([("A1", state["name"], 1, None)], "aid string, name string, version int, updated_at timestamp")

    def feed(i, value):
        return pa.table({"topic": ["t"], "kafka_partition": pa.array([0], pa.int32()), "kafka_offset": pa.array([i], pa.int64()),
                         "kafka_ts": pa.array([i], ts), "msg_key": pa.array([None], pa.string()), "msg_value": [value]})

    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, msg_value string"
    land(landing, "p0", feed(0, "u1,A1,2026-03-02 00:00:00,1,x"))
    run_once(jobs.enrich_stream(landed_table_stream(spark, landing, schema, 1), load, out, ck, NOW))
    state["name"] = "new"
    land(landing, "p1", feed(1, "u1,A1,2026-03-02 00:00:01,1,x"))
    land(landing, "p2", feed(2, "u2,A9,2026-03-02 00:00:02,x,x"))
    run_once(jobs.enrich_stream(landed_table_stream(spark, landing, schema, 1), load, out, ck, NOW))
    got = BatchTables(out).read(spark, "enriched")
    assert _rows(got, "kafka_offset", "activity_name") == [(0, "old"), (1, "new")]
    assert _rows(BatchTables(out).read(spark, "quarantine"), "kafka_offset") == [(2,)]
    assert not os.path.exists(dim_path)


def test_late_lines_go_to_a_side_table_across_micro_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    land(landing, "p0", lines_table([(0, "1000,u,p,1"), (1, "15000,u,p,1"), (2, "bad")]))
    land(landing, "p1", lines_table([(3, "2000,u,p,1"), (4, "11000,u,p,1"), (5, "9999,u,p,x")]))
    stream = landed_table_stream(spark, landing, TEXT_SCHEMA, max_files_per_trigger=1)
    run_once(jobs.late_lines_job(stream, out, ck, trigger=NOW))
    late = BatchTables(out).read(spark, "late")
    assert _rows(late, "line_id", "behind_ms") == [(3, 13000), (5, 5001)]
    assert _rows(BatchTables(out).read(spark, "on_time"), "line_id") == [(0,), (1,), (4,)]


def test_socket_channels_job_writes_one_table_per_channel(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    table = pa.concat_tables([
        lines_table([(0, "7"), (1, "x")], "numbers"),
        lines_table([(2, "a,1"), (3, "a,")], "word_counts"),
        lines_table([(4, "k1,k2,3")], "counters"),
        lines_table([(5, "1000,w,2"), (6, "1.5,w,2")], "timed_words"),
    ])
    land(landing, "p0", table)
    run_once(jobs.socket_channels_job(landed_table_stream(spark, landing, SOCKET_SCHEMA), out, ck, NOW))
    t = BatchTables(out)
    assert _rows(t.read(spark, "numbers"), "line_id", "n") == [(0, 7)]
    assert _rows(t.read(spark, "word_counts"), "line_id", "word", "n") == [(2, "a", 1)]
    assert _rows(t.read(spark, "counters"), "key1", "key2", "n") == [("k1", "k2", 3)]
    assert _rows(t.read(spark, "timed_words"), "ts_ms", "word") == [(1000, "w")]
    assert _rows(t.read(spark, "quarantine"), "line_id") == [(1,), (3,), (6,)]


def test_shard_word_totals_job_reads_each_byte_once(spark, scratch):
    tail.register(spark)
    shards = os.path.join(scratch, "shards")
    os.makedirs(shards)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    path = os.path.join(shards, "3.txt")

    def start():
        return jobs.shard_word_totals_job(spark.readStream.format("shard_tail").load(shards), out, ck, NOW)

    with open(path, "w") as f:
        f.write("a,1\r\nb,2\nzz\na,")
    run_once(start())
    with open(path, "a") as f:
        f.write("5\nb,x\n")
    run_once(start())
    totals = jobs.shard_totals(out).read(spark)
    assert _rows(totals, "word", "total", "lines") == [("a", 6, 2), ("b", 2, 1)]
    assert _rows(BatchTables(out).read(spark, "quarantine"), "line") == [("b,x",), ("zz",)]


def test_arrival_sessions_close_on_an_idle_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    land(landing, "p0", lines_table([(0, "w,1"), (1, "w,2"), (2, "v,4")], "word_counts"))
    stream = landed_table_stream(spark, landing, SOCKET_SCHEMA)
    query = jobs.arrival_sessions_job(stream, out, ck, gap_ms=1500, trigger={"processingTime": "200 milliseconds"})
    try:
        import time

        deadline = time.time() + 60
        rows = []
        while time.time() < deadline:
            time.sleep(1)
            if os.path.exists(out):
                try:
                    rows = _rows(spark.read.parquet(out), "word", "total", "lines")
                except Exception:
                    rows = []
            if len(rows) == 2:
                break
    finally:
        query.stop()
    assert rows == [("v", 4, 1), ("w", 3, 2)]


def test_stream_word_totals_any_cut_gives_the_same_table(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, "p0", lines_table([(0, "a b a"), (1, "")]))
    land(landing, "p1", lines_table([(2, "b  c "), (3, "   ")]))
    for per_trigger in (1, 2):
        table, ck = os.path.join(scratch, f"t{per_trigger}"), os.path.join(scratch, f"ck{per_trigger}")
        stream = landed_table_stream(spark, landing, TEXT_SCHEMA, per_trigger)
        from eventide.plans.text import tokens

        run_once(jobs.stream_word_totals_job(tokens(stream), table, ck, NOW))
        snap = jobs.word_totals(table).read(spark)
        assert _rows(snap, "word", "counts") == [("", 2), ("a", 2), ("b", 2), ("c", 1)]


def test_live_clock_windows_add_up_to_the_input(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    land(landing, "p0", lines_table([(0, "w,1"), (1, "w,2"), (2, "v,4"), (3, "bad")], "word_counts"))
    land(landing, "p1", lines_table([(4, "w,8")], "word_counts"))
    stream = landed_table_stream(spark, landing, SOCKET_SCHEMA, 1)
    run_once(jobs.live_clock_windows(stream, table, ck, NOW))
    snap = jobs.clock_windows(table).read(spark)
    totals = {r.word: r.t for r in snap.groupBy("word").agg(F.sum("total").alias("t")).collect()}
    assert totals == {"w": 11, "v": 4}
    assert all(r.window_end.timestamp() - r.window_start.timestamp() == 5 for r in snap.collect())


def test_global_count_window_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    land(landing, "p0", lines_table([(i, str(i + 1)) for i in range(4)], "numbers"))
    land(landing, "p1", lines_table([(i, str(i + 1)) for i in range(4, 11)], "numbers"))
    stream = jobs.parse_channel(landed_table_stream(spark, landing, SOCKET_SCHEMA, 1), "numbers").where("valid")
    nums = stream.select("line_id", F.col("n").cast("bigint").alias("n"), F.lit("all").alias("scope"))
    run_once(jobs.count_windows_job(nums, keys=["scope"], seq="line_id", value="n", n=5, out_root=out, checkpoint=ck,
                                    trigger=NOW))
    got = BatchTables(out).read(spark, "windows")
    assert _rows(got, "window_no", "first_line_id", "last_line_id", "total") == [(0, 0, 4, 15), (1, 5, 9, 40)]


def test_lagging_partition_and_late_copies_land_once(spark, scratch):
    """Made-up records: one partition runs weeks ahead of the other, and a copy returns later."""
    schema = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, msg_value string"
    day = lambda part, offset, d: ("t", part, offset, datetime.datetime(2026, 3, d), None, f"v{offset}")
    for rows in ([day(0, 1, 20)], [day(1, 1, 1)], [day(1, 2, 2), day(1, 3, 3)], [day(1, 1, 1), day(0, 1, 20)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        jobs.feed_ingest_job(stream, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").select("kafka_partition", "kafka_offset").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (1, 1), (1, 2), (1, 3)]


def test_parsed_records_leave_out_copies_and_missing_values(spark, scratch):
    """Made-up activity records; the copy arrives in a later micro-batch."""
    schema = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_value string"
    at = datetime.datetime(2026, 3, 2)
    good = ("t", 0, 1, at, "u1,A1,2026-03-02 00:00:00,1,x")
    for rows in ([good, ("t", 0, 2, at, None), ("t", 0, 3, at, "bad")], [good]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        jobs.parse_records_job(
            stream, "msg_value", ACTIVITY, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}
        ).awaitTermination()
    tables = BatchTables(f"{scratch}/out")
    assert [r.kafka_offset for r in tables.read(spark, "parsed").collect()] == [1]
    assert [r.kafka_offset for r in tables.read(spark, "quarantine").collect()] == [3]
