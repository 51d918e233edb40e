"""Operators on small rows built here, including odd rows, checked against
hand-derived results or a brute-force Python version."""

from __future__ import annotations

import contextlib
import io
import random
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from eventide.functions.fields import split_fields, strict_decimal, strict_int, strict_long
from eventide.functions.text import is_guard_line, space_tokens
from eventide.functions.times import utc_datetime
from eventide.operators.count_windows import count_windows, threshold_alerts
from eventide.operators.layouts import WORD_COUNTS, parse_layout
from eventide.operators.ordered import Chunking, chunking, max_before, running_count, running_sum, sessions
from eventide.operators.windows import is_late, session_sums, window_start_ms, window_sum
from eventide.plans.shards import lines_from_appends


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fields_drop_trailing_empties(spark):
    got = _one_col(spark, ["a,1,extra", "a", "a,x", "a,,b,,", "", "a,b,\n"], split_fields)
    assert got == [["a", "1", "extra"], ["a"], ["a", "x"], ["a", "", "b"], [""], ["a", "b", "\n"]]


def test_layout_rejects_short_and_non_numeric_lines(spark):
    df = spark.createDataFrame([("a,1,extra",), ("a",), ("a,x",), (",5",), ("a, 1",), ("a,2147483648",)], "line string")
    got = [(r.valid, r.word, r.n) for r in parse_layout(df, "line", WORD_COUNTS).collect()]
    assert got == [(True, "a", 1), (False, None, None), (False, None, None), (True, "", 5),
                   (False, None, None), (False, None, None)]


def test_strict_numbers(spark):
    assert _one_col(spark, ["1", "-0", " 1", "+1", "1.0", "2147483647", "2147483648", "007"], strict_int) == [
        1, 0, None, None, None, 2147483647, None, 7]
    assert _one_col(spark, ["9223372036854775807", "9223372036854775808", "-5"], strict_long) == [
        9223372036854775807, None, -5]
    got = _one_col(spark, ["12.50", " 12.5 ", "+1", "1e3", ".5", "12.", "NaN", "Infinity", "abc", "", "1e400", "-2.5E-1"],
                   strict_decimal)
    assert got == [12.5, 12.5, 1.0, 1000.0, 0.5, 12.0, None, None, None, None, None, -0.25]


def test_space_tokens_follow_java_split(spark):
    got = _one_col(spark, ["a  b ", " a", "", "  ", "x\ty"], space_tokens)
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"]]


def test_guard_lines(spark):
    assert _one_col(spark, ["go", "stop", "stopwatch x", "Stop", " stop"], is_guard_line) == [
        False, True, True, False, False]


def test_utc_datetime_accepts_one_form(spark):
    got = _one_col(spark, ["2026-03-02 01:02:03", "2026-02-30 00:00:00", "2026-03-02T01:02:03", "1772409600000",
                           " 2026-03-02 01:02:03"], lambda c: F.unix_millis(utc_datetime(c)))
    assert got == [1772413323000, None, None, None, None]


def _brute_running(rows, key, value, how, inclusive=True):
    acc, out = {}, []
    for r in sorted(rows, key=lambda r: r["seq"]):
        k = r[key]
        prev = acc.get(k)
        if how == "max":
            before = prev
            now = r[value] if prev is None else max(prev, r[value])
        else:
            before = prev
            now = (prev or 0) + (1 if how == "count" else r[value])
        acc[k] = now
        out.append((r["seq"], now if inclusive else before))
    return sorted(out)


def _hot_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None, ""])
        rows.append({"seq": i * 3 + rng.randint(0, 2), "k": key, "v": rng.randint(-5, 2_000_000_000)})
    return rows


def test_chunked_running_sum_and_count_match_brute_force(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(pd.DataFrame(rows)).withColumn("v", F.col("v").cast("bigint"))
    for rows_per_chunk in (1, 7, 50, 10_000):
        chunks = chunking(df, "seq", rows_per_chunk)
        s = running_sum(df, keys=["k"], order=["seq"], value=F.col("v"), out="r", chunk=chunks.of(F.col("seq")))
        assert sorted((r.seq, r.r) for r in s.collect()) == _brute_running(rows, "k", "v", "sum")
        c = running_count(df, keys=["k"], order=["seq"], out="r", chunk=chunks.of(F.col("seq")))
        assert sorted((r.seq, r.r) for r in c.collect()) == _brute_running(rows, "k", "v", "count")


def test_chunked_watermark_matches_brute_force(spark):
    rows = _hot_rows(300, seed=3)
    for r in rows:
        r["g"] = 0
    df = spark.createDataFrame(pd.DataFrame(rows))
    for width in (1, 13, 100_000):
        m = max_before(df, order=["seq"], value=F.col("v"), out="w", chunk=Chunking(0, width).of(F.col("seq")))
        assert sorted((r.seq, r.w) for r in m.collect()) == _brute_running(rows, "g", "v", "max", inclusive=False)


def test_chunked_sessions_match_brute_force(spark):
    rng = random.Random(11)
    rows, t = [], 0
    for i in range(500):
        t += rng.choice([0, 1, 2, 5, 6, 30])
        rows.append({"id": i, "k": rng.choice(["hot", "hot", "hot", "x", "y"]), "t": t * 1_000_000})
    pdf = pd.DataFrame(rows)
    df = spark.createDataFrame(pdf).withColumn("ts", F.timestamp_micros("t"))
    want = {}
    for k, g in pdf.sort_values(["t", "id"]).groupby("k"):
        n, prev = 0, None
        for rid, tt in zip(g["id"], g["t"]):
            if prev is None or tt - prev > 5_000_000:
                n += 1
            prev = tt
            want[rid] = n
    for width_s in (1, 7, 40, 100_000):
        got = sessions(df, keys=["k"], ts="ts", gap_us=5_000_000, out="s",
                       chunk=Chunking(0, width_s * 1_000_000).of_time(F.col("ts")))
        assert {r.id: r.s for r in got.collect()} == want, width_s


def test_session_sums_match_brute_force(spark):
    rng = random.Random(12)
    times = {k: sorted(rng.choices(range(900), k=n)) for k, n in (("hot", 300), ("x", 40), (None, 25))}
    rows = [(k, t, 1 + t % 7) for k, ts in times.items() for t in ts] + [("x", None, 50), ("none", None, 50)]
    want = []
    for k, ts in times.items():
        for i, t in enumerate(ts):
            if not i or t - ts[i - 1] > 5:
                want.append([k, t, t + 5, 0])
            want[-1][2:] = [t + 5, want[-1][3] + 1 + t % 7]
    df = spark.createDataFrame(rows, "k string, t long, n long").withColumn("ts", F.timestamp_seconds("t"))
    for width_s in (1, 7, 40, 100_000):
        got = session_sums(df, keys=["k"], ts="ts", gap_us=5_000_000, sums={"total": F.col("n")},
                           chunk=Chunking(0, width_s * 1_000_000).of_time(F.col("ts")))
        found = got.select("k", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "total").collect()
        assert sorted(map(list, found), key=str) == sorted(want, key=str), width_s


def test_count_windows_drop_partial_runs(spark):
    df = spark.createDataFrame([(i, i + 1) for i in range(6)], "seq long, n long")
    out = count_windows(df, keys=[], seq="seq", n=5, chunk=Chunking(0, 2).of(F.col("seq")), aggs=[F.sum("n").alias("t")])
    assert [(r.window_no, r.t) for r in out.collect()] == [(0, 15)]


def test_count_windows_keyed(spark):
    words = [("spark", i) for i in range(1, 12)]
    words = words[:3] + [("hadoop", i) for i in range(1, 5)] + words[3:]
    df = spark.createDataFrame([(i, w, n) for i, (w, n) in enumerate(words)], "seq long, word string, n long")
    out = count_windows(df, keys=["word"], seq="seq", n=5, chunk=Chunking(0, 3).of(F.col("seq")),
                        aggs=[F.sum("n").alias("t")])
    assert sorted((r.word, r.window_no, r.t) for r in out.collect()) == [("spark", 0, 15), ("spark", 1, 40)]


def test_threshold_alerts_keep_buffers_through_low_values(spark):
    a = [50, 80, 400, 100, 200, 200]
    b = [100, 200, 200, 500, 600, 700]
    c = [100, 1, 100, 1, 100, None]
    rows = [(i, k, v) for k, vals in (("a", a), ("b", b), ("c", c)) for i, v in enumerate(vals)]
    rows = [(i * 3 + ord(k) % 3, k, v) for i, k, v in rows]
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    out = threshold_alerts(df, keys=["key"], seq="seq", value="value", threshold=100, n=3,
                           chunk=Chunking(0, 4).of(F.col("seq")), values_out="vals")
    assert sorted((r.key, r.alert_no, r.vals) for r in out.collect()) == [
        ("a", 1, [400, 100, 200]), ("b", 1, [100, 200, 200]), ("b", 2, [500, 600, 700]), ("c", 1, [100, 100, 100])]


def test_windows_are_half_open_and_epoch_aligned(spark):
    df = spark.createDataFrame([(4999,), (5000,), (1000,)], "ms long").withColumn("ts", F.timestamp_millis("ms"))
    tumbling = window_sum(df.where("ms != 1000"), keys=[], ts="ts", size="5 seconds", aggs=[F.count("*").alias("c")])
    assert sorted(r.window_start.timestamp() for r in tumbling.collect()) == [0.0, 5.0]
    sliding = window_sum(df.where("ms = 1000"), keys=[], ts="ts", size="10 seconds", slide="5 seconds",
                         aggs=[F.count("*").alias("c")])
    assert sorted((r.window_start.timestamp(), r.window_end.timestamp()) for r in sliding.collect()) == [(-5.0, 5.0), (0.0, 10.0)]


def test_batch_lateness_replay(spark):
    df = spark.createDataFrame([(0, 1000), (1, 15000), (2, 2000), (3, 11000)], "seq long, ms long")
    w = max_before(df, order=["seq"], value=F.col("ms"), out="wm", chunk=Chunking(0, 1).of(F.col("seq")))
    late = w.where(is_late(window_start_ms(F.col("ms"), 10_000) + 10_000, F.col("wm")))
    assert [r.ms for r in late.collect()] == [2000]


def test_lines_from_appends_match_concatenated_files(spark):
    rng = random.Random(5)
    alphabet = ["a", "b", ",", "1", "\n", "\r", "ö", "東", "\n", "\n"]
    appends, files = [], {}
    for shard in (0, 1, 2):
        for no in range(rng.randint(1, 12)):
            data = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))
            appends.append((shard, no, data))
            files[shard] = files.get(shard, "") + data
    appends.append(appends[0])
    want = []
    for shard, body in files.items():
        pos = 0
        for part in body.split("\n")[:-1]:
            want.append((str(shard), pos, part[:-1] if part.endswith("\r") else part))
            pos += len(part.encode("utf-8")) + 1
    df = spark.createDataFrame(appends, "shard int, append_no int, data string")
    df = df.withColumn("appended_at", F.timestamp_seconds("append_no"))
    for rows_per_chunk in (1, 3, 1000):
        got = lines_from_appends(df, chunk_rows=rows_per_chunk)
        assert sorted((r.shard, r.byte_offset, r.line) for r in got.collect()) == sorted(want)


def test_running_sum_plan_partitions_by_key_and_chunk_without_python(spark):
    df = spark.createDataFrame([(i, "k", 1) for i in range(10)], "seq long, k string, v long")
    out = running_sum(df, keys=["k"], order=["seq"], value=F.col("v"), out="r", chunk=Chunking(0, 2).of(F.col("seq")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    assert "__chunk" in plan and "EvalPython" not in plan


def test_running_count_drops_copies_inside_its_shuffle(spark):
    rows = _hot_rows(200, seed=9)
    copies = rows + [dict(r) for r in rows[::3]]
    df = spark.createDataFrame(pd.DataFrame(copies))
    for width in (1, 9, 100_000):
        out = running_count(df, keys=["k"], order=["seq"], out="r", chunk=Chunking(0, width).of(F.col("seq")),
                            distinct_by=["seq"])
        assert sorted((r.seq, r.r) for r in out.collect()) == _brute_running(rows, "k", "v", "count")
