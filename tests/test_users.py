"""Following users: as-of joins, funnels and merged sketches against plain Python, on made-up rows."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from eventide.operators.asof import asof_join
from eventide.operators.funnels import first_reached
from eventide.operators.ordered import CHUNK, Chunking, chunking
from eventide.plans import activity, users
from tests.frames import data_dir

START = datetime.datetime(2026, 3, 2)


def _at(second):
    return START + datetime.timedelta(seconds=second)


def test_asof_join_equals_brute_force_with_a_hot_user(spark):
    draw = random.Random(1)
    user = lambda: draw.choice(["hot", "hot", "a", "b", "c", None, "late"])
    facts = [(user(), _at(draw.randrange(200)), draw.randrange(5), f"x{i}") for i in range(600)]
    facts = [f for f in facts if f[0] != "late"] + [("late", _at(900), 0, "never"), ("a", None, 9, "no time")]
    facts += facts[:50]
    events = [(user(), _at(draw.randrange(-20, 220)), i) for i in range(600)] + [("alone", _at(5), 1000), ("a", None, 1001)]
    left = spark.createDataFrame(events, "u string, t timestamp, n int")
    right = spark.createDataFrame(facts, "u string, t timestamp, tie int, what string")
    # 10 s ranges, so that a fact is carried over many of them
    chunks = Chunking(int(START.replace(tzinfo=datetime.UTC).timestamp()) * 1_000_000, 10_000_000)
    got = asof_join(left, right, keys=["u"], time="t", newest_by=["tie", "what"], values=["what"], chunks=chunks)
    want = {}
    for u, t, n in events:
        earlier = [(ft, tie, what) for fu, ft, tie, what in facts if fu == u and ft and t and ft <= t]
        want[n] = max(earlier)[2] if earlier else None
    assert {r.n: r.what for r in got.collect()} == want
    assert got.count() == len(events)


def test_asof_join_spreads_a_hot_key(spark):
    rows = spark.range(200_000).select(F.lit("hot").alias("u"), F.timestamp_seconds("id").alias("t"), "id")
    chunks = chunking(rows, "t", 10_000, is_time=True)
    parts = rows.groupBy(chunks.of_time(F.col("t")).alias(CHUNK)).count()
    assert parts.agg(F.max("count")).first()[0] <= 20_000
    facts = rows.where("id % 1000 = 7").select("u", "t", F.col("id").alias("fact"))
    got = asof_join(rows, facts, keys=["u"], time="t", newest_by=["fact"], values=["fact"], chunks=chunks)
    assert got.where("not (fact <=> if(id < 7, null, id - pmod(id - 7, 1000)))").count() == 0


def test_funnel_equals_brute_force(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), draw.randrange(12), draw.randrange(1, 5), draw.randrange(6)) for _ in range(120)]
    rows += [("c", 1, 2, 1), ("c", 1, 1, 2), ("d", 1, 1, 3), ("d", 1, 2, 3), ("d", 1, 3, 3)]
    df = spark.createDataFrame(rows, "k string, u int, kind int, t int")
    got = first_reached(df, keys=["k", "u"], ts="t", steps=[F.col("kind") == i for i in (1, 2, 3)]).collect()
    want = {}
    for key in {r[:2] for r in rows}:
        reached, at = [], -1
        for step in (1, 2, 3):
            times = [t for *k, kind, t in rows if tuple(k) == key and kind == step and at is not None and t >= at]
            at = min(times, default=None)
            reached.append(at)
        if reached[0] is not None:
            want[key] = reached
    assert {(r.k, r.u): r.reached for r in got} == want


def test_weeks_come_from_stored_sketches(spark):
    folder = data_dir("sf0.01")
    day = F.date_from_unix_date(F.floor(F.unix_micros("kafka_ts") / users.DAY_US).cast("int"))
    exact = activity.valid_records(spark, folder, "aid", "uid", "kafka_ts").groupBy("aid", F.trunc(day, "week").alias("week_start"))
    exact = {(r.aid, r.week_start): r.n for r in exact.agg(F.count_distinct("uid").alias("n")).collect()}
    got = {(r.aid, r.week_start): r.users_estimate for r in users.activity_users_weekly_sketch(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, true in exact.items():
        assert abs(got[key] - true) <= (1 if true < 50 else 0.02 * true), key
    plan = users.activity_users_weekly_sketch(spark, folder)._jdf.queryExecution().toString()
    assert "activity_feed" not in plan


def test_retention_adds_up_to_all_users(spark):
    folder = data_dir("sf0.01")
    first = users.user_daily_retention(spark, folder).where("days_later = 0").agg(F.sum("users")).first()[0]
    assert first == activity.timed_records(spark, folder, "uid").select("uid").distinct().count()
