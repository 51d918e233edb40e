"""The load of the activity topic accounts for every record, on made-up ones and on whole tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from eventide.functions.times import in_calendar
from eventide.plans import orders
from eventide.streaming import bus_load
from eventide.streaming.tables import BatchTables
from tests.frames import data_dir, diff, duck, duck_rows, spark_rows

SCHEMA = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, msg_value string"
NOW = {"availableNow": True}
EXPECTED = """
WITH recs AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM activity_feed),
split AS (SELECT *, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f FROM recs),
judged AS (SELECT *, coalesce(len(f) >= 5 AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL, false) AS ok FROM split),
names AS (SELECT DISTINCT ON (aid) aid, name FROM activities ORDER BY aid, version DESC, updated_at DESC, name DESC NULLS LAST)
SELECT topic, kafka_partition, count(*) AS landed, count(*) FILTER (msg_value IS NULL) AS null_values,
       count(*) FILTER (NOT ok AND msg_value IS NOT NULL) AS quarantined, count(*) FILTER (ok) AS enriched,
       count(*) FILTER (ok AND name IS NULL) AS unnamed
FROM judged LEFT JOIN names ON ok AND aid = f[2] GROUP BY topic, kafka_partition
"""


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_whole_feed(spark, sf):
    columns, got = spark_rows(bus_load.activity_bus_load(spark, data_dir(sf)))
    want = duck_rows(duck(data_dir(sf)), EXPECTED, columns)
    assert got == want, diff(got, want)


def test_stops_restarts_and_lagging_partitions(spark, scratch, monkeypatch):
    row = lambda part, offset, day, value: ("t", part, offset, datetime.datetime(2026, 3, day), None, value)
    good, bad = "u,A1,2026-03-02 10:00:00,1,north", "u,A1"
    landed = [
        [row(0, 1, 20, good), row(0, 1, 20, good), row(0, 2, 20, None)],
        [row(1, 1, 1, bad), row(0, 1, 20, good)],
        [row(1, 2, 2, good.replace("A1", "A2")), row(1, 1, 1, bad), row(0, 3, 21, "")],
    ]
    spark.createDataFrame([("A1", "run", 1, datetime.datetime(2026, 1, 1))], "aid string, name string, version int, updated_at timestamp"
                          ).write.parquet(f"{scratch}/activities")
    asked = []

    def bus(spark, topic, brokers, group, most):
        asked.append((topic, brokers, group, most))
        return spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")

    monkeypatch.setattr(bus_load, "read_bus", bus)
    given = ["--topic", "t", "--group", "g", "--brokers", "b:1", "--activities", f"{scratch}/activities", "--out", f"{scratch}/out"]
    for rows in landed:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = bus_load.main(given)
        query.processAllAvailable()
        query.stop()
    assert asked == [("t", "b:1", "g", None)] * 3
    got = sorted(map(tuple, bus_load.accounts(spark, f"{scratch}/out").collect()))
    assert got == [("t", 0, 3, 1, 1, 1, 0), ("t", 1, 2, 0, 1, 1, 1)]
    held = BatchTables(f"{scratch}/out").read(spark, "quarantine").select("kafka_offset", "msg_value", "reason").collect()
    assert sorted(map(tuple, held)) == [(1, bad, "fewer than 5 fields"), (3, "", "fewer than 5 fields")]


def test_corrections_merge_once(spark):
    corrections = orders.spend_window_corrections(spark, data_dir("sf0.01"))
    windows = orders.late_spend(spark, data_dir("sf0.01")).where("emitted_total is not null")
    emitted = windows.select("uid", "window_start", "window_end", F.col("emitted_total").alias("total"))
    once = orders.corrected_windows(emitted, corrections)
    twice = orders.corrected_windows(once, corrections)
    assert twice.exceptAll(once).count() == 0 and once.count() == twice.count() > emitted.count()
    # the corrected table has every order, on time or late
    every = orders.valid_orders(spark, data_dir("sf0.01")).where(in_calendar("atime_ms")).agg(F.sum("money")).first()[0]
    assert once.agg(F.sum("total")).first()[0] == pytest.approx(every)
