"""Source options and decoding. The Kafka connector is not on this machine's
classpath, so the reader is checked through its options and a frame with
Kafka's schema; the JDBC reader through its options."""

from __future__ import annotations

import pytest

from eventide.sources.bus import decode_records, distinct_records, kafka_options
from eventide.sources.database import jdbc_options


def test_kafka_options_start_from_earliest_and_need_arguments():
    opts = kafka_options("user-activity", "b1:9092,b2:9092", "activity-ingest")
    assert opts["subscribe"] == "user-activity"
    assert opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "activity-ingest"
    assert "enable.auto.commit" not in opts and "kafka.enable.auto.commit" not in opts
    for bad in (("", "b", "g"), ("t", " ", "g"), ("t", "b", "")):
        with pytest.raises(ValueError):
            kafka_options(*bad)


def test_decode_keeps_bytes_as_utf8_text_and_nulls(spark):
    raw = spark.createDataFrame(
        [(b"u1", "u1,A1,2026-03-02 00:00:00,1,東陽市".encode("utf-8"), "user-activity", 3, 7, None),
         (None, None, "user-activity", 3, 8, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = [tuple(r) for r in decode_records(raw).select("kafka_partition", "kafka_offset", "msg_key", "msg_value").collect()]
    assert got == [(3, 7, "u1", "u1,A1,2026-03-02 00:00:00,1,東陽市"), (3, 8, None, None)]


def test_redelivered_copies_collapse(spark):
    df = spark.createDataFrame([("t", 0, 1, "a"), ("t", 0, 1, "a"), ("t", 1, 1, "a")],
                               "topic string, kafka_partition int, kafka_offset long, msg_value string")
    assert distinct_records(df).count() == 2


def test_jdbc_options_take_connection_as_arguments():
    opts = jdbc_options("jdbc:postgresql://db/analytics", "t_activities", user="reader")
    assert opts == {"url": "jdbc:postgresql://db/analytics", "dbtable": "t_activities", "user": "reader"}
    with pytest.raises(ValueError):
        jdbc_options("", "t")


def test_rows_keep_their_order_and_tables_take_names(spark):
    from eventide.sources.tables import from_rows, register_table

    df = from_rows(spark, [1, 2, 3, 4, 5, 6], "n int")
    assert [(r.n, r.seq) for r in df.orderBy("seq").collect()] == [(i + 1, i) for i in range(6)]
    words = spark.createDataFrame([("hadoop", 1), ("spark", 1), ("hadoop", 1)], "a string, b long")
    named = register_table(words, "word_table", ["word", "counts"])
    got = spark.sql("SELECT word, count(1) AS counts FROM word_table GROUP BY word HAVING count(1) >= 2").collect()
    assert named.columns == ["word", "counts"] and [(r.word, r.counts) for r in got] == [("hadoop", 2)]
