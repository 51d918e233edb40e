"""Jobs over activity records read from the message bus.

A record is identified by ``(topic, kafka_partition, kafka_offset)``;
redelivered exact copies count once and null values (tombstones) are
skipped. The value is ``uid,aid,time,event_type,province``; broker order is
``(kafka_ts, kafka_partition, kafka_offset)``. Producer retries carry new
offsets and count as records of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import is_guard_line
from eventide.functions.times import epoch_ms, from_epoch_ms, utc_datetime
from eventide.functions.sketches import distinct_estimate
from eventide.operators.layouts import ACTIVITY, parse_layout
from eventide.operators.ordered import chunking, running_count
from eventide.operators.windows import is_late, session_windows, window_start_ms, window_sum, with_watermark_replay
from eventide.sources.bus import RECORD_ID, distinct_records
from eventide.sources.tables import read_table

FEED = "activity_feed"
DIMENSION = "activities"
BROKER_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
FIELDS = [name for name, _ in ACTIVITY]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a value, parsed: ``valid``, ``reason`` and the fields; copies are still in them."""
    return parse_layout(feed(spark, folder).where(F.col("msg_value").isNotNull()), "msg_value", ACTIVITY)


def valid_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The record id and ``columns`` of each distinct valid record.

    Copies of a record are equal, so only what a job needs is shuffled to drop them.
    """
    return valid_copies(spark, folder).select(*RECORD_ID, *columns).distinct()


def valid_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records with redelivered copies still in them.

    For order-dependent jobs that drop copies inside their own shuffle
    (``distinct_by``), so the feed is shuffled once instead of twice.
    """
    return parsed_records(spark, folder).where("valid").drop("valid", "reason")


def timed_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Valid records whose time is ``yyyy-MM-dd HH:mm:ss``, with ``event_time`` (UTC)."""
    return valid_records(spark, folder, "time", *columns).withColumn("event_time", utc_datetime(F.col("time"))).where(
        F.col("event_time").isNotNull()
    )


def _event_chunks(spark: SparkSession, folder: str):
    """Chunks of event time, read from the raw values (no deduplication needed)."""
    raw = read_table(spark, folder, FEED, ["msg_value"])
    times = raw.select(utc_datetime(F.get(F.split(F.col("msg_value"), ","), 2)).alias("t"))
    return chunking(times, "t", is_time=True)


def _broker_chunks(spark: SparkSession, folder: str):
    return chunking(read_table(spark, folder, FEED, ["kafka_ts"]), "kafka_ts", is_time=True)


def parse_activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct record; fields are null when malformed."""
    records = parsed_records(spark, folder).select(*RECORD_ID, "kafka_ts", "valid", *FIELDS)
    return records.distinct().drop("topic")


def activity_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records with their raw value and the reason."""
    return parsed_records(spark, folder).where(~F.col("valid")).select(
        *RECORD_ID, "kafka_ts", "msg_value", "reason"
    ).distinct()


def filter_participations(spark: SparkSession, folder: str) -> DataFrame:
    """Participation events (event type 3): user, activity and province."""
    return valid_records(spark, folder, "uid", "aid", "event_type", "province").where(F.col("event_type") == 3).select(
        "kafka_partition", "kafka_offset", "uid", "aid", "province"
    )


def user_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions of events at most 30 min apart, with events and activities."""
    recs = timed_records(spark, folder, "uid", "aid").select("uid", "aid", "event_time")
    chunks = _event_chunks(spark, folder)
    return session_windows(
        recs, keys=["uid"], ts="event_time", gap_us=30 * 60 * 1_000_000, chunk=chunks.of_time(F.col("event_time")),
        aggs=[F.count(F.lit(1)).alias("events"), F.count_distinct("aid").alias("activities")],
    )


def late_activity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose event-time hour had closed when they reached the broker."""
    chunks = _broker_chunks(spark, folder)
    recs = valid_copies(spark, folder).withColumn("event_time", utc_datetime(F.col("time")))
    recs = recs.where(F.col("event_time").isNotNull()).withColumn("event_ms", epoch_ms("event_time"))
    replay = with_watermark_replay(
        recs, event_ms="event_ms", order=BROKER_ORDER, chunk=chunks.of_time(F.col("kafka_ts")), distinct_by=RECORD_ID
    )
    end_ms = window_start_ms(F.col("event_ms"), 3_600_000) + 3_600_000
    late = replay.where(is_late(end_ms, F.col("watermark_ms")))
    return late.select(
        "kafka_partition", "kafka_offset", "event_time",
        from_epoch_ms(F.col("watermark_ms")).alias("watermark"),
        F.floor((F.col("watermark_ms") - F.col("event_ms")) / 1000).cast("bigint").alias("behind_seconds"),
    )


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, distinct records, redelivered copies and gaps per partition."""
    rows = read_table(spark, folder, FEED, ["topic", "kafka_partition", "kafka_offset", "kafka_ts"])
    per_offset = rows.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")
    )
    out = per_offset.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    return out.select(
        "topic", "kafka_partition", "min_offset", "max_offset", "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_ts", "last_ts",
    )


def user_running_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of valid records per user in broker order."""
    chunks = _broker_chunks(spark, folder)
    out = running_count(
        valid_copies(spark, folder), keys=["uid"], order=BROKER_ORDER, out="running_count",
        chunk=chunks.of_time(F.col("kafka_ts")), distinct_by=RECORD_ID,
    )
    return out.select("kafka_partition", "kafka_offset", "uid", "running_count")


def unmatched_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Activity ids named by valid records but missing from the dimension."""
    known = read_table(spark, folder, DIMENSION, ["aid"]).distinct()
    recs = valid_records(spark, folder, "aid", "uid", "kafka_ts")
    unmatched = recs.join(known, "aid", "left_anti")
    return unmatched.groupBy("aid").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("uid").alias("users"),
        F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen"),
    )


def feed_running_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per whole value in broker order; guard values left out."""
    chunks = _broker_chunks(spark, folder)
    recs = feed(spark, folder).where(F.col("msg_value").isNotNull() & ~is_guard_line("msg_value"))
    out = running_count(
        recs, keys=["msg_value"], order=BROKER_ORDER, out="running_count", chunk=chunks.of_time(F.col("kafka_ts")),
        distinct_by=RECORD_ID,
    )
    return out.select("kafka_partition", "kafka_offset", "running_count")


def feed_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested table: every distinct record once, values as they are."""
    return distinct_records(feed(spark, folder)).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value"
    )


def approx_distinct_users_per_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per activity and UTC broker day.

    A DataSketches HLL sketch (lgK 16, about 0.4% standard error) is built
    per group; it stays a small exact list for few users, and partial
    sketches merge across tasks, so only sketches are shuffled.
    """
    day_ms = 86_400_000
    ms = epoch_ms("kafka_ts")
    recs = valid_records(spark, folder, "aid", "uid", "kafka_ts").withColumn(
        "day", F.date_from_unix_date(((ms - F.pmod(ms, F.lit(day_ms))) / day_ms).cast("int"))
    )
    return recs.groupBy("aid", "day").agg(distinct_estimate("uid").alias("users_estimate"))
