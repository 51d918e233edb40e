"""Feed quality across the landed tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import activity, orders, shards, socket, text


def quarantine_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Lines held back from the jobs, per table, reason and UTC day of arrival.

    Bus records count once per record id and use their broker time; landed
    lines use their arrival time, and lines of shard files the time they were
    completed. Watching these counts day by day shows a
    producer that starts sending a new layout before any job fails.
    """
    day_ms = 86_400_000

    def utc_day(ts: str):
        ms = F.floor(F.unix_micros(F.col(ts)) / 1000)
        return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(day_ms))) / day_ms).cast("int"))

    parts = [
        activity.activity_quarantine(spark, folder).select(
            F.lit("activity_feed").alias("table"), "reason", utc_day("kafka_ts").alias("day")
        ),
        orders.order_quarantine(spark, folder).select(
            F.lit("order_lines").alias("table"), "reason", utc_day("arrived_at").alias("day")
        ),
        socket.socket_quarantine(spark, folder).select(
            F.concat(F.lit("socket_lines:"), F.col("channel")).alias("table"), "reason", utc_day("arrived_at").alias("day")
        ),
        shards.malformed_lines(spark, folder).select(
            F.lit("shard_appends").alias("table"), "reason", utc_day("completed_at").alias("day")
        ),
        text.guard_quarantine(spark, folder).select(
            F.lit("text_lines").alias("table"), F.lit("stop guard").alias("reason"), utc_day("arrived_at").alias("day")
        ),
    ]
    lines = functools.reduce(DataFrame.unionByName, parts)
    return lines.groupBy("table", "reason", "day").agg(F.count(F.lit(1)).alias("lines"))
