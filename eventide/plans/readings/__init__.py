"""Jobs over device readings in arrival (``reading_id``) order.

Null readings are skipped; re-sent readings count as separate readings. One
shared device holds a large share of the rows, so every per-device order is
computed with chunked scans (:mod:`eventide.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.count_windows import count_windows, threshold_alerts as alerts
from eventide.operators.ordered import chunking, running_sum
from eventide.sources.tables import read_table

TABLE = "readings"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE, ["reading_id", "device", "reading"]).where(F.col("reading").isNotNull())


def _chunks(spark: SparkSession, folder: str):
    return chunking(read_table(spark, folder, TABLE, ["reading_id"]), "reading_id")


def device_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running 64-bit sum of readings per device, one row per reading."""
    chunks = _chunks(spark, folder)
    return running_sum(
        readings(spark, folder), keys=["device"], order=["reading_id"], value=F.col("reading"),
        out="running_sum", chunk=chunks.of(F.col("reading_id")),
    ).select("reading_id", "device", "reading", "running_sum")


def device_count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each complete run of 5 readings of a device."""
    chunks = _chunks(spark, folder)
    return count_windows(
        readings(spark, folder), keys=["device"], seq="reading_id", n=5, chunk=chunks.of(F.col("reading_id")),
        aggs=[F.sum("reading").alias("total")],
    ).select("device", "window_no", "first_reading_id", "last_reading_id", "total")


def global_count_window_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each complete run of 5 readings over all devices, in arrival order."""
    chunks = _chunks(spark, folder)
    return count_windows(
        readings(spark, folder), keys=[], seq="reading_id", n=5, chunk=chunks.of(F.col("reading_id")),
        aggs=[F.sum("reading").alias("total")],
    ).select("window_no", "first_reading_id", "last_reading_id", "total")


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert per device each time three readings of at least 100 have built up."""
    chunks = _chunks(spark, folder)
    return alerts(
        readings(spark, folder), keys=["device"], seq="reading_id", value="reading", threshold=100, n=3,
        chunk=chunks.of(F.col("reading_id")), values_out="readings",
    )
