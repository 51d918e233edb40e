"""The message bus: Kafka readers and record identity.

A record is identified by ``(topic, kafka_partition, kafka_offset)``. A
consumer may see a record twice (redelivery); both copies are identical, so
one is kept. Offsets live only in the streaming checkpoint, never in the
consumer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record; redelivered copies are equal in every column and collapse."""
    return df.distinct()


def kafka_options(topic: str, brokers: str, group: str, starting: str = "earliest") -> dict[str, str]:
    """Reader options for one topic, starting from the earliest offset when no
    checkpoint exists. The group only prefixes Spark's own consumer groups."""
    for name, value in (("topic", topic), ("brokers", brokers), ("group", group)):
        if not value or not value.strip():
            raise ValueError(f"{name} must be given")
    return {
        "subscribe": topic,
        "kafka.bootstrap.servers": brokers,
        "groupIdPrefix": group,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def decode_records(raw: DataFrame) -> DataFrame:
    """Kafka's columns as the bus record layout: UTF-8 key and value text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_bus(spark: SparkSession, topic: str, brokers: str, group: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of decoded bus records (needs Spark's Kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(topic, brokers, group))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decode_records(reader.load())
