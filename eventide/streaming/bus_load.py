"""Load the activity topic from the bus into tables.

One stream fills three tables: ``raw`` has every record once with its value unchanged,
``quarantine`` the malformed ones with the reason, and ``enriched`` the valid ones with
the activity's name. :func:`accounts` shows that no record is lost between them.

Run it with ``python -m eventide.streaming.bus_load --topic user-activity --group loader
--brokers host:9092 --activities /tables/activities.parquet --out /tables/activity``; Spark's
Kafka connector must be on the class path.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.enrich import lookup_join
from eventide.operators.layouts import ACTIVITY, parse_layout
from eventide.plans.activity import DIMENSION, FEED, current_names
from eventide.session import new_table_path
from eventide.sources.bus import RECORD_ID, read_bus
from eventide.sources.landing import table_stream
from eventide.sources.tables import read_table
from eventide.streaming.tables import BatchTables

FIELDS = [name for name, _ in ACTIVITY]


def load_records(
    records: DataFrame, load_dimension: Callable[[], DataFrame], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the load of a stream of bus records.

    The ids of all records stay in the stream's state, so a copy lands once however late
    it comes and however far one partition lags. A micro-batch that runs again replaces what
    it wrote. ``load_dimension`` is called for each micro-batch, so new names are seen.
    """
    tables = BatchTables(out)
    parsed = parse_layout(records.dropDuplicates(RECORD_ID), "msg_value", ACTIVITY)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.write("raw", batch.select(*RECORD_ID, "kafka_ts", "msg_key", "msg_value"), batch_id)
        malformed = batch.where("not valid and msg_value is not null")
        tables.write("quarantine", malformed.select(*RECORD_ID, "kafka_ts", "msg_value", "reason"), batch_id)
        valid = batch.where("valid").select(*RECORD_ID, "kafka_ts", *FIELDS)
        named = lookup_join(valid, current_names(load_dimension()), on="aid", how="left")
        tables.write("enriched", named.select(*valid.columns, "activity_name"), batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def accounts(spark: SparkSession, out: str) -> DataFrame:
    """Per partition: ``landed`` records, which are ``null_values``, ``quarantined`` or ``enriched``, and ``unnamed`` ones of the last."""
    tables, key = BatchTables(out), ["topic", "kafka_partition"]
    every = F.count(F.lit(1))
    landed = tables.read(spark, "raw").groupBy(*key).agg(every.alias("landed"), F.count_if(F.col("msg_value").isNull()).alias("null_values"))
    held = tables.read(spark, "quarantine").groupBy(*key).agg(every.alias("quarantined"))
    named = tables.read(spark, "enriched").groupBy(*key).agg(
        every.alias("enriched"), F.count_if(F.col("activity_name").isNull()).alias("unnamed"))
    return landed.join(held, key, "left").join(named, key, "left").fillna(0, ["quarantined", "enriched", "unnamed"])


def activity_bus_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed records of the topic as a stream into new tables and account for every one."""
    out = new_table_path(spark, "activity-load")
    records = table_stream(spark, folder, FEED)
    dimension = lambda: read_table(spark, folder, DIMENSION)
    load_records(records, dimension, out, f"{out}/_checkpoint", {"availableNow": True}).awaitTermination()
    return accounts(spark, out)


def main(arguments: Sequence[str] | None = None) -> StreamingQuery:
    parser = argparse.ArgumentParser(description="Load the activity topic from the bus into tables.")
    for name, what in (
        ("topic", "topic to read, from its earliest offsets or where the last run stopped"),
        ("group", "prefix of the consumer groups"), ("brokers", "bootstrap servers, host:port,..."),
        ("activities", "Parquet table of activity names"), ("out", "folder of the tables and the checkpoint"),
    ):
        parser.add_argument(f"--{name}", required=True, help=what)
    parser.add_argument("--max-offsets", type=int, help="most records in a micro-batch")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"load {given.topic}").getOrCreate()
    records = read_bus(spark, given.topic, given.brokers, given.group, given.max_offsets)
    return load_records(records, lambda: spark.read.parquet(given.activities), given.out, f"{given.out}/_checkpoint")


if __name__ == "__main__":
    main().awaitTermination()
