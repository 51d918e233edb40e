"""Jobs that follow users: what they did before ordering, how far they got, whether they came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.fields import exact_money_sum
from eventide.functions.sketches import distinct_sketch, merged_estimate
from eventide.functions.times import in_calendar, utc_datetime
from eventide.operators.asof import asof_join
from eventide.operators.funnels import first_reached
from eventide.operators.ordered import chunking
from eventide.plans.activity import valid_copies
from eventide.plans.orders import valid_orders
from eventide.session import new_table_path

DAY_US = 86_400_000_000


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_US).cast("int"))


def _timed_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records with a real time; copies are still in them, for results that these don't change."""
    return valid_copies(spark, folder).withColumn("event_time", utc_datetime("time")).where("event_time is not null")


def activity_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per activity, each order credited to the one its user touched last before it.

    Orders of users without an earlier record are credited to null.
    """
    touches = _timed_copies(spark, folder).select("uid", "event_time", "aid", "kafka_ts", "topic", "kafka_partition", "kafka_offset")
    orders = valid_orders(spark, folder).where(in_calendar("atime_ms")).select("uid", F.col("atime").alias("event_time"), "money")
    credited = asof_join(
        orders, touches, keys=["uid"], time="event_time", newest_by=["kafka_ts", "topic", "kafka_partition", "kafka_offset"],
        values=["aid"], chunks=chunking(touches, "event_time", is_time=True),
    )
    return credited.groupBy("aid").agg(F.count(F.lit(1)).alias("orders"), exact_money_sum("money").alias("revenue"))


def activity_user_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity, the users who viewed it, those who then clicked, and those who then took part."""
    records = _timed_copies(spark, folder).select("aid", "uid", "event_type", "event_time")
    users = first_reached(records, keys=["aid", "uid"], ts="event_time", steps=[F.col("event_type") == kind for kind in (1, 2, 3)])
    got = [F.count(F.col("reached")[i]).alias(name) for i, name in enumerate(("viewers", "clickers", "participants"))]
    return users.groupBy("aid").agg(*got)


def user_daily_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first active on a day, how many were active so many days later."""
    # a user has one row for each day from here on
    active = _timed_copies(spark, folder).select("uid", _utc_day(F.col("event_time")).alias("day")).distinct()
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("uid")))
    return cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))


def daily_user_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """A mergeable sketch of the distinct users of each activity on each UTC day of broker time."""
    records = valid_copies(spark, folder).select("aid", "uid", _utc_day(F.col("kafka_ts")).alias("day"))
    return records.groupBy("aid", "day").agg(distinct_sketch("uid").alias("users"))


def weekly_users(sketches: DataFrame) -> DataFrame:
    """Distinct users per activity and week from Monday, from stored daily sketches alone."""
    weeks = sketches.groupBy("aid", F.trunc("day", "week").alias("week_start"))
    return weeks.agg(merged_estimate("users").alias("users_estimate"))


def activity_users_weekly_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sketches as a table, then estimate the weeks from it.

    A user active on several days of a week counts once. The feed is read once, for the
    sketches; keep their table to add days later and to merge other periods.
    """
    path = new_table_path(spark, "daily-user-sketches")
    daily_user_sketches(spark, folder).write.parquet(path)
    return weekly_users(spark.read.parquet(path))
