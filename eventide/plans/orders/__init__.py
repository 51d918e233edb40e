"""Jobs over landed order lines ``atime,uid,pid,money``.

``atime`` is the order's event time in epoch milliseconds; ``line_id`` is the
landing order. Unparsable lines are skipped (or quarantined, see
:func:`order_quarantine`); re-sent lines count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.fields import exact_money_sum, money_parts, money_total, field, split_fields, strict_long
from eventide.functions.times import from_epoch_ms, in_calendar
from eventide.operators.count_windows import count_windows, threshold_alerts
from eventide.operators.layouts import ORDER, parse_layout
from eventide.operators.ordered import chunking, running_aggregate
from eventide.operators.ranking import top_k
from eventide.operators.upserts import merged
from eventide.operators.windows import (
    is_late, session_sums, window_end_ms, window_start_ms, window_sum, with_watermark_replay,
)
from eventide.session import new_table_path
from eventide.sources.tables import read_table

TABLE = "order_lines"


def parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with ``valid``, ``reason`` and its typed fields."""
    df = read_table(spark, folder, TABLE, ["line_id", "arrived_at", "line"])
    return parse_layout(df, "line", ORDER).withColumn("atime", from_epoch_ms(F.col("atime_ms")))


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_orders(spark, folder).where("valid").drop("valid", "reason")


def _line_chunks(spark: SparkSession, folder: str):
    return chunking(read_table(spark, folder, TABLE, ["line_id"]), "line_id")


def _event_time_chunks(spark: SparkSession, folder: str):
    """Chunks of event time sized from the first field of every line (a cheap
    superset of the valid orders' times)."""
    raw = read_table(spark, folder, TABLE, ["line"])
    atime = from_epoch_ms(strict_long(field(split_fields(F.col("line")), 0)))
    return chunking(raw.select(atime.alias("atime")), "atime", is_time=True)


def parse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per landed line; fields are null on malformed lines."""
    return parsed_orders(spark, folder).select(
        "line_id", "arrived_at", "valid", "atime", "uid", "pid", "money"
    )


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines with the reason they were rejected."""
    return parsed_orders(spark, folder).where(~F.col("valid")).select("line_id", "arrived_at", "line", "reason")


def user_spend_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per user in 10 s event-time tumbling windows, late orders dropped.

    Orders are replayed in landing order under a zero-delay watermark; an
    order whose window had already closed is late and left out.
    """
    chunks = _line_chunks(spark, folder)
    orders = with_watermark_replay(
        valid_orders(spark, folder), event_ms="atime_ms", order=["line_id"], chunk=chunks.of(F.col("line_id"))
    )
    end_ms = window_end_ms(window_start_ms(F.col("atime_ms"), 10_000), 10_000)
    kept = orders.where(~is_late(end_ms, F.col("watermark_ms")))
    out = window_sum(kept, keys=["uid"], ts="atime", size="10 seconds", aggs=[exact_money_sum("money").alias("total")])
    return out.select(
        "uid",
        "window_start",
        "window_end",
        (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("rowtime"),
        "total",
    )


def late_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What each user's 10 s windows were first emitted with, and what came too late for them.

    One row per user and window: ``emitted_total`` (null if nothing was on time),
    ``late_orders``, ``late_total`` and ``corrected_total`` over all orders.
    """
    chunks = _line_chunks(spark, folder)
    orders = with_watermark_replay(
        valid_orders(spark, folder).where(in_calendar("atime_ms")), event_ms="atime_ms", order=["line_id"],
        chunk=chunks.of(F.col("line_id")),
    )
    late = is_late(window_end_ms(window_start_ms(F.col("atime_ms"), 10_000), 10_000), F.col("watermark_ms"))
    return window_sum(orders.withColumn("late", late), keys=["uid"], ts="atime", size="10 seconds", aggs=[
        exact_money_sum(F.when(~F.col("late"), F.col("money"))).alias("emitted_total"),
        F.count_if("late").alias("late_orders"),
        exact_money_sum(F.when(F.col("late"), F.col("money"))).alias("late_total"),
        exact_money_sum("money").alias("corrected_total"),
    ])


def corrected_windows(emitted: DataFrame, corrections: DataFrame) -> DataFrame:
    """The table of emitted windows (``uid, window_start, window_end, total``) with the corrections merged in."""
    totals = corrections.select("uid", "window_start", "window_end", F.col("corrected_total").alias("total"))
    return merged(emitted, totals, keys=["uid", "window_start"])


def spend_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that late orders correct, after merging the corrections into a table of all emitted windows.

    The tables ``emitted``, ``corrections`` and ``corrected`` are written below the shared folder.
    """
    path = new_table_path(spark, "spend-windows")
    # one pass over the orders feeds all three tables
    late_spend(spark, folder).write.parquet(f"{path}/late-spend")
    windows = spark.read.parquet(f"{path}/late-spend")
    emitted = windows.where("emitted_total is not null").select("uid", "window_start", "window_end", F.col("emitted_total").alias("total"))
    emitted.write.parquet(f"{path}/emitted")
    windows.where("late_orders > 0").write.parquet(f"{path}/corrections")
    corrections = spark.read.parquet(f"{path}/corrections")
    corrected_windows(spark.read.parquet(f"{path}/emitted"), corrections).write.parquet(f"{path}/corrected")
    return corrections


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that arrive after their 10 s window closed, with the watermark.

    Only the field count and atime are checked here; money is not.
    """
    chunks = _line_chunks(spark, folder)
    df = read_table(spark, folder, TABLE, ["line_id", "line"])
    parts = split_fields(F.col("line"))
    kept = df.select("line_id", F.size(parts).alias("n"), strict_long(field(parts, 0)).alias("atime_ms")).where(
        (F.col("n") >= len(ORDER)) & F.col("atime_ms").isNotNull()
    )
    replay = with_watermark_replay(kept, event_ms="atime_ms", order=["line_id"], chunk=chunks.of(F.col("line_id")))
    end_ms = window_end_ms(window_start_ms(F.col("atime_ms"), 10_000), 10_000)
    return replay.where(is_late(end_ms, F.col("watermark_ms"))).select(
        "line_id",
        from_epoch_ms(F.col("atime_ms")).alias("atime"),
        from_epoch_ms(F.col("watermark_ms")).alias("watermark"),
        F.try_subtract("watermark_ms", "atime_ms").alias("behind_ms"),
    )


def user_spend_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and order count per user over 1 h windows sliding every 30 min."""
    return window_sum(
        valid_orders(spark, folder),
        keys=["uid"],
        ts="atime",
        size="1 hour",
        slide="30 minutes",
        aggs=[exact_money_sum("money").alias("total"), F.count(F.lit(1)).alias("orders")],
    )


def user_spend_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions of orders at most 10 min apart, with their spend."""
    orders = valid_orders(spark, folder).select("uid", "atime", "money")
    chunks = _event_time_chunks(spark, folder)
    exact, rest = money_parts("money")
    sessions = session_sums(
        orders, keys=["uid"], ts="atime", gap_us=10 * 60 * 1_000_000, chunk=chunks.of_time(F.col("atime")),
        sums={"exact": exact, "rest": rest, "orders": F.lit(1)},
    )
    return sessions.select(
        "uid", "session_start", "session_end", money_total(F.col("exact"), F.col("rest")).alias("total"), "orders"
    )


def user_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of money per user, one row per valid line in landing order."""
    chunks = _line_chunks(spark, folder)
    exact, rest = money_parts("money")
    df = running_aggregate(
        valid_orders(spark, folder),
        keys=["uid"],
        order=["line_id"],
        values={"exact": ("sum", exact), "rest": ("sum", rest)},
        chunk=chunks.of(F.col("line_id")),
    )
    return df.select("line_id", "uid", "money", money_total(F.col("exact"), F.col("rest")).alias("running_total"))


def order_count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Money of each run of 5 consecutive orders of a user; partial runs dropped."""
    chunks = _line_chunks(spark, folder)
    out = count_windows(
        valid_orders(spark, folder),
        keys=["uid"],
        seq="line_id",
        n=5,
        chunk=chunks.of(F.col("line_id")),
        aggs=[exact_money_sum("money").alias("total")],
    )
    return out.select("uid", "window_no", "first_line_id", "last_line_id", "total")


def spend_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert per user each time three orders of at least 100 have built up."""
    chunks = _line_chunks(spark, folder)
    return threshold_alerts(
        valid_orders(spark, folder),
        keys=["uid"],
        seq="line_id",
        value="money",
        threshold=100,
        n=3,
        chunk=chunks.of(F.col("line_id")),
        values_out="amounts",
    )


def product_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue (refunds included) and order count per product and event hour."""
    return window_sum(
        valid_orders(spark, folder),
        keys=["pid"],
        ts="atime",
        size="1 hour",
        aggs=[exact_money_sum("money").alias("revenue"), F.count(F.lit(1)).alias("orders")],
    )


def top_products_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most revenue on each UTC day of event time."""
    day_ms = 86_400_000
    orders = valid_orders(spark, folder).withColumn(
        "day",
        F.date_from_unix_date((window_start_ms(F.col("atime_ms"), day_ms) / day_ms).try_cast("int")),
    )
    revenue = orders.groupBy("day", "pid").agg(exact_money_sum("money").alias("revenue"))
    ranked = top_k(revenue, group=["day"], order=[F.desc("revenue"), F.asc("pid")], k=10)
    return ranked.select("day", F.col("rank").cast("int"), "pid", "revenue")


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of money per event hour (rank error 1e-4)."""
    q = F.percentile_approx("money", [0.5, 0.9, 0.99], 10_000)
    out = window_sum(
        valid_orders(spark, folder), keys=[], ts="atime", size="1 hour",
        aggs=[F.count(F.lit(1)).alias("orders"), q.alias("q")],
    )
    return out.select(
        F.col("window_start").alias("hour_start"), "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
