"""The daily quarantine report adds up to the malformed rows of each parse job."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import activity, orders, shards, socket, text
from eventide.plans.quality import quarantine_reasons_daily
from tests.frames import data_dir


def test_report_adds_up_to_each_parse_job(spark):
    for sf in ("odd", "sf0.01"):
        folder = data_dir(sf)
        report = quarantine_reasons_daily(spark, folder)
        totals = {r.t: r.n for r in report.groupBy(F.split("table", ":")[0].alias("t")).agg(F.sum("lines").alias("n")).collect()}
        assert totals.get("activity_feed", 0) == activity.parse_activity_lines(spark, folder).where(~F.col("valid")).count()
        assert totals.get("order_lines", 0) == orders.parse_order_lines(spark, folder).where(~F.col("valid")).count()
        assert totals.get("socket_lines", 0) == socket.parse_socket_channels(spark, folder).where(~F.col("valid")).count()
        assert totals.get("shard_appends", 0) == shards.shard_quarantine(spark, folder).count()
        guards = text.text_lines(spark, folder).where("startswith(line, 'stop')")
        assert totals.get("text_lines", 0) == guards.count()
        assert report.where(F.col("reason").isNull() | F.col("day").isNull()).count() == 0


def test_malformed_shard_lines_are_the_rest(spark):
    folder = data_dir("sf0.01")
    bad = shards.shard_quarantine(spark, folder)
    lines = shards.shard_tail_lines(spark, folder)
    kept = shards.shard_word_totals(spark, folder).agg(F.sum("lines")).first()[0]
    assert bad.count() + kept == lines.count()
    good = bad.where(F.col("line").rlike(r"\A[^,]*,[+-]?[0-9]{1,9}\z"))
    assert bad.select("shard", "byte_offset", "line").exceptAll(lines).count() == 0 and good.count() == 0
