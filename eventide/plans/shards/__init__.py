"""Lines of shard files that grow by appends.

File ``<shard>.txt`` is the concatenation of its appends in ``append_no``
order. A line is complete once its ``\\n`` is written; its text drops that
``\\n`` and one ``\\r`` before it. Text after a file's last ``\\n`` is not
emitted yet.

From the table of appends the lines are rebuilt without ever joining a whole
file into one value: each append is cut at its newlines into segments, the
byte offset of each append comes from a per-shard prefix sum, and the
segments of a line that spans appends are grouped by line number.
:mod:`eventide.sources.tail` reads the same lines from the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.layouts import WORD_COUNTS, parse_layout
from eventide.operators.ordered import chunking, running_aggregate
from eventide.sources.tables import read_table

TABLE = "shard_appends"


def appends(spark: SparkSession, folder: str) -> DataFrame:
    """The appends as landed; copies of an append may repeat."""
    return read_table(spark, folder, TABLE, ["shard", "append_no", "appended_at", "data"])


def lines_from_appends(appended: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Complete lines of each shard: ``shard`` (text), ``byte_offset``, ``line``, ``completed_at``.

    Copies of an append are equal in every column and count once. A line is
    completed by the append that brings its newline. Only the
    append sizes feed the per-shard prefix sums. The text itself is shuffled
    once to drop copies; after that only the first and last piece of each append
    are gathered, since their lines may span appends.
    """
    key = ["shard", "append_no"]
    newlines = F.size(F.split(F.col("data"), "\n", -1)) - 1
    sizes = appended.select(
        *key, F.octet_length("data").cast("bigint").alias("bytes"), newlines.cast("bigint").alias("newlines")
    ).distinct()
    chunks = chunking(sizes, "append_no", **({"rows_per_chunk": chunk_rows} if chunk_rows else {}))
    starts = running_aggregate(
        sizes, keys=["shard"], order=["append_no"], chunk=chunks.of(F.col("append_no")), inclusive=False,
        values={"start": ("sum", F.col("bytes")), "lines_before": ("sum", F.col("newlines"))},
    ).select(*key, F.coalesce("start", F.lit(0)).alias("start"), F.coalesce("lines_before", F.lit(0)).alias("lines_before"))

    segs = appended.select(*key, "appended_at", "data").repartition(*key).distinct().select(
        *key, "appended_at", F.posexplode(F.split(F.col("data"), "\n", -1)).alias("seg_no", "seg")
    )
    per_append = Window.partitionBy(*key)
    before = per_append.orderBy("seg_no").rowsBetween(Window.unboundedPreceding, -1)
    segs = (
        segs.withColumn("seg_bytes", F.octet_length("seg") + 1)
        .withColumn("seg_start", F.coalesce(F.sum("seg_bytes").over(before), F.lit(0)))
        .withColumn("segs_in_append", F.count(F.lit(1)).over(per_append))
    )
    placed = segs.join(starts, key).select(
        "shard",
        (F.col("lines_before") + F.col("seg_no")).alias("line_no"),
        "append_no",
        "appended_at",
        (F.col("start") + F.col("seg_start")).alias("pos"),
        "seg",
        ((F.col("seg_no") > 0) & (F.col("seg_no") < F.col("segs_in_append") - 1)).alias("whole"),
    )
    whole = placed.where("whole").select("shard", F.col("pos").alias("byte_offset"), "seg", F.col("appended_at").alias("completed_at"))
    complete = sizes.groupBy("shard").agg(F.sum("newlines").alias("complete"))
    broken = placed.where(~F.col("whole")).join(complete, "shard").where("line_no < complete").groupBy("shard", "line_no").agg(
        F.min("pos").alias("byte_offset"),
        F.array_join(F.array_sort(F.collect_list(F.struct("append_no", "seg"))).getField("seg"), "").alias("seg"),
        F.max("appended_at").alias("completed_at"),
    ).drop("line_no")
    return whole.unionByName(broken).select(
        F.col("shard").cast("string").alias("shard"),
        F.col("byte_offset").cast("bigint").alias("byte_offset"),
        F.regexp_replace("seg", "\r\\z", "").alias("line"),
        "completed_at",
    )


def shard_tail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete line of every shard file with its byte offset."""
    return lines_from_appends(appends(spark, folder)).drop("completed_at")


def shard_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total n and line count per word over complete ``word,n`` lines."""
    lines = parse_layout(shard_tail_lines(spark, folder), "line", WORD_COUNTS).where("valid")
    return lines.groupBy("word").agg(
        F.sum(F.col("n").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines")
    )


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines that do not parse as ``word,n``, with the reason and the time they were completed."""
    lines = parse_layout(lines_from_appends(appends(spark, folder)), "line", WORD_COUNTS)
    return lines.where(~F.col("valid")).select("shard", "byte_offset", "line", "reason", "completed_at")


def shard_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines that do not parse as ``word,n``, with the reason."""
    return malformed_lines(spark, folder).drop("completed_at")
