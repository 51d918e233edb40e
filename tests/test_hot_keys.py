"""A key holding a third of all rows is spread over many tasks, and the
running results stay exact. Rows are generated by Spark here."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.ordered import CHUNK, KEY, chunking, running_count, running_sum, sessions
from eventide.operators.windows import session_sums

ROWS = 300_000
PER_CHUNK = 10_000


def _rows(spark):
    ids = spark.range(ROWS).withColumnRenamed("id", "seq")
    key = F.when(F.col("seq") % 3 == 0, F.lit("hot")).otherwise((F.col("seq") % 997).cast("string"))
    return ids.withColumn("k", key).withColumn("v", (F.col("seq") % 7) - 3)


def test_hot_key_running_count_is_exact_and_split(spark):
    df = _rows(spark)
    chunks = chunking(df, "seq", PER_CHUNK)
    out = running_count(df, keys=["k"], order=["seq"], out="n", chunk=chunks.of(F.col("seq")))
    hot = out.where(F.col("k") == "hot")
    wrong = hot.where(F.col("n") != F.floor(F.col("seq") / 3) + 1).count()
    assert wrong == 0 and hot.count() == ROWS // 3
    groups = df.withColumn(CHUNK, chunks.of(F.col("seq"))).withColumn(KEY, F.struct("k")).groupBy(KEY, CHUNK).count()
    largest = groups.agg(F.max("count")).first()[0]
    assert largest <= 2 * PER_CHUNK / 3 + 1


def test_hot_key_running_sum_matches_a_closed_form(spark):
    df = _rows(spark)
    chunks = chunking(df, "seq", PER_CHUNK)
    out = running_sum(df, keys=["k"], order=["seq"], value=F.col("v"), out="s", chunk=chunks.of(F.col("seq")))
    # Hot rows are seq = 0, 3, 6, ...; v cycles through (seq % 7) - 3.
    check = out.where(F.col("k") == "hot").select("seq", "s").orderBy("seq").toPandas()
    v = check["seq"] % 7 - 3
    assert (check["s"] == v.cumsum()).all()


def test_hot_key_sessions_split_over_chunks(spark):
    # Every 30,000th id the clock jumps 100 s, which is more than the 10 s gap.
    jump = F.floor(F.col("seq") / 30_000)
    df = _rows(spark).withColumn("ts", F.timestamp_seconds(F.col("seq") * 2 + jump * 100))
    chunks = chunking(df, "ts", PER_CHUNK, is_time=True)
    out = sessions(df.where(F.col("k") == "hot"), keys=["k"], ts="ts", gap_us=10_000_000, out="s",
                   chunk=chunks.of_time(F.col("ts")))
    wrong = out.where(F.col("s") != F.floor(F.col("seq") / 30_000) + 1).count()
    assert wrong == 0 and out.select("s").distinct().count() == ROWS // 30_000


def test_hot_key_session_sums_are_split_and_exact(spark):
    jump = F.floor(F.col("seq") / 30_000)
    df = _rows(spark).where("k = 'hot'").withColumn("ts", F.timestamp_seconds(F.col("seq") * 2 + jump * 100))
    chunks = chunking(df, "ts", PER_CHUNK, is_time=True)
    out = session_sums(df, keys=["k"], ts="ts", gap_us=10_000_000, chunk=chunks.of_time(F.col("ts")),
                       sums={"rows": F.lit(1), "ids": F.col("seq")})
    got = sorted((r.rows, r.ids) for r in out.collect())
    assert got == [(10_000, sum(range(i, i + 30_000, 3))) for i in range(0, ROWS, 30_000)]


def test_outliers_do_not_stretch_the_chunks(spark):
    df = spark.range(100_000).withColumn("t", F.when(F.col("id") == 5, F.lit(10**15)).otherwise(F.col("id")))
    chunks = chunking(df, "t", 1_000)
    sizes = df.groupBy(chunks.of(F.col("t")).alias("c")).count()
    assert sizes.agg(F.max("count")).first()[0] <= 2_000
