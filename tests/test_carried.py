"""Micro-batches that carry totals and open windows give what one pass over the table gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import count_windows as table_windows
from eventide.operators.ordered import chunking, running_sum
from eventide.streaming.carried import count_windows, running_totals


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(4)
    data = [(i, draw.choice(["hot", "hot", "hot", "a", "b", None]), draw.choice([None, 1, 2, -7])) for i in range(3000)]
    return spark.createDataFrame(data, "i long, k string, v long").cache()


def _in_cuts(rows, step):
    """Results of ``step`` over uneven micro-batches; the last key of the first one never comes again."""
    out, carried = None, None
    for low, high in ((0, 7), (7, 2000), (2000, 2001), (2001, 3000)):
        found, carried = step(rows.where(F.col("i").between(low, high - 1)), carried)
        carried = rows.sparkSession.createDataFrame(carried.collect(), carried.schema)
        out = found if out is None else out.union(found)
    return sorted(map(str, out.collect()))


def test_running_totals(spark, rows):
    # 200 rows a range: the hot key is spread over many
    got = _in_cuts(rows, lambda b, c: running_totals(b, c, keys=["k"], seq=["i"], value=F.col("v"), out="t", rows_per_chunk=200))
    chunk = chunking(rows, "i").of(F.col("i"))
    want = running_sum(rows, keys=["k"], order=["i"], value=F.coalesce("v", F.lit(0)), out="t", chunk=chunk)
    assert got == sorted(map(str, want.collect()))


@pytest.mark.parametrize("keys", [["k"], []])
def test_count_windows(spark, rows, keys):
    got = _in_cuts(rows, lambda b, c: count_windows(b, c, keys=keys, seq="i", value="v", n=5, rows_per_chunk=200))
    want = table_windows.count_windows(
        rows, keys=keys, seq="i", n=5, chunk=chunking(rows, "i").of(F.col("i")),
        aggs=[F.sum("v").alias("total"), F.array_sort(F.collect_list(F.struct("i", "v"))).alias("all")])
    assert got == sorted(map(str, want.select("*", F.col("all.v").alias("values")).drop("all").collect()))
