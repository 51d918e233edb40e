"""Order-dependent results of a micro-batch that go on from the last one.

Each function takes the rows of a micro-batch and what was carried over, and returns
its results and what to carry on. Inside a micro-batch the rows of a key are cut into
ranges (see :mod:`eventide.operators.ordered`), so a hot key is spread over many tasks;
only a total, or the rows of an open window, is carried for each key. Results equal those of a
table job as long as the ordering column rises from one micro-batch to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import ROWS_PER_CHUNK, chunking, running_aggregate, running_count


def _with_carried(rows: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join that takes null keys as equal; the key columns stay those of ``rows``."""
    right = carried.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & rows[k].eqNullSafe(right[f"__{k}"])
    return rows.join(right, same, "left").drop(*[f"__{k}" for k in keys])


def running_totals(
    batch: DataFrame, carried: DataFrame | None, *, keys: Sequence[str], seq: Sequence[str], value: Column, out: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """``batch`` with ``out``, the total of ``value`` over the key's rows so far; nulls add nothing."""
    amount = F.coalesce(value, F.lit(0))
    chunk = chunking(batch, seq[0], rows_per_chunk).of(F.col(seq[0]))
    rows = running_aggregate(batch, keys=keys, order=seq, value=amount, how="sum", out=out, chunk=chunk)
    totals = batch.groupBy(*keys).agg(F.sum(amount).alias("__total"))
    if carried is None:
        return rows, totals
    rows = _with_carried(rows, carried, keys).withColumn(out, F.col(out) + F.coalesce("__total", F.lit(0))).drop("__total")
    return rows, carried.unionByName(totals).groupBy(*keys).agg(F.sum("__total").alias("__total"))


def count_windows(
    batch: DataFrame, carried: DataFrame | None, *, keys: Sequence[str], seq: str, value: str, n: int,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Complete runs of ``n`` rows: ``keys, window_no, first_<seq>, last_<seq>, total, values``."""
    rows = batch.select(*keys, F.col(seq).alias("seq"), F.col(value).alias("value"))
    if carried is not None:
        rows = rows.unionByName(carried.select(*keys, F.inline("open")))
    numbered = running_count(rows, keys=keys, order=["seq"], out="pos", chunk=chunking(rows, "seq", rows_per_chunk).of(F.col("seq")))
    runs = numbered.groupBy(*keys, F.floor((F.col("pos") - 1) / n).cast("bigint").alias("no")).agg(
        F.sum("value").alias("total"), F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("open"))
    done = carried.select(*keys, "done") if carried is not None else runs.select(*keys, F.lit(0).cast("bigint").alias("done")).limit(0)
    runs = _with_carried(runs, done, keys).withColumn("no", F.col("no") + F.coalesce("done", F.lit(0))).drop("done")
    full = F.size("open") == n
    windows = runs.where(full).select(
        *keys, F.col("no").alias("window_no"), F.col("open")[0]["seq"].alias(f"first_{seq}"),
        F.col("open")[n - 1]["seq"].alias(f"last_{seq}"), "total", F.col("open.value").alias("values"))
    # of each key, how many runs are done and the rows of the open one
    left = runs.select(*keys, F.when(full, F.col("no") + 1).otherwise(F.col("no")).alias("done"), F.when(~full, F.col("open")).alias("open"))
    kept = left.unionByName(done, allowMissingColumns=True).groupBy(*keys)
    return windows, kept.agg(F.max("done").alias("done"), F.first("open", ignorenulls=True).alias("open"))
