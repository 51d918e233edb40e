"""Count windows: consecutive runs of n rows, per key or over everything.

The position of a row in its key's arrival order is a running count (see
:mod:`eventide.operators.ordered`), so a hot key is numbered in parallel.
Runs are then ordinary groups of ``(key, window_no)`` and only complete runs
are kept: a trailing partial run is never emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import running_count


def count_windows(
    df: DataFrame,
    *,
    keys: Sequence[str],
    seq: str,
    n: int,
    chunk: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    """One row per complete run of ``n`` rows of a key in ``seq`` order.

    Returns the keys, ``window_no`` (0, 1, ...), ``first_<seq>``,
    ``last_<seq>`` and ``aggs``.
    """
    numbered = running_count(df, keys=keys, order=[seq], out="__pos", chunk=chunk)
    return (
        numbered.withColumn("window_no", F.floor((F.col("__pos") - 1) / n).cast("bigint"))
        .groupBy(*keys, "window_no")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.min(seq).alias(f"first_{seq}"),
            F.max(seq).alias(f"last_{seq}"),
            *aggs,
        )
        .where(F.col("__rows") == n)
        .drop("__rows")
    )


def threshold_alerts(
    df: DataFrame,
    *,
    keys: Sequence[str],
    seq: str,
    value: str,
    threshold,
    n: int,
    chunk: Column,
    values_out: str,
) -> DataFrame:
    """An alert each time ``n`` values at or above ``threshold`` have built up.

    Lower values neither count nor reset the buffer; nulls are ignored. Each
    alert carries ``alert_no`` (1, 2, ... per key), ``last_<seq>`` (the row
    that completed it) and the ``n`` values in ``seq`` order.
    """
    high = df.where(F.col(value) >= F.lit(threshold))
    runs = count_windows(
        high,
        keys=keys,
        seq=seq,
        n=n,
        chunk=chunk,
        aggs=[F.array_sort(F.collect_list(F.struct(F.col(seq), F.col(value)))).alias("__buf")],
    )
    return runs.select(
        *keys,
        (F.col("window_no") + 1).alias("alert_no"),
        F.col(f"last_{seq}"),
        F.col(f"__buf.{value}").alias(values_out),
    )
