"""Order-dependent aggregates that stay parallel under hot keys.

A running total "per key in arrival order" is, written naively,
``sum(v).over(Window.partitionBy(key).orderBy(seq))``. That sends every row
of a key to one task, and one key may hold a third of all rows. Here the
ordering column is also cut into ranges ("chunks"):

1. rows are shuffled once by ``(key, chunk)``; inside each partition a window
   computes the running value within the chunk;
2. a grouped aggregate gives one summary row per ``(key, chunk)`` (combined
   on the map side), and a window over those summaries gives each chunk the
   total of the key's earlier chunks (a hot key has one summary row per
   chunk, not one per row);
3. that prefix is joined back on ``(key, chunk)``. The big side is already
   partitioned that way, so only the small summary table moves.

A global order (no key) works the same way with the chunk alone.

The chunk must not decrease along the order, so ranges of the leading order
column are used: :func:`chunking` reads its count and two quantiles and sizes
the ranges to ``rows_per_chunk`` rows on average.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1 << 21
KEY = "__key"
CHUNK = "__chunk"


@dataclass(frozen=True)
class Chunking:
    """Equal-width ranges of a numeric ordering value."""

    lo: int
    width: int

    def of(self, value: Column) -> Column:
        # Double arithmetic cannot overflow and keeps the chunk monotone.
        offset = value.cast("double") - F.lit(float(self.lo))
        return F.floor(offset / F.lit(float(self.width))).cast("bigint")

    def of_time(self, ts: Column) -> Column:
        return self.of(F.unix_micros(ts))


def numeric(c: Column, is_time: bool) -> Column:
    return F.unix_micros(c) if is_time else c


def chunking(
    df: DataFrame, column: str, rows_per_chunk: int = ROWS_PER_CHUNK, is_time: bool = False
) -> Chunking:
    """Chunk ranges for ``column`` of ``df`` (a timestamp if ``is_time``).

    Runs one small aggregate (three numbers reach the driver). The range is
    sized between the 0.1% and 99.9% quantiles, so a few outliers (a
    timestamp thousands of years off) do not stretch it; they simply fall in
    chunks of their own. Pass the raw table's column rather than a derived
    frame, so that no upstream work is repeated.
    """
    v = numeric(F.col(column), is_time)
    q = F.percentile_approx(v, [0.001, 0.999], 2_000)
    row = df.select(q.alias("q"), F.count(v).alias("n")).first()
    if row is None or row["n"] == 0 or row["q"] is None:
        return Chunking(0, 1)
    lo, hi = int(row["q"][0]), int(row["q"][1])
    chunks = max(1, math.ceil(row["n"] / max(1, rows_per_chunk)))
    return Chunking(lo, max(1, math.ceil((hi - lo + 1) / chunks)))


def _keyed(df: DataFrame, keys: Sequence[str], chunk: Column) -> tuple[DataFrame, list[str]]:
    # One struct column holds the key: struct equality treats null fields as
    # equal, so a null key is a group of its own and the join below stays an
    # ordinary equi-join on the columns the window partitioned by.
    out = df.withColumn(CHUNK, chunk)
    if keys:
        out = out.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
        return out, [KEY]
    return out, []


def running_aggregate(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | None = None,
    how: str = "sum",
    out: str | None = None,
    chunk: Column,
    inclusive: bool = True,
    values: dict[str, tuple[str, Column]] | None = None,
    distinct_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` (``sum``, ``count`` or ``max``) of ``value``
    over the rows of the same ``keys`` up to this row in ``order``.

    Several results can be computed in the same pass with
    ``values={out: (how, value), ...}``. ``inclusive=False`` leaves the row
    itself out (null before the first row). ``order`` must be unique within
    a key and ``chunk`` must not decrease along it. Counts skip nulls of the
    value; sums of integers are 64-bit.

    ``distinct_by`` names columns that identify a record when the input may
    hold exact copies: copies (which share key, chunk and order) count once
    and only one of them is returned. They are dropped inside the
    ``(key, chunk)`` partitions, so the rows are still shuffled only once.
    """
    specs = dict(values or {})
    if out is not None:
        specs[out] = (how, value if value is not None else F.lit(1))
    for name, (kind, _) in specs.items():
        if kind not in ("sum", "count", "max"):
            raise ValueError(f"unsupported running aggregate for {name}: {kind}")
    base, key_cols = _keyed(df, keys, chunk)
    part = [*key_cols, CHUNK]
    upto = Window.unboundedPreceding, (Window.currentRow if inclusive else -1)
    w_run = Window.partitionBy(*part).orderBy(*order).rowsBetween(*upto)
    w_prev = (
        Window.partitionBy(*key_cols) if key_cols else Window.partitionBy(F.lit(0))
    ).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)

    summary_input = base
    if distinct_by:
        ids = list(distinct_by)
        base = base.repartition(*part)
        w_copy = Window.partitionBy(*part, *ids).orderBy(*order)
        base = base.withColumn("__copy", F.row_number().over(w_copy)).where(F.col("__copy") == 1).drop("__copy")
        summary_input = summary_input.dropDuplicates([*part, *ids])
    running, chunk_aggs, prefix, finals = [], [], [], []
    for i, (name, (kind, v)) in enumerate(specs.items()):
        if kind == "count":
            v = F.when(v.isNotNull(), F.lit(1).cast("bigint"))
        fn = F.max if kind == "max" else F.sum
        loc, tot, bef = f"__local{i}", f"__total{i}", f"__before{i}"
        running.append(fn(v).over(w_run).alias(loc))
        chunk_aggs.append(fn(v).alias(tot))
        prefix.append(fn(tot).over(w_prev).alias(bef))
        if kind == "max":
            result = F.greatest(F.col(loc), F.col(bef))
        else:
            zero = F.lit(0)
            result = F.coalesce(F.col(loc), zero) + F.coalesce(F.col(bef), zero)
            if kind == "sum":
                # Nothing summed yet stays null, as SQL's sum does.
                result = F.when(F.col(loc).isNotNull() | F.col(bef).isNotNull(), result)
        finals.append((name, result, loc, bef))

    # The chunk summaries are aggregated straight from the input, so they
    # combine on the map side and only partial results are shuffled; the
    # rows themselves are shuffled once, for the window above.
    local = base.select("*", *running)
    summary = summary_input.groupBy(*part).agg(*chunk_aggs)
    offsets = summary.select(*part, *prefix)
    joined = local.join(offsets, on=part, how="inner")
    helpers = {c for _, _, loc, bef in finals for c in (loc, bef)}
    keep = [c for c in joined.columns if c not in {*part, *helpers, *specs}]
    return joined.select(*keep, *[result.alias(name) for name, result, _, _ in finals])


def running_sum(df, *, keys, order, value, out, chunk):
    return running_aggregate(df, keys=keys, order=order, value=value, how="sum", out=out, chunk=chunk)


def running_count(df, *, keys, order, out, chunk, distinct_by=None):
    return running_aggregate(
        df, keys=keys, order=order, value=F.lit(1), how="count", out=out, chunk=chunk, distinct_by=distinct_by
    )


def max_before(df, *, order, value, out, chunk, keys=(), distinct_by=None):
    """Largest ``value`` of the earlier rows in ``order`` (null for the first).

    With no keys this is a zero-delay event-time watermark replayed row by row.
    """
    return running_aggregate(
        df, keys=keys, order=order, value=value, how="max", out=out, chunk=chunk, inclusive=False,
        distinct_by=distinct_by,
    )


def sessions(
    df: DataFrame,
    *,
    keys: Sequence[str],
    ts: str,
    gap_us: int,
    out: str,
    chunk: Column,
) -> DataFrame:
    """Add ``out``, a per-key session number, 1, 2, ...

    Rows of a key sorted by ``ts`` stay in one session while each is at most
    ``gap_us`` microseconds after the previous one. ``chunk`` must not
    decrease with ``ts``; a key's rows are split over chunks, and only one
    summary row per (key, chunk) crosses chunk borders.
    """
    base, key_cols = _keyed(df, keys, chunk)
    part = [*key_cols, CHUNK]
    w = Window.partitionBy(*part).orderBy(ts)
    stamped = base.select("*", F.unix_micros(F.col(ts)).alias("__t"))
    marked = stamped.select(
        "*", F.when(F.col("__t") - F.lag("__t").over(w) > F.lit(gap_us), 1).otherwise(0).alias("__start")
    )
    local = marked.select("*", F.sum("__start").over(w).alias("__local_n"))
    summary = marked.groupBy(*part).agg(
        F.min("__t").alias("__lo"), F.max("__t").alias("__hi"), F.sum("__start").alias("__n")
    )
    w_prev = (
        Window.partitionBy(*key_cols) if key_cols else Window.partitionBy(F.lit(0))
    ).orderBy(CHUNK)
    prev_hi = F.lag("__hi").over(w_prev)
    first_new = F.when(prev_hi.isNull() | (F.col("__lo") - prev_hi > F.lit(gap_us)), 1).otherwise(0)
    flagged = summary.select(*part, "__n", first_new.alias("__first"))
    offsets = flagged.select(
        *part,
        "__first",
        F.coalesce(
            F.sum(F.col("__first") + F.col("__n")).over(w_prev.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__base"),
    )
    joined = local.join(offsets, on=part, how="inner")
    number = (F.col("__base") + F.col("__first") + F.col("__local_n")).cast("bigint")
    helpers = {*part, "__t", "__start", "__local_n", "__first", "__base", out}
    return joined.select(*[c for c in joined.columns if c not in helpers], number.alias(out))
