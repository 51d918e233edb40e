"""As-of join: attach to each event the newest earlier fact of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Chunking, running_aggregate


def asof_join(
    events: DataFrame, facts: DataFrame, *, keys: Sequence[str], time: str, newest_by: Sequence[str], values: Sequence[str],
    chunks: Chunking,
) -> DataFrame:
    """``events`` with the ``values`` of the latest fact whose ``time`` is at most theirs, else null.

    Both tables have ``keys`` and the timestamp ``time``. Of facts of one time the one with
    the greatest ``newest_by`` counts; repeated facts change nothing.

    Both tables are shuffled once, by key and range of time. Only the newest fact of each
    range goes on to the later ranges, so a hot key is spread over many tasks.
    """
    stamp = F.unix_micros(time)
    fact = F.struct(stamp.alias("at"), F.struct(*newest_by).alias("newest"), F.struct(*values).alias("values"))
    event = F.struct(*[c for c in events.columns if c not in keys])
    left = events.select(*keys, stamp.alias("__at"), F.lit(1).alias("__side"), event.alias("__event"))
    right = facts.where(F.col(time).isNotNull()).select(*keys, stamp.alias("__at"), F.lit(0).alias("__side"), fact.alias("__fact"))
    both = left.unionByName(right, allowMissingColumns=True)
    # events without a time come before everything and meet no fact
    chunk = F.coalesce(chunks.of(F.col("__at")), F.lit(-(1 << 62)))
    # facts come before the events of their own time
    met = running_aggregate(
        both, keys=keys, order=["__at", "__side"], value=F.col("__fact"), how="max", out="__last", chunk=chunk
    ).where("__side = 1")
    return met.select(*keys, "__event.*", *[F.col(f"__last.values.{v}").alias(v) for v in values])
