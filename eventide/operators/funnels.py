"""Funnels: who did one thing, then another, in the order of event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_reached(df: DataFrame, *, keys: Sequence[str], ts: str, steps: Sequence[Column]) -> DataFrame:
    """One row per key with the first step: ``reached``, the times at which it reached each step, else null.

    A step is reached by its first row at or after the time at which the step before it
    was reached, whatever the order of arrival. Repeated rows change nothing. Each step
    keeps one time per key, so no key's rows are ever gathered.
    """
    found = df.where(steps[0]).groupBy(*keys).agg(F.min(ts).alias("t0"))
    for i, step in enumerate(steps[1:], 1):
        before = found.select(*keys, F.col(f"t{i - 1}").alias("before")).where("before is not null")
        later = df.where(step).join(before, list(keys)).where(F.col(ts) >= F.col("before"))
        found = found.join(later.groupBy(*keys).agg(F.min(ts).alias(f"t{i}")), list(keys), "left")
    return found.select(*keys, F.array(*[f"t{i}" for i in range(len(steps))]).alias("reached"))
