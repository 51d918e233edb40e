"""Merge rows into a table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged(table: DataFrame, changes: DataFrame, *, keys: Sequence[str]) -> DataFrame:
    """``table`` in which the rows of ``changes`` take the place of those with the same ``keys``.

    Both have one row per key; keys that the table lacks are added. Merging the same
    changes again changes nothing.
    """
    rows = table.withColumn("__new", F.lit(0)).unionByName(changes.select(table.columns).withColumn("__new", F.lit(1)))
    rest = [c for c in table.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "__new").alias("__row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in table.columns])
