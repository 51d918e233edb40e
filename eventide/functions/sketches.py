"""Mergeable sketches for approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^16 registers give about 0.4% standard error.
HLL_LG_K = 16


def distinct_estimate(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values, as a whole number.

    Uses Spark's DataSketches HLL aggregate: small sets are kept as exact
    coupon lists, large ones as registers, and partial sketches merge.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def distinct_sketch(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """The binary HLL sketch itself, for storing and merging later (e.g. per day, then per week)."""
    return F.hll_sketch_agg(col, lg_k)


def merged_estimate(sketch: str | Column) -> Column:
    """Estimated number of distinct values in all sketches of a group, as a whole number."""
    return F.round(F.hll_sketch_estimate(F.hll_union_agg(sketch))).cast("bigint")
