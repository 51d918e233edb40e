"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written


def _pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")


def _smallest(df: DataFrame) -> DataFrame:
    return df.groupBy("u").agg(F.min("v").alias("m"))


def _checksum(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node with a link, root being the smallest node it reaches.

    Alternates two joins that hang each node's neighbours on its smallest
    neighbour (first the larger ones, then the smaller ones) until every
    component is a star; the number of passes grows with the logarithm of the
    component's size. Links stay in tables; only a checksum reaches the driver.
    """
    edges = written(_pairs(links, a, b).distinct(), "links")
    seen = _checksum(edges)
    while seen[0]:
        both = edges.union(edges.select("v", "u"))
        least = _smallest(both).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        smaller = larger.join(_smallest(larger), "u")
        hung = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = written(hung.union(smaller.select("u", "m")).distinct(), "links")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(edges.select("v", "v").distinct())
