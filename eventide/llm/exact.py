"""Exact duplicates by 128-bit content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_space(text: Column) -> Column:
    """Each run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = one_space,
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """For every row, the smallest key among the rows with the same text.

    Rows are grouped by ``digest`` and, inside a digest, by the text itself, so
    two texts whose digests collide stay apart. Copies collapse in the map
    tasks, before the shuffle: a group of any size sends one row per task.

    Returns ``key, keep_id, group_size, kept, text_sha256``, one row per input
    row. A null text counts as empty; rows that repeat a key are kept or
    dropped alike; a null key is never the one that stays unless the whole
    group has none. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(normalise(F.col(text)), F.lit("")).alias("t"))
    groups = (
        rows.groupBy(digest(F.col("t")).alias("digest"), "t")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("t", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keys = rows.select("id", digest(F.col("t")).alias("digest"), F.sha2("t", 256).alias("text_sha256"))
    return keys.join(groups, ["digest", "text_sha256"]).select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
