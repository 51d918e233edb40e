"""Read the raw input tables.

Each table is one Parquet dataset named after it inside a folder. Callers name
the columns they need so that the scan reads only those (``ReadSchema``) and
filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def from_rows(spark: SparkSession, rows: Sequence, schema: str, seq: str = "seq") -> DataFrame:
    """A small bounded table from literal rows, with ``seq`` keeping their order.

    DataFrames have no order of their own; jobs that depend on arrival order
    sort by ``seq``.
    """
    tuples = [tuple(r) if isinstance(r, (tuple, list)) else (r,) for r in rows]
    return spark.createDataFrame([(*r, i) for i, r in enumerate(tuples)], f"{schema}, {seq} long")


def register_table(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Expose ``df`` (a table or a stream) as the named view ``name``, with
    its columns renamed to ``columns`` if given, and return ``spark.table(name)``."""
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
