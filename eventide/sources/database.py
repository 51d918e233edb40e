"""Dimension tables read over JDBC.

The connection details are arguments; nothing is hard-coded. Spark issues
one scan of the table (split into ``num_partitions`` ranges when a numeric
``partition_column`` is given), never one query per event. Called once per
micro-batch, the read sees the table as it is at that moment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None) -> dict[str, str]:
    if not url or not table:
        raise ValueError("url and table must be given")
    opts = {"url": url, "dbtable": table}
    for name, value in (("user", user), ("password", password), ("driver", driver)):
        if value:
            opts[name] = value
    return opts


def read_dimension(spark: SparkSession, options: dict[str, str], columns: list[str] | None = None,
                   partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Read a table over JDBC; the selected columns are pushed into the query."""
    reader = spark.read.format("jdbc").options(**options)
    if partition_column and bounds and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def dimension_loader(spark: SparkSession, options: dict[str, str]) -> Callable[[], DataFrame]:
    """A loader for the activity dimension, for jobs that re-read it per batch."""
    return lambda: read_dimension(spark, options, ["aid", "name", "version", "updated_at"])
