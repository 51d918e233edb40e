"""Landed files read as streams.

Lines that arrive over sockets or from producers are landed as files in a
directory; a stream picks up new files in modification-time order. Bound the
size of each micro-batch with ``max_files_per_trigger`` (or bytes) so that
state functions never see an unbounded batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide.sources.tables import table_path


def landed_table_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of Parquet files landed in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The files of the table ``name`` in ``folder`` as a stream."""
    source = table_path(folder, name)
    # as a pattern, the path may also be a single file
    return landed_table_stream(spark, f"{source}*", spark.read.parquet(source).schema)


def landed_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of text lines (column ``value``) of files landed in ``path``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (column ``value``), for interactive trials only:
    the socket source keeps no offsets and cannot resume."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
