"""Tables that streaming jobs write once per micro-batch.

Each micro-batch has a folder of its own, which is replaced if the batch runs again
after a failure, so a replay never repeats rows. Three kinds of tables work this way:
``BatchTables`` hold output rows, ``ChangeTable`` holds changes by key that readers
add up, and ``Carried`` holds what the next micro-batch needs from the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTables:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name)).drop("batch_id")


def added(*keys: str, sums: tuple[str, ...], largest: tuple[str, ...] = ()) -> Callable[[DataFrame], DataFrame]:
    """One row per key from changes: the sums of some columns and the largest values of others."""
    totals = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in largest]
    return lambda rows: rows.groupBy(*keys).agg(*totals)


def newest_totals(*keys: str, total: str) -> Callable[[DataFrame], DataFrame]:
    """One row per key from totals that a run writes anew when they change; the totals of several runs add up."""

    def combine(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("run", *keys).agg(F.max_by(total, "batch_id").alias(total))
        return newest.groupBy(*keys).agg(F.sum(total).alias(total))

    return combine


def _run(spark: SparkSession) -> str:
    """The id that the running stream keeps with its checkpoint; ``none`` outside a stream."""
    return f"run={spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'none'}"


class ChangeTable:
    """A table with one row per key, kept as the changes of each micro-batch.

    A micro-batch writes only the keys it changes. Readers get one row per key by
    ``combine``. A stream with a new checkpoint writes beside the earlier ones, so its
    changes are added to theirs. When reading takes long, write what :meth:`read`
    returns as the first changes of a new table and go on there.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.combine = combine

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.path}/{_run(changes.sparkSession)}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """One row per key; None before the first micro-batch."""
        try:
            return self.combine(spark.read.parquet(self.path))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None


class Carried:
    """What a stream carries from each micro-batch to the next, such as totals and open windows.

    A micro-batch that runs again finds what it found the first time. Earlier folders
    are removed once two later micro-batches of this run have written theirs.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._own: list[str] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the last micro-batch left; None for the first one of a checkpoint."""
        return spark.read.parquet(f"{self.path}/{_run(spark)}/batch_id={batch_id - 1}") if batch_id else None

    def write(self, state: DataFrame, batch_id: int) -> None:
        spark = state.sparkSession
        path = f"{self.path}/{_run(spark)}/batch_id={batch_id}"
        state.write.mode("overwrite").parquet(path)
        if path not in self._own:
            self._own.append(path)
        while len(self._own) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(self._own.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
