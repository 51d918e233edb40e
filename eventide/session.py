"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


@lru_cache(maxsize=1)
def _local_dir() -> str:
    return tempfile.mkdtemp(prefix="eventide-")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their checkpoints and keep their tables below it, so
    that a lost executor never takes state with it. Only where Spark runs on
    one machine may it be unset; a temporary folder takes its place there.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = _local_dir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, name: str) -> str:
    """The stable folder of the job ``name`` below the shared folder.

    Streaming jobs keep ``<folder>/checkpoint`` and their tables here; the
    path must stay the same between runs for a restart to resume.
    """
    return f"{shared_dir(spark)}/{name}"
