"""Jobs whose results depend on when they run.

Each one streams the files of a landed table through a job of
:mod:`eventide.streaming.jobs` until all of them are processed, and returns what the
job wrote to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.activity import DIMENSION, FEED
from eventide.session import new_table_path
from eventide.sources.landing import table_stream
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from eventide.streaming.tables import BatchTables

LINES = "socket_lines"
ONCE = {"availableNow": True}


def live_clock_tumbling_words(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word over 5 s windows of the clock, as each line reaches the job.

    Returns ``word, window_start, window_end, total``. Malformed lines are left out.
    """
    out = new_table_path(spark, "clock-windows")
    lines = table_stream(spark, folder, LINES)
    jobs.live_clock_windows(lines, f"{out}/windows", f"{out}/checkpoint", ONCE).awaitTermination()
    return jobs.clock_windows(f"{out}/windows").read(spark)


def live_clock_session_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of n per word over sessions that end after 5 s without a line of that word.

    Returns ``word, session_start, session_end, total, lines``. The stream goes on
    without input until its timers have closed every session.
    """
    out = new_table_path(spark, "clock-sessions")
    query = jobs.live_clock_sessions(table_stream(spark, folder, LINES), f"{out}/sessions", f"{out}/checkpoint")
    while not query.awaitTermination(1):
        progress = query.lastProgress
        states = progress.stateOperators if progress else []
        if states and not any(s.numRowsTotal for s in states):
            query.stop()
    return spark.read.parquet(f"{out}/sessions")


def live_dimension_enrichment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid activity record with the activity's name when its micro-batch ran.

    The dimension is read again for each micro-batch. Activities without a name there get null.
    """
    out = new_table_path(spark, "live-names")
    dimension = lambda: read_table(spark, folder, DIMENSION)
    jobs.enrich_stream(table_stream(spark, folder, FEED), dimension, out, f"{out}/checkpoint", ONCE).awaitTermination()
    return BatchTables(out).read(spark, "enriched")
