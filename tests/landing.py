"""Land small made-up rows as files for stream tests."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

_clock = [time.time() - 10_000]


def land(folder: str, name: str, table: pa.Table) -> str:
    """Write ``table`` as ``folder/name.parquet`` with a later mtime than earlier files."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    _clock[0] += 10
    os.utime(path, (_clock[0], _clock[0]))
    return path


def lines_table(rows, with_channel: str | None = None, start_ts: float = 1_772_409_600.0) -> pa.Table:
    """``line_id, [channel,] arrived_at, line`` rows from (line_id, line) pairs."""
    ids = [r[0] for r in rows]
    cols = {"line_id": pa.array(ids, pa.int64())}
    if with_channel:
        cols["channel"] = pa.array([with_channel] * len(rows), pa.string())
    cols["arrived_at"] = pa.array([int((start_ts + i) * 1e6) for i in ids], pa.timestamp("us", tz="UTC"))
    cols["line"] = pa.array([r[1] for r in rows], pa.string())
    return pa.table(cols)


def run_once(query, timeout: float = 120) -> None:
    """Wait for an available-now query to finish, then stop it."""
    queries = query if isinstance(query, tuple) else (query,)
    for q in queries:
        q.awaitTermination(timeout)
        q.stop()
        if q.exception():
            raise RuntimeError(str(q.exception()))
