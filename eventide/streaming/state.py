"""Sessions that end when time passes, kept per key in the stream's state.

Only Spark's state timeouts can close a session of a key that sends nothing more, so this
state lives in ``applyInPandasWithState``: one open session per key. Use the RocksDB state
store provider for many keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType


def _concat_sorted(batches: Iterator[pd.DataFrame], seq: str) -> pd.DataFrame:
    frames = [b for b in batches if len(b)]
    return pd.concat(frames, ignore_index=True).sort_values(seq, kind="stable", ignore_index=True) if frames else pd.DataFrame()


def session_timeout_stream(
    df: DataFrame, *, key: str, value: str, gap_ms: int, seen_at: str = "seen_at"
) -> DataFrame:
    """Sessions per key that close after ``gap_ms`` of processing-time silence.

    The state holds the open session; a processing-time timeout closes it
    even when no further rows arrive, as long as the query keeps triggering.
    Emits ``key``, ``session_start``, ``session_end``, ``total``, ``lines``.
    """
    out_schema = StructType([
        df.schema[key],
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("total", LongType()),
        StructField("lines", LongType()),
    ])
    state_schema = StructType([
        StructField("start", TimestampType()),
        StructField("last", TimestampType()),
        StructField("total", LongType()),
        StructField("lines", LongType()),
    ])
    gap = pd.Timedelta(milliseconds=gap_ms)

    def update(k, batches, state: GroupState):
        if state.hasTimedOut:
            start, last, total, lines = state.get
            state.remove()
            yield pd.DataFrame([[k[0], start, pd.Timestamp(last) + gap, total, lines]], columns=out_schema.names)
            return
        pdf = _concat_sorted(batches, seen_at)
        if pdf.empty:
            return
        start, last, total, lines = state.get if state.exists else (None, None, 0, 0)
        rows = pd.DataFrame({"start": pdf[seen_at], "last": pdf[seen_at], "total": pdf[value].fillna(0).astype("int64"), "lines": 1})
        if last is not None:
            open_one = pd.DataFrame({"start": [start], "last": [last], "total": [total], "lines": [lines]})
            rows = pd.concat([open_one.astype(rows.dtypes), rows], ignore_index=True)
        number = (rows["start"] - rows["last"].shift() > gap).cumsum()
        found = rows.groupby(number).agg({"start": "first", "last": "max", "total": "sum", "lines": "sum"})
        closed, now = found.iloc[:-1], found.iloc[-1]
        state.update((now["start"], now["last"], int(now["total"]), int(now["lines"])))
        state.setTimeoutDuration(gap_ms)
        if len(closed):
            closed = closed.assign(last=closed["last"] + gap)
            closed.insert(0, key, k[0])
            yield closed.set_axis(out_schema.names, axis=1)

    return df.groupBy(key).applyInPandasWithState(
        update, out_schema, state_schema, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
