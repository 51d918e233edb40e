"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("activity_feed", "activities", "order_lines", "text_lines", "socket_lines", "readings", "shard_appends")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) if not (isinstance(x, float) and pd.isna(x)) else None for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows of ``df`` with timestamps as epoch microseconds and dates as epoch
    days, so that any year fits."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, TimestampType

    def plain(f):
        if isinstance(f.dataType, TimestampType):
            return F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, DateType):
            return F.unix_date(F.col(f.name)).alias(f.name)
        return F.col(f.name)

    cols = [plain(f) for f in df.schema.fields]
    rows = [tuple(r) for r in df.select(*cols).collect()]
    pdf = pd.DataFrame(rows, columns=df.columns, dtype=object)
    return df.columns, normalized_rows(pdf, df.columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    """Rows of a DuckDB query with timestamps as epoch microseconds."""
    import pyarrow as pa

    table = con.sql(sql).to_arrow_table()
    arrays = []
    for name in columns:
        arr = table.column(name)
        if pa.types.is_timestamp(arr.type):
            arr = arr.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        elif pa.types.is_date(arr.type):
            arr = arr.cast(pa.date32()).cast(pa.int32())
        arrays.append(arr.to_pylist())
    pdf = pd.DataFrame(dict(zip(columns, arrays)), columns=list(columns), dtype=object)
    return normalized_rows(pdf, columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
