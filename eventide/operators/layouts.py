"""Typed records from comma-separated lines, with malformed lines flagged.

A layout is a sequence of ``(name, kind)``; kind is ``string``, ``int``,
``bigint`` or ``double``. :func:`parse_layout` adds ``valid``, a ``reason``
for invalid lines and one column per field, null when the line is invalid.
Text fields are kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.fields import field, split_fields, strict_decimal, strict_int, strict_long

Layout = Sequence[tuple[str, str]]

# uid,aid,time,event_type,province as sent on the activity topic
ACTIVITY = (("uid", "string"), ("aid", "string"), ("time", "string"), ("event_type", "int"), ("province", "string"))
# atime,uid,pid,money of a landed order line; atime is epoch milliseconds
ORDER = (("atime_ms", "bigint"), ("uid", "string"), ("pid", "string"), ("money", "double"))
# the four socket channels
NUMBERS = (("n", "int"),)
WORD_COUNTS = (("word", "string"), ("n", "int"))
COUNTERS = (("key1", "string"), ("key2", "string"), ("n", "int"))
TIMED_WORDS = (("ts_ms", "bigint"), ("word", "string"), ("n", "int"))
CHANNELS = {
    "numbers": NUMBERS,
    "word_counts": WORD_COUNTS,
    "counters": COUNTERS,
    "timed_words": TIMED_WORDS,
}

_PARSERS = {"int": strict_int, "bigint": strict_long, "double": strict_decimal}


def typed_fields(parts: Column, layout: Layout) -> tuple[list[tuple[str, Column]], Column, Column]:
    """Typed field expressions, the validity flag and the reason of a layout."""
    typed = []
    checks = [(F.size(parts) >= len(layout), f"fewer than {len(layout)} fields")]
    for i, (name, kind) in enumerate(layout):
        raw = field(parts, i)
        if kind == "string":
            typed.append((name, raw))
            continue
        value = _PARSERS[kind](raw)
        typed.append((name, value))
        checks.append((value.isNotNull(), f"{name} is not a valid {kind}"))
    valid = F.lit(True)
    for ok, _ in checks:
        valid = valid & F.coalesce(ok, F.lit(False))
    reason = None
    for ok, why in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)) if reason is None else F.when(
            ~F.coalesce(ok, F.lit(False)), F.lit(why)
        ).otherwise(reason)
    return typed, valid, reason


def _with_parts(df: DataFrame, parts: Column) -> DataFrame:
    # A one-element explode makes the split fields a real column: a later
    # filter on validity then stays above it instead of being pushed beneath
    # and re-splitting the line once for every field it checks.
    return df.select("*", F.explode(F.array(parts)).alias("__parts"))


def parse_layout(df: DataFrame, line: str, layout: Layout, sep: str = ",") -> DataFrame:
    """Add ``valid``, ``reason`` and the layout's typed fields, parsed from ``line``.

    A null line is invalid. Fields are null on invalid lines.
    """
    staged = _with_parts(df, split_fields(F.col(line), sep))
    typed, valid, reason = typed_fields(F.col("__parts"), layout)
    valid = F.col(line).isNotNull() & valid
    reason = F.when(F.col(line).isNull(), F.lit("no value")).otherwise(reason)
    names = {"valid", "reason", *[n for n, _ in typed]}
    keep = [c for c in df.columns if c not in names]
    flagged = staged.select(*keep, "__parts", valid.alias("valid"), reason.alias("__why"))
    return flagged.select(
        *keep,
        "valid",
        F.when(~F.col("valid"), F.col("__why")).alias("reason"),
        *[F.when(F.col("valid"), value).alias(name) for name, value in typed],
    )


def parse_channels(df: DataFrame, channel: str = "channel", line: str = "line") -> DataFrame:
    """Parse each line with the layout of its channel.

    Adds ``valid``, ``reason`` and the union of all layouts' fields; a field
    outside the line's layout is null. Lines of an unknown channel are invalid.
    """
    staged = _with_parts(df, split_fields(F.col(line)))
    columns: dict[str, tuple[str, list[tuple[str, Column]]]] = {}
    valid = F.lit(False)
    reason = F.lit("unknown channel")
    for name, layout in CHANNELS.items():
        typed, ok, why = typed_fields(F.col("__parts"), layout)
        is_this = F.col(channel) == F.lit(name)
        valid = F.when(is_this, ok).otherwise(valid)
        reason = F.when(is_this, why).otherwise(reason)
        for fname, value in typed:
            kind = dict(layout)[fname]
            columns.setdefault(fname, (kind, []))[1].append((name, value))
    fields = []
    for fname, (kind, options) in columns.items():
        expr = None
        for cname, value in options:
            expr = F.when(F.col(channel) == F.lit(cname), value) if expr is None else expr.when(
                F.col(channel) == F.lit(cname), value
            )
        fields.append(F.when(F.col("valid"), expr).cast(kind).alias(fname))
    keep = [c for c in df.columns if c not in {"valid", "reason", *columns}]
    flagged = staged.select(
        *keep, "__parts", F.coalesce(valid & F.col(line).isNotNull(), F.lit(False)).alias("valid"), reason.alias("__why")
    )
    return flagged.select(*keep, "valid", F.when(~F.col("valid"), F.col("__why")).alias("reason"), *fields)
