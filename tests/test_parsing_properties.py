"""Property tests: the Spark parsing expressions agree with a plain Python
statement of the same rules on arbitrary text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.fields import split_fields, strict_int, strict_long
from eventide.functions.text import space_tokens

ALPHABET = st.sampled_from(list(", -0123456789ab\t\r\nö東+.eE"))
TEXT = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(s: str, sep: str) -> list[str]:
    """Java's String.split(sep) for a literal one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int_value(s: str | None, bits: int):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXT)
def test_split_and_tokens_follow_java(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(split_fields("s").alias("f"), space_tokens("s").alias("t")).collect()
    for t, row in zip(texts, got):
        assert row.f == java_split(t, ","), t
        assert row.t == java_split(t, " "), t


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.from_regex(r"-?[0-9]{1,21}", fullmatch=True), st.text(alphabet=ALPHABET, max_size=8)),
                min_size=1, max_size=40))
def test_strict_integers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(strict_int(F.col("s")).alias("i"), strict_long(F.col("s")).alias("l")).collect()
    for t, row in zip(texts, got):
        assert row.i == int_value(t, 32), t
        assert row.l == int_value(t, 64), t
