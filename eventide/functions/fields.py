"""Parse delimited text with the rules of the record jobs.

Lines are split at every separator. Trailing empty fields are dropped, as
Java's ``String.split`` does, so ``"a,1,"`` has two fields and a layout that
needs three finds it short. Numbers must be an optional minus sign and digits
in the range of their type: ``" 1"``, ``"+1"`` and ``"1.0"`` are not integers,
although Spark's own cast would accept the first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by decimal digits, and nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent, spaces allowed around it. NaN and Infinity do not match.
DECIMAL_TEXT = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Array of the fields of ``line``; trailing empty fields are dropped.

    As in Java, an empty line is one empty field and a line made only of
    separators has no fields.
    """
    pat = re.escape(sep)
    c = _col(line)
    return F.when(c.rlike(f"\\A(?:{pat})+\\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, f"(?:{pat})+\\z", ""), pat, -1)
    )


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(parts, i)


def strict_int(text: Column) -> Column:
    """32-bit integer from text, null unless it is ``-?digits`` within range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """64-bit integer from text, null unless it is ``-?digits`` within range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_decimal(text: Column) -> Column:
    """Finite double from decimal text (sign, fraction, exponent), else null."""
    value = F.regexp_replace(F.trim(text), r"\A\+", "").try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & ~F.isnan(value) & (F.abs(value) < float("inf")), value)


def money_parts(money: Column | str) -> tuple[Column, Column]:
    """An amount as decimal(38,10), or as a double if such a decimal can't hold it; the other is null."""
    amount = _col(money)
    exact = F.when(F.abs(amount) < 1e18, amount.try_cast("decimal(38,10)"))
    held = F.coalesce(exact.cast("double") == amount, F.lit(False))
    return F.when(held, exact), F.when(~held, amount)


def money_total(exact: Column, rest: Column) -> Column:
    """One double from the sums of both :func:`money_parts`."""
    return F.coalesce(exact.cast("double") + rest, exact.cast("double"), rest)


def exact_money_sum(money: Column | str) -> Column:
    """Sum money as decimal(38,10) and return a double.

    Amounts that such a decimal can't hold exactly are added as doubles.

    Summing decimals is exact and independent of the order in which partial
    sums meet, so a total is the same on any cluster layout.
    """
    exact, rest = money_parts(money)
    return money_total(F.sum(exact), F.sum(rest))
