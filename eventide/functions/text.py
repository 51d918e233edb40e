"""Tokens and guard lines of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GUARD_PREFIX = "stop"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Tokens of ``line`` split at every single space, as Java's ``split(" ")``.

    Empty tokens before the first space and between spaces are kept, trailing
    empty tokens are dropped: ``""`` gives ``[""]``, ``"  "`` gives ``[]`` and
    ``"a  b "`` gives ``["a", "", "b"]``. Case, tabs, punctuation and Unicode
    form are kept in the token.
    """
    c = _col(line)
    return F.when(c.rlike(r"\A +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r" +\z", ""), " ", -1)
    )


def is_guard_line(line: Column | str) -> Column:
    """True for text that starts with lower-case ``stop`` (``Stop``, `` stop`` do not)."""
    return F.startswith(_col(line), F.lit(GUARD_PREFIX))
