"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters) of a
language in order. A text's own list is compared to each profile by the
out-of-place distance: how far apart each n-gram's two ranks are, or the
profile's length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
#: N-grams in a profile.
DEPTH = 400
#: Characters whose n-grams are counted at a time.
HELD = 1 << 21
_SPACE = 32


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(text: str, letter: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of the lower-cased words, each word between spaces."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    c = np.where(letter[c], c, _SPACE)
    c = c[np.r_[True, (c[1:] != _SPACE) | (c[:-1] != _SPACE)]]
    two = c[:-1] << 21 | c[1:]
    three = two[:-1] << 21 | c[2:]
    # a space alone, or two words' edges, say nothing about the language
    return np.concatenate([c[c != _SPACE], two, three[c[1:-1] != _SPACE]])


def _ranked(text: str, letter: np.ndarray, depth: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by code."""
    grams, n = np.unique(_grams(text, letter), return_counts=True)
    return grams[np.lexsort((grams, -n))[:depth]]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter = _letters()
    held: dict[str, list[np.ndarray]] = {}

    def summed(lang: str) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = _grams(text.as_py(), letter)
            held.setdefault(lang, []).append(own)
            size[lang] = size.get(lang, 0) + len(own)
            if size[lang] > HELD:
                yield summed(lang)
                size[lang] = 0
    for lang in sorted(held):
        yield summed(lang)


def profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", depth: int = DEPTH) -> DataFrame:
    """``lang, gram, place``: the ``depth`` most frequent n-grams of each language, from 0.

    N-grams are counted over every row with a text and a language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    totals = rows.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.select("lang", "gram", (F.row_number().over(order) - 1).alias("place")).where(F.col("place") < depth)


class Model:
    """Profiles as one table: a row per n-gram, a column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], depth: int):
        self.depth = depth
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([g for _, g, _ in rows], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), depth, np.int64)
        column = {lang: i for i, lang in enumerate(self.langs)}
        for lang, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), column[lang]] = place

    def predict(self, text: str | None, letter: np.ndarray) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible."""
        own = _ranked(text or "", letter, self.depth)
        if not self.langs or not len(own) or not (own > _SPACE).any() or own.max() < 1 << 21 and not letter[own].any():
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own).clip(max=len(self.grams) - 1)
        at = np.where(self.grams[at] == own, at, len(self.grams))
        places = self.places[at]
        apart = np.where(places == self.depth, self.depth, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], 1 - float(apart[best]) / (self.depth * len(own))


def identify(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", depth: int = DEPTH) -> DataFrame:
    """``key, lang_pred, score`` for every row of ``docs``, learnt from ``labelled``.

    A text without letters, a null text, and every text when nothing was
    learnt get ``und`` with score 0. Equal distances go to the first language
    by name. Rows that repeat a key or have none are returned as often as they
    occur. What reaches the driver is ``depth`` n-grams per language.
    """
    learnt = [(r.lang, r.gram, r.place) for r in profiles(labelled, text, lang, depth).collect()]
    model = docs.sparkSession.sparkContext.broadcast(Model(learnt, depth))
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = _letters()
        for batch in batches:
            said = [model.value.predict(t.as_py(), letter) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in said], pa.string()), pa.array([x for _, x in said], pa.float64())],
                [key, "lang_pred", "score"],
            )

    return rows.mapInArrow(run, f"`{key}` {dict(rows.dtypes)[key]}, lang_pred string, score double")
