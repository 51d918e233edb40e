"""Licence notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

import importlib.resources
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_CREATIVE = "This work is licensed under a Creative Commons {0} International License."

#: Notices that name each licence, in the words that projects use.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        _GNU_HEADER.format("GNU Affero General Public License", 3),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", _CREATIVE.format("Attribution 4.0")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", _CREATIVE.format("Attribution-NonCommercial 4.0")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", _CREATIVE.format("Attribution-ShareAlike 4.0")],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU_HEADER.format("GNU General Public License", 2),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU_HEADER.format("GNU General Public License", 3),
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "all-rights-reserved": ["All rights reserved."],
}
# the terms themselves, a file for each licence
for _file in sorted(importlib.resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
    TEMPLATES.setdefault(_file.name.removesuffix(".txt"), []).append(_file.read_text(encoding="utf-8"))

_WORD = re.compile(r"\w+")


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, lower-cased and without punctuation."""
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


class Templates:
    """The templates' bigrams and the sizes a similar text can have."""

    def __init__(self, templates: dict[str, list[str]], similarity: float):
        self.similarity = similarity
        self.sets = [(name, bigrams(t)) for name, texts in sorted(templates.items()) for t in texts]
        # 2 * common / (a + b) >= s needs the smaller to have s / (2 - s) of the larger's size
        least = similarity / (2 - similarity)
        self.bounds = [(math.ceil(len(own) * least - 1e-9), math.floor(len(own) / least + 1e-9)) for _, own in self.sets]
        pairs = sorted(set().union(*(own for _, own in self.sets)))
        self.vocabulary: dict[str, int] = {}
        for pair in pairs:
            for word in pair:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        codes = np.array([self.vocabulary[a] << 32 | self.vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(codes)
        self.codes = codes[order]
        #: Which templates have each bigram: a row per bigram.
        self.having = np.array([[pair in own for _, own in self.sets] for pair in pairs], bool)[order]

    def notices(self, text: str) -> list[dict]:
        """Notices anywhere in the text, with the lines they take."""
        words = _WORD.findall(text.lower())
        if not len(self.codes) or len(words) < 2:
            return []
        ids = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        codes = ids[at] << 32 | ids[at + 1]
        row = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        known = self.codes[row] == codes
        at, row = at[known], row[known]
        common = self.having[np.unique(row)].sum(axis=0)
        likely = [t for t, (low, _) in enumerate(self.bounds) if common[t] >= max(low, 1)]
        if not likely:
            return []
        before = _previous(words)
        found = []
        for t in likely:
            hits = at[self.having[row, t]]
            found += [(-score, -n, self.sets[t][0], a, b) for a, b, n, score in self._similar(t, hits, before)]
        kept, taken = [], np.zeros(len(before), np.int64)
        for new in sorted(found):
            own = slice(new[3], new[4] + 1)
            if taken[own].max() < -new[1]:
                taken[own] = -new[1]
                kept.append(new)
        if not kept:
            return []
        line = np.repeat(np.arange(text.count("\n") + 1), [len(_WORD.findall(x.lower())) for x in text.split("\n")])
        return [
            {"licence": name, "score": -score, "from": int(line[a]), "to": int(line[b + 1]) + 1}
            for score, _, name, a, b in sorted(kept, key=lambda k: k[3:])
        ]

    def _similar(self, t: int, hits: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """First and last bigram, common bigrams and score of the passages similar to a template."""
        size, low = len(self.sets[t][1]), self.bounds[t][0]
        hit = np.zeros(len(before), bool)
        hit[hits] = True
        # no similar passage has more than so many other bigrams, so a longer gap lies between passages
        most = size * (2 / self.similarity - 2) + 1e-9
        last = np.maximum.accumulate(np.where(hit, np.arange(len(hit)), -1))
        others = np.cumsum(~hit & (before < last))
        for part in np.split(hits, np.flatnonzero(np.diff(others[hits]) > most) + 1):
            a, b = int(part[0]), int(part[-1]) + 1
            if (before[part] < a).sum() >= low:
                for first, end, n, score in self._best(t, hit[a:b], np.maximum(before[a:b] - a, -1)):
                    yield a + first, a + end, n, score

    def _best(self, t: int, hit: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """The best of the similar passages that overlap, over all first and last bigrams."""
        size, (_, high) = len(self.sets[t][1]), self.bounds[t]
        # per first bigram, the distinct ones up to the current one: those in the template and all
        common, distinct = np.zeros(len(hit), np.int64), np.zeros(len(hit), np.int64)
        i = first = 0
        best = None
        while i < len(hit) or best:
            # a passage is settled once no better one without repetitions can overlap it
            if best and (i == len(hit) or best[3] == 1 or i > best[1] + high):
                yield best
                i = first = best[1] + 1
                common[first:] = distinct[first:] = 0
                best = None
                continue
            own = slice(max(first, before[i] + 1), i + 1)
            distinct[own] += 1
            if hit[i]:
                common[own] += 1
                scores = 2 * common[own] / (size + distinct[own])
                at = len(scores) - 1 - int(scores[::-1].argmax())
                if scores[at] >= self.similarity and (not best or scores[at] > best[3]):
                    best = own.start + at, i, int(common[own.start + at]), float(scores[at])
            while distinct[first] > high:
                first += 1
            i += 1


def _previous(words: list[str]) -> np.ndarray:
    """For each bigram of a text, where it last occurred before, or -1."""
    seen: dict[tuple[str, str], int] = {}
    out = np.full(len(words) - 1, -1, np.int64)
    for i, pair in enumerate(zip(words, words[1:])):
        out[i] = seen.get(pair, -1)
        seen[pair] = i
    return out


def licence_notices(
    docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, list[str]] | None = None,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``key, licence, score, notices`` for every row.

    Passages of any length, anywhere in the text, are compared to the
    templates; ``notices`` lists those with a Dice coefficient of
    ``similarity`` or more, with their lines. Where passages overlap, one is
    left out if another has as high a score and as many words in common with
    its template. ``licence`` is the best of them, the first at a tie. Texts
    without notices, empty and null ones have a null licence and an empty list.
    Rows that repeat a key or have none are returned as often as they occur.
    Other columns are not read.
    """
    own = Templates(TEMPLATES if templates is None else templates, similarity)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()), ("from", pa.int64()), ("to", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.notices(t.as_py()) for t in batch.column(1)]
            best = [max(x, key=lambda n: n["score"], default={"licence": None, "score": None}) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b["licence"] for b in best], pa.string()),
                 pa.array([b["score"] for b in best], pa.float64()), pa.array(found, kind)],
                [key, "licence", "score", "notices"],
            )

    return rows.mapInArrow(
        run,
        f"`{key}` {dict(rows.dtypes)[key]}, licence string, score double, "
        "notices array<struct<licence:string,score:double,from:long,to:long>>",
    )
