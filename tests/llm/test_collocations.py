"""Collocations against a version that counts every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.collocations import _exact_score, collocations
from eventide.llm.tries import Trie


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute(rows, support, top, longest=4, covered=80):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", _lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    f[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        rows = []
        for p, a in candidates.items():
            inside = (q for q, b in candidates.items() if len(q) > len(p) and 100 * b >= covered * a
                      and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if next(inside, None):
                continue
            cuts = [(floor(Fraction(2_000_000 * a, counts[p[:k]] + counts[p[k:]])), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(3)
    words = ["the", "The", "old", "dog", "ran", "ran,", "home.", "ö", "日本", "a\x01b", "x;y", "\xa0", "end\n"]
    rows = [(draw.choice(["en", "fr", None, "und", ""]), draw.choice([" ", "  ", "\t"]).join(draw.choices(words, range(13, 0, -1), k=draw.randrange(40))))
            for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, " \t\n"), ("fr", "the old " * 20_000)] + rows[:5]


@pytest.mark.parametrize("block", [1 << 19, 40])
def test_equals_brute_force(spark, made_up, block):
    # an extra column has a name that the operator uses itself
    docs = spark.createDataFrame([(*r, "x") for r in made_up], "lang string, text string, phrase string")
    got = collocations(docs, support=4, top=30, block=block)
    assert sorted(map(tuple, got.collect())) == brute(made_up, support=4, top=30)


def test_more_tries_take_no_more_passes_over_the_texts(spark, made_up):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = spark.createDataFrame(made_up, "lang string, text string").mapInArrow(counted, "lang string, text string")
    collocations(docs, support=4, top=30, block=100).collect()
    assert read.value == 3 * len(made_up)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0


def test_scores_beyond_64_bits(spark):
    row = spark.sql("select 9000000000000000000L a, 9100000000000000000L l, 9200000000000000000L r")
    assert row.select(_exact_score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 18 * 10**24 // (183 * 10**17)


def test_trie_knows_its_sequences_only():
    draw = np.random.default_rng(0)
    length = draw.integers(1, 4, 3000)
    rows = np.where(np.arange(3) < length[:, None], draw.zipf(1.5, (3000, 3)) % 50, -1)
    sequences = np.unique(np.c_[draw.integers(0, 2, 3000), rows], axis=0)
    trie = Trie(sequences, 2, 50)
    prefixes = {tuple(s[: i + 1]) for s in sequences.tolist() for i in range(1, 4) if s[i] >= 0}
    tried = np.c_[draw.integers(0, 2, 5000), draw.integers(0, 50, (5000, 2))]
    first = trie.step(tried[:, 0], tried[:, 1])
    assert [s >= 0 for s in first] == [(a, b) in prefixes for a, b, _ in tried.tolist()]
    known = first >= 0
    second = trie.step(first[known], tried[known, 2])
    assert [s >= 0 for s in second] == [tuple(t) in prefixes for t in tried[known].tolist()]
    assert len(set(trie.accepting)) == len(sequences)
