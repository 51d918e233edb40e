"""Divergence of sources against plain Python over all pairs and terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm.divergence import source_divergences


def brute(rows, in_docs, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    docs, langs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[A-Za-z\x80-\xff]+", text.encode())
        terms = [t.lower().decode() for t in terms]
        docs[lang].update(set(terms))
        langs[lang].update(terms)
        sources[lang, source].update(terms)
    out = []

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

    kept = {lang: [t for t, n in docs[lang].items() if n >= in_docs] for lang, _ in sources}
    p = {g: shares(counts, kept[g[0]]) for g, counts in sources.items()}
    q = {lang: shares(langs[lang], kept[lang]) for lang in kept}
    for (lang, source), own in p.items():
        pairs = [(-sum(abs(own[t] - other[t]) for t in own), name.encode())
                 for (lang_b, name), other in p.items() if lang_b == lang and name != source]
        terms = [(q[lang][t] - own[t], t.encode()) for t in own if sources[lang, source][t] and own[t] > q[lang][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize(("sources", "terms"), [(64, 8192), (2, 5)])
def test_equals_brute_force(spark, sources, terms):
    draw = random.Random(1)
    words = ["a", "A", "b2c", "dé", "日本", "x-y", "end.", "q", "rare", "zz"]
    rows = [(draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", "s3", "s4", "s5", None]),
             " ".join(draw.choices(words, range(10, 0, -1), k=draw.randrange(12)))) for _ in range(200)]
    rows += [("en", "none", None), ("en", "digits", "1 2 3"), ("fr", "alone", "few words"), ("fr", "other", ""), ("en", "s1", "a b " * 50_000)]
    rows += rows[:20]
    # an extra column has a name that the operator uses itself
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = source_divergences(docs, in_docs=6, top=3, sources=sources, terms=terms).collect()
    assert sorted(map(tuple, got)) == brute(rows, in_docs=6, top=3)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergences(docs).count() == 0
