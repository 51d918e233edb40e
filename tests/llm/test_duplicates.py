"""Exact and near duplicates against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import components, exact, simhash

ODD = [None, "", " ", "a", "a", "A", "a\t b", "a b", "a\n\nb", "a b", "é", "é", "x " * 5000, "x " * 5000]


def test_exact_groups(texts):
    norm = [re.sub(r"[ \t-\r]+", " ", t or "") for t in ODD]
    got = {r.doc_id: r for r in exact.exact_duplicates(texts(ODD)).collect()}
    assert len(got) == len(ODD)
    for i, t in enumerate(norm):
        same = [j for j, u in enumerate(norm) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), same[0] == i)
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_exact_keeps_colliding_digests_apart(texts):
    docs = texts(["ab", "cd", "ab", "e"])
    got = exact.exact_duplicates(docs, digest=lambda t: F.length(t).cast("string")).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 0, 1: 1, 2: 0, 3: 3}
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    links += [(900, x) for x in range(901, 950)] + [(5, 5)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    proper = [x for x in links if x[0] != x[1]]
    assert {r.node: r.root for r in got} == roots({n for x in proper for n in x}, proper)
    assert len(got) == len({r.node for r in got})


def by_hand(text, k=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))


@pytest.mark.parametrize("crowd", [4096, 3])
def test_near_fingerprints_link_all_within_two_bits(spark, crowd):
    rng = random.Random(crowd)
    fps = set()
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):
            fps.add(x)
            for b in rng.sample(range(64), rng.choice([1, 2, 3])):
                x ^= 1 << b
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    got = simhash.near_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp long"), crowd=crowd).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in got)
    assert roots(signed, [(r.a, r.b) for r in got]) == roots(signed, near)


@pytest.mark.parametrize("bits", [0, 1])
def test_smaller_distances(spark, bits):
    fps = [0, 1, 3, 7, 1 << 40]
    frame = spark.createDataFrame([(f,) for f in fps], "fp long")
    for crowd in (1, 100):
        got = simhash.near_fingerprints(frame, max_bits=bits, crowd=crowd).collect()
        near = [(a, b) for a, b in itertools.combinations(fps, 2) if (a ^ b).bit_count() <= bits]
        assert roots(fps, [(r.a, r.b) for r in got]) == roots(fps, near)


def test_near_duplicates(texts):
    base = "the quick brown fox jumps over the lazy dog again and again until night falls on the quiet field " * 12
    rows = [*ODD, base, base + "end", base.upper(), "one two three", "one  two\nthree"]
    fps = [by_hand(t) for t in rows]
    near = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if (fps[i] ^ fps[j]).bit_count() <= 2]
    want = roots(range(len(rows)), near)
    got = simhash.near_duplicates(texts(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{fps[i]:016x}", want[i]) for i in want}
    assert simhash.near_duplicates(texts(rows).limit(0)).count() == 0
