"""Sampled segmentations: exact round trips, repeatable draws, and the right proportions."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa

from eventide.llm import sampling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "\n", "▁", "a", "the", "È", "中文", "🙂", "\x00", "é", "word", ".", "①"]
rng = random.Random(2)
ROWS = [None, "", " ", "   ", "▁", *("".join(rng.choices(PARTS, k=rng.randrange(1, 30))) for _ in range(300)), "xy" * 30_000]


def test_round_trip_and_repeatable(spark, texts):
    one = sampling.encode_sampled(texts(ROWS), MODEL)
    got = {r.doc_id: r for r in sampling.decode(one, MODEL).collect()}
    assert [got[i].text for i in range(len(ROWS))] == [t or "" for t in ROWS]
    again = {r.doc_id: r["ids"] for r in sampling.encode_sampled(texts(ROWS).repartition(3), MODEL).collect()}
    assert again == {k: r["ids"] for k, r in got.items()}
    both = sampling.encode_sampled(texts(ROWS), MODEL, decoded=True).collect()
    assert {r.doc_id: (r["ids"], r.text) for r in both} == {k: (r["ids"], r.text) for k, r in got.items()}
    other = {r.doc_id: r["ids"] for r in sampling.encode_sampled(texts(ROWS), MODEL, seed=1).collect()}
    assert other != again
    assert sampling.decode(sampling.encode_sampled(texts([]), MODEL), MODEL).count() == 0


def test_draws_follow_the_weights():
    v = sampling.Vocabulary(open(MODEL, "rb").read())
    weight = {v.as_bytes[p].decode(): v.weight[n] for n, p in enumerate(v.piece) if p >= 0}

    def ways(text):
        if not text:
            yield (), 1.0
        for i in range(1, len(text) + 1):
            if text[:i] in weight:
                yield from (((text[:i], *rest), w * np.exp(weight[text[:i]])) for rest, w in ways(text[i:]))

    want = dict(ways(" other"))
    n, total = 100_000, sum(want.values())
    ids, bounds = sampling.encode_batch(v, pa.array(["other"] * n), np.arange(n))
    seen = {}
    for a, b in zip(bounds[:-1], bounds[1:]):
        way = tuple(v.as_bytes[i].decode() for i in ids[a:b])
        seen[way] = seen.get(way, 0) + 1
    assert set(seen) <= set(want) and len(seen) > 3
    assert all(abs(seen.get(way, 0) / n - w / total) < 0.01 for way, w in want.items())


def test_long_texts_without_spaces_are_drawn_alike_and_fast(monkeypatch):
    """Made-up letters; steps by numpy and by plain Python give the same pieces."""
    v = sampling.vocabulary(sampling._read(MODEL))
    draw = random.Random(8)
    say = lambda n: "".join(draw.choice("abcdeinorst é漢") for _ in range(n))
    texts = pa.array([say(draw.randint(0, 80)) for _ in range(60)] + [say(900).replace(" ", ""), ""])
    seeds = np.arange(len(texts), dtype=np.int64)
    got = []
    for few in (0, 32, 1 << 30):
        monkeypatch.setattr(sampling, "FEW", few)
        ids, bounds = sampling.encode_batch(v, texts, seeds)
        got.append((ids.tolist(), bounds.tolist()))
    assert got[0] == got[1] == got[2]
    monkeypatch.setattr(sampling, "FEW", 32)
    long = say(500_000).replace(" ", "")
    began = time.process_time()
    ids, _ = sampling.encode_batch(v, pa.array([long]), seeds[:1])
    assert v.decode(ids.tolist()).decode() == long
    assert time.process_time() - began < 12
