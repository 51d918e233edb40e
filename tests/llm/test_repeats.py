"""Suffix arrays and repeated strings against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from eventide.llm import repeats, suffixes


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_arrays(letters, monkeypatch):
    monkeypatch.setattr(suffixes, "SHORT", 1)
    rng = np.random.default_rng(letters)
    for n in (0, 1, 2, 3, 10, 100, 3000):
        s = rng.integers(0, letters, n)
        s[n // 2 :] = s[: n - n // 2]
        sa = suffixes.suffix_array(s)
        text = s.astype(">u2").tobytes()
        assert sa.tolist() == sorted(range(n), key=lambda i: text[2 * i :])
        same = suffixes.permuted_common_prefixes(s, sa, 50)
        for a, b in zip(sa[:-1].tolist(), sa[1:].tolist()):
            k = 0
            while k < 50 and max(a, b) + k < n and s[a + k] == s[b + k]:
                k += 1
            assert same[b] == k


@pytest.mark.parametrize("compared", [0, 1 << 20])
@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_order_by_first_characters(letters, compared, monkeypatch):
    monkeypatch.setattr(suffixes, "SHORT", 1)
    monkeypatch.setattr(suffixes, "SHORT_RANKS", compared)
    rng = np.random.default_rng(letters)
    for most in (1, 7, 40):
        s = np.tile(rng.integers(0, letters, 700), 4)
        s[rng.integers(0, len(s), 30)] = 0
        sa = suffixes.suffix_array(s, most)
        text = s.astype(">u2").tobytes()
        first = [text[2 * i : 2 * (i + most)] for i in sa.tolist()]
        assert first == sorted(first) and sorted(sa.tolist()) == list(range(len(s)))


def by_hand(rows, length):
    seen, out = set(), []
    for text in rows:
        data = (text or "").encode()
        hit = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                hit[i : i + length] = b"\1" * length
            seen.add(part)
        kept = bytes(c for c, h in zip(data, hit) if not h)
        runs = sum(h and not (i and hit[i - 1]) for i, h in enumerate(hit))
        out.append((len(data), sum(hit), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [1 << 19, 600])
def test_repeats(texts, monkeypatch, shard):
    rng = random.Random(4)
    say = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randrange(2, 8))) for _ in range(n))
    common, line = say(60), say(18)
    rows = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "a" * 500, "ab" * 300, common, common, common[1:-1]]
    for _ in range(40):
        a = rng.randrange(len(common) - 130)
        rows += [say(30) + common[a : a + rng.randrange(90, 300)] + say(20), f"{say(25)}\n{line}\n{say(25)}"]
    words = common.split()
    for i in range(0, 60, 4):
        rows.append(" ".join(words[:i] + ["new"] + words[i:]))
    rows += [rows[12] + rows[12], say(400) * 2]
    got = {r.doc_id: r for r in repeats.earlier_repeats(texts(rows), shard=shard).collect()}
    for i, want in enumerate(by_hand(rows, 100)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want, i
    assert repeats.earlier_repeats(texts([])).count() == 0


def test_texts_that_share_a_key(spark):
    draw = random.Random(8)
    said = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    common = said(80)
    texts = [(5, said(40) + common), (5, said(200)), (5, common + said(30)), (7, said(10) + common), (5, said(200)), (2, None)]
    texts.append(texts[1])
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.earlier_repeats(docs, length=50).collect())
    # different texts with one key follow each other by checksum, and a repeated row counts once
    order = sorted(set(texts), key=lambda r: (r[0], zlib.crc32((r[1] or "").encode()) >> 1))
    want = {row: (row[0], *found) for row, found in zip(order, by_hand([t for _, t in order], 50))}
    assert got == sorted(want[row] for row in texts)
