"""Rows that repeat, share a key or have none: each gets the result of its own text."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import counts, exact, licences, sampling, simhash, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts
SAID, NOTICE = "one two three four", "Released under the MIT license"
ROWS = [(1, SAID), (1, SAID), (1, NOTICE), (None, SAID), (None, None), (None, None), (2, ""), (3, SAID), (None, "only here, without a key")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)


def _smallest(same):
    """The smallest key of the rows whose text is equal; none where all lack one."""
    return min((k for k, t in ROWS if (t or "") == same and k is not None), default=None)


def test_token_counts(docs, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    want = Counter((k, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for k, t in ROWS)
    assert Counter(map(tuple, counts.token_counts(docs, path, f"{scratch}/cache").collect())) == want


def test_licences(docs):
    got = licences.licence_notices(docs).select("doc_id", "licence").collect()
    assert Counter(map(tuple, got)) == Counter((k, "MIT" if t == NOTICE else None) for k, t in ROWS)


def test_exact_copies(docs):
    same = Counter(t or "" for _, t in ROWS)
    want = Counter((k, _smallest(t or ""), same[t or ""], k == _smallest(t or "")) for k, t in ROWS)
    got = exact.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, got)) == want


def test_near_copies(docs):
    want = Counter((k, f"{simhash.fingerprint((t or '').encode()):016x}", _smallest(t or "")) for k, t in ROWS)
    got = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, got)) == want


def test_sampled_pieces(docs):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    got = sampling.encode_sampled(docs, model, decoded=True).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((k, t or "") for k, t in ROWS)
    # a repeated row is cut alike
    assert len({tuple(r["ids"]) for r in got if (r.doc_id, r.text) == ROWS[0]}) == 1


def test_token_files(spark, docs, scratch):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path, end=2)
    got = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    ids = lambda t: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert Counter((r.key, zlib.crc32(r.ids)) for r in got) == Counter((k, zlib.crc32(ids(t))) for k, t in ROWS)
    # the texts lie one after the other, in the order of their keys
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    keys = [r.key for r in got if r.key is not None]
    assert keys == sorted(keys)
