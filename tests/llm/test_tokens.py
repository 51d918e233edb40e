"""Token counts against the library's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import counts, exact, pieces

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts that mix white space, marks, letters and special strings
PARTS = [" ", "  ", "\n", "\t", ".", ",", "!", "'s", "a", "The", "È", "é", "́", " ", "　", "\x1c", "\x85",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "12", "½", "中文", "🙂", "can't", "\x00", "...", "İ", "Σ"]
rng = random.Random(5)
TEXTS = [None, "", " ", *("".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(3000)),
         *(" ".join(rng.choices(PARTS[8:12], k=30)) + rng.choice(PARTS) for _ in range(200)), "long word, " * 20000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    path = os.path.join(FOLDER, name)
    encoder = pieces.Encoder(open(path, encoding="utf-8").read())
    assert encoder.cuts
    ids, n = encoder.encode(pa.array(TEXTS, pa.string()))
    whole = Tokenizer.from_file(path)
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert n.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_counts_and_cache(spark, texts, scratch, monkeypatch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    docs = texts(TEXTS[:400])
    cache = f"{scratch}/cache"
    want = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS[:400])}
    for _ in range(2):
        got = counts.token_counts(docs, path, cache, normalise=exact.one_space).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() <= 400
    assert counts.token_counts(docs.limit(0), path, f"{scratch}/none").count() == 0
