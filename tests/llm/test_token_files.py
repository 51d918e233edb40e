"""Huffman codes and token files: optimal codes and exact round trips."""

from __future__ import annotations

import ctypes
import heapq
import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import huffman, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@pytest.mark.parametrize("n", [1, 2, 3, 50, 3000])
def test_codes(n):
    rng = np.random.default_rng(n)
    counts = np.zeros(2 * n + 1, np.int64)
    counts[rng.permutation(2 * n + 1)[:n]] = (1e6 / np.arange(1, n + 1) ** 1.3).astype(int) + 1
    free = huffman.code_lengths(counts, 30).astype(int)
    if n > 1:
        assert (free * counts).sum() == plain_cost(counts)
    lengths = huffman.code_lengths(counts, 12)
    assert lengths.max() <= 12 and (0.5 ** lengths[counts > 0]).sum() <= 1
    code = huffman.Code(lengths)
    for size in (0, 1, 255, 256, 257, 5000):
        ids = rng.choice(np.flatnonzero(counts), size)
        bits, checkpoints = code.encode(ids)
        assert code.decode(bits, checkpoints, size).tolist() == ids.tolist()


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_files_hold_every_id_in_key_order(spark, texts, scratch, block):
    rows = [None, "", "a", "A short text.", "same", "same", "ab, " * 3000, "été 中文 <|endoftext|>", *[f"row {i}" for i in range(60)]]
    docs = texts(rows, start=-3)
    token_files.write_token_files(docs, f"{scratch}/ids", TOKENIZER, end=2, block=block)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect())
    whole, start = Tokenizer.from_file(TOKENIZER), 0
    for i, (text, r) in enumerate(zip(rows, got, strict=True)):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.key, r.start, r.n_tokens) == (i - 3, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def own_megabytes():
    with open("/proc/self/status") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("RssAnon")) / 1e3


def test_tokenising_leaves_no_freed_memory_behind():
    with open(TOKENIZER, encoding="utf-8") as f:
        rules = f.read()
    texts = [" ".join(f"w{(i * 997 + k * 31) % 400_000:x}" for k in range(500)).encode() for i in range(3000)]
    docs = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(texts)], ["key", "text"])
    for _ in token_files._tokenised(token_files._packed([docs], np.array([0])), rules, 2, 1 << 20):
        pass
    left = own_megabytes()
    pa.default_memory_pool().release_unused()
    ctypes.CDLL(None).malloc_trim(0)
    assert left - own_megabytes() < 40


def test_empty_table(spark, texts, scratch):
    token_files.write_token_files(texts([]), f"{scratch}/ids", TOKENIZER, end=2)
    assert token_files.read_token_files(spark, f"{scratch}/ids").count() == 0


def test_many_empty_texts_are_quick(spark, scratch):
    docs = spark.range(200_000).selectExpr("id as doc_id", "'' as text").coalesce(1)
    began = time.monotonic()
    token_files.write_token_files(docs, f"{scratch}/ids", TOKENIZER, end=2)
    assert time.monotonic() - began < 60
    got = token_files.read_token_files(spark, f"{scratch}/ids").selectExpr("count(*)", "sum(n_tokens)", "count_if(start = key)").first()
    assert tuple(got) == (200_000, 200_000, 200_000)
