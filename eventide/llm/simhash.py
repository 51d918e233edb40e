"""Near duplicates by SimHash fingerprints, linked through covering-code anchors.

A fingerprint's two 31-bit halves are each compared near the codewords of the
perfect [31, 26] Hamming code, whose balls of radius 1 cover every value. Two
fingerprints that differ in at most 2 bits differ in at most 1 bit within one
of the halves; there, the one lies within 1 of its nearest codeword and the
other within 2, so both meet at that codeword (the anchor).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.storage import written

SEED = 42
MAX_BITS = 2
#: Anchors with more fingerprints than this are linked through shared neighbours.
CROWD = 4096

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256
_WEIGHTS = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
_HALF = np.int64((1 << 31) - 1)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash over word shingles: a bit is set if over half of the shingle hashes have it.

    Words are separated by ASCII white space and lower-cased in A-Z. Fewer words
    than a shingle count as one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, n)
    per_byte = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _BYTE).ravel(), minlength=2048).reshape(8, 256)
    return int(_WEIGHTS[(per_byte @ _BITS).ravel() * 2 > n].sum())


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key, fp`` (the 64 bits as a signed long) for every row; null text has no words."""
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], [key, "fp"])

    return rows.mapInArrow(run, f"`{key}` {dict(rows.dtypes)[key]}, fp long")


def _anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords within 2 bits of each 31-bit value, and which is the nearest (home)."""
    syndrome = np.zeros(len(half), np.int64)
    for i in range(1, 32):
        syndrome ^= np.where(half >> (i - 1) & 1, i, 0)
    flip = np.concatenate([[0], np.left_shift(np.int64(1), np.arange(31, dtype=np.int64))])
    i = np.arange(32)[None, :]
    j = i ^ syndrome[:, None]
    # i = 0 flips only bit j; i < j takes each pair of bits once
    ok = (i < j) | ((i == 0) & (j == 0))
    return np.where(ok, half[:, None] ^ flip[i] ^ flip[j], -1), ok & (i == 0)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_fps = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(all_fps), 20_000):
            fps = all_fps[at : at + 20_000]
            for side in (0, 1):
                words, home = _anchors(fps >> (31 * side) & _HALF)
                row, col = np.nonzero(words >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[row, col] * 2 + side), pa.array(fps[row]), pa.array(home[row, col])],
                    ["anchor", "fp", "home"],
                )


def _close(anchor: np.ndarray, fp: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one anchor within ``max_bits``, the first of them at home there; rows are sorted."""
    at, a, b = np.nonzero(home)[0], [], []
    step = 1
    while len(at := at[at + step < len(anchor)]) and len(at := at[anchor[at] == anchor[at + step]]):
        near = np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= max_bits
        a.append(fp[at[near]])
        b.append(fp[at[near] + step])
        step += 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Links inside each anchor; members of crowded anchors pass on with no partner."""

    def out(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
        return pa.RecordBatch.from_arrays([pa.array(a), other], ["a", "b"])

    def close(anchor, fp, home):
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.empty(0, int)
        sizes = np.diff(np.r_[starts, len(anchor)])
        many = np.repeat(sizes > crowd, sizes)
        if many.any():
            yield out(fp[many])
        yield out(*_close(anchor[~many], fp[~many], home[~many], max_bits))

    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
    full = None
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        if full is not None:
            rest = held[0] == full
            yield out(held[1][rest])
            held = [h[~rest] for h in held]
        if not len(held[0]):
            continue
        cut = np.searchsorted(held[0], held[0][-1])
        yield from close(*(h[:cut] for h in held))
        held = [h[cut:] for h in held]
        if len(held[0]) > crowd:
            full = held[0][-1]
            yield out(held[1])
            held = [h[:0] for h in held]
    yield from close(*held)


def near_fingerprints(fps: DataFrame, column: str = "fp", max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` (2 at most) of each other.

    Every distinct fingerprint goes to up to 32 anchors and is compared there.
    Anchors with over ``crowd`` fingerprints are not compared in one task:
    their members are grouped by the values one bit away from them, which two
    fingerprints share exactly if they differ in 2 bits at most.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    distinct = fps.select(F.col(column).alias("fp")).where("fp is not null").distinct()
    at_anchors = distinct.mapInArrow(_to_anchors, "anchor long, fp long, home boolean")
    found = written(
        at_anchors.repartition("anchor").sortWithinPartitions("anchor", "fp").mapInArrow(
            lambda batches: _links(batches, max_bits, crowd), "a long, b long"
        ),
        "near",
    )
    links = found.where("b is not null").distinct()
    flips = F.expr("concat(array(a), transform(sequence(0, 63), i -> a ^ shiftleft(1L, i)))")
    hub = {0: F.lit(None), 1: F.expr("if(array_contains(all, between), between, null)"), 2: F.array_min("all")}
    shared = (
        found.where("b is null").select("a").distinct()
        .select("a", F.explode(flips).alias("between"))
        .groupBy("between").agg(F.collect_set("a").alias("all"))
        .where("size(all) > 1")
        .select(hub[max_bits].alias("a"), F.explode("all").alias("b"))
        .where("a != b")
    )
    return links.union(shared).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest key that
    a chain of fingerprints within ``max_bits`` of each other reaches. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows
    are returned as often as they occur; other columns are not read.
    """
    fps = written(fingerprints(docs, key, text, shingle), "fingerprints")
    roots = components(near_fingerprints(fps, "fp", max_bits))
    smallest = fps.groupBy("fp").agg(F.min(key).alias("first_id"))
    classes = smallest.join(roots, smallest.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    ids = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(ids, "root").select("fp", "component_id")
    return fps.join(named, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
