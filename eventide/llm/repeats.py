"""Removal of byte strings that occur earlier in a corpus, by suffix arrays.

Each string of ``length`` bytes belongs to the anchor with the smallest hash
among the short strings inside it, so equal strings have equal anchors and a
shard of anchors can be searched alone. Neighbouring strings with one anchor
form a segment. Equal segments are settled by their first copy; where an anchor
has different segments, these are sorted in a suffix array, and common prefixes
of ``length`` bytes show the strings they share.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written
from eventide.llm.suffixes import permuted_common_prefixes, suffix_array

LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 40
#: Bytes of documents that are cut at a time.
HELD = 1 << 20
#: Bytes of segments in a suffix array, and of one anchor's segments at most.
SHARD = 1 << 21
_PLACE_BITS = 28
_BASE = 0x5851F42D4C957F2D
_SEGMENT = "anchor long, segment long, doc long, start long, size long"
_NAMES = ["anchor", "segment", "doc", "start", "size"]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


class _Hashes:
    """Hashes of any substring of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(HELD * 2)
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def _segments(data: np.ndarray, whole: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, start and size of each segment; ``whole`` says where a string may start."""
    hashes = _Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    least = anchors >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | at.astype(np.uint64)
    span, wide = length - ANCHOR + 1, 1
    while wide * 2 <= span:
        least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
    if wide < span:
        least = np.minimum(least[: wide - span], least[span - wide :])
    place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(whole[: len(place)])
    place = place[starts]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(starts) > 1)]) if len(starts) else starts
    first, last = starts[new], starts[np.r_[new[1:], len(starts)][: len(new)] - 1]
    end = last + length
    return anchors[place[new]].view(np.int64), hashes.of(first, end).view(np.int64), first, end - first


def _version(text: bytes) -> int:
    """Added to every place in a text, so that different texts with one key keep their places apart."""
    return zlib.crc32(text) >> 1 << 32


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments of all documents; long ones in parts that overlap by less than a string."""

    def joined(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
        size = np.array([len(p) for _, _, p in parts])
        ends = np.cumsum(size)
        left = np.repeat(ends, size) - np.arange(len(data))
        anchor, segment, first, n = _segments(data, left >= length, length)
        part = np.searchsorted(ends, first, "right")
        doc = np.array([d for d, _, _ in parts], np.int64)[part]
        start = first - (ends - size)[part] + np.array([o for _, o, _ in parts], np.int64)[part]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, segment, doc, start, n)], _NAMES)

    parts, held = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            own = _version(text) if len(text) >= length else 0
            for at in range(0, len(text) - length + 1, HELD - length + 1):
                parts.append((doc, own + at, text[at : at + HELD]))
                held += len(parts[-1][2])
                if held >= HELD:
                    yield joined(parts)
                    parts, held = [], 0
    if parts:
        yield joined(parts)


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments that repeat an earlier one, with no anchor; and the first copies where an anchor has several.

    Rows come sorted by anchor, segment, document and start.
    """
    last = None  # the first copy of the segment that the rows so far ended in, and whether its anchor had another

    def out(rows: np.ndarray, keep: bool) -> pa.RecordBatch:
        anchor = pa.array(rows[0]) if keep else pa.nulls(rows.shape[1], pa.int64())
        return pa.RecordBatch.from_arrays([anchor, *(pa.array(r) for r in rows[2:])], ["anchor", "doc", "start", "size"])

    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        several = False
        if last is not None:
            rows, several = np.column_stack([last[0], rows]), last[1]
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
        first = np.flatnonzero(new)
        own = first[np.cumsum(new) - 1]
        yield out(rows[:, (rows[2] != rows[2, own]) | (rows[3] != rows[3, own])], False)
        copies = rows[:, first]
        same = copies[0, 1:] == copies[0, :-1]
        shared = np.r_[several, same] | np.r_[same, False]
        yield out(copies[:, :-1][:, shared[:-1]], True)
        last = copies[:, -1], bool(shared[-1])
    if last is not None and last[1]:
        yield out(last[0][:, None], True)


def _shared(segments: list[tuple[int, int, bytes]], length: int) -> list[np.ndarray]:
    """Document, start and size of the runs of strings that occur earlier in other segments."""
    # a mark and its number end each segment, so that suffixes soon differ beyond it
    data = b"".join(t + b"\0" + i.to_bytes(4) for i, (_, _, t) in enumerate(segments))
    data = np.frombuffer(data, np.uint8).astype(np.int64) + 1
    size = np.array([len(t) + 5 for _, _, t in segments])
    ends = np.cumsum(size)
    data[ends - 5] = 0
    sa = suffix_array(data, length)
    alike = permuted_common_prefixes(data, sa, length)[sa] >= length
    group = np.cumsum(~alike)
    part = np.searchsorted(ends, sa, "right")
    whole = ends[part] - 5 - sa >= length
    sa, group, part = sa[whole], group[whole], part[whole]
    doc = np.array([d for d, _, _ in segments], np.int64)[part]
    start = np.array([s for _, s, _ in segments], np.int64)[part] + sa - (ends - size)[part]
    order = np.lexsort((start, doc, group))
    doc, start, group = doc[order], start[order], group[order]
    new = np.r_[True, group[1:] != group[:-1]]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[first]) | (start != start[first])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (np.diff(start) > 1)]) if len(doc) else np.empty(0, np.int64)
    last = np.r_[new[1:], len(doc)][: len(new)] - 1
    return [doc[new], start[new], start[last] + length - start[new]]


def _compared(batches: Iterator[pa.RecordBatch], length: int, shard: int) -> Iterator[pa.RecordBatch]:
    """Search the segments of whole anchors together; those of crowded anchors leave as single strings."""

    def found(rows: list) -> pa.RecordBatch:
        doc, start, size = _shared(rows, length)
        none = pa.nulls(len(doc), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, pa.array(doc), pa.array(start), pa.array(size)], _NAMES)

    def strings(rows: list) -> Iterator[pa.RecordBatch]:
        for doc, start, text in rows:
            at = np.arange(len(text) - length + 1)
            own = _Hashes(np.frombuffer(text, np.uint8)).of(at, at + length)
            again = _mix(own ^ _Hashes(np.frombuffer(text[::-1], np.uint8)).of(len(text) - length - at, len(text) - at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), pa.array(again.view(np.int64)), pa.array(np.full(len(at), doc)),
                 pa.array(at + start), pa.array(np.full(len(at), length))], _NAMES)

    ready, ready_size, group, group_size, anchor, crowded = [], 0, [], 0, None, False
    for batch in batches:
        for a, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
            if a != anchor:
                if ready_size + group_size > shard:
                    yield found(ready)
                    ready, ready_size = [], 0
                ready, ready_size = ready + group, ready_size + group_size
                group, group_size, anchor, crowded = [], 0, a, False
            group.append((doc, start, text))
            group_size += len(text)
            if crowded or group_size > shard:
                yield from strings(group)
                group, group_size, crowded = [], 0, True
    if ready_size + group_size > shard:
        yield found(ready)
        ready = []
    if ready or group:
        yield found(ready + group)


def _own(text: bytes, spans: list[dict]) -> list[dict]:
    """The spans of this text, of all that belong to its key, with places from 0."""
    version = _version(text) if spans else 0
    return [s | {"start": s["start"] - version} for s in spans if s["start"] >> 32 == version >> 32]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            text, runs = expand(text.as_py()), []
            for s in sorted((x["start"], x["start"] + x["size"]) for x in _own(text, spans.as_py() or [])):
                if runs and s[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], s[1])
                else:
                    runs.append(list(s))
            digest, at = hashlib.sha256(), 0
            for a, b in [*runs, (len(text), 0)]:
                digest.update(text[at:a])
                at = b
            out.append((doc, len(text), sum(b - a for a, b in runs), len(runs), digest.hexdigest(), [{"from": a, "to": b} for a, b in runs]))
        span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), span]
        names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(1).compress
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([squeeze(t.as_py()) for t in batch.column(1)], pa.binary())], ["doc", "text"])


def earlier_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept_sha256, removed`` for every row.

    ``removed`` are the runs of bytes covered by strings of ``length`` bytes
    that also start earlier: in a row with a smaller key, or before in the same
    text. Different texts with one key follow each other by checksum. The digest is
    that of the other bytes. Strings never cross documents.

    Keys are integers; a row without one is returned whole and not compared.
    Rows that repeat a key and text are one document and are returned alike.
    Null counts as empty, and other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    cut = rows.where("doc is not null").mapInArrow(lambda b: _cut(b, length), _SEGMENT)

    def settled(segments: DataFrame) -> DataFrame:
        in_order = segments.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc", "start")
        return in_order.mapInArrow(_later_copies, "anchor long, doc long, start long, size long")

    first = written(settled(cut), "copies")
    packed = rows.mapInArrow(_packed, "doc long, text binary")
    wanted = first.where("anchor is not null").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("all"))

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, text, segments in zip(*batch.columns):
                whole, doc = expand(text.as_py()), doc.as_py()
                version = _version(whole)
                own = [(s["anchor"], doc, version + s["start"], whole[s["start"] : s["start"] + s["size"]]) for s in _own(whole, segments.as_py())]
                if not own:
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*own)], ["anchor", "doc", "start", "text"])

    texts = packed.join(wanted, "doc").select("doc", "text", "all").mapInArrow(taken, "anchor long, doc long, start long, text binary")
    compared = written(
        texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _compared(b, length, shard), _SEGMENT),
        "shared",
    )
    crowded = settled(compared.where("anchor is not null"))
    spans = first.where("anchor is null").union(crowded.where("anchor is null")).select("doc", "start", "size").union(
        compared.where("anchor is null").select("doc", "start", "size")
    )
    removed = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    done = packed.join(removed, "doc", "left").select("doc", "text", "spans").mapInArrow(
        _kept, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<from:long,to:long>>"
    )
    return done.withColumnRenamed("doc", key)
