"""Benchmark passages inside documents, found by a prefix-filtered containment join.

Every item is cut into windows of consecutive words. A document contains a
window exactly if it has all of the window's shingles in place, so one shingle
is a sufficient prefix: the rarest by its count over all documents. Documents
are joined on these prefixes; the prefix's place in the window and the lengths
bound where the window could lie, and the words there are then compared.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written

WINDOW = 13
SHINGLE = 5
#: Text of items that are joined at a time; larger benchmarks take several passes. Indexing it takes about 45 times as much memory.
BLOCK_BYTES = 8 << 20
#: Words of documents that are held at a time.
HELD_BYTES = 2 << 20

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _shingle_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(ids) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _STEP + ids[i : i + n]
    return out


def _run_numbers(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number for each run of words, the same for equal runs only."""
    out = np.zeros(len(start), np.int64)
    # rank tells apart the runs of ``span`` words from each place; two of them cover up to twice as many
    rank, span, used = ids.astype(np.int64), 1, 0
    for size in range(1, int(length.max(initial=0)) + 1):
        if size == 2 * span:
            rank = np.unique(rank[:-span] * (rank.max() + 1) + rank[span:], return_inverse=True)[1]
            span = size
        at = np.flatnonzero(length == size)
        if len(at):
            both = rank[start[at]] * (rank.max() + 1) + rank[start[at] + size - span]
            known, number = np.unique(both, return_inverse=True)
            out[at] = used + number
            used += len(known)
    return out


class Windows:
    """The distinct windows of a block of items, as places in the joined words of the items."""

    def __init__(self, items: list[str], texts: Iterable[bytes], window: int, shingle: int):
        self.vocabulary: dict[bytes, int] = {}
        ids, sizes = array("I"), array("q")
        for text in texts:
            before = len(ids)
            ids.extend(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text))
            sizes.append(len(ids) - before)
        self.items, self.ids, size = items, np.array(ids, np.uint32), np.array(sizes, np.int64)

        n = np.where(size > 0, np.maximum(1, size - window + 1), 0)
        owner = np.repeat(np.arange(len(size)), n)
        start = np.arange(n.sum()) + np.repeat(np.cumsum(size) - size - np.cumsum(n) + n, n)
        length = np.minimum(size, window)[owner]
        _, first, number = np.unique(_run_numbers(self.ids, start, length), return_index=True, return_inverse=True)
        self.starts, self.lengths = start[first], length[first]
        #: Items of window i: ``owners[owned[i]:owned[i + 1]]``.
        of, self.owners = np.divmod(np.unique(number * max(1, len(size)) + owner), max(1, len(size)))
        self.owned = np.searchsorted(of, np.arange(len(first) + 1))

        sizes = np.minimum(self.lengths, shingle)
        #: Per shingle length, its windows and the sorted hashes of their shingles.
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(sizes).tolist():
            rows, hashes = np.flatnonzero(sizes == size), _shingle_hashes(self.ids, size)
            inside = np.zeros(len(hashes), bool)
            for place in range(int(self.lengths[rows].max()) - size + 1):
                inside[self.starts[rows[self.lengths[rows] - size >= place]] + place] = True
            self.by_size[size] = rows, np.unique(hashes[inside])

    def items_of(self, window: int) -> list[str]:
        return [self.items[i] for i in self.owners[self.owned[window] : self.owned[window + 1]]]

    def prefixes(self, counts: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per shingle length: the rarest shingle of each window, sorted, with window and place."""
        out = {}
        for size, (rows, known) in self.by_size.items():
            hashes, start, last = _shingle_hashes(self.ids, size), self.starts[rows], self.lengths[rows] - size
            n = counts[size][np.searchsorted(known, hashes).clip(max=len(known) - 1)]
            place, fewest = np.zeros(len(rows), np.int64), n[start]
            for i in range(1, int(last.max()) + 1):
                here = n[start + np.minimum(i, last)]
                rarer = here < fewest
                place[rarer], fewest[rarer] = i, here[rarer]
            prefix = hashes[start + place]
            order = np.argsort(prefix, kind="stable")
            out[size] = prefix[order], rows[order], place[order]
        return out


def _held(batch: pa.RecordBatch, vocabulary: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some documents at a time: index of the first, their word ids joined, words per document."""
    first, words, lengths, held = 0, [], [], 0

    def joined():
        ids = np.fromiter((vocabulary.get(w, 0) for w in words), np.uint64, len(words))
        return first, ids, np.array(lengths, np.int64)

    for i, text in enumerate(batch.column(1)):
        own = words_of(text.as_py())
        words += own
        lengths.append(len(own))
        held += len(own) * 6
        if held > HELD_BYTES:
            yield joined()
            first, words, lengths, held = i + 1, [], [], 0
    if lengths:
        yield joined()


def _count(batches: Iterator[pa.RecordBatch], windows) -> Iterator[pa.RecordBatch]:
    shingles = {size: known for size, (_, known) in windows.value.by_size.items()}
    totals = {size: np.zeros(len(known), np.int64) for size, known in shingles.items()}
    for batch in batches:
        for _, ids, _ in _held(batch, windows.value.vocabulary):
            for size, known in shingles.items():
                found = _shingle_hashes(ids, size)
                at = np.searchsorted(known, found).clip(max=len(known) - 1)
                totals[size] += np.bincount(at[known[at] == found], minlength=len(known))
    for size, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(seen), size, np.int64)), pa.array(seen), pa.array(total[seen])], ["size", "shingle", "n"]
        )


def _occurrences(ids: np.ndarray, doc: np.ndarray, windows: Windows, prefixes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Start and window of every occurrence in joined documents."""
    starts, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size, (prefix, window, place) in prefixes.items():
        hashes = _shingle_hashes(ids, size)
        if not len(hashes):
            continue
        near = np.searchsorted(prefix, hashes).clip(max=len(prefix) - 1)
        at = np.flatnonzero(prefix[near] == hashes)
        low = near[at]
        n = np.searchsorted(prefix, hashes[at], "right") - low
        pair = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        start, w = np.repeat(at, n) - place[pair], window[pair]
        end = start + windows.lengths[w]
        fits = (start >= 0) & (end <= len(ids))
        start, w, end = start[fits], w[fits], end[fits]
        fits = doc[start] == doc[end - 1]
        start, w = start[fits], w[fits]
        for i in range(int(windows.lengths.max())):
            inside = np.minimum(i, windows.lengths[w] - 1)
            same = ids[start + inside] == windows.ids[windows.starts[w] + inside]
            start, w = start[same], w[same]
        starts.append(start)
        found.append(w)
    return np.concatenate(starts), np.concatenate(found)


def _scan(batches: Iterator[pa.RecordBatch], windows, prefixes) -> Iterator[pa.RecordBatch]:
    index = windows.value
    span = pa.struct([("from", pa.int64()), ("to", pa.int64())])
    for batch in batches:
        n_words, spans, items = [], [], []
        for _, ids, lengths in _held(batch, index.vocabulary):
            doc = np.repeat(np.arange(len(lengths)), lengths)
            start, window = _occurrences(ids, doc, index, prefixes.value)
            own_spans: list[list] = [[] for _ in lengths]
            own_items: list[set] = [set() for _ in lengths]
            first = np.r_[0, np.cumsum(lengths)]
            for d, a, w in sorted(set(zip(doc[start].tolist(), start.tolist(), window.tolist()))):
                a, b = a - int(first[d]), a - int(first[d]) + int(index.lengths[w])
                if own_spans[d] and a <= own_spans[d][-1]["to"]:
                    own_spans[d][-1]["to"] = max(b, own_spans[d][-1]["to"])
                else:
                    own_spans[d].append({"from": a, "to": b})
                own_items[d].update(index.items_of(w))
            n_words += lengths.tolist()
            spans += own_spans
            items += [sorted(x) for x in own_items]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
            ["id", "n_words", "spans", "items"],
        )


def covered(spans: str) -> Column:
    """Words inside any of the spans, which may overlap."""
    return F.expr(
        f"aggregate(array_sort({spans}), named_struct('n', 0L, 'end', 0L), (a, s) -> named_struct("
        "'n', a.n + greatest(0L, s.to - greatest(a.end, s.from)), 'end', greatest(a.end, s.to)), a -> a.n)"
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``key, n_words, n_hit, spans, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive
    words of an item; an item of fewer words is one window. ``spans`` are the
    hit runs of words, ``items`` the items (as strings) with such windows. Null
    and empty texts have no words; items without words or without an id match
    nothing. Rows that repeat a key or have none are returned as often as they
    occur, each with its own spans. Only the named columns are read.

    The benchmark is read in blocks of ``block_bytes`` of text at most (by hash
    of the item), so what each task holds does not grow with it. With several
    blocks, the rows are numbered and written first, and what the blocks find
    is merged by that number.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    items = items.where("item is not null and text is not null")
    n_blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes) or 1
    if n_blocks > 1:
        numbered = F.struct(F.monotonically_increasing_id().alias("row"), "id")
        rows = written(rows.select(numbered.alias("id"), "text"), "benchmark-overlap")
    context, id_type = docs.sparkSession.sparkContext, dict(rows.dtypes)["id"]
    found = []
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).toArrow()
        bodies = (body.as_py() for body in own.column("text"))
        windows = context.broadcast(Windows(own.column("item").to_pylist(), bodies, window, shingle))
        found_shingles = (
            rows.mapInArrow(lambda batches, w=windows: _count(batches, w), "size long, shingle long, n long")
            .groupBy("size", "shingle").agg(F.sum("n").alias("n")).toArrow()
        )
        size, at, n = (c.to_numpy() for c in found_shingles.columns)
        counts = {s: np.zeros(len(known), np.int64) for s, (_, known) in windows.value.by_size.items()}
        for s, total in counts.items():
            total[at[size == s]] = n[size == s]
        prefixes = context.broadcast(windows.value.prefixes(counts))
        found.append(rows.mapInArrow(
            lambda batches, w=windows, p=prefixes: _scan(batches, w, p),
            f"id {id_type}, n_words long, spans array<struct<from:long,to:long>>, items array<string>",
        ))
    out = found[0]
    if n_blocks > 1:
        for more in found[1:]:
            out = out.union(more)
        out = out.groupBy("id.row").agg(
            F.first("id.id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return out.select(F.col("id").alias(key), "n_words", covered("spans").alias("n_hit"), "spans", "items")
