"""Sampled SentencePiece segmentations that can be repeated, and their decoding.

All segmentations of a text form a lattice of pieces. A pass forward sums the
weights of the ways to each character; a pass backward then draws pieces from
the end, each in proportion to the ways it stands for. No piece continues
across the start of a word, so each distinct word gets one lattice and every
occurrence draws from it. The draws depend on the row's key and the seed only.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventide.llm.pieces import cut_before, slices
from eventide.llm.tries import Trie

#: Characters that are encoded at a time.
HELD = 2 << 20
#: With fewer words (or edges) than this in a step, plain Python is faster than numpy; long texts without spaces end so.
FEW = 32
_SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) from 64-bit values."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ x >> np.uint64(31)) / 2.0**64 * (1 - 2**-30)


class Vocabulary:
    """A model's pieces as a tree of characters, their log weights and their bytes."""

    def __init__(self, model: bytes):
        p = SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        self.as_bytes = [p.id_to_piece(i).replace(_SPACE, " ").encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int64)
        plain = []
        for i in ids:
            if p.is_byte(i):
                value = int(p.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.as_bytes[i] = i, bytes([value])
            elif p.is_control(i) or p.is_unknown(i):
                self.as_bytes[i] = b""
            elif not p.is_unused(i) and _SPACE not in p.id_to_piece(i).lstrip(_SPACE):
                plain.append(i)
        score = np.array([p.get_score(i) for i in plain])
        if len(plain) and (score == np.round(score)).all():
            # merge ranks of a BPE model: weights fall with the rank, as word frequencies do
            score = -np.log(score.max() - score + 2)
        self.lowest = float(score.min(initial=0)) - 10
        pieces = [p.id_to_piece(i).replace(_SPACE, " ") for i in plain]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters, letter = np.unique(np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32), return_inverse=True)
        #: The number of each character that occurs in pieces, by which the trie steps; -1 for others.
        self.letter = np.full(0x110000, -1, np.int32)
        self.letter[letters] = np.arange(len(letters))
        sequences = np.full((len(pieces), 1 + size.max(initial=1)), -1, np.int64)
        sequences[:, 0] = 0
        row = np.repeat(np.arange(len(pieces)), size)
        sequences[row, 1 + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = letter
        self.trie = Trie(sequences, 1, max(1, len(letters)))
        self.piece = np.full(len(self.trie), -1)
        self.weight = np.zeros(len(self.trie))
        self.piece[self.trie.accepting], self.weight[self.trie.accepting] = plain, score

    def decode(self, ids: list[int]) -> bytes:
        """The text; encoding puts one space before it, which goes again."""
        return b"".join(map(self.as_bytes.__getitem__, ids))[1:]


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _order(numbers: np.ndarray) -> np.ndarray:
    """A stable order of numbers below 2^31, each sorted together with its place."""
    return np.sort(numbers << 32 | np.arange(len(numbers))) & 0xFFFFFFFF


class Lattices:
    """The lattices of some words. Node ``first[w] + i`` stands before character i of word w."""

    def __init__(self, v: Vocabulary, words: list[str]):
        size = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.last = np.cumsum(size + 1) - 1
        self.first = self.last - size
        word = np.repeat(np.arange(len(words)), size)
        node = np.arange(len(chars)) + word
        left = self.last[word] - node  # characters up to the word's end
        start, end, piece, weight = [], [], [], []
        letter = v.letter[chars]
        at, state, step = np.arange(len(chars)), v.trie.step(np.zeros(len(chars), np.int64), letter), 1
        while len(at):
            alive = state >= 0
            if step == 1:
                # characters without a piece are spelt in bytes, marked by -1 - character
                bare = ~alive
                bare[alive] = v.piece[state[alive]] < 0
                start.append(node[bare])
                end.append(node[bare] + 1)
                piece.append(-1 - chars[bare])
                weight.append(np.full(bare.sum(), v.lowest))
            at, state = at[alive], state[alive]
            full = v.piece[state] >= 0
            start.append(node[at[full]])
            end.append(node[at[full]] + step)
            piece.append(v.piece[state[full]])
            weight.append(v.weight[state[full]])
            more = left[at] > step
            at, state = at[more], state[more]
            state = v.trie.step(state, letter[at + step])
            step += 1
        start, end, piece, weight = map(np.concatenate, (start, end, piece, weight))
        order = _order(end)
        self.start, end, self.piece, weight = start[order], end[order], piece[order], weight[order]
        # forward: all words at once, one character at a time
        ways = np.zeros(len(chars) + len(words))
        offset = end - np.repeat(self.first, size + 1)[end]
        order = _order(offset)
        bounds = np.searchsorted(offset[order], np.arange(1, int(size.max(initial=0)) + 2))
        done = 0
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a < FEW:
                break
            own, done = order[a:b], b
            to = end[own]
            new = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            ways[to[new]] = np.logaddexp.reduceat(ways[self.start[own]] + weight[own], new)
        rest, sums, previous = order[done:], memoryview(ways), -1
        for a, to, w in zip(memoryview(self.start[rest]), memoryview(end[rest]), memoryview(weight[rest])):
            new = sums[a] + w
            if to == previous:
                old = sums[to]
                new = max(old, new) + math.log1p(math.exp(-abs(old - new)))
            sums[to], previous = new, to
        share = np.exp(ways[self.start] + weight - ways[end])
        total = np.cumsum(share)
        new = np.flatnonzero(np.r_[True, end[1:] != end[:-1]]) if len(end) else np.empty(0, np.int64)
        before = np.repeat((total - share)[new], np.diff(np.r_[new, len(end)]))
        self.upto = end + np.minimum(total - before, 1)
        self.upto[np.r_[new[1:], len(end)][: len(new)] - 1] = end[new] + 1
        #: The first edge into each node; the others follow.
        self.into = np.zeros(len(ways), np.int64)
        self.into[end[new]] = new

    def _drawn(self, node: int, first: int, seed: np.uint64, step: int) -> np.ndarray:
        """The edges of one occurrence from a node back to the word's start."""
        chance = memoryview(_mixed(seed + np.arange(step, step + node - first, dtype=np.uint64) * _STEP))
        into, upto, start, edges = memoryview(self.into), memoryview(self.upto), memoryview(self.start), array("q")
        while node > first:
            edge, drawn = into[node], node + chance[len(edges)]
            while upto[edge] <= drawn:
                edge += 1
            edges.append(edge)
            node = start[edge]
        return np.array(edges, np.int64)

    def draw(self, word: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each occurrence of a word, joined in text order, and how many each has."""
        node, who, edges, owners = self.last[word], np.arange(len(word)), [], []
        n, step = np.zeros(len(word), np.int64), 0
        going = node > self.first[word]
        node, who = node[going], who[going]
        while len(who) and len(who) >= FEW:
            u = _mixed(seed[who] + np.array([step], np.uint64) * _STEP)
            drawn, edge = node + u, self.into[node]
            low = np.flatnonzero(self.upto[edge] <= drawn)
            while len(low):
                edge[low] += 1
                low = low[self.upto[edge[low]] <= drawn[low]]
            edges.append(edge)
            owners.append(who)
            n[who] += 1
            node, step = self.start[edge], step + 1
            going = node > self.first[word[who]]
            node, who = node[going], who[going]
        tails = [self._drawn(at, int(self.first[word[w]]), seed[w], step) for at, w in zip(node.tolist(), who)]
        n[who] += np.fromiter(map(len, tails), np.int64, len(tails))
        out, ends = np.zeros(n.sum(), np.int64), np.cumsum(n)
        for w, tail in zip(who, tails):
            out[ends[w] - n[w] : ends[w] - step] = self.piece[tail[::-1]]
        for i, (edge, who) in enumerate(zip(edges, owners)):
            out[ends[who] - 1 - i] = self.piece[edge]
        return out, n


def _starts_word(data: np.ndarray) -> np.ndarray:
    """Spaces that follow something else."""
    space = data == ord(" ")
    space[1:] &= ~space[:-1]
    return space


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words with the spaces before them, the words of all texts, and each text's first."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    pieces, first = cut_before(spaced, _starts_word)
    found = pieces.dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy().astype(np.int64), first


def encode_batch(v: Vocabulary, texts: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts joined, and where each text's ids start and end."""
    words, which, first = _words(texts)
    place = np.arange(len(which)) - np.repeat(first[:-1], np.diff(first))
    seed = np.repeat(seeds.view(np.uint64), np.diff(first)) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    ids, n = Lattices(v, words).draw(which, _mixed(seed).view(np.uint64))
    bare = np.flatnonzero(ids < 0)
    size = np.ones(len(ids), np.int64)
    spelt = [v.byte_ids[list(chr(-1 - c).encode())] for c in ids[bare].tolist()]
    size[bare] = [len(s) for s in spelt]
    ends = np.r_[0, np.cumsum(size)]
    ids = np.repeat(ids, size)
    if len(bare):
        ids[ids < 0] = np.concatenate(spelt)
    return ids.astype(np.int32), ends[np.r_[0, np.cumsum(n)]][first]


def _read(model: str) -> bytes:
    with open(model, "rb") as f:
        return f.read()


def encode_sampled(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", seed: int = 0, decoded: bool = False) -> DataFrame:
    """``key, ids``: one sampled segmentation of every text, the same in every run.

    With ``decoded``, ``text`` follows: what the ids decode to, in the same pass.

    ``model`` is the path of a SentencePiece model with byte pieces, which the
    driver reads. Null and empty texts have no ids; rows that repeat a key and
    a text get the same ids. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read(model))
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(shared.value)
        for batch in batches:
            for a, b in slices(batch.column(1), HELD):
                ids, bounds = encode_batch(v, batch.column(1)[a:b], batch.column(2)[a:b].to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                out = {key: batch.column(0)[a:b], "ids": lists}
                if decoded:
                    texts = [v.decode(ids[x:y].tolist()).decode() for x, y in zip(bounds[:-1], bounds[1:])]
                    out["text"] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    schema = f"`{key}` {dict(rows.dtypes)[key]}, ids array<int>"
    return rows.mapInArrow(run, schema + (", text string" if decoded else ""))


def decode(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, ids, text``: the exact text of every row's ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(_read(model))
    rows = encoded.select(F.col(key), F.col(ids).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = [v.decode(x.values.to_numpy().tolist() if x.is_valid else []).decode() for x in some.column(1)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [key, "ids", "text"])

    return rows.mapInArrow(run, f"`{key}` {dict(rows.dtypes)[key]}, ids array<int>, text string")
