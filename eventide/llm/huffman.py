"""Canonical length-limited Huffman codes over token ids, for numpy arrays."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints of a block.
EVERY = 256


def code_lengths(counts: np.ndarray, limit: int = 18) -> np.ndarray:
    """Code length per id (0 for ids that don't occur) of an optimal code of ``limit`` bits at most.

    Package-merge: in each round, the two cheapest items are packed together
    and merged with the ids themselves; how many ids lie among the items that
    are needed in a round says which ids get one bit more.
    """
    out = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    weight = counts[used].astype(np.float64)
    rounds, items = [], weight
    for _ in range(limit):
        order = np.argsort(items, kind="stable")
        rounds.append(order < len(weight))
        items = items[order]
        packed = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([weight, packed])
    needed = 2 * len(weight) - 2
    for own in reversed(rounds):
        n = int(own[:needed].sum())
        out[used[:n]] += 1
        needed = 2 * (needed - n)
    return out


class Code:
    """Codes in order of length and id, and the table that decodes them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        span = np.left_shift(1, self.width - self.lengths[ids])
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = first >> (self.width - self.lengths[ids])
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[: span.sum()] = np.repeat(ids, span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits as big-endian 32-bit words, and the bit where every 256th id starts."""
        size = self.lengths[ids]
        start = np.cumsum(size) - size
        bits = self.codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
        word, n = start >> 5, int(size.sum() + 31 >> 5) + 1
        # the codes' bits don't overlap, so sums of up to 32 bits are exact
        words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), n)
        words += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), n)[:n]
        return words.astype(">u4").tobytes(), start[::EVERY]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """All ``n`` ids; the runs between checkpoints are decoded side by side."""
        words = np.r_[np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(2, np.uint64)]
        out = np.zeros((EVERY, len(checkpoints)), np.uint32)
        at = np.array(checkpoints, np.int64)
        for i in range(min(EVERY, n)):
            if i and (len(at) - 1) * EVERY + i >= n:
                at = at[: (n - i + EVERY - 1) // EVERY]
            word = at >> 5
            bits = (words[word] << np.uint64(32) | words[word + 1]) << (at & 31).astype(np.uint64)
            ids = self.table[bits >> np.uint64(64 - self.width)]
            out[i, : len(at)] = ids
            at = at + self.lengths[ids]
        return out.T.ravel()[:n]
