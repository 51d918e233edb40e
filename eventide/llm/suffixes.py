"""Suffix arrays by induced sorting, in numpy.

A suffix is "smaller" if it sorts before the one that follows it, else
"larger". The leftmost smaller ones of each run cut the text into substrings;
sorting those (by the same method, on a text of their ranks) fixes the order of
all others, which is read off bucket by bucket.

Where only the first characters of the suffixes matter, the recursion ends as
soon as the substrings that are still equal are that long.
"""

from __future__ import annotations

import numpy as np

#: Texts up to this length are sorted by comparing their suffixes.
SHORT = 1024
#: So are texts of ranks up to this length, if few characters of the suffixes matter.
SHORT_RANKS = 1 << 20
#: That many characters at most.
FEW = 256


def _place(s: np.ndarray, own: np.ndarray, found: np.ndarray, sa: np.ndarray, edge: np.ndarray, side: int) -> None:
    """Put the suffixes just before ``found`` at the edges of their buckets, in order."""
    before = found[found > 0] - 1
    before = before[own[before]]
    if not len(before):
        return
    chars = s[before]
    order = np.argsort(chars, kind="stable")
    before, chars = before[order], chars[order]
    changes = np.ones(len(chars) + 1, bool)
    np.not_equal(chars[1:], chars[:-1], out=changes[1:-1])
    bounds = changes.nonzero()[0]
    new, n = bounds[:-1], bounds[1:] - bounds[:-1]
    rank = np.arange(len(chars)) - np.repeat(new, n)
    if side > 0:
        sa[edge[chars] + rank] = before
    else:
        sa[edge[chars] - 1 - rank] = before
    edge[chars[new]] += side * n


def _induced(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    size = np.bincount(s)
    ends = np.cumsum(size)
    starts = ends - size
    sa = np.full(len(s), -1)
    n = np.bincount(s[leftmost], minlength=len(size))
    by_char = leftmost[np.argsort(s[leftmost], kind="stable")]
    first = np.cumsum(n) - n
    used = np.flatnonzero(size)
    head = starts.copy()
    for c in used:
        at = starts[c]
        while at < head[c]:
            at, found = head[c], sa[at : head[c]]
            _place(s, ~smaller, found, sa, head, 1)
        _place(s, ~smaller, by_char[first[c] : first[c] + n[c]], sa, head, 1)
    tail = ends.copy()
    sa[0], tail[0] = len(s) - 1, 0  # the end of the text
    for c in used[::-1]:
        at = ends[c]
        while at > tail[c]:
            at, found = tail[c], sa[tail[c] : at][::-1]
            _place(s, smaller, found, sa, tail, -1)
        _place(s, smaller, sa[starts[c] : head[c]][::-1], sa, tail, -1)
    return sa


def _names(s: np.ndarray, order: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """A rank for each leftmost smaller suffix (in ``order``) by its substring up to the next one."""
    size = np.zeros(len(s), np.int64)
    size[leftmost] = np.diff(np.r_[leftmost, len(s) - 1]) + 1
    a, b = order[:-1], order[1:]
    differs = size[a] != size[b]
    open_ = np.flatnonzero(~differs)
    step = 0
    while len(open_):
        same = s[a[open_] + step] == s[b[open_] + step]
        differs[open_[~same]] = True
        step += 1
        open_ = open_[same]
        open_ = open_[size[a[open_]] > step]
    return np.r_[0, np.cumsum(differs)]


def suffix_array(text: np.ndarray, most: int | None = None) -> np.ndarray:
    """Start of every suffix of ``text`` (small non-negative integers) in sorted order.

    With ``most``, suffixes that agree in so many characters may come in any order.
    """
    return _ended(text, np.arange(len(text) + 1), len(text) if most is None else most)


def _ended(text: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """The suffix array; ``at`` says where in the whole text each character begins, and where the last ends."""
    if not len(text):
        return np.empty(0, np.int64)
    return _sorted(np.r_[text.astype(np.int64) + 1, 0], at, most)[1:]


def _sorted(s: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Suffixes of a text whose last character is its only 0."""
    n = len(s)
    if n <= SHORT or (at[-1] > n and n <= SHORT_RANKS and most <= FEW):
        text = s.astype(">u4").tobytes()
        ends = 4 * np.minimum(np.searchsorted(at, at + most) + 1, n)
        keys = [text[a:b] for a, b in zip(range(0, 4 * n, 4), ends.tolist())]
        return np.array(sorted(range(n), key=keys.__getitem__))
    step = np.sign(np.diff(s))
    # a run of one character is as its end is
    last = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n)[::-1])[::-1] if n > 1 else np.empty(0, np.int64)
    smaller = np.r_[step[last] > 0, True] if n > 1 else np.array([True])
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induced(s, smaller, leftmost if n > 1 else np.array([0]))
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induced(s, smaller, leftmost)
    order = order[is_leftmost[order]]
    names = _names(s, order, leftmost)
    place = np.empty(n, np.int64)
    place[leftmost] = np.diff(np.r_[at[leftmost], at[-1]])
    if (place[order[1:]][names[1:] == names[:-1]] < most).any():
        place[order] = names
        reduced, base = place[leftmost], int(np.sqrt(names[-1])) + 1
        starts = np.r_[at[leftmost], at[-1]]
        compared = most <= FEW and len(reduced) < SHORT_RANKS
        if base > 32 and 2 * len(reduced) < 0.9 * n and not compared:
            # two digits for each name keep the buckets few
            digits = np.column_stack([reduced // base, reduced % base]).ravel()
            pairs = _ended(digits, np.r_[starts[0], np.repeat(starts[1:], 2)], most)
            order = leftmost[pairs[pairs % 2 == 0] // 2]
        else:
            order = leftmost[_ended(reduced, starts, most)]
    return _induced(s, smaller, order)


def permuted_common_prefixes(text: np.ndarray, sa: np.ndarray, most: int) -> np.ndarray:
    """For each position, how far its suffix agrees with the one sorted before it, up to ``most``."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    # several characters are compared at a time, packed into one number
    bits = int(text.max() + 1).bit_length()
    wide = 63 // bits
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(wide + 1, np.int64)])
    packed = np.zeros(n + most + 1, np.int64)
    for i in range(wide):
        packed[: n + 1] |= padded[i : n + 1 + i] << bits * i
    out = np.zeros(n, np.int64)
    at, before = sa[1:], sa[:-1]
    for step in range(0, most, wide):
        differ = packed[at + step] ^ packed[before + step]
        other = differ != 0
        found = differ[other]
        out[at[other]] = step + np.bitwise_count((found & -found) - 1 & np.iinfo(np.int64).max) // bits
        at, before = at[~other], before[~other]
        if not len(at):
            break
    out[at] = most
    return np.minimum(out, most)
