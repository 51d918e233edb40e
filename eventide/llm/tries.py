"""Double-array tries over sequences of numbers, walked from many places of a text at once.

State ``s`` goes on with symbol ``c`` to ``base[s] + c``, if ``check`` there holds ``s``.
"""

from __future__ import annotations

import numpy as np

#: Places that are tried at once for a state's children.
TRIED = 256


def _placed(sizes: np.ndarray, symbols: np.ndarray, first: np.ndarray, alphabet: int) -> np.ndarray:
    """For each parent a base at which none of its children meets another's.

    ``sizes`` counts each parent's children, whose ``symbols`` start at ``first``.
    Parents with most children come first. Where one found its place, those of about
    its size that come later go on searching.
    """
    taken = np.zeros(2 * alphabet + 2 * len(symbols) + TRIED, bool)
    bases = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    several = np.count_nonzero(sizes > 1)
    searched, about = 0, 0
    for parent in order[:several]:
        own = symbols[first[parent] : first[parent] + sizes[parent]]
        apart = own - own[0]
        if int(sizes[parent]).bit_length() != about:
            searched, about = 0, int(sizes[parent]).bit_length()
        while True:
            if searched + TRIED + apart[-1] >= len(taken):
                taken = np.r_[taken, np.zeros(len(taken), bool)]
            free = np.flatnonzero(~taken[searched : searched + TRIED]) + searched
            for child in apart[1:]:
                free = free[~taken[free + child]]
                if not len(free):
                    break
            if len(free):
                break
            searched += TRIED
        taken[free[0] + apart] = True
        bases[parent] = free[0] - own[0]
    # an only child can go anywhere
    single = order[several:]
    single = single[sizes[single] == 1]
    free = np.flatnonzero(~taken)[: len(single)]
    free = np.r_[free, np.arange(len(taken), len(taken) + len(single) - len(free))]
    bases[single] = free - symbols[first[single]]
    return bases


class Trie:
    """Sequences of symbols below ``alphabet``, each below the root that its first number names."""

    def __init__(self, sequences: np.ndarray, roots: int, alphabet: int):
        """``sequences`` has a row each: the root, then symbols, then -1 to the full width.

        The places of their last states go to ``accepting``, in the order of the rows.
        """
        nodes = [np.arange(roots)]  # for each depth, the number of each row's node
        own = sequences[:, 0]
        parents, symbols, n = [], [], roots
        last = own.copy()
        for depth in range(1, sequences.shape[1]):
            rows = np.flatnonzero(sequences[:, depth] >= 0)
            edge = own[rows] * alphabet + sequences[rows, depth]
            distinct, which = np.unique(edge, return_inverse=True)
            parents.append(distinct // alphabet)
            symbols.append(distinct % alphabet)
            own = own.copy()
            own[rows] = n + which
            last[rows] = own[rows]
            n += len(distinct)
        parent, symbol = np.concatenate([*parents, nodes[0][:0]]), np.concatenate([*symbols, nodes[0][:0]])
        order = np.lexsort((symbol, parent))
        sizes = np.bincount(parent, minlength=n)
        bases = _placed(sizes, symbol[order], np.cumsum(sizes) - sizes, alphabet)
        # roots come first; an alphabet's width on both sides keeps every step inside the array
        shift = roots + alphabet
        place = np.r_[np.arange(roots), bases[parent] + symbol + shift]
        size = int(place.max(initial=0)) + 2 * alphabet + 1
        self.base = np.full(size, shift, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.base[place] = bases + shift
        self.check[place[roots:]] = place[parent]
        self.accepting = place[last]

    def __len__(self) -> int:
        return len(self.base)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next states; -1 where there is none or the symbol is negative."""
        to = self.base[states] + symbols
        return np.where((symbols >= 0) & (self.check[to] == states), to, -1)
