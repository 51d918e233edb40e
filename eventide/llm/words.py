"""Words of many texts at once, cut with numpy instead of a loop over texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATOR, WORD, BREAK = 0, 1, 2
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def byte_kinds(separators: bytes = b"", breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, unless it separates words or also ends a piece of text."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(separators)] = SEPARATOR
    kinds[list(breaks)] = BREAK
    return kinds


#: Runs of ASCII letters and of characters beyond ASCII are words.
LETTERS = byte_kinds(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    """All words of some texts in order, A-Z lower-cased."""

    #: The distinct words as bytes, and each word's place among them.
    names: pa.Array
    ids: np.ndarray
    #: The number of each word's text, and of its piece: words of one piece follow each other without a break.
    text: np.ndarray
    piece: np.ndarray


def cut(texts: pa.Array, kinds: np.ndarray) -> Words:
    """Words of ``texts`` (binary, without nulls) by the kinds of their bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    first = (offsets - offsets[0]).astype(np.int64)
    kind = kinds[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == WORD
    # a word starts where the byte before is none of its own, or belongs to another text
    edge = np.zeros(len(data) + 1, bool)
    edge[first] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    ends_in_chars = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    chars = _LOWER[data[inside[1:-1]]]
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends_in_chars), pa.py_buffer(chars)])
    coded = words.dictionary_encode()
    text = np.searchsorted(first, starts, "right") - 1
    breaks = np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    return Words(coded.dictionary, coded.indices.to_numpy().astype(np.int64), text, breaks + text)
