"""Token ids of whole texts, each distinct piece of text encoded once.

The tokenizers read here never join characters across the start of a space, a
new line, a full stop or a comma that follows a letter or digit. Texts are cut
there, the library encodes the distinct pieces, and their ids are put together
again. Texts in which a stop or comma follows anything else, and tokenizers with
other rules, are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces that are remembered between batches.
REMEMBERED = 900_000
#: Characters that are encoded at a time.
HELD = 8 << 20
#: Words that are encoded as one text.
JOINED = 1024
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(b" \n.,")] = True
#: Digits and letters that stay single letters when normalised and lower-cased: Latin, Cyrillic, Han.
_PLAIN = r"0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{410}-\x{44F}\x{4E00}-\x{9FFF}"
_UNSAFE = rf"[^{_PLAIN}][.,]|[\s\v\x{{85}}\p{{Z}}]{{2}}|\x{{0}}"


def cuts_at_marks(rules: dict) -> bool:
    """Whether the tokenizer's rules start a new token at each mark after a letter or digit."""
    before = rules.get("pre_tokenizer") or {}
    if before.get("type") == "ByteLevel":
        return before["use_regex"] and not before["add_prefix_space"] and not rules.get("normalizer")
    steps = before.get("pretokenizers") or [{}]
    pattern = (steps[0].get("pattern") or {}).get("Regex", "")
    return steps[0].get("type") == "Split" and pattern.endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def cut_before(texts: pa.Array, marks: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, cut before each marked byte, and where each text's pieces start; an empty text is one piece."""
    held = texts.buffers()[2]
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    is_mark = marks(np.frombuffer(held, np.uint8)[: offsets[-1]] if held else np.empty(0, np.uint8))
    is_mark[: offsets[0]] = False
    is_mark[offsets[:-1][offsets[:-1] < len(is_mark)]] = False
    places = np.flatnonzero(is_mark)
    first = np.arange(len(texts) + 1) + np.searchsorted(places, offsets)
    starts = np.empty(first[-1] + 1, np.int32)
    inside = np.ones(len(starts), bool)
    inside[first] = False
    starts[first], starts[inside] = offsets, places
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), held or pa.py_buffer(b"")), first


class Encoder:
    """Encodes batches of texts without special tokens, truncation or padding."""

    def __init__(self, rules: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(rules)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(rules)
        self.cuts = cuts_at_marks(rules)
        #: Bytes of each token, where all tokens stand for bytes.
        self.bytes = None
        if self.cuts and rules["pre_tokenizer"]["type"] == "ByteLevel":
            tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
            self.bytes = np.array([len(t or "") for t in tokens], np.int64)
        self._forget()

    def _forget(self) -> None:
        """Known pieces by number, and where their ids lie in one array."""
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids joined, and the number of each text's ids."""
        ids, sizes, at = [np.empty(0, np.uint32)], [], 0
        while at < len(texts):
            end, held = at, 0
            while end < len(texts) and end - at < 4096 and held < 1 << 17:
                held += len(texts[end])
                end += 1
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at:end], add_special_tokens=False)]
            own = list(map(len, found))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(own)))
            sizes += own
            at = end
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _encoded_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces in some order, their ids joined, and the number of each one's ids.

        Words after a space can follow each other in one text, which the library encodes
        faster than single words; the bytes of the tokens say where each word ends.
        """
        if self.bytes is None:
            return pieces, *self._encoded(pieces)
        plain = [len(p) > 1 and p[0] == " " and p[-1].isascii() and p[-1].isalnum() for p in pieces]
        words, rest = list(compress(pieces, plain)), [p for p, own in zip(pieces, plain) if not own]
        runs = ["".join(words[at : at + JOINED]) for at in range(0, len(words), JOINED)]
        ids, _ = self._encoded(runs)
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy().astype(np.int64))
        bounds = np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1
        more, sizes = self._encoded(rest)
        return words + rest, np.concatenate([ids, more]), np.concatenate([np.diff(bounds, prepend=0), sizes])

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The pieces' numbers; those that aren't known yet are encoded first."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = pieces
        new, ids, sizes = self._encoded_pieces(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids joined, and the number of ids of each text; null has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _UNSAFE) if self.cuts else pa.array([True] * len(texts))
        pieces, first = cut_before(pc.if_else(whole, "", texts), _IS_MARK.__getitem__)
        pieces = pieces.dictionary_encode()
        number = self._numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        # texts that are encoded whole have one empty piece here, which their own ids replace
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        own, sizes = self._encoded(texts.take(pa.array(whole, pa.int64())).to_pylist())
        starts, ends = self.ends[number], self.ends[number + 1]
        starts[first[whole]] = len(self.ids) + np.cumsum(sizes) - sizes
        ends[first[whole]] = len(self.ids) + np.cumsum(sizes)
        n = ends - starts
        total = np.r_[0, np.cumsum(n)]
        ids = np.concatenate([self.ids, own]) if len(own) else self.ids
        return ids[np.repeat(starts - total[:-1], n) + np.arange(total[-1])], np.diff(total[first])


@lru_cache(maxsize=1)
def encoder(rules: str) -> Encoder:
    """The worker's encoder, which keeps what it knows from task to task."""
    return Encoder(rules)


def slices(texts: pa.Array, held: int = HELD) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``held`` bytes of text each, a row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + held, "right")))
        yield at, end
        at = end
