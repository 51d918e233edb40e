"""Phrases whose words keep company more than chance has it, counted in tries.

A phrase can only be frequent if its pairs of words are. Those are looked for
first, by 64-bit hashes, and kept as a bitmap of fixed size, which may let through
more, never less. Each place of a text then gives the longest run of words there
whose pairs may all be frequent. Runs are dealt out by their first words; a task
puts its own into tries and lets them advance a word at a time, which counts all
phrases that a run begins with. So the texts are read three times, however many
phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm import words
from eventide.llm.pieces import slices
from eventide.llm.storage import written
from eventide.llm.tries import Trie

KINDS = words.byte_kinds(separators=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
#: Bits of the map of frequent phrases, as a power of two: 8 MB.
MAP_BITS = 26
#: Runs of words that a task puts into a trie; more take several tries, one after the other.
RUNS = 1 << 20
#: Words of text for each task that counts runs: as a rule, its runs fit a trie.
WORDS = 1 << 21
#: Tasks that may share the runs that begin with the same two words.
SHARES = 16
#: Counters that tell which phrases of a task may be frequent, as a power of two.
COUNTER_BITS = 21
#: Parts of a group that are ranked apart before their best are ranked together.
PARTS = 256

_TURN, _REST, _GROUP = np.uint64(7), np.uint64(57), np.uint64(0x9E3779B97F4A7C15)


def _hashes(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(0)), np.uint64, len(values))


def _joined(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase and the word after it."""
    return (phrase << _TURN | phrase >> _REST) ^ word


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[words.Words, pa.Array, np.ndarray, np.ndarray]]:
    """Words of some texts at a time, the groups' names, each word's group, and each distinct word's hash."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            found = words.cut(batch.column(1)[a:b], KINDS)
            groups = batch.column(0)[a:b].dictionary_encode()
            yield found, groups.dictionary, groups.indices.to_numpy()[found.text], _hashes(found.names.to_pylist())


def _group_hashes(groups: pa.Array) -> np.ndarray:
    return _hashes([g.encode() for g in groups.to_pylist()]) * _GROUP


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found, groups, group, hashes in _cut(batches):
        n = np.bincount(group * len(found.names) + found.ids, minlength=len(groups) * len(found.names))
        seen = np.flatnonzero(n)
        group, word = np.divmod(seen, max(1, len(found.names)))
        yield pa.RecordBatch.from_arrays(
            [groups.take(pa.array(group)), found.names.take(pa.array(word)).cast(pa.string()),
             _signed(_group_hashes(groups)[group] ^ hashes[word]), pa.array(n[seen])],
            ["group", "phrase", "hash", "n"],
        )


def _known(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _pairs(found: words.Words, groups: pa.Array, group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, that of each word and the next, and whether no break parts the two."""
    word = _group_hashes(groups)[group] ^ hashes[found.ids]
    return word, _joined(word[:-1], word[1:]), found.piece[:-1] == found.piece[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hashes of pairs whose words may both be frequent."""
    for cut in _cut(batches):
        word, pair, joined = _pairs(*cut)
        may = _known(word, frequent)
        distinct, n = np.unique(pair[may[:-1] & may[1:] & joined], return_counts=True)
        yield pa.RecordBatch.from_arrays([_signed(distinct), pa.array(n)], ["hash", "n"])


def _phrases(names: pa.Array, columns: list[np.ndarray]) -> pa.Array:
    """Words joined by spaces; each column has the numbers of the words at one place."""
    return pc.binary_join_element_wise(*(names.take(pa.array(c)) for c in columns), pa.scalar(b" ", names.type)).cast(pa.string())


def _runs(batches: Iterator[pa.RecordBatch], longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """From each place the longest run, of 2 to ``longest`` words, whose pairs may all be frequent."""
    for found, groups, group, hashes in _cut(batches):
        _, pair, joined = _pairs(found, groups, group, hashes)
        # no pair begins at the last word
        goes_on = np.r_[_known(pair, frequent) & joined, False]
        at = np.flatnonzero(goes_on)
        # equal runs get equal numbers, a word at a time
        run, top = group[at] * len(found.names) + found.ids[at], len(groups) * len(found.names)
        length, on = np.ones(len(at), np.int64), np.arange(len(at))
        for step in range(1, longest):
            on = on[goes_on[at[on] + step - 1]]
            distinct, which = np.unique(run[on] * len(found.names) + found.ids[at[on] + step], return_inverse=True)
            run[on], top = top + which, top + len(distinct)
            length[on] += 1
        _, first, n = np.unique(run, return_index=True, return_counts=True)
        at, length = at[first], length[first]
        for size in range(2, longest + 1):
            own = np.flatnonzero(length == size)
            yield pa.RecordBatch.from_arrays(
                [groups.take(pa.array(group[at[own]])), _phrases(found.names, [found.ids[at[own] + i] for i in range(size)]), pa.array(n[own])],
                ["group", "run", "n"],
            )


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for the first bits of each hash; its size does not depend on the number of phrases."""
    # bit positions count from 1
    bit = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    out = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        at = (row["part"] - 1) * len(own)
        out[at : at + len(own)] = own
    return out


def _blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[tuple[pa.Table, bool]]:
    """The rows, ``block`` at a time, and whether these are all."""
    held, rows, whole = [], 0, True
    for batch in batches:
        while rows + len(batch) > block:
            yield pa.Table.from_batches([*held, batch.slice(0, block - rows)]), False
            batch, held, rows, whole = batch.slice(block - rows), [], 0, False
        held.append(batch)
        rows += len(batch)
    if rows:
        yield pa.Table.from_batches(held), whole


def _sequences(groups: pa.DictionaryArray, runs: pa.Array, longest: int) -> tuple[np.ndarray, pa.Array]:
    """For each run its group's number, its words' numbers and -1 to the full width; and the words."""
    cut = pc.split_pattern(runs, " ")
    coded = cut.flatten().dictionary_encode()
    # frequent words get small numbers, which packs the trie
    order = np.argsort(-np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    out = np.full((len(runs), 1 + longest), -1, np.int64)
    out[:, 0] = groups.indices.to_numpy()
    lengths = pc.list_value_length(cut).to_numpy()
    row = np.repeat(np.arange(len(runs)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, 1 + place] = rank[coded.indices.to_numpy()]
    return out, coded.dictionary.take(pa.array(order)).cast(pa.binary())


def _maybe_frequent(sequences: np.ndarray, n: np.ndarray, support: int) -> np.ndarray:
    """The sequences, each ended before its first phrase of over two words that is surely rare."""
    out = sequences.copy()
    hashed = np.zeros(len(out), np.uint64)
    on = np.arange(len(out))
    for depth in range(out.shape[1]):
        on = on[out[on, depth] >= 0]
        hashed[on] = (hashed[on] ^ out[on, depth].astype(np.uint64) + np.uint64(1)) * _GROUP
        hashed[on] ^= hashed[on] >> np.uint64(32)
        if depth > 2:
            counter = (hashed[on] * _GROUP >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
            rare = np.bincount(counter, n[on])[counter] < support
            out[on[rare], depth:] = -1
            on = on[~rare]
    return out


def _walk(batches: Iterator[pa.RecordBatch], longest: int, support: int, block: int) -> Iterator[pa.RecordBatch]:
    """How often the runs of a task begin with each phrase.

    Phrases of over two words have all their runs in one task, so the rare ones end
    here, unless the task takes several tries.
    """
    for table, whole in _blocks(batches, block):
        groups = table.column("group").combine_chunks().dictionary_encode()
        sequences, names = _sequences(groups, table.column("run").combine_chunks(), longest)
        n = table.column("n").to_numpy()
        least = support if whole else 1
        trie = Trie(_maybe_frequent(sequences, n, least), len(groups.dictionary), len(names))
        at, state = np.arange(len(sequences)), sequences[:, 0]
        for length in range(1, longest + 1):
            state = trie.step(state, sequences[at, length])
            alive = state >= 0
            at, state = at[alive], state[alive]
            if length == 1:
                continue
            total = np.bincount(state, n[at]).astype(np.int64)
            example = np.empty(len(total), np.int64)
            example[state] = at
            seen = np.flatnonzero(total >= (least if length > 2 else 1))
            own = sequences[example[seen]]
            yield pa.RecordBatch.from_arrays(
                [groups.dictionary.take(pa.array(own[:, 0])), _phrases(names, [own[:, i] for i in range(1, length + 1)]), pa.array(total[seen])],
                ["group", "phrase", "n"],
            )


def _exact_score(a: Column, l: Column, r: Column) -> Column:
    """2,000,000 a / (l + r), rounded down; the product may pass 64 bits."""
    wide = [c.cast("decimal(20,0)") for c in (a, l, r)]
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide[0], wide[1] + wide[2])


def collocations(
    docs: DataFrame, group: str = "lang", missing: str = "und", text: str = "text", longest: int = 4, support: int = 30, covered: int = 80,
    top: int = 2000, block: int = RUNS,
) -> DataFrame:
    """The first ``top`` phrases of 2 to ``longest`` words in each group of documents.

    Returns ``group, rank, phrase, a, l, r, n, score``: a phrase occurs ``a`` times,
    at least ``support``, and its two parts ``l`` and ``r`` times, cut where the score
    2,000,000 a / (l + r) is lowest (of equal ones, after the fewest words); ``n``
    counts the group's words. A phrase is left out if a longer one around it occurs
    ``covered`` percent as often.

    Words are separated by spaces and tabs, A-Z count as a-z, and phrases do not reach
    across line ends and the marks ``.,;:!?``. Null texts are empty, a null
    group is called ``missing``, and repeated rows count again. An empty table gives no rows.
    """
    rows = docs.select(
        F.coalesce(F.col(group).cast("string"), F.lit(missing)).alias("group"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )
    spark = docs.sparkSession
    counted = written(
        rows.mapInArrow(_count_words, "group string, phrase string, hash long, n long")
        .groupBy("group", "phrase").agg(F.first("hash").alias("hash"), F.sum("n").alias("n")), "words",
    )
    single = counted.where(F.col("n") >= support)
    frequent = spark.sparkContext.broadcast(_bitmap(single))
    pairs = rows.mapInArrow(lambda b: _count_pairs(b, frequent.value), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    joined = spark.sparkContext.broadcast(_bitmap(pairs.where(F.col("n") >= support)))
    # the third word deals out the runs of a common pair
    share = F.pmod(F.xxhash64(F.substring_index("run", " ", 3)), F.lit(SHARES))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(counted.agg(F.sum("n")).first()[0] or 0) // WORDS))
    phrases = (
        rows.mapInArrow(lambda b: _runs(b, longest, joined.value), "group string, run string, n long")
        .repartition(tasks, "group", F.substring_index("run", " ", 2), share)
        .mapInArrow(lambda b: _walk(b, longest, support, block), "group string, phrase string, n long")
        .groupBy("group", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)
    )
    counts = written(single.select("group", "phrase", "n").union(phrases), "phrase-counts")
    return _ranked(counts, counted, longest, support, covered, top)


def _ranked(counts: DataFrame, counted: DataFrame, longest: int, support: int, covered: int, top: int) -> DataFrame:
    split = F.split("phrase", " ", -1)
    size = F.size("words")
    candidates = counts.where(F.col("n") >= support).select("group", "phrase", F.col("n").alias("a"), split.alias("words")).where(size > 1)

    def phrase(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("group", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("group", "phrase", "a", "k", phrase(F.lit(1), F.col("k")).alias("left"),
                       phrase(F.col("k") + 1, size - F.col("k")).alias("right"))
    left = counts.select("group", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("group", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["group", "left"]).join(right, ["group", "right"])
    lowest = F.min(F.struct(_exact_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("group", "phrase", "a").agg(lowest).select("group", "phrase", "a", "cut.score", "cut.l", "cut.r")

    inner = candidates.where(size > 2).select(
        "group", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    ).select("group", "words", "a", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("group", phrase(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    hundred, part = F.lit(100).cast("decimal(20,0)"), F.lit(covered).cast("decimal(20,0)")
    kept = best.join(around, ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (hundred * F.col("longer") < part * F.col("a"))
    )
    order = F.desc("score"), F.desc("a"), "phrase"
    # parts of a group are ranked first, so that only their best meet in one task
    for by in (["group", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["group"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    total = counted.groupBy("group").agg(F.sum("n").alias("n"))
    return kept.join(total, "group").select(
        "group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
