"""How far the word use of sources differs, for every two sources of a language.

Two sources are compared over all terms of their language. The pairs and terms form a
cube that is cut along all three sides: a task owns a block of sources, another block
and a block of terms, gets the counts of both blocks for these terms, and adds up their
part of each pair's divergence. The parts are then added along the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm import words
from eventide.llm.pieces import slices
from eventide.llm.storage import written

#: Sources and terms along the sides of a task's part of the cube.
SOURCES = 64
TERMS = 1 << 13


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of some documents: occurrences, and documents with the term."""
    for batch in batches:
        groups = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
        for a, b in slices(batch.column(2)):
            found = words.cut(batch.column(2)[a:b], words.LETTERS)
            if not len(found.ids):
                continue
            lang, source = (c[a:b].dictionary_encode() for c in groups.flatten())
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            n_terms = len(found.names)
            in_text, n = np.unique(found.text * n_terms + found.ids, return_counts=True)
            text, term = np.divmod(in_text, n_terms)
            keys, which = np.unique(group[text] * n_terms + term, return_inverse=True)
            group, term = np.divmod(keys, n_terms)
            own_lang, own_source = np.divmod(group, len(source.dictionary))
            # sums of whole numbers below 2^53 are exact
            total = np.bincount(which, weights=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(own_lang)), source.dictionary.take(pa.array(own_source)),
                 found.names.take(pa.array(term)).cast(pa.string()), pa.array(total), pa.array(np.bincount(which))],
                ["lang", "source", "term", "n", "docs"],
            )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths, smoothed by 5, rounded down, plus 1. The product may pass 64 bits."""
    wide = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", wide, (total + 5 * terms).cast("decimal(20,0)")) + 1).otherwise(1)


def _apart(cell: pa.Table) -> pa.Table:
    """One part of the cube: for each pair of sources, how much more its terms differ than terms that neither has."""
    side, number, rest = (cell.column(c).to_numpy() for c in ("side", "number", "rest"))
    coded = cell.column("term").combine_chunks().dictionary_encode()
    term = pc.fill_null(coded.indices, -1).to_numpy()
    share = cell.column("share").to_numpy()
    sides = []
    for own in (0, 1):
        rows = np.flatnonzero((side == own) & (term < 0))
        rows = rows[np.argsort(number[rows])]
        table = np.repeat(rest[rows][:, None], len(coded.dictionary), axis=1)
        used = np.flatnonzero((side == own) & (term >= 0))
        table[np.searchsorted(number[rows], number[used]), term[used]] = share[used]
        sides.append((number[rows], rest[rows], table))
    (a, rest_a, table_a), (b, rest_b, table_b) = sides if len(sides[1][0]) else (sides[0], sides[0])
    parts = np.stack([np.abs(row - table_b).sum(axis=1) for row in table_a])
    parts -= np.abs(rest_a[:, None] - rest_b) * len(coded.dictionary)
    lang = cell.column("lang").combine_chunks().take(pa.array(np.zeros(parts.size, np.int64)))
    return pa.table({"lang": lang, "a": np.repeat(a, len(b)), "b": np.tile(b, len(a)), "part": parts.ravel()})


def source_divergences(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", in_docs: int = 30, top: int = 50,
    sources: int = SOURCES, terms: int = TERMS,
) -> DataFrame:
    """How the use of terms differs between the sources of each language.

    Returns ``lang, source, part, item, value, rank``. With part ``pair``, item is another
    source of the language and value the sum of both sources' differences in the share of
    each term, in billionths. With part ``term``, item is one of the ``top`` terms that the
    source uses more than its language does, and value by how much.

    Terms are runs of letters, with A-Z as a-z and all characters beyond ASCII as letters;
    only those in at least ``in_docs`` documents of a language count. Shares are whole
    numbers, so results are the same however the work is cut. Null texts, languages and
    sources are empty texts; repeated rows count again. An empty table gives no rows.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(name(lang).alias("lang"), name(source).alias("source"), name(text).cast("binary").alias("text"))
    counts = written(
        rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms",
    )
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= in_docs)
    kept = written(kept.drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = counts.drop("docs").join(kept, ["lang", "term"])
    in_lang = Window.partitionBy("lang").orderBy("source")
    groups = rows.select("lang", "source").distinct().join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left"
    ).join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("number", F.row_number().over(in_lang).cast("long") - 1).withColumn(
        "rest", _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")))
    groups = written(groups, "sources")
    used = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", "rest", "terms",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    used = written(used, "shares")
    return _pairs(used, groups, sources, terms).unionByName(_terms(used, top))


def _terms(used: DataFrame, top: int) -> DataFrame:
    more = used.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _pairs(used: DataFrame, groups: DataFrame, sources: int, terms: int) -> DataFrame:
    # twice as many blocks as would do, as hashing does not deal evenly
    term_blocks = F.greatest(F.lit(1), F.ceil(2 * F.col("terms") / terms)).cast("int")
    every = F.explode(F.sequence(F.lit(0), term_blocks - 1)).alias("k")
    no_term = F.lit(None).cast("string").alias("term")
    slices_of = groups.select("lang", "number", "rest", every, no_term, F.lit(0).cast("long").alias("share")).unionByName(
        used.select("lang", "number", "rest", F.pmod(F.xxhash64("term"), term_blocks).cast("int").alias("k"), "term", "share"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / sources).cast("int").alias("blocks"))
    own = F.floor(F.col("number") / sources).cast("int")
    # a block of sources is the first side of its pairs with itself and later ones, the second of those with earlier ones
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sent = slices_of.join(blocks, "lang").select("*", own.alias("own"), other).select(
        "lang", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "k",
        (F.col("own") > F.col("other")).cast("int").alias("side"), "number", "rest", "term", "share")
    parts = sent.groupBy("lang", "i", "j", "k").applyInArrow(_apart, "lang string, a long, b long, part long")
    whole = parts.groupBy("lang", "a", "b").agg(F.sum("part").alias("part"))
    # pairs within one block come in both orders already
    twice = whole.union(whole.where(F.floor(F.col("a") / sources) != F.floor(F.col("b") / sources)).select("lang", "b", "a", "part"))
    first = groups.select("lang", F.col("number").alias("a"), "source", F.col("rest").alias("rest_a"), "terms")
    second = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), F.col("rest").alias("rest_b"))
    pairs = twice.where("a != b").join(first, ["lang", "a"]).join(second, ["lang", "b"])
    # terms that neither source has differ by what is left for unseen terms
    value = F.col("part") + F.col("terms") * F.abs(F.col("rest_a") - F.col("rest_b"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")).withColumn(
        "rank", F.row_number().over(order))
