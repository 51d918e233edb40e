"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a string of symbols: which of some random directions it
lies closest to, then which of others, and so on. Near vectors share long prefixes in
some trees. A tree is the sorted array of its strings, in which all vectors with a
common prefix lie side by side. A query descends to its longest match in every tree,
then ascends in all trees at once until it has met enough candidates.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.storage import written

TREES = 24
#: Symbols in a string, each one of 64: 32 directions, on either side.
LENGTH = 4
DIRECTIONS = 32
#: Vectors in a forest, and queries that are put to it at a time.
VECTORS = 1 << 17
QUERIES = 1 << 16
#: Queries that are also answered exactly, to see how many candidates are enough.
SAMPLE = 256
#: Products that are held at a time.
_HELD = 1 << 22


def _strings(unit: np.ndarray, tree: int) -> np.ndarray:
    """Each vector's string in a tree, its symbols from the highest bits down."""
    draw = np.random.default_rng(tree)
    out = np.zeros(len(unit), np.int64)
    for _ in range(LENGTH):
        along = unit @ draw.standard_normal((unit.shape[1], DIRECTIONS)).astype(np.float32)
        best = np.abs(along).argmax(axis=1)
        sign = along[np.arange(len(unit)), best] > 0
        out = out * 2 * DIRECTIONS + best * 2 + sign
    return out


def _first(products: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` largest in each row, of equal ones those that come first."""
    if products.shape[1] <= k:
        return np.broadcast_to(np.arange(products.shape[1]), products.shape)
    best = np.argpartition(-products, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(products, best, 1).min(axis=1)
    for row in np.flatnonzero((products >= least[:, None]).sum(axis=1) > k):
        best[row] = np.argsort(-products[row], kind="stable")[:k]
    return best


@dataclass
class _Best:
    """The nearest vectors found so far for each query, -1 where there are fewer."""

    places: np.ndarray
    products: np.ndarray

    @staticmethod
    def none(queries: int, k: int) -> _Best:
        return _Best(np.full((queries, k), -1), np.full((queries, k), -np.inf))

    def merge(self, other: _Best) -> None:
        places = np.hstack([self.places, other.places])
        products = np.hstack([self.products, other.products])
        by_place = np.argsort(places, axis=1, kind="stable")
        places, products = (np.take_along_axis(x, by_place, 1) for x in (places, products))
        products[:, 1:][places[:, 1:] == places[:, :-1]] = -np.inf
        best = _first(products, self.places.shape[1])
        self.products = np.take_along_axis(products, best, 1)
        self.places = np.where(self.products > -np.inf, np.take_along_axis(places, best, 1), -1)

    def put(self, queries: np.ndarray, vectors: np.ndarray, asked: np.ndarray, places: np.ndarray) -> None:
        """The nearest of some vectors, whose ``places`` rise, to some queries."""
        step = max(1, _HELD // max(1, len(vectors)))
        for at in range(0, len(queries), step):
            some = queries[at : at + step]
            products = asked[some] @ vectors.T
            best = _first(products, self.places.shape[1])
            self.places[some, : best.shape[1]] = places[best]
            self.products[some, : best.shape[1]] = np.take_along_axis(products, best, 1)


class Forest:
    """Sorted hash strings of some vectors in each tree."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.vectors, self.trees = vectors, trees
        # one more coordinate makes all vectors equally long, so the largest product is the smallest angle
        length = np.linalg.norm(vectors, axis=1)
        scaled = vectors / length.max()
        rest = np.sqrt(np.maximum(0, 1 - (length / length.max()) ** 2))
        unit = np.c_[scaled, rest].astype(np.float32)
        strings = [_strings(unit, t) for t in range(trees)]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def _ranges(self, tree: int, strings: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors lie that share each string's first ``level`` symbols."""
        width = (2 * DIRECTIONS) ** (LENGTH - level)
        low = strings // width * width
        return np.searchsorted(self.sorted[tree], low), np.searchsorted(self.sorted[tree], low + width)

    def search(self, asked: np.ndarray, k: int, judged: int, recall: float) -> _Best:
        """The ``k`` nearest vectors that each query meets.

        All queries ascend until they have met the number of candidates with which a
        sample of them finds ``recall`` of its ``judged`` nearest vectors.
        """
        unit = np.c_[asked / np.linalg.norm(asked, axis=1)[:, None], np.zeros(len(asked))].astype(np.float32)
        strings = [_strings(unit, t) for t in range(self.trees)]
        met = np.zeros((LENGTH + 1, len(asked)), np.int64)
        met[0] = self.trees * len(self.vectors)
        for level in range(1, LENGTH + 1):
            for tree, own in enumerate(strings):
                low, high = self._ranges(tree, own, level)
                met[level] += high - low
        enough = self._enough(asked, strings, met, judged, recall)
        level = (met >= enough).sum(axis=0) - 1
        best = _Best.none(len(asked), k)
        everything = np.flatnonzero(level == 0)
        best.put(everything, self.vectors, asked, np.arange(len(self.vectors)))
        for tree, own in enumerate(strings):
            found = _Best.none(len(asked), k)
            for depth in range(1, LENGTH + 1):
                those = np.flatnonzero(level == depth)
                low, high = self._ranges(tree, own[those], depth)
                own_range = np.argsort(low, kind="stable")
                own_range = own_range[high[own_range] > low[own_range]]
                those, low, high = those[own_range], low[own_range], high[own_range]
                for first, last in itertools.pairwise([*np.flatnonzero(np.diff(low, prepend=-1)), len(low)]):
                    places = np.sort(self.order[tree][low[first] : high[first]])
                    found.put(those[first:last], self.vectors[places], asked, places)
            best.merge(found)
        return best

    def _enough(self, asked: np.ndarray, strings: list[np.ndarray], met: np.ndarray, judged: int, recall: float) -> int:
        some = np.unique(np.linspace(0, len(asked) - 1, SAMPLE).astype(np.int64))
        true = _Best.none(len(asked), judged)
        true.put(some, self.vectors, asked, np.arange(len(self.vectors)))
        true = true.places[some]
        found = np.zeros((LENGTH + 1, len(some)))
        found[0] = 1
        for level in range(1, LENGTH + 1):
            width = (2 * DIRECTIONS) ** (LENGTH - level)
            shared = np.zeros(true.shape, bool)
            for tree, own in enumerate(strings):
                by_place = np.empty(len(self.vectors), np.int64)
                by_place[self.order[tree]] = self.sorted[tree] // width
                shared |= by_place[true] == (own[some] // width)[:, None]
            found[level] = (shared & (true >= 0)).sum(axis=1) / (true >= 0).sum(axis=1)
        met = met[:, some]
        numbers = np.unique(met)
        low, high = 0, len(numbers) - 1
        while low < high:
            middle = (low + high) // 2
            level = (met >= numbers[middle]).sum(axis=0) - 1
            if found[level, np.arange(len(some))].mean() >= recall:
                high = middle
            else:
                low = middle + 1
        return numbers[low]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """No null and no infinite or undefined component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
    recall: float = 0.96, trees: int = TREES, shard: int = VECTORS, block: int = QUERIES,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``key`` and ``vector``. Returns ``query_id, rank, vec_id, score``;
    a query never finds its own key. Of equal scores the smaller key comes first.

    Vectors are dealt to forests of ``shard`` at most, and every forest answers all queries,
    ``block`` at a time. ``recall`` is what a sample of the queries must find of the truly
    nearest vectors; each forest searches as far as that takes.

    Copies of a vector are searched once, so any number of them is quick. Vectors that are
    null, all zero or hold null, infinite or undefined components take no part, nor do rows
    without a key. Vectors of different lengths are not compared. A repeated row counts once.
    Keys should be unique: several vectors of one key take up several of the ``k`` places, but
    the key is returned once, with the best score.
    """
    def rows(table: DataFrame) -> DataFrame:
        both = table.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
        return both.where(F.col("id").isNotNull() & _usable(F.col("vector")))

    first_ids = Window.partitionBy("vector").orderBy("id")
    points = rows(vectors).withColumn("copy", F.dense_rank().over(first_ids)).where(F.col("copy") <= k + 1)
    points = written(points.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
    asked = written(rows(queries), "queries")
    single = written(asked.groupBy("vector").agg(F.min("id").alias("query")), "distinct-queries")

    spark = vectors.sparkSession
    n_points, n_queries = points.count(), single.count()
    cores = spark.sparkContext.defaultParallelism
    shards = max(-(-n_points // shard), min(cores, -(-n_points // 8192)), 1)
    blocks = max(1, -(-n_queries // block))
    judged = k // shards + 1
    dealt = lambda n: F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    left = points.select("*", size, dealt(shards).alias("shard"), every(blocks).alias("block"))
    right = single.select("*", size, every(shards).alias("shard"), dealt(blocks).alias("block"))
    id_type = dict(points.dtypes)["ids"][6:-1]

    def search(table: pa.Table, questions: pa.Table) -> pa.Table:
        if not len(table) or not len(questions):
            return pa.table({"query": questions.column("query")[:0], "ids": table.column("ids")[:0], "score": pa.array([], pa.float64())})
        # in the order of their smallest keys, which is how equal products are ranked
        table = table.take(np.argsort([ids[0] for ids in table.column("ids").to_pylist()], kind="stable"))
        questions = questions.sort_by("query")
        own, asked = _matrix(table.column("vector")), _matrix(questions.column("vector"))
        best = Forest(own, trees).search(asked, k + 1, judged, recall)
        query, column = np.nonzero(best.places >= 0)
        place = best.places[query, column]
        # summed anew in one fixed order, whatever the search did
        score = np.einsum("ij,ij->i", asked[query], own[place])
        return pa.table({"query": questions.column("query").take(query), "ids": table.column("ids").take(place), "score": score})

    cell = ["size", "shard", "block"]
    found = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(search, f"query {id_type}, ids array<{id_type}>, score double")
    each = found.select("query", "score", F.explode("ids").alias("vec_id"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # one more than asked for, as a query's own key is still among them
    short = each.withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= k + 1).drop("place")
    of_query = asked.join(single, "vector").select(F.col("id").alias("query_id"), "query")
    pairs = of_query.join(short, "query").where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
