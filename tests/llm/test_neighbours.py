"""Nearest neighbours against all inner products."""

from __future__ import annotations

import os

import numpy as np
import pytest

from eventide.llm import jobs
from eventide.llm.neighbours import nearest_neighbours


def brute(rows, queries, k):
    fit = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v]
    fit = [(i, v) for i, v in fit if np.isfinite(v).all() and v.any()]
    out = []
    for q in sorted({i for i, _ in fit if queries(i)}):
        best = {}
        for own in (v for i, v in fit if i == q):
            for i, v in fit:
                if i != q and len(v) == len(own):
                    best[i] = max(best.get(i, -np.inf), float(own @ v))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(q, rank, i, score) for rank, (i, score) in enumerate(ranked, 1)]
    return out


@pytest.fixture(scope="module")
def made_up():
    draw = np.random.default_rng(5)
    # whole numbers give many ties; lengths differ widely
    rows = [(i, draw.integers(-3, 4, 6).astype(float).tolist()) for i in range(400)]
    rows += [(1000 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 1.0]) for i in range(200)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 6), (2003, [1.0, None] * 3), (2004, [float("nan")] * 6),
             (2005, [float("inf")] + [0.0] * 5), (None, [1.0] * 6), (2010, [5.0, 5.0]), (2020, [1.0, -1.0]), (3000, [900.0] * 6)]
    rows += rows[:30] + [(-10, [-0.0, 1.0, 0.0, 0.0, 0.0, 0.0])]
    return rows


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=7, recall=1.0, **options).collect()
    return sorted(map(tuple, got))


def test_equals_brute_force(spark, made_up):
    assert found(spark, made_up) == brute(made_up, lambda i: i % 10 == 0, 7)


def test_several_forests(spark, made_up):
    got, true = found(spark, made_up, shard=100, block=9), brute(made_up, lambda i: i % 10 == 0, 7)
    assert [r[:2] for r in got] == [r[:2] for r in true]
    # a forest is judged by its share of the nearest only, so some of the last ranks may differ
    assert sum(a[3] == b[3] for a, b in zip(got, true)) > 0.95 * len(true)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(table, table).count() == 0
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert nearest_neighbours(one, one).count() == 0


def test_key_with_several_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table.where("vec_id = 1"), recall=1.0).collect()
    assert list(map(tuple, got)) == [(1, 1, 2, 3.0)]


def test_recall(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = np.array([r.embedding for r in rows], float)
    ids = np.array([r.vec_id for r in rows])
    found = jobs.vector_neighbours(spark, folder).toPandas().groupby("query_id")["vec_id"].agg(set)
    assert len(found) == (ids % 20 == 0).sum()
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        hits += len(found[ids[q]] & set(ids[np.argsort(-products)[:20]]))
    assert hits >= 0.93 * 20 * len(found)
