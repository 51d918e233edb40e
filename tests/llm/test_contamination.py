"""Benchmark overlap against brute force on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from eventide.llm.contamination import benchmark_overlap


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def by_hand(text, items, size):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            part = w[i : i + size]
            for j in range(len(doc) - len(part) + 1):
                if doc[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_overlap(spark, texts, block_bytes):
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "été", "x1", "the", "of", "zu", "ñ"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([20, 13, 14, 12, 5, 3, 40])]
    items += [(7, None), (8, ""), (9, "?!"), (10, items[0][1]), (None, "alpha beta")]
    rows = [None, "", "...", say(3), say(400)]
    for _, body in items[:7]:
        rows += [body, f"{say(9)}, {body.upper()}! {say(30)}", body[: len(body) // 2], f"{body}\n{body} {say(2)}"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(texts(rows), bench, block_bytes=block_bytes).collect()}
    asked = [x for x in items if x[0] is not None]
    for i, text in enumerate(rows):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == by_hand(text, asked, 13), text


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_rows_that_share_a_key_or_have_none(spark, block_bytes):
    items = [(i, f"{w} one two three") for i, w in enumerate(["red", "green", "blue", "grey"])]
    rows = [(k, t) for k in (1, None) for t in ["red one two three", "so blue one two three", "so blue one two three", "none", None]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(docs, bench, block_bytes=block_bytes).collect()
    want = [(k, *by_hand(t, items, 13)) for k, t in rows]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in got)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    got = benchmark_overlap(texts(["a b c"]), none).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(3, 0, [])]
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_overlap(texts([]), some).count() == 0
