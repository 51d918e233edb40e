"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import hashlib
import os

import corpus_pipeline


def test_stages(spark, scratch):
    prose = "Every word of this text is ordinary and says little about the weather in the north of the country today. " * 4
    quiz = "which planet is the largest of all and how many moons does it have today"
    rows = [
        (0, prose, "en"), (1, prose.replace(" ", "  "), "en"), (2, "1234 !!", "en"), (3, None, None), (4, quiz + " Answer", "en"),
        (5, "Ein ganz anderer kurzer Text, der bleibt.", "de"), (6, prose + "1", "en"), (None, "no id", "en"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as keep_id", "1 as component_id", "0 as _kept")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, quiz)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, kept = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    assert kept[0] == {0, 1, 4, 5, 6, None} and kept[1] == {0, 4, 5, 6, None}
    assert {0, 4, 5, None} <= kept[2] <= kept[1] and kept[3] == kept[2] - {4}
    out = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in out.collect()} == kept[3] and os.listdir(scratch)
    whole = {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text, _ in rows}
    assert all(r.decoded_sha256 == whole[r.doc_id] for r in out.collect())


def test_rows_that_share_an_id_or_have_none(spark, scratch):
    clean = "A clean text about the sea and the ships that sail on it, unlike any other text in this small corpus. " * 3
    other = "Bread is baked early in the morning, long before the first people of the town get up and want some. " * 3
    quiz = "which planet is the largest of all and how many moons does it have today"
    rows = [(1, clean), (1, other), (0, other.replace(" ", "  ")), (1, clean), (None, quiz), (None, "A short text that stays."), (2, quiz)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, quiz)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    assert sorted(map(str, docs.select("doc_id", "text").collect())) == sorted(
        str(spark.createDataFrame([r], "doc_id long, text string").first()) for r in (rows[0], rows[2], rows[5]))


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
