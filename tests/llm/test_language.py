"""Language identification: distances by hand and accuracy on held-out documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.llm import jobs, language


def test_odd_texts(spark, texts):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string"
    )
    rows = [None, "", "12 !?", "the dog", "DER HUND", "ж", "a" * 100_000]
    got = {r.doc_id: r for r in language.identify(texts(rows), labelled).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"]
    assert got[5].lang_pred in ("en", "de") and 0 <= got[5].score < 0.01
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(texts(["a"]), labelled.limit(0)).first().lang_pred == "und"
    assert language.identify(texts([]), labelled).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.language_predictions(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
