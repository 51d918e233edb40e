"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept, drops some of
them, and returns the rest with all their columns; the last one returns the
ids and a digest of what they decode to. Rows are told apart by id and text, so
several may share a `doc_id` or have none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import contamination, exact, jobs, language, sampling, simhash
from eventide.llm.storage import written


ROW = "__row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key from `doc_id` and text, in the order of `doc_id`, those without one last."""
    digest = F.unhex(F.md5(F.coalesce(docs["text"], F.lit("")))).alias("digest")
    return docs.withColumn(ROW, F.struct(docs["doc_id"].isNull().alias("last"), docs["doc_id"].alias("id"), digest))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    gone = dropped.select(dropped[ROW].alias("_dropped"))
    return rows.join(gone, rows[ROW] == gone["_dropped"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language in the corpus."""
    rows = _keyed(docs)
    found = language.identify(rows, rows, key=ROW)
    return _without(rows, found.where(f"lang_pred = '{language.UNDETERMINED}' or score = 0")).drop(ROW)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest id."""
    rows = _keyed(docs)
    return _without(rows, exact.exact_duplicates(rows, key=ROW).where("not kept")).dropDuplicates([ROW]).drop(ROW)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts linked by fingerprints within 2 bits over 3-word shingles, keep the one with the smallest id."""
    rows = _keyed(docs)
    classes = simhash.near_duplicates(rows, key=ROW, shingle=3, max_bits=2)
    return _without(rows, classes.where(F.col(ROW) != F.col("component_id"))).drop(ROW)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _keyed(docs)
    return _without(rows, contamination.benchmark_overlap(rows, benchmark, key=ROW).where(jobs.is_contaminated())).drop(ROW)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every text that is left, and the digest of the text decoded from it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = sampling.encode_sampled(docs, model, decoded=True)
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("exact_copies", one_of_each_text),
    ("near_copies", one_of_near_copies),
    ("benchmarks", free_of_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each to what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
