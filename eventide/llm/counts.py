"""Token counts with a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.pieces import encoder, slices

CACHE = "tokenizer string, digest binary, n_tokens long"


def _stored(docs: DataFrame, cache: str, version: str) -> DataFrame:
    try:
        table = docs.sparkSession.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        table = docs.sparkSession.createDataFrame([], CACHE)
    return table.where(F.col("tokenizer") == version).select("digest", "n_tokens").dropDuplicates(["digest"])


def token_counts(
    docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text",
    normalise: Callable[[Column], Column] = lambda c: c,
) -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row, counting only texts the cache lacks.

    ``tokenizer`` is the path of a tokenizers file, which the driver reads.
    ``cache`` is a Parquet table in a folder that all executors reach; it may be
    missing at first. Distinct texts whose digest it lacks for this tokenizer
    are encoded and appended; a run that is repeated after a failure may append
    a count again, which reads once. ``normalise`` must not change counts; it
    makes more texts equal. Null counts as empty. Rows that repeat a key or have
    none are returned as often as they occur. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        rules = f.read()
    version = hashlib.sha256(rules.encode()).hexdigest()
    spark = docs.sparkSession
    shared_rules = spark.sparkContext.broadcast(rules)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), F.octet_length(whole).cast("long").alias("n_bytes"), normalise(whole).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared_rules.value)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                n = own.encode(batch.column(1)[a:b])[1]
                names = pa.array([version] * len(n), pa.string())
                yield pa.RecordBatch.from_arrays([names, batch.column(0)[a:b], pa.array(n)], ["tokenizer", "digest", "n_tokens"])

    misses = rows.select(digest, "text").distinct().join(_stored(docs, cache, version), "digest", "left_anti")
    misses.select("digest", "text").mapInArrow(run, CACHE).write.mode("append").parquet(cache)
    counts = _stored(docs, cache, version)
    return rows.select("id", "n_bytes", digest).join(counts, "digest").select(F.col("id").alias(key), "n_bytes", "n_tokens")
