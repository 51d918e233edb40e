"""The operators applied to the tables of a folder, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    collocations, contamination, counts, divergence, exact, language, licences, neighbours, repeats, sampling, simhash,
)
from eventide.llm.storage import shared_folder
from eventide.llm.token_files import read_token_files, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its SimHash over 3-word shingles and its class of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words come from benchmark passages of 13 words."""
    found = contamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its language, learnt from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """For each document, its number of tokens and whether it exceeds a context of 2,048.

    Every call fills a new cache, so its result rests on no earlier run.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # this tokenizer drops white space, so its amount does not matter
    found = counts.token_counts(
        _table(spark, folder, "documents"), path, shared_folder(spark, "token-counts"), normalise=exact.one_space
    )
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as compressed token ids, read it back, and give each document's place and checksum."""
    path = shared_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer, end=2)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sampled_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """For each document, a sampled segmentation and the digest of the text decoded from it."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = sampling.encode_sampled(_table(spark, folder, "documents"), model, decoded=True)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the licence notices in it."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the bytes in strings of 100 that occur earlier, and what is left without them."""
    return repeats.earlier_repeats(_table(spark, folder, "documents")).drop("removed")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    found = collocations.collocations(_table(spark, folder, "documents"))
    return found.withColumnRenamed("group", "lang")


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """For each source, how far it is from the other sources of its language, and the terms it favours."""
    return divergence.source_divergences(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
