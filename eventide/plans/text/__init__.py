"""Jobs over landed lines of free text: tokens, guard lines and word counts.

Tokens come from splitting a line at every single space (trailing empty
tokens dropped); they compare exactly, so case, punctuation and Unicode form
all matter. ``line_id`` is the arrival order, ``arrived_at`` the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.sketches import distinct_estimate
from eventide.functions.text import is_guard_line, space_tokens
from eventide.operators.ordered import chunking, running_count
from eventide.operators.ranking import top_k
from eventide.operators.windows import window_sum
from eventide.sources.tables import read_table

TABLE = "text_lines"
WORDS_VIEW = "text_words"


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE, ["line_id", "arrived_at", "line"])


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: the line's columns but ``line``, plus ``pos`` and ``word``."""
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*keep, F.posexplode(space_tokens(F.col("line"))).alias("pos", "word"))


def _line_chunks(spark: SparkSession, folder: str):
    return chunking(read_table(spark, folder, TABLE, ["line_id"]), "line_id")


def _running_word_counts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    chunks = _line_chunks(spark, folder)
    toks = tokens(text_lines(spark, folder)).drop("arrived_at")
    return running_count(toks, keys=["word"], order=["line_id", "pos"], out=out, chunk=chunks.of(F.col("line_id")))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each line with its 0-based position."""
    return tokens(text_lines(spark, folder)).select("line_id", F.col("pos").cast("int"), "word")


def stop_guard_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with ``quarantined`` set on guard lines (text starting ``stop``)."""
    return text_lines(spark, folder).select("line_id", "line", is_guard_line("line").alias("quarantined"))


def stop_guard_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """The lines unchanged, but the job fails as soon as a guard line is read.

    The check is part of the filter, so Spark cannot prune it away; the error
    names the line_id of the guard line.
    """
    lines = text_lines(spark, folder)
    guard = F.when(
        is_guard_line("line"),
        F.raise_error(F.concat(F.lit("guard line stops the job: line_id="), F.col("line_id").cast("string"))),
    ).otherwise(F.lit(True))
    return lines.where(guard.cast("boolean")).select("line_id", "line")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every token, the number of equal tokens up to and including it."""
    return _running_word_counts(spark, folder, "running_count").select(
        "line_id", F.col("pos").cast("int"), "word", "running_count"
    )


def word_count_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The additions of the word-count changelog: one new count per token."""
    return _running_word_counts(spark, folder, "counts").select("line_id", F.col("pos").cast("int"), "word", "counts")


def stream_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total count per word, expressed in SQL over the named table of words."""
    tokens(text_lines(spark, folder)).createOrReplaceTempView(WORDS_VIEW)
    return spark.sql(f"SELECT word, count(*) AS counts FROM {WORDS_VIEW} GROUP BY word")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words seen at least twice, most frequent first, ties by word."""
    tokens(text_lines(spark, folder)).createOrReplaceTempView(WORDS_VIEW)
    return spark.sql(
        f"SELECT word, count(*) AS counts FROM {WORDS_VIEW} GROUP BY word HAVING count(*) >= 2 "
        "ORDER BY counts DESC, word ASC"
    )


def word_count_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the upserted word-count table: count and last line per word."""
    return tokens(text_lines(spark, folder)).groupBy("word").agg(
        F.count(F.lit(1)).alias("counts"), F.max("line_id").alias("last_line_id")
    )


def guarded_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each whole line's text, guard lines left out."""
    chunks = _line_chunks(spark, folder)
    lines = text_lines(spark, folder).where(~is_guard_line("line")).drop("arrived_at")
    return running_count(
        lines, keys=["line"], order=["line_id"], out="running_count", chunk=chunks.of(F.col("line_id"))
    ).select("line_id", "line", "running_count")


def resumable_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total count per whole line text, guard lines left out."""
    lines = text_lines(spark, folder).where(~is_guard_line("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("total"))


def guard_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The guard lines, for a quarantine table."""
    return text_lines(spark, folder).where(is_guard_line("line"))


def word_counts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each word per 10-minute window of arrival time."""
    return window_sum(
        tokens(text_lines(spark, folder)), keys=["word"], ts="arrived_at", size="10 minutes",
        aggs=[F.count(F.lit(1)).alias("counts")],
    )


def top_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent non-empty words of each arrival hour."""
    words = tokens(text_lines(spark, folder)).where(F.col("word") != "")
    counts = window_sum(words, keys=["word"], ts="arrived_at", size="1 hour", aggs=[F.count(F.lit(1)).alias("counts")])
    ranked = top_k(counts, group=["window_start"], order=[F.desc("counts"), F.asc("word")], k=10)
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "counts")


def approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least 0.1% of all non-empty tokens, with estimated counts.

    One pass keeps a frequent-items sketch of at most 65,536 counters; estimates
    are never too low, and too high by at most 0.01% of the tokens.
    """
    words = tokens(text_lines(spark, folder)).where(F.col("word") != "")
    found = words.agg(F.expr("approx_top_k(word, 2000, 65536)").alias("top"), F.count(F.lit(1)).alias("total"))
    counts = found.select("total", F.inline("top").alias("word", "counts_estimate"))
    return counts.where(F.col("counts_estimate") >= F.col("total") * F.lit(0.001)).drop("total")


def approx_distinct_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and an estimated vocabulary size (HLL sketch) per arrival hour."""
    words = tokens(text_lines(spark, folder)).where(F.col("word") != "")
    out = window_sum(
        words, keys=[], ts="arrived_at", size="1 hour",
        aggs=[F.count(F.lit(1)).alias("tokens"), distinct_estimate("word").alias("distinct_estimate")],
    )
    return out.select(F.col("window_start").alias("hour_start"), "tokens", "distinct_estimate")
