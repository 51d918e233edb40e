"""Reply threads from quoted passages in messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.storage import written

_MARKS = r"^(?:> ?)+"


def _digest(text: str) -> Column:
    """128 bits of the text without regard to case and white space."""
    return F.unhex(F.md5(F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))))


def _passages(messages: DataFrame) -> DataFrame:
    """Runs of lines with one quote level (0: the message's own words)."""
    lines = messages.select("id", "conv", "turn", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line"))
    marks = F.regexp_extract("line", _MARKS, 0)
    lines = lines.select(
        "id", "conv", "turn", "at", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
        F.regexp_replace("line", _MARKS, "").alias("line"),
    )
    run = F.col("at") - F.row_number().over(Window.partitionBy("id", "level").orderBy("at"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"])
    return lines.withColumn("run", run).groupBy("id", "conv", "turn", "level", "run").agg(
        F.min("at").alias("at"), in_order.alias("lines")
    )


def reply_threads(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Messages without their quotations, linked to the messages they quote.

    Returns ``conversation, thread, depth, turn, reply_to, role, text`` per
    distinct message: ``reply_to`` is the turn of the latest earlier message of
    the conversation whose own words a quotation repeats, as a whole or else in
    most of its lines. Quotations within quotations count where no shallower one
    is found, as when the message answered is missing; ``thread`` is the first turn of the chain of
    replies and ``depth`` the number of replies before this one. Sorted by
    conversation, thread, depth and turn, every message follows the one it answers.

    A message that quotes nothing, or nothing that is found, starts a thread.
    Null texts count as empty, null turns come first, exact copies of a row
    count once, and columns that aren't named are not read.
    """
    rows = messages.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).distinct()
    rows = rows.withColumn("id", F.unhex(F.md5(F.to_json(F.struct("conv", "turn", "role", "text")))))
    passages = written(_passages(rows), "passages")

    own = passages.where("level = 0").groupBy("id", "conv", "turn").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "lines"))), lambda x: x["lines"])).alias("lines")
    )
    quoted = passages.where("level > 0").select("id", "conv", "turn", "level", "at", "lines")

    def digests(df: DataFrame) -> DataFrame:
        """One row for the whole and one for each line that says something."""
        parts = F.concat(F.array(F.array_join("lines", "\n")), F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array()))
        each = df.select("*", F.posexplode(parts).alias("part", "said")).where(F.trim("said") != "")
        return each.select("conv", "turn", "id", "level", "at", (F.col("part") == 0).alias("whole"), _digest("said").alias("digest"))

    originals = digests(own.withColumn("level", F.lit(0)).withColumn("at", F.lit(-1))).dropDuplicates(["id", "digest"])
    seen = originals.union(digests(quoted))
    # for each quotation, the last original with its digest before it
    # a null turn is a number below all others, so that no message is before itself
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62)))
    earlier = Window.partitionBy("conv", "digest").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    source = F.last(F.when(F.col("at") < 0, F.struct("turn", "id")), ignorenulls=True).over(earlier)
    found = seen.withColumn("source", source).where("at >= 0 and source is not null")
    votes = found.groupBy("id", "level", "source").agg(F.max("whole").alias("whole"), F.count("*").alias("n"))
    parents = votes.groupBy("id").agg(F.max_by("source", F.struct(-F.col("level"), "whole", "n", "source")).alias("source"))

    # each round doubles how far back the open messages see, until they see the start of their thread
    replies = rows.select("id", "turn").join(parents, "id", "left").select(
        "id", F.coalesce("source.id", "id").alias("back"), F.coalesce("source.turn", "turn").alias("thread"),
        F.col("source").isNotNull().cast("long").alias("depth"), F.col("source.turn").alias("reply_to"),
        F.col("source").isNotNull().alias("open"),
    )
    chain = written(replies, "replies")
    while chain.where("open").limit(1).count():
        seen = chain.select(F.col("id").alias("back"), F.col("back").alias("b"), F.col("thread").alias("t"), F.col("depth").alias("d"))
        moved = chain.where("open").join(seen, "back").select(
            "id", F.col("b").alias("back"), F.col("t").alias("thread"), (F.col("depth") + F.col("d")).alias("depth"),
            "reply_to", (F.col("d") > 0).alias("open"),
        )
        chain = written(chain.where("not open").unionByName(moved), "replies")
    words = own.select("id", F.regexp_replace(F.array_join("lines", "\n"), r"^\s+|\s+$", "").alias("text"))
    return rows.drop("text").join(chain.drop("open"), "id").join(words, "id", "left").select(
        F.col("conv").alias(conversation), "thread", "depth", F.col("turn").alias(turn), "reply_to",
        F.col("role").alias(role), F.coalesce("text", F.lit("")).alias(text),
    )
