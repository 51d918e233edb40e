"""Streaming jobs: readers in, checkpointed queries out.

Every job takes a streaming DataFrame (from :mod:`eventide.sources`), a
folder for its outputs and a checkpoint folder, and returns the started
``StreamingQuery``. Offsets and state live in the checkpoint; sinks are
either Spark's exactly-once file sink or per-batch idempotent writes
(:mod:`eventide.streaming.tables`), so a stop and restart on the same
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.fields import exact_money_sum
from eventide.functions.text import is_guard_line
from eventide.functions.times import from_epoch_ms
from eventide.operators.changelog import retractions, upserts
from eventide.operators.enrich import latest_rows
from eventide.operators.layouts import CHANNELS, ORDER, parse_layout
from eventide.sources.bus import RECORD_ID
from eventide.streaming.carried import count_windows, running_totals
from eventide.streaming.state import session_timeout_stream
from eventide.streaming.tables import BatchTables, Carried, ChangeTable, added, newest_totals

CHECKPOINT_EVERY = "5 seconds"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": CHECKPOINT_EVERY})).start()


def to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Append a stream to a Parquet table with Spark's exactly-once file sink."""
    return _start(df.writeStream.format("parquet").option("path", path).outputMode(mode), checkpoint, trigger)


def to_console(df: DataFrame, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch to standard output, for trying a job by hand.

    The console sink keeps no output and is not fault tolerant; jobs write
    to tables instead.
    """
    writer = df.writeStream.format("console").option("truncate", "false").outputMode(mode)
    return writer.trigger(**(trigger or {"processingTime": CHECKPOINT_EVERY})).start()


def split_valid(df: DataFrame, tables: BatchTables, checkpoint: str, good: str, bad: str,
                trigger: dict | None = None, project: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write valid rows (optionally projected) to ``good`` and invalid ones to ``bad``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = batch.where("valid")
        tables.write(good, project(ok) if project else ok.drop("valid", "reason"), batch_id)
        tables.write(bad, batch.where(~F.col("valid")), batch_id)
        batch.unpersist()

    return _start(df.writeStream.foreachBatch(each), checkpoint, trigger)


def _going_on(results: DataFrame, step: Callable, write: Callable[[DataFrame, int], None], state: str, checkpoint: str,
              trigger: dict | None) -> StreamingQuery:
    """Run ``step(batch, carried)`` on each micro-batch: write its results, then carry on its state."""
    carried = Carried(state)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        found, left = step(batch, carried.before(batch.sparkSession, batch_id))
        write(found, batch_id)
        carried.write(left, batch_id)
        batch.unpersist()

    return _start(results.writeStream.foreachBatch(each), checkpoint, trigger)


def parse_channel(lines: DataFrame, channel: str) -> DataFrame:
    """Socket lines of one channel parsed by its layout (stream or table)."""
    return parse_layout(lines.where(F.col("channel") == channel), "line", CHANNELS[channel])


def double_numbers_job(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Numbers channel: valid lines doubled into ``doubled``, malformed ones to ``quarantine``."""
    parsed = parse_channel(lines, "numbers")

    def project(ok: DataFrame) -> DataFrame:
        return ok.select("line_id", "n", (F.col("n").cast("bigint") * 2).alias("doubled"))

    return split_valid(parsed, BatchTables(out_root), checkpoint, "doubled", "quarantine", trigger, project)


def running_totals_job(rows: DataFrame, *, keys, seq, value: str | None, out: str, name: str, out_root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Into the table ``name``: each row with ``out``, its key's total of ``value`` so far (rows counted if None)."""
    tables = BatchTables(out_root)
    order = [seq] if isinstance(seq, str) else list(seq)
    amount = (lambda: F.lit(1).cast("bigint")) if value is None else (lambda: F.col(value))

    def step(batch, carried):
        return running_totals(batch, carried, keys=keys, seq=order, value=amount(), out=out)

    return _going_on(rows, step, lambda b, i: tables.write(name, b, i), f"{out_root}/_{name}_totals", checkpoint, trigger)


def keyed_running_sum_job(
    lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Counters channel: a running total per (key1, key2) for every valid line.

    Totals are carried between micro-batches and continue across restarts.
    """
    parsed = parse_channel(lines, "counters").select("line_id", "key1", "key2", "n", "valid", "reason", "line")
    tables = BatchTables(out_root)
    good = parsed.where("valid").select("line_id", "key1", "key2", "n")
    q1 = running_totals_job(good, keys=["key1", "key2"], seq="line_id", value="n", out="running_sum", name="running_sums",
                            out_root=out_root, checkpoint=f"{checkpoint}/sums", trigger=trigger)
    q2 = _start(
        parsed.where(~F.col("valid")).writeStream.foreachBatch(lambda b, i: tables.write("quarantine", b, i)),
        f"{checkpoint}/quarantine", trigger,
    )
    return q1, q2


def running_count_job(tokens_or_lines: DataFrame, key: str, seq: str, out_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running count per ``key`` for every row."""
    return running_totals_job(tokens_or_lines, keys=[key], seq=seq, value=None, out="running_count", name="running_counts",
                              out_root=out_root, checkpoint=checkpoint, trigger=trigger)


def count_windows_job(df: DataFrame, *, keys, seq: str, value: str, n: int, out_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Complete runs of ``n`` rows per key; the rows of open runs are carried to the next micro-batch."""
    tables = BatchTables(out_root)
    return _going_on(
        df, lambda batch, carried: count_windows(batch, carried, keys=keys, seq=seq, value=value, n=n),
        lambda b, i: tables.write("windows", b.drop("values"), i), f"{out_root}/_open_windows", checkpoint, trigger,
    )


def threshold_alerts_job(df: DataFrame, *, keys, seq: str, value: str, threshold, n: int, values_out: str,
                         out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """An alert each time ``n`` values at or above ``threshold`` have built up for a key, with these values."""
    tables = BatchTables(out_root)

    def write(runs: DataFrame, batch_id: int) -> None:
        number = (F.col("window_no") + 1).alias("alert_no")
        tables.write("alerts", runs.select(*keys, number, f"last_{seq}", F.col("values").alias(values_out)), batch_id)

    return _going_on(
        df.where(F.col(value) >= F.lit(threshold)),
        lambda batch, carried: count_windows(batch, carried, keys=keys, seq=seq, value=value, n=n),
        write, f"{out_root}/_open_alerts", checkpoint, trigger,
    )


def closed_windows_job(timed_lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-word 5 s event-time sums, each appended once its window closes.

    Zero-delay watermark: a line behind the watermark is dropped by Spark.
    """
    parsed = parse_channel(timed_lines, "timed_words").where("valid")
    sums = (
        parsed.withColumn("ts", from_epoch_ms(F.col("ts_ms")))
        .withWatermark("ts", "0 seconds")
        .groupBy("word", F.window("ts", "5 seconds").alias("w"))
        .agg(F.sum(F.col("n").cast("bigint")).alias("total"))
        .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    )
    return to_files(sums, out_path, checkpoint, trigger)


def user_spend_windows_job(order_lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Spend per user in 10 s event-time windows, appended once closed."""
    orders = parse_layout(order_lines, "line", ORDER).where("valid")
    sums = (
        orders.withColumn("atime", from_epoch_ms(F.col("atime_ms")))
        .withWatermark("atime", "0 seconds")
        .groupBy("uid", F.window("atime", "10 seconds").alias("w"))
        .agg(exact_money_sum("money").alias("total"))
        .select(
            "uid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            (F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("rowtime"), "total",
        )
    )
    return to_files(sums, out_path, checkpoint, trigger)


def event_time_sessions_job(timed_lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-word event-time sessions (5 s gap), each appended once the watermark passes its end."""
    parsed = parse_channel(timed_lines, "timed_words").where("valid")
    sums = (
        parsed.withColumn("ts", from_epoch_ms(F.col("ts_ms")))
        .withWatermark("ts", "0 seconds")
        .groupBy("word", F.session_window("ts", "5 seconds").alias("s"))
        .agg(F.sum(F.col("n").cast("bigint")).alias("total"))
        .select("word", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "total")
    )
    return to_files(sums, out_path, checkpoint, trigger)


def stream_word_totals_job(tokens: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                           view: str = "stream_words") -> StreamingQuery:
    """Word totals as SQL over a named streaming table; read them with :func:`word_totals`.

    The stream's running aggregate emits each changed word's new total per
    micro-batch (update mode), and readers take the newest.
    """
    spark = tokens.sparkSession
    tokens.createOrReplaceTempView(view)
    totals = spark.sql(f"SELECT word, count(*) AS counts FROM {view} GROUP BY word")

    return _start(totals.writeStream.outputMode("update").foreachBatch(word_totals(table_path).write), checkpoint, trigger)


def word_totals(table_path: str) -> ChangeTable:
    return ChangeTable(table_path, newest_totals("word", total="counts"))


def word_count_upsert_job(tokens: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch's word counts (and last line) into the target table."""
    table = word_counts(table_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("word").agg(F.count(F.lit(1)).alias("counts"), F.max("line_id").alias("last_line_id"))
        table.write(changes, batch_id)

    return _start(tokens.writeStream.foreachBatch(each), checkpoint, trigger)


def word_counts(table_path: str) -> ChangeTable:
    return ChangeTable(table_path, added("word", sums=("counts",), largest=("last_line_id",)))


def resumable_line_counts_job(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Totals per whole line, see :func:`read_totals`; guard lines to quarantine.

    Triggers (and so checkpoints) every 5 seconds by default.
    """
    tables = BatchTables(out_root)
    table = _line_totals(out_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        guard = is_guard_line("line")
        tables.write("quarantine", batch.where(guard), batch_id)
        table.write(batch.where(~guard).groupBy("line").agg(F.count(F.lit(1)).alias("counts")), batch_id)
        batch.unpersist()

    return _start(lines.writeStream.foreachBatch(each), checkpoint, trigger)


def _line_totals(out_root: str) -> ChangeTable:
    return ChangeTable(f"{out_root}/totals", added("line", sums=("counts",)))


def read_totals(spark: SparkSession, out_root: str) -> DataFrame | None:
    table = _line_totals(out_root)
    snap = table.read(spark)
    return None if snap is None else snap.withColumnRenamed("counts", "total")


def word_changelog_job(tokens: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None,
                       view: str = "changelog_words") -> StreamingQuery:
    """Retraction changelog of the running word count and its upsert stream.

    The tokens are registered as a named streaming table and read back with
    SQL; per-token counts are carried between micro-batches, since a SQL aggregate
    on a stream emits one row per key and micro-batch, not one per token.
    """
    tokens.createOrReplaceTempView(view)
    named = tokens.sparkSession.sql(f"SELECT line_id, pos, word FROM {view}")
    tables = BatchTables(out_root)

    def write(counted: DataFrame, batch_id: int) -> None:
        changes = retractions(counted.select("line_id", "pos", "word", "counts"))
        tables.write("changelog", changes, batch_id)
        tables.write("upserts", upserts(changes), batch_id)

    def step(batch, carried):
        return running_totals(batch, carried, keys=["word"], seq=["line_id", "pos"], value=F.lit(1).cast("bigint"), out="counts")

    return _going_on(named, step, write, f"{out_root}/_totals", checkpoint, trigger)


def feed_ingest_job(records: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land bus records in a table exactly once per record id.

    Offsets are kept only in the checkpoint. The ids of all records stay in the
    query's state, so neither a lagging partition nor a late copy is misjudged
    at any distance in time; use the RocksDB state store for long topics.
    """
    unique = records.dropDuplicates(RECORD_ID)
    return to_files(unique, out_path, checkpoint, trigger)


def enrich_stream(records: DataFrame, load_dimension: Callable[[], DataFrame], out_root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Name each valid record from the dimension as it stands for that micro-batch.

    ``load_dimension`` is called once per micro-batch (for instance a JDBC
    read), so updates to the dimension show up in the next batch.
    """
    from eventide.plans.activity import current_names
    from eventide.operators.enrich import lookup_join
    from eventide.operators.layouts import ACTIVITY

    tables = BatchTables(out_root)
    unique = records.where(F.col("msg_value").isNotNull()).dropDuplicates(RECORD_ID)
    parsed = parse_layout(unique, "msg_value", ACTIVITY)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        names = current_names(load_dimension())
        enriched = lookup_join(batch.where("valid"), names, on="aid", how="left").select(
            "kafka_partition", "kafka_offset", "uid", "aid", "activity_name", "time", "event_type", "province"
        )
        tables.write("enriched", enriched, batch_id)
        tables.write("quarantine", batch.where(~F.col("valid")).select(*RECORD_ID, "msg_value", "reason"), batch_id)
        batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(each), checkpoint, trigger)


_NAME_RANK = ["version", "updated_at", "name"]


def highest_version(rows: DataFrame) -> DataFrame:
    """Of each activity, the row with the highest version, then the latest update."""
    return latest_rows(rows, key="aid", rank=_NAME_RANK, keep=[])


def merge_dimension_stream(rows: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert activity rows into the table of :func:`current_dimension`, newest version wins."""
    write = current_dimension(table_path).write
    return _start(rows.select("aid", *_NAME_RANK).writeStream.foreachBatch(write), checkpoint, trigger)


def current_dimension(table_path: str) -> ChangeTable:
    return ChangeTable(table_path, highest_version)


def live_clock_windows(word_lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-word sums over 5 s windows of the time each line reaches the job.

    ``current_timestamp()`` is fixed per micro-batch; windows are updated as
    lines arrive (update mode); read them with :func:`clock_windows`.
    """
    parsed = parse_channel(word_lines, "word_counts").where("valid")
    sums = (
        parsed.withColumn("seen_at", F.current_timestamp())
        .groupBy("word", F.window("seen_at", "5 seconds").alias("w"))
        .agg(F.sum(F.col("n").cast("bigint")).alias("total"))
        .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    )

    return _start(sums.writeStream.outputMode("update").foreachBatch(clock_windows(table_path).write), checkpoint, trigger)


def clock_windows(table_path: str) -> ChangeTable:
    return ChangeTable(table_path, newest_totals("word", "window_start", "window_end", total="total"))


def live_clock_sessions(word_lines: DataFrame, out_path: str, checkpoint: str, gap_ms: int = 5_000,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per-word sessions closed by ``gap_ms`` of wall-clock silence, idle or not."""
    parsed = parse_channel(word_lines, "word_counts").where("valid").withColumn("seen_at", F.current_timestamp())
    sessions = session_timeout_stream(parsed.select("word", "n", "seen_at"), key="word", value="n", gap_ms=gap_ms)
    return to_files(sessions, out_path, checkpoint, trigger or {"processingTime": "1 second"})


def guard_fail_fast(lines: DataFrame) -> DataFrame:
    """Lines unchanged; a line starting with ``stop`` fails the micro-batch."""
    check = F.when(
        is_guard_line("line"),
        F.raise_error(F.concat(F.lit("guard line stops the job: line_id="), F.col("line_id").cast("string"))),
    ).otherwise(F.lit(True))
    return lines.where(check.cast("boolean")).select("line_id", "line")


def run_with_restarts(start: Callable[[], StreamingQuery], attempts: int = 3, delay_s: float = 2.0,
                      timeout_s: float | None = None) -> StreamingQuery:
    """Run a checkpointed query, restarting it from its checkpoint after a
    failure at most ``attempts`` times, ``delay_s`` apart; the last error is raised."""
    failures = 0
    while True:
        query = start()
        try:
            query.awaitTermination(timeout_s)
            return query
        except Exception:
            failures += 1
            if failures > attempts:
                raise
            time.sleep(delay_s)


def parse_records_job(records: DataFrame, line: str, layout, out_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse landed lines by ``layout``: typed rows to ``parsed``, malformed ones
    (with the raw line and the reason) to ``quarantine``.

    Of bus records, redelivered copies and those without a value are left out.
    """
    if set(RECORD_ID) <= set(records.columns):
        records = records.where(F.col(line).isNotNull()).dropDuplicates(RECORD_ID)
    parsed = parse_layout(records, line, layout)
    tables = BatchTables(out_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.write("parsed", batch.where("valid").drop("valid", "reason"), batch_id)
        tables.write("quarantine", batch.where(~F.col("valid")).drop(*[n for n, _ in layout]), batch_id)
        batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(each), checkpoint, trigger)


def socket_channels_job(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One typed table per socket channel, and a quarantine of malformed lines."""
    from eventide.operators.layouts import parse_channels

    parsed = parse_channels(lines)
    tables = BatchTables(out_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for channel, layout in CHANNELS.items():
            typed = batch.where(F.col("valid") & (F.col("channel") == channel))
            tables.write(channel, typed.select("line_id", "arrived_at", *[n for n, _ in layout]), batch_id)
        tables.write("quarantine", batch.where(~F.col("valid")).select("line_id", "channel", "arrived_at", "line", "reason"), batch_id)
        batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(each), checkpoint, trigger)


def guard_job(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass lines on to ``passed``; lines starting with ``stop`` go to ``quarantine``."""
    tables = BatchTables(out_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        guard = is_guard_line("line")
        tables.write("passed", batch.where(~guard), batch_id)
        tables.write("quarantine", batch.where(guard), batch_id)
        batch.unpersist()

    return _start(lines.writeStream.foreachBatch(each), checkpoint, trigger)


def guarded_line_counts_job(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Running count per whole line; guard lines quarantined and not counted.

    Returns the counting query and the quarantine query (two sinks of one source).
    """
    guard = is_guard_line("line")
    counts = running_count_job(lines.where(~guard).select("line_id", "line"), "line", "line_id", out_root,
                               f"{checkpoint}/counts", trigger)
    tables = BatchTables(out_root)
    quarantine = _start(
        lines.where(guard).writeStream.foreachBatch(lambda b, i: tables.write("quarantine", b, i)),
        f"{checkpoint}/quarantine", trigger,
    )
    return counts, quarantine


def late_lines_job(order_lines: DataFrame, out_root: str, checkpoint: str, window_ms: int = 10_000,
                   trigger: dict | None = None) -> StreamingQuery:
    """Split order lines into ``on_time`` and ``late`` tables instead of
    dropping late ones silently.

    The watermark (the largest event time so far) is carried between micro-batches;
    inside a micro-batch each line meets the largest event time of the lines before
    it, found with a chunked running max, so no micro-batch is gathered in one task.
    """
    from eventide.functions.fields import field, split_fields, strict_long
    from eventide.operators.ordered import chunking
    from eventide.operators.windows import is_late, window_end_ms, window_start_ms, with_watermark_replay

    tables = BatchTables(out_root)
    parts = split_fields(F.col("line"))
    kept = order_lines.select(
        "line_id", "line", F.size(parts).alias("__n"), strict_long(field(parts, 0)).alias("atime_ms")
    ).where((F.col("__n") >= len(ORDER)) & F.col("atime_ms").isNotNull()).drop("__n")

    def step(batch, carried):
        chunk = chunking(batch, "line_id").of(F.col("line_id"))
        marked = with_watermark_replay(batch, event_ms="atime_ms", order=["line_id"], chunk=chunk)
        top = batch.agg(F.max("atime_ms").alias("watermark_ms"))
        if carried is not None:
            before = carried.first()["watermark_ms"]
            marked = marked.withColumn("watermark_ms", F.greatest("watermark_ms", F.lit(before).cast("bigint")))
            top = top.union(carried).agg(F.max("watermark_ms").alias("watermark_ms"))
        return marked, top

    def write(marked: DataFrame, batch_id: int) -> None:
        late = is_late(window_end_ms(window_start_ms(F.col("atime_ms"), window_ms), window_ms), F.col("watermark_ms"))
        tables.write("late", marked.where(late).select(
            "line_id", from_epoch_ms(F.col("atime_ms")).alias("atime"),
            from_epoch_ms(F.col("watermark_ms")).alias("watermark"),
            F.try_subtract("watermark_ms", "atime_ms").alias("behind_ms")), batch_id)
        tables.write("on_time", marked.where(~late).select("line_id", "line"), batch_id)

    return _going_on(kept, step, write, f"{out_root}/_watermark", checkpoint, trigger)


def arrival_sessions_job(word_lines: DataFrame, out_path: str, checkpoint: str, gap_ms: int = 5_000,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per-word sessions of ``arrived_at`` closed after ``gap_ms`` of silence,
    by a processing-time timeout, so they close even when the stream is idle."""
    parsed = parse_channel(word_lines, "word_counts").where("valid").select("word", "n", "arrived_at")
    sessions = session_timeout_stream(parsed, key="word", value="n", gap_ms=gap_ms, seen_at="arrived_at")
    return to_files(sessions, out_path, checkpoint, trigger or {"processingTime": "1 second"})


def shard_word_totals_job(shard_lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Totals per word over tailed ``word,n`` lines; unparsable lines to quarantine.

    Each byte is read once across restarts (the tail source's offsets are in
    the checkpoint); read the totals with :func:`shard_totals`.
    """
    from eventide.operators.layouts import WORD_COUNTS

    parsed = parse_layout(shard_lines, "line", WORD_COUNTS)
    tables = BatchTables(out_root)

    totals = shard_totals(out_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.write("quarantine", batch.where(~F.col("valid")).select("shard", "byte_offset", "line", "reason"), batch_id)
        changes = batch.where("valid").groupBy("word").agg(
            F.sum(F.col("n").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines"))
        totals.write(changes, batch_id)
        batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(each), checkpoint, trigger)


def shard_totals(out_root: str) -> ChangeTable:
    return ChangeTable(f"{out_root}/totals", added("word", sums=("total", "lines")))
