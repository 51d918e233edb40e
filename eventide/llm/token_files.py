"""Token ids of a corpus in compressed files, in key order.

A dataset is a folder with two Parquet tables. ``blocks`` has a row per run of
whole documents: where it starts in the corpus, the documents' keys and sizes,
their ids as Huffman bits, and the bit offset of every 256th id, from which
parts of a block can be decoded alone. ``code`` has the code length of each id.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.huffman import Code, code_lengths
from eventide.llm.pieces import encoder, slices
from eventide.llm.storage import written

#: Ids in a block, unless one document has more.
BLOCK = 1 << 20
#: Bytes of compressed text that are read at a time.
PACKED = 2 << 20


def _give_back() -> None:
    """Return freed memory to the system, which a worker would else hold while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def _packed(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(1).compress
    for batch in batches:
        keys = batch.column(0)
        part = np.searchsorted(bounds, keys.fill_null(0).to_numpy(), "right")
        part[keys.is_null().to_numpy(zero_copy_only=False)] = 0
        texts = pa.array([squeeze(t.as_py()) for t in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), keys, texts], ["part", "key", "text"])
    _give_back()


def _tokenised(batches: Iterator[pa.RecordBatch], rules: str, end: int, block: int) -> Iterator[pa.RecordBatch]:
    """Runs of documents with their ids; ``before`` counts the part's ids that come first."""
    tokens, expand = encoder(rules), zstandard.ZstdDecompressor().decompress
    part, before, keys, sizes, held, n_held = None, 0, [], [], [], 0

    def run() -> pa.RecordBatch:
        ids = np.concatenate(held)
        row = {"part": part, "before": before, "keys": keys, "sizes": sizes, "ids": zstandard.compress(ids.tobytes(), 1)}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        schema = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("keys", pa.list_(batch.schema.field(1).type)),
                            ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
        for low, high in slices(batch.column(2), PACKED):
            some = batch[low:high]
            texts = pa.array([expand(t.as_py()).decode() for t in some.column(2)], pa.string())
            for a, b in slices(texts):
                ids, n = tokens.encode(texts[a:b])
                ids = np.insert(ids, np.cumsum(n), end)
                n = n + 1
                first = np.cumsum(n) - n
                for i, key in enumerate(some.column(1)[a:b].to_pylist()):
                    own = some.column(0)[a + i].as_py()
                    if held and (own != part or n_held + n[i] > block):
                        yield run()
                        before, keys, sizes, held, n_held = before + n_held if own == part else 0, [], [], [], 0
                        _give_back()
                    part = own
                    keys.append(key)
                    sizes.append(int(n[i]))
                    n_held += int(n[i])
                    held.append(ids[first[i] : first[i] + n[i]])
    if held:
        yield run()
        held.clear()
    _give_back()


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(row["ids"]), np.uint32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            own = np.bincount(_ids(row), minlength=len(total))
            own[: len(total)] += total
            total = own
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text", block: int = BLOCK
) -> None:
    """Encode every text, add the id ``end``, and write all ids in ascending key order to ``path``.

    Keys are numbers; null keys come first and null texts count as empty. Rows
    that repeat a key are written as often as they occur. The driver holds the
    tokenizer file, a count per token id and a count per part of the table.
    """
    with open(tokenizer, encoding="utf-8") as f:
        rules = f.read()
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    key_type = dict(rows.dtypes)["key"]
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(rows.approxQuantile("key", [i / n_parts for i in range(1, n_parts)], 0.2 / n_parts) or [0])
    in_parts = rows.mapInArrow(lambda b: _packed(b, bounds), f"part long, key {key_type}, text binary")
    shared_rules = spark.sparkContext.broadcast(rules)
    runs = written(
        in_parts.repartition(n_parts, "part").sortWithinPartitions("part", "key").mapInArrow(
            lambda b: _tokenised(b, shared_rules.value, end, block),
            f"part long, before long, keys array<{key_type}>, sizes array<long>, ids binary",
        ),
        "ids",
    )
    counts = runs.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(max((r["id"] for r in counts), default=0) + 1, np.int64)
    for r in counts:
        total[r["id"]] = r["n"]
    lengths = code_lengths(total)
    used = np.flatnonzero(lengths)
    # an Arrow table needs no Python workers on the executors
    table = pa.table({"id": pa.array(used, pa.int64()), "length": pa.array(lengths[used], pa.int32())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/code")

    per_part = runs.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    starts, so_far = {}, 0
    for r in sorted(per_part.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        starts[r.part] = so_far
        so_far += r.n
    shared = spark.sparkContext.broadcast((lengths, starts))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, starts = shared.value
        code = Code(lengths)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.to_pylist()[0]
                bits, checkpoints = code.encode(_ids(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([starts[row["part"]] + row["before"]]), one.column("keys"), one.column("sizes"),
                     pa.array([checkpoints.tolist()], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                    ["start", "keys", "sizes", "checkpoints", "bits"],
                )
        _give_back()

    runs.mapInArrow(
        coded, f"start long, keys array<{key_type}>, sizes array<long>, checkpoints array<long>, bits binary"
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key, start, n_tokens, ids`` per document; ``ids`` are little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.uint8)
    for r in code:
        lengths[r["id"]] = r["length"]
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    key_type = dict(blocks.dtypes)["keys"][6:-1]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                sizes = np.array(one.column("sizes")[0].as_py(), np.int64)
                checkpoints = np.array(one.column("checkpoints")[0].as_py(), np.int64)
                ids = code.decode(one.column("bits")[0].as_py(), checkpoints, int(sizes.sum())).astype("<u4")
                first = np.cumsum(sizes) - sizes
                own = [ids[a : a + n].tobytes() for a, n in zip(first, sizes)]
                start = one.column("start")[0].as_py() + first
                yield pa.RecordBatch.from_arrays(
                    [one.column("keys").flatten(), pa.array(start), pa.array(sizes), pa.array(own, pa.binary())],
                    ["key", "start", "n_tokens", "ids"],
                )
        _give_back()

    return blocks.mapInArrow(decoded, f"key {key_type}, start long, n_tokens long, ids binary")
