"""Tail growing shard files ``<dir>/<shard>.txt`` as a resumable stream.

A Python data source (``format("shard_tail")``). The stream's offset is the
byte position, per file, just after the last complete line (its ``\\n``);
Spark stores it in the checkpoint, so a restarted query resumes exactly
there. Text after a file's last newline waits for the rest of its line.

Each micro-batch reads the new byte range of every file on the executors,
cut into pieces of at most ``maxBytesPerPartition``. A piece emits the lines
that start inside it (reading on to finish its last line), so pieces may
split anywhere and still give every line once. A file that shrinks below its
stored offset fails the query. The folder must be visible to every executor.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "shard string, byte_offset bigint, line string"
SHARD_FILE = re.compile(r"^(\d+)\.txt$")
DEFAULT_PIECE = 64 << 20
_SCAN = 1 << 16


class Piece(InputPartition):
    def __init__(self, path: str, shard: str, start: int, end: int, first: bool, limit: int):
        super().__init__((path, start, end))
        self.path, self.shard, self.start, self.end, self.first, self.limit = path, shard, start, end, first, limit


def complete_length(path: str, size: int) -> int:
    """Bytes of ``path`` up to and including its last newline within ``size``."""
    with open(path, "rb") as f:
        pos = size
        while pos > 0:
            step = min(_SCAN, pos)
            f.seek(pos - step)
            block = f.read(step)
            i = block.rfind(b"\n")
            if i >= 0:
                return pos - step + i + 1
            pos -= step
    return 0


def shard_files(folder: str) -> dict[str, str]:
    out = {}
    for name in os.listdir(folder):
        m = SHARD_FILE.match(name)
        if m:
            out[m.group(1)] = os.path.join(folder, name)
    return out


def ready_offsets(folder: str, previous: dict[str, int]) -> dict[str, int]:
    """End of the complete lines of every shard; fails if a file shrank."""
    out = dict(previous)
    for shard, path in shard_files(folder).items():
        size = os.path.getsize(path)
        done = previous.get(shard, 0)
        if size < done:
            raise RuntimeError(f"shard file {path} shrank below its read offset {done}")
        out[shard] = max(done, complete_length(path, size)) if size > done else done
    return out


def pieces(folder: str, start: dict[str, int], end: dict[str, int], piece_bytes: int) -> list[Piece]:
    files = shard_files(folder)
    out = []
    for shard in sorted(end, key=int):
        a, b = start.get(shard, 0), end[shard]
        if b < a:
            raise RuntimeError(f"shard {shard} ends at byte {b}, before its stored offset {a}: the file shrank")
        pos = a
        while pos < b:
            nxt = min(b, pos + piece_bytes)
            out.append(Piece(files[shard], shard, pos, nxt, pos == a, b))
            pos = nxt
    return out


def read_piece(p: Piece) -> Iterator[tuple[str, int, str]]:
    """Lines that start in [p.start, p.end); the last may run on past p.end."""
    with open(p.path, "rb") as f:
        if p.first:
            pos = p.start
            f.seek(pos)
        else:
            # Skip the line in progress at p.start: the previous piece owns it.
            f.seek(p.start - 1)
            skipped = f.readline()
            if not skipped.endswith(b"\n"):
                return
            pos = p.start - 1 + len(skipped)
        while pos < p.end and pos < p.limit:
            raw = f.readline()
            if not raw.endswith(b"\n"):
                return
            text = raw[:-1]
            if text.endswith(b"\r"):
                text = text[:-1]
            yield (p.shard, pos, text.decode("utf-8"))
            pos += len(raw)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.piece_bytes = int(options.get("maxBytesPerPartition", DEFAULT_PIECE))
        self.known: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        self.known = ready_offsets(self.folder, self.known)
        return dict(self.known)

    def partitions(self, start: dict, end: dict):
        self.known = {k: max(v, self.known.get(k, 0)) for k, v in end.items()}
        return pieces(self.folder, start, end, self.piece_bytes)

    def read(self, partition: Piece):
        return read_piece(partition)

    def commit(self, end: dict) -> None:
        return None


class _BatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.piece_bytes = int(options.get("maxBytesPerPartition", DEFAULT_PIECE))

    def partitions(self):
        return pieces(self.folder, {}, ready_offsets(self.folder, {}), self.piece_bytes)

    def read(self, partition: Piece):
        return read_piece(partition)


class ShardTailSource(DataSource):
    """``spark.readStream.format("shard_tail").load(folder)``; also readable as a table."""

    @classmethod
    def name(cls) -> str:
        return "shard_tail"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return _StreamReader(self.options)

    def reader(self, schema):
        return _BatchReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(ShardTailSource)
