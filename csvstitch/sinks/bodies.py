"""Gzip members for the bodies of merged files, one per input file and header.

The task that decodes an input file also drops its header copies and packs what
is left, so lines never become rows: nothing is sorted or shuffled by line, and
each file's lines stay together and in order.
"""

from __future__ import annotations

import gzip
import hashlib
import tempfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import codec
from ..sources.objects import KEY, stored_bytes
from .publish import arrow_fs, put_once

LEVEL = 6
# Requests that share one decoding of a file; bounds the row that lists them.
READERS_PER_ROW = 1000
# Packed bytes of a body held in memory; a larger one goes to the task's temporary folder.
SPOOL_BYTES = 1 << 20


def readers_of_files(work: DataFrame, reader: Column, limit: int = READERS_PER_ROW) -> DataFrame:
    """Files with the ``readers`` of each, from a row for each request ``rid`` and file. A row lists up to ``limit`` of them."""
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy("rid")) - 1
    return work.withColumn("_row", F.floor(place / limit)).groupBy(*KEY, "_row").agg(F.collect_list(reader).alias("readers")).drop("_row")


def without_header(lines: list[str], header_key: str) -> list[str]:
    """The lines that are no header copies."""
    return [line for line in lines if header_key not in line or line.strip() != header_key] if header_key else lines


def pack_lines(lines: list[str]) -> bytes:
    """The lines as a gzip member, each with an LF; empty if there are none."""
    return gzip.compress(("\n".join(lines) + "\n").encode(), LEVEL, mtime=0) if lines else b""


class Body:
    """The lines of one file that are no copies of a header, packed as a gzip member while they are read."""

    def __init__(self, header_key: str):
        self.header_key = header_key
        self.copies = 0
        self.member = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
        self.packer = None

    def add(self, lines: list[str]) -> None:
        body = without_header(lines, self.header_key)
        self.copies += len(lines) - len(body)
        if body:
            self.packer = self.packer or zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            self.member.write(self.packer.compress(("\n".join(body) + "\n").encode()))

    def finish(self) -> None:
        if self.packer:
            self.member.write(self.packer.flush())


@contextmanager
def packed_bodies(content: bytes | memoryview, header_keys: Iterable[str]) -> Iterator[tuple[str, int, dict[str, Body]]]:
    """Status and number of lines of a stored object, and its body for each header.

    The object is decoded once, block by block. A body without a ``packer`` has no lines.
    """
    with ExitStack() as files:
        bodies = {key: Body(key) for key in header_keys}
        for body in bodies.values():
            files.enter_context(body.member)
        blocks, n = codec.TextBlocks(content), 0
        for text in blocks:
            lines = codec.split_lines(text)
            n += len(lines)
            for body in bodies.values():
                body.add(lines)
        if blocks.status not in codec.READABLE:
            n, bodies = 0, {key: Body(key) for key in bodies}
        for body in bodies.values():
            body.finish()
        yield blocks.status, n, bodies


def write_bodies(files: DataFrame, stage: str) -> DataFrame:
    """Write each file's body under ``<stage>/part=<rid>`` for every request that reads it.

    ``files`` holds ``name, content`` and ``readers``, an array of ``rid,
    header_key``. A file is decoded once and packed once for each distinct header.
    Returns ``rid, status, lines, copies`` per request and file; unreadable files
    write nothing. A task that runs again finds its files or writes the same ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs(stage)
        for batch in batches:
            for name, content, readers in zip(*(batch.column(c) for c in ("name", "content", "readers"))):
                member = hashlib.sha256(name.as_py().encode()).hexdigest() + ".gz"
                readers, out = readers.as_py(), []
                with packed_bodies(stored_bytes(content), {reader["header_key"] for reader in readers}) as (status, lines, bodies):
                    for reader in readers:
                        rid, body = reader["rid"], bodies[reader["header_key"]]
                        if body.packer:
                            put_once(fs, f"{root}/part={rid}", member, body.member)
                        out.append({"rid": rid, "status": status, "lines": lines, "copies": body.copies})
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("rid", pa.int64()), ("status", pa.string()), ("lines", pa.int64()), ("copies", pa.int64())])
    return files.select("name", "content", "readers").mapInArrow(run, "rid bigint, status string, lines bigint, copies bigint")
