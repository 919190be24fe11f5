"""Large gzip files on a file system, each read by many tasks.

A gzip file can consist of many members, each of which can be decompressed on
its own. A file is cut where members begin, about every 32 MB, and each task
reads what lies between two cuts. A line belongs to the part it begins in: the
task that reads that part goes on into the next one until the line ends. A file
of one member stays whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import codec
from ..session import fresh_dir
from ..sinks.publish import arrow_fs
from .objects import line_arrays
from .streamed import READ_CHUNK, Unreadable, gunzip_chunks

# Stored bytes of a part. Larger files are cut.
PART_BYTES = 32 << 20
# How a member begins, and the stored bytes that must decompress before a place counts as its start.
MEMBER = codec.GZIP_MAGIC + b"\x08"
PROBE_BYTES = 1 << 16


class _Range:
    """The bytes of an open file from one place to another."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        file.seek(start)
        self.file, self.left = file, end - start

    def read(self, size: int) -> bytes:
        block = self.file.read(min(size, self.left))
        self.left -= len(block)
        return block


def _begins_member(data: bytes) -> bool:
    packer = zlib.decompressobj(31)
    try:
        packer.decompress(data)
    except zlib.error:
        return False
    return packer.eof or len(data) == PROBE_BYTES


def member_start(file: BinaryIO, at: int, end: int) -> int | None:
    """Where the first member begins that begins in a range of the file."""
    while at < end:
        file.seek(at)
        block = file.read(READ_CHUNK + PROBE_BYTES)
        found = block.find(MEMBER, 0, READ_CHUNK + len(MEMBER) - 1)
        if found < 0:
            at += READ_CHUNK
        elif at + found < end and _begins_member(block[found : found + PROBE_BYTES]):
            return at + found
        else:
            at += found + 1
    return None


def part_text(file: BinaryIO, path: str, start: int, end: int, size: int) -> Iterator[bytes]:
    """The text of the lines that begin in a part, in pieces.

    A line that begins right at the end of a part belongs to it as well. Fails if no
    member ends where the part does, so a wrong cut can never change the lines.
    """
    own = gunzip_chunks(_Range(file, start, end), path, {})
    if start:
        for piece in own:
            if cut := piece.find(b"\n") + 1:
                yield piece[cut:]
                break
        else:
            return
    yield from own
    for piece in gunzip_chunks(_Range(file, end, size), path, {}):
        cut = piece.find(b"\n") + 1
        yield piece[: cut or None]
        if cut:
            return


def _find_cuts(part_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["start"]:
                    fs, inner = arrow_fs(row["path"])
                    with fs.open_input_file(inner) as file:
                        row["start"] = member_start(file, row["start"], min(row["start"] + part_bytes, row["size"]))
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return run


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, size, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "start", "end"))):
            fs, inner = arrow_fs(path)
            with fs.open_input_file(inner) as file:
                first = start == 0
                for block in codec.line_blocks(part_text(file, path, start, end, size)):
                    try:
                        text = block.decode("utf-8")
                    except UnicodeDecodeError:
                        raise Unreadable(codec.BAD_UTF8, path) from None
                    # Spark's line reader drops a byte-order mark at the start of a file; do the same here.
                    for value, _ in line_arrays(text.removeprefix("\ufeff") if first else text):
                        yield pa.RecordBatch.from_arrays([pa.repeat(path, len(value)), value], ["path", "value"])
                    first = False


def large_file_lines(files: DataFrame, part_bytes: int) -> DataFrame:
    """Every line of the gzip files in ``files`` (``path, size``): ``path, value``; strict.

    Parts are dealt out in their order, so a file's lines stay in order from task to task.
    """
    spark = files.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(part_bytes).cast("bigint")))
    ranges = files.select("path", "size", starts.alias("start")).repartition(width, "path", "start")
    cuts = ranges.mapInArrow(_find_cuts(part_bytes), "path STRING, size BIGINT, start BIGINT").where("start is not null")
    end = F.coalesce(F.lead("start").over(Window.partitionBy("path").orderBy("start")), "size")
    listed = fresh_dir(spark, "file-parts")
    cuts.withColumn("end", end).write.parquet(listed)
    parts = spark.read.parquet(listed).repartitionByRange(width, "path", "start").sortWithinPartitions("path", "start")
    return parts.mapInArrow(_read_parts, "path STRING, value STRING")
