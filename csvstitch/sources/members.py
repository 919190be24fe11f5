"""Large gzip objects read in parts by many tasks.

A gzip object can consist of many members, each of which can be decompressed on
its own. An index, made in one pass, cuts an object into parts of whole members
and says which line each part begins with. Later reads hand the parts to
different tasks. A line belongs to the part it begins in; what it has beyond that
part's end is kept in the index.
"""

from __future__ import annotations

import codecs
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import members_of
from .objects import KEY, attach_content

# Text bytes after which a part ends.
PART_BYTES = 8 << 20
LINES_PER_BATCH = 65536


def parts_of(data: bytes, part_bytes: int = PART_BYTES) -> list[dict]:
    """The parts of an object: ``start`` and ``stored`` bytes, first ``member`` and ``line`` (from 1), ``continued``, ``rest``.

    ``continued`` says that a part begins inside a line, and ``rest`` is what its last
    line has in later parts. Raises ``zlib.error`` or ``UnicodeDecodeError`` for a bad object.
    """
    parts, check = [], codecs.getincrementaldecoder("utf-8")()
    at, size, begun, owner = 0, part_bytes, 0, None  # owner: the part in which the open line began
    for number, (stored, text) in enumerate(members_of(data), 1):
        check.decode(text)
        if size >= part_bytes:
            size = 0
            parts.append({"start": at, "stored": 0, "member": number, "line": begun + 1, "continued": owner is not None, "rest": []})
        part = parts[-1]
        part["stored"] += stored
        at, size = at + stored, size + len(text)
        if owner is not None:
            end = text.find(b"\n") + 1 or len(text)
            if owner is not part:
                owner["rest"].append(text[:end])
            if text[:end].endswith(b"\n"):
                owner = None
            text = text[end:]
        if text:
            begun += text.count(b"\n") + (not text.endswith(b"\n"))
            owner = None if text.endswith(b"\n") else part
    check.decode(b"", True)
    return [part | {"rest": b"".join(part["rest"])} for part in parts]


def part_lines(data: bytes, first_member: int, first_line: int, continued: bool, rest: bytes) -> Iterator[tuple[int, int, str]]:
    """Number, member and text of each line that begins in a part."""
    texts = [text for _, text in members_of(data)]
    ends, text = list(accumulate(map(len, texts))), b"".join(texts)
    at = (text.find(b"\n") + 1 or len(text)) if continued else 0
    lines = (text[at:] + rest).split(b"\n")
    if not lines[-1]:
        lines.pop()
    for number, line in enumerate(lines, first_line):
        yield number, first_member + bisect_right(ends, at), line.decode().removesuffix("\r")
        at += len(line) + 1


_INDEX = pa.schema([("start", pa.int64()), ("stored", pa.int64()), ("member", pa.int64()), ("line", pa.int64()), ("continued", pa.bool_()), ("rest", pa.binary()), ("problem", pa.string())])
_LINES = pa.schema([("generation", pa.int64()), ("line", pa.int64()), ("member", pa.int64()), ("value", pa.string())])


def index_members(objects: DataFrame, wanted: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The parts of each wanted object (see :func:`parts_of`), or one row with the ``problem`` of a bad one.

    Objects are named by ``bucket, name, generation``. Zero bytes have no parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                content = batch.column("content")[row].as_py() or b""
                try:
                    parts = parts_of(content, part_bytes)
                except (zlib.error, UnicodeDecodeError) as problem:
                    parts = [{"problem": str(problem)}]
                found = pa.RecordBatch.from_pylist(parts, _INDEX)
                keys = [pa.repeat(batch.column(k)[row], len(parts)) for k in KEY]
                yield pa.RecordBatch.from_arrays([*keys, *found.columns], [*KEY, *_INDEX.names])

    opened = attach_content(objects, wanted.select(*KEY)).select(*KEY, "content")
    return opened.mapInArrow(run, "bucket string, name string, generation bigint, start bigint, stored bigint, member bigint, line bigint, continued boolean, rest binary, problem string")


def read_parts(objects: DataFrame, index: DataFrame) -> DataFrame:
    """Every line of the indexed objects: ``generation, line, member, value``.

    The stored bytes of the parts are dealt out to all tasks, so that many share a large object.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for generation, data, *part in zip(*batch.columns):
                rows = part_lines(data.as_py(), *(value.as_py() for value in part))
                for some in batched(rows, LINES_PER_BATCH):
                    numbers, members, values = zip(*some)
                    yield pa.RecordBatch.from_arrays([pa.repeat(generation, len(some)), pa.array(numbers), pa.array(members), pa.array(values)], schema=_LINES)

    spark = objects.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    opened = attach_content(objects, index.where("problem is null").drop("problem"))
    data = F.substring("content", F.col("start").cast("int") + 1, F.col("stored").cast("int")).alias("data")
    parts = opened.select("generation", data, "member", "line", "continued", "rest", "start").repartition(width, "generation", "start")
    return parts.drop("start").mapInArrow(run, "generation bigint, line bigint, member bigint, value string")
