"""Read stored gzip files back from executor tasks, streaming.

Published objects can be far larger than one DataFrame row may hold, so
these readers never load a whole object: Spark lists the paths (the
``binaryFile`` source without its ``content`` column reads only metadata),
spreads them over tasks, and each task streams its files through
``pyarrow.fs`` and ``zlib`` in bounded chunks. Lines follow the same rules as
:func:`csvstitch.sources.objects.decode_objects`: split on LF, one trailing
CR removed, the empty piece after a final LF is not a line, strict UTF-8.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codec
from ..sinks.publish import arrow_fs
from .objects import line_arrays

# Stored bytes read per call, and decompressed bytes produced per call.
READ_CHUNK = 1 << 20
OUT_CHUNK = 8 << 20

SUMMARY_SCHEMA = (
    "path STRING, status STRING, members BIGINT, lines BIGINT, final_newline BOOLEAN, "
    "text_hash STRING, first_line STRING"
)


class Unreadable(ValueError):
    def __init__(self, status: str, path: str):
        super().__init__(f"unreadable object ({status}): path={path!r}")
        self.status = status


def list_paths(spark: SparkSession, paths: list[str] | None = None, root: str | None = None) -> DataFrame:
    """``path`` of every file under ``root`` (recursively) or of the given ``paths``, metadata only."""
    reader = spark.read.format("binaryFile")
    if root is not None:
        df = reader.option("recursiveFileLookup", "true").load(_escape_glob(root))
    else:
        df = reader.load([_escape_glob(p) for p in paths or []])
    return df.select("path")


def _spread(paths: DataFrame) -> DataFrame:
    spark = paths.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # An explicit count keeps adaptive execution from folding all files into one task.
    return paths.repartition(width, "path")


def stream_lines(files: DataFrame) -> DataFrame:
    """Every line of the file at each row's ``path``: the row's columns, ``line_number, value``; strict.

    An incomplete gzip stream or invalid UTF-8 fails the task.
    """
    schema = T.StructType([*files.schema, T.StructField("line_number", T.LongType()), T.StructField("value", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                done = 0
                for value in _file_lines(path):
                    n = len(value)
                    row = [pa.repeat(column[i], n) for column in batch.columns]
                    yield pa.RecordBatch.from_arrays([*row, pa.array(range(done + 1, done + n + 1), pa.int64()), value], schema.names)
                    done += n

    return _spread(files).mapInArrow(run, schema)


def stream_summaries(paths: DataFrame) -> DataFrame:
    """One row per file: status, members, lines, final_newline, text_hash, first_line.

    The same facts :func:`csvstitch.sources.objects.inspect_objects` gives,
    computed in one streaming pass; unreadable files get their status.
    """
    return _spread(paths).mapInArrow(_summary_task, SUMMARY_SCHEMA)


def gunzip_chunks(stream, path: str, counts: dict) -> Iterator[bytes]:
    """Decompressed bytes of every gzip member in ``stream``, in bounded pieces.

    ``counts['members']`` and ``counts['stored']`` are updated as it goes.
    Trailing bytes that do not start another member, a truncated member or
    a bad checksum raise :class:`Unreadable`.
    """
    d = None
    held = b""
    counts.setdefault("members", 0)
    counts.setdefault("stored", 0)
    while True:
        block = stream.read(READ_CHUNK)
        if not block:
            break
        counts["stored"] += len(block)
        data = held + block if held else block
        held = b""
        while data:
            if d is None:
                if len(data) < len(codec.GZIP_MAGIC):
                    held = data
                    break
                if not data.startswith(codec.GZIP_MAGIC):
                    first = counts["members"] == 0 and counts["stored"] == len(block)
                    raise Unreadable(codec.NOT_GZIP if first else codec.CORRUPT_GZIP, path)
                d = zlib.decompressobj(31)
            while True:
                try:
                    out = d.decompress(data, OUT_CHUNK)
                except zlib.error:
                    raise Unreadable(codec.CORRUPT_GZIP, path) from None
                if out:
                    yield out
                if d.eof:
                    counts["members"] += 1
                    data = d.unused_data
                    d = None
                    break
                data = d.unconsumed_tail
                if not data and len(out) < OUT_CHUNK:
                    break
    if counts["stored"] == 0:
        return
    if d is not None or held:
        raise Unreadable(codec.NOT_GZIP if counts["members"] == 0 and d is None else codec.CORRUPT_GZIP, path)


def split_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """LF-separated pieces of the concatenated ``chunks``; no empty piece after a final LF."""
    pending: list[bytes] = []
    for chunk in chunks:
        parts = chunk.split(b"\n")
        if len(parts) == 1:
            pending.append(chunk)
            continue
        pending.append(parts[0])
        yield b"".join(pending)
        yield from parts[1:-1]
        pending = [parts[-1]] if parts[-1] else []
    tail = b"".join(pending)
    if tail:
        yield tail


def _decode(piece: bytes, path: str) -> str:
    try:
        text = piece.decode("utf-8")
    except UnicodeDecodeError:
        raise Unreadable(codec.BAD_UTF8, path) from None
    return text[:-1] if text.endswith("\r") else text


def _file_lines(path: str) -> Iterator[pa.Array]:
    """The lines of one file, from blocks of about 1 MB."""
    fs, inner = arrow_fs(path)
    with fs.open_input_stream(inner, compression=None) as f:
        for block in codec.line_blocks(gunzip_chunks(f, path, {})):
            try:
                text = block.decode("utf-8")
            except UnicodeDecodeError:
                raise Unreadable(codec.BAD_UTF8, path) from None
            for value, _ in line_arrays(text):
                yield value


def _summary_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = {k: [] for k in ("path", "status", "members", "lines", "final_newline", "text_hash", "first_line")}
    for batch in batches:
        for path in batch.column("path").to_pylist():
            for k, v in zip(rows, _summarize(path)):
                rows[k].append(v)
    yield pa.RecordBatch.from_pydict(
        rows,
        schema=pa.schema(
            [
                ("path", pa.string()), ("status", pa.string()), ("members", pa.int64()), ("lines", pa.int64()),
                ("final_newline", pa.bool_()), ("text_hash", pa.string()), ("first_line", pa.string()),
            ]
        ),
    )


def _summarize(path: str) -> tuple:
    fs, inner = arrow_fs(path)
    counts: dict = {}
    digest = hashlib.sha256()
    lines = 0
    first = None
    last_byte = b""
    bad_text = False

    def tracked(chunks):
        nonlocal last_byte
        for c in chunks:
            digest.update(c)
            last_byte = c[-1:]
            yield c

    try:
        with fs.open_input_stream(inner, compression=None) as f:
            for piece in split_lines(tracked(gunzip_chunks(f, path, counts))):
                if bad_text:
                    # Keep reading so every member is still counted and checked.
                    continue
                try:
                    text = _decode(piece, path)
                except Unreadable:
                    bad_text = True
                    continue
                if lines == 0:
                    first = text
                lines += 1
    except Unreadable as bad:
        return path, bad.status, None, None, None, None, None
    if bad_text:
        return path, codec.BAD_UTF8, counts["members"], None, None, None, None
    if counts.get("stored", 0) == 0:
        return path, codec.ZERO_BYTES, 0, 0, False, None, None
    empty = counts["members"] > 0 and not last_byte
    return (
        path, codec.OK, counts["members"], lines, last_byte == b"\n",
        None if empty else digest.hexdigest(), first,
    )


def _escape_glob(p: str) -> str:
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in p)


def normalized(df: DataFrame) -> DataFrame:
    """``path`` without a ``file:`` scheme, to compare with plain local paths."""
    return df.withColumn("path", F.regexp_replace("path", "^file:(//)?", ""))
