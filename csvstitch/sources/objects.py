"""The object store as a DataFrame.

An inventory table holds one row per stored object version:
``bucket, name, generation, size, created_at, content`` and more. Rows can be
delivered twice and a name can have several generations; every reader here
works on the *live* object of each name, the highest generation.

Metadata and content are kept apart on purpose: listing, matching and
discovery read only the small columns (the parquet scan prunes ``content``),
and ``content`` is joined back only for the objects a job really opens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codec
from ..plans.sizing import configure_contents, join_checked, join_written
from ..session import fresh_dir

KEY = ["bucket", "name", "generation"]

# Lines handed to Spark per Arrow batch; bounds task memory for huge objects.
LINES_PER_BATCH = 65536


def live_objects(objects: DataFrame) -> DataFrame:
    """Current version of every (bucket, name): the row with the highest generation.

    One aggregation with map-side partial aggregation, so a name with very many
    generations (a rolling snapshot) does not overload one task. Repeated rows
    count once because they carry the same generation. Every aggregate keeps a
    fixed-width buffer (``max``, ``max_by``), so Spark plans a hash aggregate
    rather than sorting the listing.
    """
    return (
        objects.select("bucket", "name", "generation", "size", "created_at")
        .groupBy("bucket", "name")
        .agg(
            F.max("generation").alias("generation"),
            F.max_by("size", "generation").alias("size"),
            F.max_by("created_at", "generation").alias("created_at"),
        )
        .withColumn("is_placeholder", F.col("name").endswith("/"))
    )


def live_files(objects: DataFrame) -> DataFrame:
    """Live objects that are files, not folder placeholders."""
    return live_objects(objects).where(~F.col("is_placeholder")).drop("is_placeholder")


def attach_content(objects: DataFrame, wanted: DataFrame, prefix_bytes: int | None = None) -> DataFrame:
    """Join the stored bytes to ``wanted`` rows, which hold at least ``KEY``.

    ``objects`` is the inventory as read from its files. One stored row is chosen
    for each wanted object first, from the small columns and the rows' places in
    those files, and written with the wanted columns. The contents are then
    picked out by place, in the task that reads them: they are not shuffled, and
    repeated inventory rows do not double an object's lines. (If the chosen rows
    take over 16 MB, contents are shuffled once.)

    With ``prefix_bytes``, ``content`` holds only that many leading stored
    bytes and ``stored_bytes`` the full stored length.
    """
    spark = objects.sparkSession
    configure_contents(spark)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    stored = objects.select(*KEY, F.struct(*place).alias("_place")).groupBy(*KEY).agg(F.min("_place").alias("_place"))
    listed = fresh_dir(spark, "wanted")
    join_checked(wanted, stored, KEY).select(*wanted.columns, "_place.*").write.parquet(listed)
    content = [F.col("content")]
    if prefix_bytes is not None:
        content = [F.substring("content", 1, prefix_bytes).alias("content"), F.octet_length("content").cast("bigint").alias("stored_bytes")]
    picked = join_written(objects.select(*place, *content), spark.read.parquet(listed), ["_file", "_row"])
    return picked.drop("_file", "_row")


def stored_bytes(content: pa.BinaryScalar) -> memoryview:
    """An object's stored bytes as they lie in the batch, not copied."""
    buffer = content.as_buffer()
    return memoryview(buffer).cast("B") if buffer else memoryview(b"")


def _decode_schema(keys: Sequence[T.StructField], lines: bool) -> T.StructType:
    fields = list(keys) + [
        T.StructField("status", T.StringType()),
        T.StructField("members", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("final_newline", T.BooleanType()),
        T.StructField("text_hash", T.StringType()),
        T.StructField("first_line", T.StringType()),
    ]
    if lines:
        fields += [
            T.StructField("line_number", T.LongType()),
            T.StructField("value", T.StringType()),
            T.StructField("crlf", T.BooleanType()),
        ]
    return T.StructType(fields)


def decode_objects(df: DataFrame, keys: Sequence[str], lines: bool = True, strict: bool = False) -> DataFrame:
    """Decompress and split each row's ``content`` into lines.

    ``df`` holds ``content`` and the ``keys`` columns, which are copied to every
    output row. An object is decoded in blocks of about 1 MB, once for its summary
    and once more for its lines. Each input row yields one summary row (``line_number`` 0)
    with ``status`` (zero_bytes, not_gzip, corrupt_gzip, bad_utf8, ok),
    ``members``, ``lines``, ``final_newline``, ``text_hash`` (a digest of the
    decompressed bytes) and ``first_line``; with ``lines=True`` each line of a readable file is
    a row of its own as well, numbered from 1, with one trailing CR removed
    (``crlf`` says whether it was). The text is split on LF only, a lone CR and
    U+FEFF stay, and the empty piece after a final LF is not a line.

    ``strict=True`` fails the task on the first bad object, as a scan should.
    """
    key_fields = [df.schema[k] for k in keys]
    schema = _decode_schema(key_fields, lines)
    key_names = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = _arrow(schema)
        for batch in batches:
            summaries = []
            for i, content in enumerate(batch.column("content")):
                data = stored_bytes(content)
                row = {k: batch.column(k)[i].as_py() for k in key_names} | _summary(data)
                if strict and row["status"] not in codec.READABLE:
                    where = ", ".join(f"{k}={row[k]!r}" for k in key_names)
                    raise ValueError(f"unreadable object ({row['status']}): {where}")
                summaries.append(row | {"line_number": 0} if lines else row)
                if lines and row.get("lines"):
                    yield from _line_batches(data, {k: batch.column(k)[i] for k in key_names}, arrow_schema)
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    return df.mapInArrow(run, schema)


def _summary(data: memoryview) -> dict:
    """What :func:`decode_objects` tells about an object, apart from its lines."""
    blocks, digest, lines, first, text = codec.TextBlocks(data), hashlib.sha256(), 0, None, ""
    for text in blocks:
        digest.update(text.encode())
        if not lines:
            first = text.partition("\n")[0].removesuffix("\r")
        lines += text.count("\n") + (not text.endswith("\n"))
    found = {"status": blocks.status, "members": blocks.members}
    if blocks.status not in codec.READABLE:
        return found
    return found | {"lines": lines, "final_newline": text.endswith("\n"), "text_hash": digest.hexdigest() if lines else None, "first_line": first}


def _line_batches(data: memoryview, keys: dict[str, pa.Scalar], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The lines of a readable object, decoded block by block, each with the object's ``keys``."""
    done = 0
    for text in codec.TextBlocks(data):
        for value, crlf in line_arrays(text):
            n = len(value)
            columns = {"line_number": pa.array(range(done + 1, done + n + 1), pa.int64()), "value": value, "crlf": crlf}
            for f in schema:
                if f.name not in columns:
                    columns[f.name] = pa.repeat(keys[f.name], n).cast(f.type) if f.name in keys else pa.nulls(n, f.type)
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema=schema)
            done += n


def line_arrays(text: str) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The lines of a text without one trailing CR, and whether each had it, up to 65,536 at a time."""
    found = pc.split_pattern(pa.array([text], pa.large_string()), "\n").flatten()
    found = found.slice(0, len(found) - text.endswith("\n"))
    for start in range(0, len(found), LINES_PER_BATCH):
        chunk = found.slice(start, LINES_PER_BATCH)
        crlf = pc.ends_with(chunk, "\r")
        yield pc.if_else(crlf, pc.utf8_slice_codeunits(chunk, 0, -1), chunk).cast(pa.string()), crlf


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def inspect_objects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per object: status, members, lines, final_newline, text_hash, first_line."""
    return decode_objects(df, keys, lines=False)


def object_lines(df: DataFrame, keys: Sequence[str], strict: bool = True) -> DataFrame:
    """Lines of each object: ``keys``, line_number, value, crlf.

    Strict by default: a bad object fails the job instead of being skipped.
    """
    decoded = decode_objects(df, keys, lines=True, strict=strict)
    return decoded.where(F.col("line_number") > 0).select(*keys, "line_number", "value", "crlf")


def invalid_utf8_pieces(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pieces (split on LF) of complete-gzip objects that are not valid UTF-8.

    Returns ``keys, line_number, bad_bytes, value``: ``bad_bytes`` counts the
    bytes in maximal invalid subsequences, ``value`` is the piece with each
    such subsequence replaced by one U+FFFD and one trailing CR removed.
    Objects that decode cleanly yield nothing.
    """
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(
        list(key_fields)
        + [
            T.StructField("line_number", T.LongType()),
            T.StructField("bad_bytes", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    )
    key_names = list(keys)

    def run(batches):
        arrow_schema = _arrow(schema)
        for batch in batches:
            rows = {f.name: [] for f in schema.fields}
            contents = batch.column("content").to_pylist()
            for i, data in enumerate(contents):
                status, _members, raw = codec.gunzip_members(data or b"")
                if raw is None or not raw:
                    continue
                try:
                    raw.decode("utf-8")
                    continue
                except UnicodeDecodeError:
                    pass
                for n, piece in enumerate(raw.split(b"\n"), start=1):
                    try:
                        piece.decode("utf-8")
                        continue
                    except UnicodeDecodeError:
                        bad, text = codec.invalid_utf8_runs(piece)
                    for k in key_names:
                        rows[k].append(batch.column(k)[i].as_py())
                    rows["line_number"].append(n)
                    rows["bad_bytes"].append(bad)
                    rows["value"].append(text[:-1] if text.endswith("\r") else text)
            yield pa.RecordBatch.from_pydict(rows, schema=arrow_schema)

    return df.mapInArrow(run, schema)
