"""Merges that take over what an earlier run packed.

A run leaves a record in a folder of its own: the gzip parts that it packed,
one for each request and file, and tables that say which parts make up each
output. The next run opens only files that are new or were replaced, and
copies the other parts into the new object as they are stored.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codec
from ..functions.text import strip_whitespace
from ..operators.header import HAS_HEADER, choose_headers, read_headers
from ..operators.versions import files_as_of, first_candidates_as_of
from ..sinks.bodies import packed_bodies, readers_of_files
from ..sinks.publish import CHUNK, arrow_fs, header_member, put_once
from ..sinks.single_file import OUTPUT_SUFFIX
from ..sources.objects import KEY, attach_content, stored_bytes
from .batch import BAD_FILE, NO_HEADER, NO_MATCH, PUBLISHED
from .sizing import configure_joins, join_checked

# Parts of the outputs as they stand: ``part`` is the stored gzip member, null for a file that adds no lines.
PARTS = "rid BIGINT, name STRING, generation BIGINT, digest STRING, header_key STRING, lines BIGINT, part STRING, reused BOOLEAN"
OUTPUTS = "rid BIGINT, status STRING, output_path STRING, header STRING, files BIGINT"


def merge_changes(spark: SparkSession, requests: DataFrame, objects: DataFrame, out_root: str, record: str, earlier: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the merged output of every request up to date.

    ``requests`` has ``rid, bucket, input_pattern, output_prefix, explicit_header`` and
    ``seen_at``: the request reads the bucket as of that time (null: now). ``record``
    is a new folder for this run's record, and ``earlier`` that of the last run.
    Parts stay where they were packed, so earlier folders must be kept.

    Returns the outcome of every request and the parts of the outputs that this run
    published or found unchanged. A request fails as in
    :func:`csvstitch.plans.batch.merge_requests`; it then keeps its earlier output
    and the parts on record. An output is replaced as a whole, by a rename.
    """
    configure_joins(spark)
    read = lambda name: spark.read.parquet(f"{record}/{name}")
    old_parts = spark.read.parquet(f"{earlier}/parts") if earlier else spark.createDataFrame([], PARTS)
    old_outputs = spark.read.parquet(f"{earlier}/outputs") if earlier else spark.createDataFrame([], OUTPUTS)

    discovered = requests.where(f"not {HAS_HEADER}")
    headers = choose_headers(requests, read_headers(discovered, first_candidates_as_of(discovered, objects), objects))
    headers.select("rid", "header", strip_whitespace("header").alias("header_key")).where("header is not null").write.parquet(f"{record}/headers")
    before = old_parts.select("rid", "name", *[F.col(c).alias(f"old_{c}") for c in ("generation", "digest", "header_key", "lines", "part")])
    files = files_as_of(requests.select("rid", "bucket", "input_pattern", "seen_at"), objects).select("rid", *KEY)
    files = join_checked(files, read("headers").select("rid", "header_key"), ["rid"], "left").join(before, ["rid", "name"], "left")
    files.write.parquet(f"{record}/files")
    files = read("files")

    same_header = F.coalesce(F.col("old_header_key") == F.col("header_key"), F.lit(False))
    unchanged = same_header & (F.col("old_generation") == F.col("generation"))
    reader = F.struct("rid", "header_key", F.when(same_header, F.col("old_digest")).alias("old_digest"))
    changed = readers_of_files(files.where("header_key is not null").where(~unchanged), reader)
    pack_changed(attach_content(objects, changed), f"{record}/members").write.parquet(f"{record}/packed")
    taken = [F.col(f"old_{c}").alias(c) for c in ("digest", "lines", "part")]
    kept = files.where(unchanged).select("rid", "name", "generation", "header_key", *taken, F.lit(True).alias("reused"), F.lit(codec.OK).alias("status"))
    packed = read("packed").join(files.select("rid", "name", "header_key", "old_lines", "old_part"), ["rid", "name"])
    of_either = lambda c: F.when(F.col("reused"), F.col(f"old_{c}")).otherwise(F.col(c)).alias(c)
    packed = packed.select("rid", "name", "generation", "header_key", "digest", of_either("lines"), of_either("part"), "reused", "status")
    kept.unionByName(packed).write.parquet(f"{record}/read")

    counts = files.groupBy("rid").agg(F.count("*").alias("files"))
    found = read("read").groupBy("rid").agg(F.count_if(~F.col("status").isin(*codec.READABLE)).alias("bad"), F.count_if(~F.col("reused")).alias("new"))
    target = F.concat(F.lit(out_root.rstrip("/") + "/"), "bucket", F.lit("/"), "output_prefix", F.lit(OUTPUT_SUFFIX))
    status = F.when(F.col("header").isNull(), NO_HEADER).when(F.col("files").isNull(), NO_MATCH).when(F.col("bad") > 0, BAD_FILE).otherwise(PUBLISHED)
    now = requests.select("rid", target.alias("output_path")).join(read("headers").select("rid", "header"), "rid", "left").join(counts, "rid", "left").join(found, "rid", "left")
    was = old_outputs.select("rid", F.struct("output_path", "header", "files").alias("was"))
    same = F.coalesce((F.col("new") == 0) & (F.col("was") == F.struct("output_path", "header", "files")), F.lit(False))
    now = now.withColumn("status", status).join(was, "rid", "left").select("rid", "status", "output_path", "header", "files", same.alias("same"))
    now.write.parquet(f"{record}/outcomes")
    outcomes = read("outcomes")

    done = outcomes.where(F.col("status") == PUBLISHED)
    parts = read("read").join(done.select("rid"), "rid", "left_semi").drop("status")
    _publish(done.where("not same"), parts, f"{record}/written")
    # What failed or was not asked for keeps its earlier output.
    keep = lambda new, old: new.unionByName(old.join(done.select("rid"), "rid", "left_anti"))
    keep(parts, old_parts).write.parquet(f"{record}/parts")
    keep(done.drop("same"), old_outputs).write.parquet(f"{record}/outputs")
    return outcomes.drop("same"), parts


def pack_changed(files: DataFrame, folder: str) -> DataFrame:
    """Pack the lines of opened files for each of their ``readers`` (``rid, header_key, old_digest``).

    A reader that already has a part of the same content and header gets no new
    one (``reused``). A task that runs again finds its parts or writes the same.
    """
    schema = pa.schema([("rid", pa.int64()), ("name", pa.string()), ("generation", pa.int64()), ("digest", pa.string()), ("status", pa.string()), ("lines", pa.int64()), ("part", pa.string()), ("reused", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs(folder)
        for batch in batches:
            for name, generation, content, readers in zip(*(batch.column(c) for c in ("name", "generation", "content", "readers"))):
                content, out = stored_bytes(content), []
                digest, member = hashlib.sha256(content).hexdigest(), hashlib.sha256(name.as_py().encode()).hexdigest() + ".gz"
                readers = readers.as_py()
                changed = {reader["header_key"] for reader in readers if reader["old_digest"] != digest}
                with packed_bodies(content if changed else b"", changed) as (status, lines, bodies):
                    for reader in readers:
                        row = {"rid": reader["rid"], "name": name.as_py(), "generation": generation.as_py(), "digest": digest, "status": codec.OK, "reused": reader["old_digest"] == digest}
                        if not row["reused"]:
                            body = bodies[reader["header_key"]]
                            row |= {"status": status, "lines": lines - body.copies}
                            if body.packer:
                                put_once(fs, f"{root}/part={reader['rid']}", member, body.member)
                                row["part"] = f"{folder}/part={reader['rid']}/{member}"
                        out.append(row)
                yield pa.RecordBatch.from_pylist(out, schema)

    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.bool_(): "boolean"}
    return files.select("name", "generation", "content", "readers").mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


class _Output:
    """An object that is written part by part and appears when it is complete."""

    def __init__(self, target: str, header: str):
        self.fs, self.target = arrow_fs(target)
        parent, _, name = self.target.rpartition("/")
        self.fs.create_dir(parent, recursive=True)
        self.unfinished = f"{parent}/.{name}.{uuid.uuid4().hex}.inprogress"
        self.stream = self.fs.open_output_stream(self.unfinished, compression=None)
        self.stream.write(header_member(header))

    def append(self, part: str) -> None:
        fs, path = arrow_fs(part)
        with fs.open_input_stream(path, compression=None) as stored:
            while block := stored.read(CHUNK):
                self.stream.write(block)

    def close(self) -> None:
        self.stream.close()
        self.fs.move(self.unfinished, self.target)

    def abandon(self) -> None:
        self.stream.close()
        self.fs.delete_file(self.unfinished)


def _publish(outputs: DataFrame, parts: DataFrame, written: str) -> None:
    """Write each output: its header, then its parts in order of the file names. A task holds one row at a time."""
    first = outputs.select("rid", F.lit(None).cast("string").alias("name"), "output_path", "header", F.lit(None).cast("string").alias("part"))
    rest = parts.where("part is not null").join(outputs.select("rid"), "rid", "left_semi")
    rows = first.unionByName(rest.select("rid", "name", "part"), allowMissingColumns=True)
    spark = outputs.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    rows = rows.repartition(width, "rid").sortWithinPartitions("rid", "name")
    rows.select("rid", "output_path", "header", "part").mapInArrow(_write_outputs, "rid bigint").write.parquet(written)


def _write_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    output, done = None, []
    try:
        for batch in batches:
            for rid, target, header, part in zip(*(column.to_pylist() for column in batch.columns)):
                if part is None:
                    if output:
                        output.close()
                    output = _Output(target, header)
                    done.append(rid)
                else:
                    output.append(part)
        if output:
            output.close()
            output = None
    finally:
        if output:
            output.abandon()
    yield pa.RecordBatch.from_arrays([pa.array(done, pa.int64())], ["rid"])
