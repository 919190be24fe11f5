"""Rewrite the shards of folders as even ones.

Every body line of a folder has a place: its files follow each other by name, each
with its lines in order. A first pass counts the lines of each file, which gives the
place of its first line. In a second pass each task cuts its files where new shards
begin, so lines never become rows and no new shard is written by the reader of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import codec
from ..functions.text import strip_whitespace
from ..operators.header import resolve_headers
from ..operators.matching import match_files
from ..session import fresh_dir
from ..sinks.bodies import pack_lines, without_header
from ..sinks.publish import arrow_fs, publish_batches, put_once
from ..sinks.store import Store
from ..sources.objects import KEY, attach_content, live_files
from .batch import BAD_FILE, NO_HEADER, NO_MATCH, PUBLISHED
from .sizing import configure_joins, join_checked


def reshard(spark: SparkSession, requests: DataFrame, objects: DataFrame, out_root: str, lines_per_shard: int) -> tuple[DataFrame, DataFrame]:
    """Write the files that each request matches as shards of ``lines_per_shard`` body lines under the request's header.

    ``requests`` is as in :func:`csvstitch.plans.batch.merge_requests`; names of new shards
    begin with ``output_prefix``. Returns the shards, ``rid, name, body_lines``, and the
    outcome of every request, ``rid, status``. Requests that fail write nothing. The
    old files stay as they are.
    """
    configure_joins(spark)
    run_dir = fresh_dir(spark, "reshard")
    stage = f"{run_dir}/pieces"
    files = live_files(objects)
    resolve_headers(requests, files, objects, "rid").select("rid", "source", "header", strip_whitespace("header").alias("header_key")).write.parquet(f"{run_dir}/headers")
    headers = spark.read.parquet(f"{run_dir}/headers").where("source != 'failed'")
    wanted = join_checked(match_files(requests, files).select("rid", *KEY), headers.select("rid", "header_key"), ["rid"])
    count_bodies(attach_content(objects, wanted)).write.parquet(f"{run_dir}/counts")
    counts = spark.read.parquet(f"{run_dir}/counts")

    totals = counts.groupBy("rid").agg(F.sum("lines").alias("lines"), F.count_if(~F.col("status").isin(*codec.READABLE)).alias("bad"))
    status = F.when(F.col("header").isNull(), NO_HEADER).when(F.col("bad").isNull(), NO_MATCH).when(F.col("bad") > 0, BAD_FILE).otherwise(PUBLISHED)
    outcomes = requests.select("rid", "bucket", "output_prefix").join(headers, "rid", "left").join(totals, "rid", "left")
    outcomes.select("rid", "bucket", "output_prefix", "header", "lines", status.alias("status")).write.parquet(f"{run_dir}/outcomes")
    outcomes = spark.read.parquet(f"{run_dir}/outcomes")
    good = outcomes.where(F.col("status") == PUBLISHED)

    before = Window.partitionBy("rid").orderBy("name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = counts.join(good.select("rid"), "rid", "left_semi").withColumn("first", F.sum("lines").over(before) - F.col("lines"))
    cut_bodies(attach_content(objects, places.where("lines > 0").drop("status", "lines")), stage, lines_per_shard).write.parquet(f"{run_dir}/cut")

    n_shards = F.greatest(F.lit(1), F.ceil(F.col("lines") / lines_per_shard))
    shards = good.withColumn("n", n_shards).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    name = F.concat("output_prefix", F.format_string("-%05d-of-%05d.csv.gz", "shard", "n"))
    lines = F.least(F.lit(lines_per_shard), F.col("lines") - F.col("shard") * lines_per_shard).cast("bigint")
    shards = shards.select("rid", "bucket", "header", "shard", name.alias("name"), lines.alias("body_lines"))
    pieces = F.concat(F.lit(f"{stage}/"), _pieces_of(F.col("rid"), F.col("shard")))
    target = F.concat(F.lit(out_root.rstrip("/") + "/"), "bucket", F.lit("/"), "name")
    # One publish per row; an explicit partition count keeps adaptive execution from folding them into one task.
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    todo = shards.repartition(width, "rid", "shard").select("rid", "header", pieces.alias("parts_dir"), target.alias("target"))
    todo.mapInPandas(publish_batches, "rid BIGINT, target STRING, bytes BIGINT").write.parquet(f"{run_dir}/written")
    Store(spark, stage).delete_own(stage)
    return shards.select("rid", "name", "body_lines"), outcomes.select("rid", "status")


def _pieces_of(rid, shard):
    return F.concat(F.lit("shard="), rid.cast("string"), F.lit("_"), shard.cast("string"))


def count_bodies(files: DataFrame) -> DataFrame:
    """``status`` and number of body ``lines`` of each opened file, next to its ``rid, header_key`` and key."""
    keys = ["rid", *KEY, "header_key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content, key in zip(batch.column("content"), batch.column("header_key").to_pylist()):
                status, _, text, _ = codec.decode_text(content.as_py() or b"")
                found.append((status, len(without_header(codec.split_lines(text or ""), key))))
            status, lines = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(status, pa.string()), pa.array(lines, pa.int64())], [*keys, "status", "lines"])

    return files.select(*keys, "content").mapInArrow(run, "rid bigint, bucket string, name string, generation bigint, header_key string, status string, lines bigint")


def cut_bodies(files: DataFrame, stage: str, lines_per_shard: int) -> DataFrame:
    """Write the body of each file in pieces, one for each new shard that it reaches into.

    ``first`` is the place of the file's first body line in its folder. Pieces are named by
    theirs, so they can be joined in name order. A task that runs again finds its
    pieces or writes the same ones. Returns ``rid, pieces`` per file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs(stage)
        for batch in batches:
            pieces = []
            for rid, key, first, content in zip(*(batch.column(c) for c in ("rid", "header_key", "first", "content"))):
                _, _, text, _ = codec.decode_text(content.as_py() or b"")
                body, at, done = without_header(codec.split_lines(text or ""), key.as_py()), 0, 0
                while at < len(body):
                    place = first.as_py() + at
                    shard, within = divmod(place, lines_per_shard)
                    some = body[at : at + lines_per_shard - within]
                    put_once(fs, f"{root}/shard={rid}_{shard}", f"{place:020d}.gz", pack_lines(some))
                    at, done = at + len(some), done + 1
                pieces.append(done)
            yield pa.RecordBatch.from_arrays([batch.column("rid"), pa.array(pieces, pa.int64())], ["rid", "pieces"])

    return files.select("rid", "header_key", "first", "content").mapInArrow(run, "rid bigint, pieces bigint")
