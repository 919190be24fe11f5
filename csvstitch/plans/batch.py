"""Run many merge requests against the object inventory in one Spark job.

A request is a row ``rid, bucket, input_pattern, output_prefix,
explicit_header`` (plus any columns the caller wants to keep). The plan:

1. Live file metadata is derived once; content stays out of it.
2. Each request's header is resolved (explicit, or discovered from its first
   candidate) and its files are matched by pattern. These per-request facts
   are written as a small table, which runs discovery once and cuts the
   lineage for the steps below.
3. The files of requests with a header are decoded in **one pass**: each is
   decompressed once for every 1,000 requests that read it, and the same task packs
   its lines without header copies into a gzip part for each of them. One small
   row per request and file reports its status and counts.
4. Each request whose files were all readable is published as one object by
   an executor task: a gzip member with the header, then that request's
   parts, renamed into place. Failed requests publish nothing. Outcomes are
   written as a table and returned from it.

Nothing per request is collected to the driver, and no object's bytes pass
through it. Published objects go to ``<out_root>/<bucket>/<output name>``;
the inventory itself is never changed, so no request ever reads another
request's output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codec
from ..functions.text import strip_whitespace
from ..operators.header import resolve_headers
from ..operators.matching import match_files
from ..session import fresh_dir
from ..sinks.bodies import readers_of_files, write_bodies
from ..sinks.publish import publish_batches
from ..sinks.single_file import OUTPUT_SUFFIX
from ..sinks.store import Store
from ..sources import streamed
from ..sources.objects import attach_content, live_files
from .sizing import configure_joins, join_checked

PUBLISHED = "published"
NO_HEADER = "no_header"
NO_MATCH = "no_match"
BAD_FILE = "bad_file"

OUTCOME_COLUMNS = [
    "rid", "status", "output_name", "output_path", "header", "files_read", "header_copies", "body_lines",
]
OUTCOME_SCHEMA = (
    "rid BIGINT, status STRING, output_name STRING, output_path STRING, header STRING, "
    "files_read BIGINT, header_copies BIGINT, body_lines BIGINT"
)


@dataclass
class MergeRun:
    """Result of :func:`merge_requests`. ``run_dir`` is the folder of a stopped run, for :func:`restart_merge`."""

    outcomes: DataFrame
    out_root: str
    run_dir: str | None = None

    def published_lines(self, spark: SparkSession, names: DataFrame | None = None) -> DataFrame:
        """Every object this run published, read back: ``rid, is_first, value, line_number``.

        With ``names``, a row for each ``rid``, its other columns are added to each line.
        """
        done = self.outcomes.where(F.col("status") == PUBLISHED).select("rid", F.col("output_path").alias("path"))
        # Joined before the objects are read, so that lines stay in the tasks that read them.
        done = done if names is None else done.join(names, "rid")
        return streamed.stream_lines(done).withColumn("is_first", F.col("line_number") == 1).drop("path")


def merge_requests(
    spark: SparkSession,
    requests: DataFrame,
    objects: DataFrame,
    out_root: str,
    stop_after: float | None = None,
) -> MergeRun:
    """Merge every request; see the module docstring.

    ``stop_after`` ends the run once that share of the requests is published, as
    a job killed at that point would; staging lives in a fresh folder per run,
    which only :func:`restart_merge` reads again.
    """
    configure_joins(spark)
    run_dir = fresh_dir(spark, "merge")
    stage = f"{run_dir}/parts"
    reqs = requests.select("rid", "bucket", "input_pattern", "output_prefix", "explicit_header").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    files = live_files(objects).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        headers = resolve_headers(reqs, files, objects, "rid")
        matched = match_files(reqs, files).select("rid", "bucket", "name", "generation", "size")
        counts = matched.groupBy("rid").agg(F.count("*").alias("n_files"))
        facts = (
            reqs.join(headers, "rid", "left")
            .join(counts, "rid", "left")
            .select(
                "rid", "bucket", "output_prefix", "source", "header",
                F.coalesce("n_files", F.lit(0)).alias("n_files"),
            )
        )
        facts.write.parquet(f"{run_dir}/facts")
        facts = spark.read.parquet(f"{run_dir}/facts")
        ready = facts.where((F.col("source") != "failed") & (F.col("n_files") > 0)).select(
            "rid", strip_whitespace("header").alias("header_key")
        )
        staged = ready.limit(1).count() > 0
        if staged:
            work = join_checked(matched, ready, ["rid"], "inner")
            readers = readers_of_files(work, F.struct("rid", "header_key"))
            write_bodies(attach_content(objects, readers), stage).write.parquet(f"{run_dir}/read")
        stats = _per_request(spark.read.parquet(f"{run_dir}/read")) if staged else None
        outcomes = _publish(spark, facts, stats, stage, out_root, 1.0 if stop_after is None else stop_after)
        outcomes.write.parquet(f"{run_dir}/{'outcomes' if stop_after is None else 'stopped'}")
        if stop_after is not None:
            return MergeRun(spark.createDataFrame([], OUTCOME_SCHEMA), out_root, run_dir)
        Store(spark, stage).delete_own(stage)
        return MergeRun(spark.read.parquet(f"{run_dir}/outcomes"), out_root)
    finally:
        for df in (reqs, files):
            df.unpersist()


def restart_merge(spark: SparkSession, run_dir: str, requests: DataFrame, objects: DataFrame, out_root: str) -> MergeRun:
    """Finish a merge of these requests that was stopped, whatever it had published.

    ``run_dir`` is that run's folder below ``spark.checkpoint.dir``; it is left as it is.
    If all files were decoded when the run stopped, every request is published from the
    parts staged there, with the files it had then. Otherwise, or if the run had
    ended after all, the merge starts over.
    """
    store = Store(spark, run_dir)
    # Spark adds this file once a table is complete. Parts are kept until the outcomes are.
    decoded, ended = (store.exists(f"{run_dir}/{table}/_SUCCESS") for table in ("read", "outcomes"))
    if ended or not decoded:
        return merge_requests(spark, requests, objects, out_root)
    configure_joins(spark)
    facts, stats = spark.read.parquet(f"{run_dir}/facts"), _per_request(spark.read.parquet(f"{run_dir}/read"))
    done = f"{fresh_dir(spark, 'merge')}/outcomes"
    _publish(spark, facts, stats, f"{run_dir}/parts", out_root, 1.0).write.parquet(done)
    return MergeRun(spark.read.parquet(done), out_root)


def _per_request(read: DataFrame) -> DataFrame:
    """Per request: ``rid, files, bad, lines, copies``, from the rows of :func:`write_bodies`."""
    return read.groupBy("rid").agg(
        F.count("*").alias("files"),
        F.count_if(~F.col("status").isin(*codec.READABLE)).alias("bad"),
        F.sum("lines").alias("lines"),
        F.sum("copies").alias("copies"),
    )


def _publish(spark: SparkSession, facts: DataFrame, stats: DataFrame | None, stage: str, out_root: str, share: float) -> DataFrame:
    """Outcome of every request; publishes this share of the clean ones from executor tasks."""
    if stats is None:
        stats = spark.createDataFrame([], "rid BIGINT, files BIGINT, bad BIGINT, lines BIGINT, copies BIGINT")
    o = facts.join(stats, "rid", "left")
    status = (
        F.when(F.col("source") == "failed", F.lit(NO_HEADER))
        .when(F.col("n_files") == 0, F.lit(NO_MATCH))
        .when(F.coalesce("bad", F.lit(0)) > 0, F.lit(BAD_FILE))
        .otherwise(F.lit(PUBLISHED))
    )
    name = F.concat("output_prefix", F.lit(OUTPUT_SUFFIX))
    target = F.concat(F.lit(out_root.rstrip("/") + "/"), "bucket", F.lit("/"), name)
    o = o.select(
        "rid", status.alias("status"), "header", name.alias("name"), target.alias("target"),
        "files", F.coalesce("copies", F.lit(0)).alias("copies"), F.coalesce("lines", F.lit(0)).alias("lines"),
    )
    chosen = F.pmod(F.xxhash64("rid"), F.lit(1000)) < round(1000 * share)
    todo = o.where((F.col("status") == PUBLISHED) & chosen).select(
        "rid",
        "header",
        F.concat(F.lit(stage + "/part="), F.col("rid").cast("string")).alias("parts_dir"),
        "target",
    )
    # One publish per row; an explicit partition count keeps AQE from folding them into one task.
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    done = todo.repartition(width, "rid").mapInPandas(publish_batches, "rid BIGINT, target STRING, bytes BIGINT")
    done = done.select("rid", F.lit(True).alias("written"))
    published = F.col("status") == PUBLISHED
    return o.join(done, "rid", "left").select(
        "rid",
        F.when(published & F.col("written").isNull(), F.lit("publish_failed")).otherwise(F.col("status")).alias("status"),
        F.when(published, F.col("name")).alias("output_name"),
        F.when(published, F.col("target")).alias("output_path"),
        F.when(published, F.col("header")).alias("header"),
        F.when(published, F.col("files")).alias("files_read"),
        F.when(published, F.col("copies")).alias("header_copies"),
        F.when(published, F.col("lines") - F.col("copies")).alias("body_lines"),
    )
