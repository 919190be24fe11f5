"""Jobs over the log of merged objects that earlier runs published."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.codec import READABLE, members_of
from .jobs import matched_line_rows, read_table
from .operators.matching import files_under, match_files
from .operators.requests import as_merge_requests, effective_requests
from .plans.batch import PUBLISHED, merge_requests
from .plans.sizing import join_checked
from .session import fresh_dir
from .sinks.single_file import OUTPUT_SUFFIX
from .sources.members import PART_BYTES, index_members, read_parts
from .sources.objects import attach_content, decode_objects, live_files


def latest_publications(publications: DataFrame) -> DataFrame:
    """The publication of each name that replaced all earlier ones, without its content."""
    newest = F.max(F.struct("published_at", "publication_id")).alias("newest")
    return publications.groupBy("bucket", "name").agg(newest).select("bucket", "name", "newest.published_at", "newest.publication_id")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_merge_requests(effective_requests(read_table(spark, tables_dir, "merge_jobs")))


def stale_output_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published outputs that are older than a shard their request matches, so that a merge is due again."""
    reqs = _requests(spark, tables_dir).withColumn("output_name", F.concat("output_prefix", F.lit(OUTPUT_SUFFIX)))
    published = latest_publications(read_table(spark, tables_dir, "publications")).withColumnRenamed("name", "output_name")
    dated = reqs.join(published, ["bucket", "output_name"]).select("rid", "output_name", "published_at")
    shards = match_files(reqs, live_files(read_table(spark, tables_dir, "objects"))).select("rid", "bucket", "created_at")
    per = join_checked(shards, dated, ["rid"]).groupBy("rid", "bucket", "output_name", "published_at")
    counted = per.agg(F.max("created_at").alias("newest_shard_at"), F.count_if(F.col("created_at") > F.col("published_at")).alias("newer_shards"))
    return counted.where("newer_shards > 0").select(F.col("rid").alias("request_id"), "bucket", "output_name", "published_at", "newest_shard_at", "newer_shards")


def refresh_stale_outputs(spark: SparkSession, tables_dir: str, out_root: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Merge the requests whose output is missing or older than the request or one of its shards.

    One row per effective request, ``current`` for outputs that are left alone. A failed
    merge keeps the earlier output. New publications are appended to the table
    ``log_dir`` (by default a new one in the shared folder), with the time at which the
    run began: a shard that arrives meanwhile makes its output due again.
    """
    began, folder = datetime.now(UTC), fresh_dir(spark, "refresh")
    objects, log = read_table(spark, tables_dir, "objects"), read_table(spark, tables_dir, "publications")
    reqs = _requests(spark, tables_dir).withColumn("name", F.concat("output_prefix", F.lit(OUTPUT_SUFFIX)))
    newest = match_files(reqs.drop("name"), live_files(objects)).groupBy("rid").agg(F.max("created_at").alias("newest_shard_at"))
    dated = reqs.join(latest_publications(log), ["bucket", "name"], "left").join(newest, "rid", "left")
    current = F.coalesce(F.col("published_at") >= F.greatest("submitted_at", "newest_shard_at"), F.lit(False))
    dated.select(*reqs.columns, current.alias("current")).write.parquet(f"{folder}/requests")
    reqs = spark.read.parquet(f"{folder}/requests")

    run = merge_requests(spark, reqs.where("not current").drop("name"), objects, out_root or fresh_dir(spark, "published"))
    done = reqs.join(run.outcomes.drop("output_name"), "rid", "left")
    last_id = log.agg(F.coalesce(F.max("publication_id"), F.lit(0))).first()[0]
    new = done.where(F.col("status") == PUBLISHED).select((F.monotonically_increasing_id() + last_id + 1).alias("publication_id"), "bucket", "name", F.lit(began).alias("published_at"))
    new.write.mode("append").parquet(log_dir or f"{folder}/publications")
    return done.select("request_id", F.col("name").alias("output_name"), F.coalesce("status", F.lit("current")).alias("status"), "header", "files_read", "header_copies", "body_lines")


def merge_members_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each published object a reader sees that stops after the first gzip member."""
    publications = read_table(spark, tables_dir, "publications")
    # Measured in the scan's stage, so that no content is shuffled.
    measured = publications.select("bucket", "name", "published_at", "publication_id", "content").mapInArrow(
        _measure, "bucket string, name string, published_at timestamp, publication_id bigint, members bigint, first_member_bytes bigint, unseen_bytes bigint"
    )
    newest = measured.groupBy("bucket", "name").agg(F.max(F.struct("published_at", "publication_id", "members", "first_member_bytes", "unseen_bytes")).alias("m"))
    return newest.select("bucket", "name", "m.publication_id", "m.members", "m.first_member_bytes", "m.unseen_bytes")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [member_sizes(content.as_py()) for content in batch.column("content")]
        sizes = [pa.array([f[k] for f in found], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *sizes], ["bucket", "name", "published_at", "publication_id", "members", "first_member_bytes", "unseen_bytes"])


def member_sizes(content: bytes | None) -> tuple[int | None, int | None, int | None]:
    """Members, stored bytes of the first one and text bytes of the others; nulls unless all of it is valid gzip."""
    members, first, unseen = 0, 0, 0
    try:
        for stored, text in members_of(content or b""):
            members += 1
            if members == 1:
                first = stored
            else:
                unseen += len(text)
    except zlib.error:
        members = 0
    return (members, first, unseen) if members else (None, None, None)


def merged_multiset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each latest publication with what its merge would write now, line by line, whatever their order.

    ``missing_lines`` and ``extra_lines`` count copies of lines that only the merge or
    only the publication has. The last four columns are null for a publication
    that cannot be read.
    """
    log = read_table(spark, tables_dir, "publications")
    reqs = _requests(spark, tables_dir).select("rid", "bucket", F.concat("output_prefix", F.lit(OUTPUT_SUFFIX)).alias("name"))
    latest = reqs.join(latest_publications(log), ["bucket", "name"]).select("rid", "bucket", "name", F.col("publication_id").alias("generation"))
    latest_dir = fresh_dir(spark, "latest")
    latest.write.parquet(latest_dir)
    latest = spark.read.parquet(latest_dir)
    stored = attach_content(log.withColumnRenamed("publication_id", "generation"), latest)
    there = decode_objects(stored, ["rid"])

    number = F.col("line_number")
    # A line that still ends in a carriage return loses it when the merged object is read.
    read_back = F.regexp_replace("value", "\r\\z", "")
    merge = matched_line_rows(spark, tables_dir).join(latest.select("rid"), "rid", "left_semi")
    merge = merge.select("rid", F.when(F.col("body"), read_back).alias("value"), F.col("body").cast("bigint").alias("here"), F.lit(0).cast("bigint").alias("there"), "header", F.lit(None).cast("string").alias("first_line"), F.col("bad").alias("fails"), F.lit(False).alias("unreadable"))
    there = there.select("rid", F.when(number > 1, F.col("value")).alias("value"), F.lit(0).cast("bigint").alias("here"), (number > 1).cast("bigint").alias("there"), F.lit(None).cast("string").alias("header"), F.when(number == 1, F.col("value")).alias("first_line"), F.lit(False).alias("fails"), ((number == 0) & ~F.col("status").isin(*READABLE)).alias("unreadable"))
    facts = ["header", "first_line", "fails", "unreadable"]
    lines = merge.unionByName(there).groupBy("rid", "value").agg(F.sum("here").alias("here"), F.sum("there").alias("there"), *[F.max(c).alias(c) for c in facts])
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    found = lines.groupBy("rid").agg(F.sum("here").alias("expected_lines"), F.sum("there").alias("published_lines"), more("here", "there").alias("missing_lines"), more("there", "here").alias("extra_lines"), *[F.max(c).alias(c) for c in facts])
    found = found.where("header is not null and not fails").withColumn("header_ok", F.coalesce(F.col("first_line") == F.col("header"), F.lit(False)))
    readable = [F.when(~F.col("unreadable"), F.col(c)).alias(c) for c in ("published_lines", "missing_lines", "extra_lines", "header_ok")]
    return found.join(latest, "rid").select(F.col("rid").alias("request_id"), F.col("name").alias("output_name"), F.col("generation").alias("publication_id"), "expected_lines", *readable)


def scan_large_shard_in_parts(spark: SparkSession, tables_dir: str, index_dir: str | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Lines of the latest publication of each name, with their number and the gzip member they begin in.

    Large objects are read by several tasks each. The index of their parts is
    written to ``index_dir`` (by default a new folder in the shared one), where
    later reads find it, and with it the problems of publications that cannot be read.
    """
    index_dir = index_dir or fresh_dir(spark, "member-index")
    log = read_table(spark, tables_dir, "publications")
    latest = latest_publications(log).select("bucket", "name", F.col("publication_id").alias("generation"))
    stored = log.withColumnRenamed("publication_id", "generation")
    index_members(stored, latest, part_bytes).write.parquet(index_dir)
    return read_parts(stored, spark.read.parquet(index_dir)).withColumnRenamed("generation", "publication_id")


def retention_sweep(spark: SparkSession, tables_dir: str, at: datetime | None = None) -> DataFrame:
    """Shards past their feed's retention, and whether a published merge still holds their lines.

    ``at`` defaults to the time of the newest object. Nothing is deleted.
    """
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects)
    now = F.lit(at) if at else F.lit(objects.agg(F.max("created_at")).first()[0])
    feeds = read_table(spark, tables_dir, "feeds").where("retention_days is not null").select("feed_id", "bucket", "prefix", "retention_days")
    expired = files_under(feeds, files).where(F.col("created_at") + F.make_dt_interval(days=F.col("retention_days")) < now)

    reqs = effective_requests(read_table(spark, tables_dir, "merge_jobs")).select("request_id", "submitted_at", "bucket", F.concat("output_prefix", F.lit(OUTPUT_SUFFIX)).alias("name"))
    whole = merge_members_report(spark, tables_dir).where("members is not null").select("bucket", "name", "publication_id")
    published = latest_publications(read_table(spark, tables_dir, "publications")).join(whole, ["bucket", "name", "publication_id"])
    done = reqs.join(published, ["bucket", "name"]).where("published_at > submitted_at").select(F.col("request_id").alias("rid"), "published_at")
    held = join_checked(match_files(_requests(spark, tables_dir), files), done, ["rid"]).where("published_at > created_at")
    held = held.select("bucket", "name").distinct().withColumn("held", F.lit(True))
    return expired.join(held, ["bucket", "name"], "left").select("feed_id", "bucket", "name", "size", "created_at", F.coalesce("held", F.lit(False)).alias("merged"))
