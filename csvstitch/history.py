"""Jobs that look at what the bucket held when a merge was requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .jobs import read_table
from .operators.requests import as_merge_requests, effective_requests
from .operators.versions import files_as_of
from .plans.incremental import merge_changes
from .session import fresh_dir


def listing_as_of_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file versions that each submitted request would have read at its time, to explain or repeat an earlier run.

    Resubmissions count as requests of their own. ``still_live`` says whether no
    newer version of the file has come since.
    """
    requests = read_table(spark, tables_dir, "merge_jobs").dropDuplicates(["request_id"])
    requests = requests.select("request_id", "bucket", "input_pattern", F.col("submitted_at").alias("seen_at"))
    found = files_as_of(requests, read_table(spark, tables_dir, "objects"))
    return found.select("request_id", "name", "generation", "size", "created_at", (F.col("generation") == F.col("newest")).alias("still_live"))


def incremental_merge(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge every effective request as of its submission, then bring the outputs up to date.

    One row for each file of an output: the lines it adds, and whether its part
    was ``reused`` as stored or ``merged`` anew.
    """
    objects = read_table(spark, tables_dir, "objects")
    requests = as_merge_requests(effective_requests(read_table(spark, tables_dir, "merge_jobs")))
    requests = requests.select("rid", "bucket", "input_pattern", "output_prefix", "explicit_header", F.col("submitted_at").alias("seen_at"))
    out_root, first, second = out_root or fresh_dir(spark, "published"), fresh_dir(spark, "record"), fresh_dir(spark, "record")
    merge_changes(spark, requests, objects, out_root, first)
    _, parts = merge_changes(spark, requests.withColumn("seen_at", F.lit(None).cast("timestamp")), objects, out_root, second, first)
    part = F.when(F.col("reused"), "reused").otherwise("merged")
    return parts.select(F.col("rid").alias("request_id"), "name", "generation", F.col("lines").alias("body_lines"), part.alias("part"))
