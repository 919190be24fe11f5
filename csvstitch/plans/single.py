"""Operators over one (bucket, pattern) of the object inventory.

Each function runs the same plan the batch merge uses, for a single request,
and returns the rows its operator produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import header_key, is_header_copy, strip_whitespace
from ..operators.header import discover_headers
from ..operators.matching import first_candidates, list_candidates, match_files
from ..sinks.single_file import output_name, read_published, write_single_csv_gz
from ..sources.objects import attach_content, live_files, object_lines
from .batch import PUBLISHED, merge_requests

_RID = 0


def one_request(
    spark: SparkSession,
    bucket: str,
    pattern: str,
    output_prefix: str | None = None,
    explicit_header: str | None = None,
) -> DataFrame:
    return spark.createDataFrame(
        [(_RID, bucket, pattern, output_prefix, explicit_header)],
        "rid BIGINT, bucket STRING, input_pattern STRING, output_prefix STRING, explicit_header STRING",
    )


def matched_lines(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """``name, line_number, value`` of every file in Matches(pattern); strict.

    Fails if nothing matches or a matched file is not complete gzip or valid UTF-8.
    """
    files = match_files(one_request(spark, bucket, pattern), live_files(objects))
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no file in {bucket!r} matches {pattern!r}")
    opened = attach_content(objects, files.select("bucket", "name", "generation"))
    return object_lines(opened.select("name", "content"), ["name"], strict=True)


def scan_gzip_lines(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """One row per line of each matched file: ``name, value``."""
    return matched_lines(spark, objects, bucket, pattern).select("name", "value")


def union_all_shards(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """The multiset of all lines of all matched files: ``value``."""
    return matched_lines(spark, objects, bucket, pattern).select("value")


def list_shards(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """Header candidates of the pattern: ``name, size``."""
    return list_candidates(one_request(spark, bucket, pattern), live_files(objects)).select("name", "size")


def first_shard(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """The smallest candidate by name: ``name, size`` (zero or one row)."""
    return first_candidates(one_request(spark, bucket, pattern), live_files(objects)).select("name", "size")


def discover_header(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """``name, header`` of the first candidate, or no row when discovery fails."""
    found = discover_headers(one_request(spark, bucket, pattern), live_files(objects), objects)
    return found.where(F.col("header").isNotNull()).select(F.col("candidate_name").alias("name"), "header")


def strip_lines(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """``name, value, stripped`` for every matched line."""
    lines = matched_lines(spark, objects, bucket, pattern)
    return lines.select("name", "value", strip_whitespace("value").alias("stripped"))


def drop_header(spark: SparkSession, objects: DataFrame, bucket: str, pattern: str, header: str | None) -> DataFrame:
    """Matched lines that are not header copies: ``name, value``."""
    lines = matched_lines(spark, objects, bucket, pattern)
    return lines.where(~is_header_copy("value", header_key(header))).select("name", "value")


def write_lines(
    spark: SparkSession,
    objects: DataFrame,
    bucket: str,
    pattern: str,
    header: str,
    output_prefix: str,
    out_root: str,
    single_member: bool = False,
) -> DataFrame:
    """Write every matched line, unfiltered, under ``header``; read the object back."""
    lines = matched_lines(spark, objects, bucket, pattern)
    target = f"{out_root.rstrip('/')}/{bucket}/{output_prefix}"
    path = write_single_csv_gz(lines, target, header, single_member=single_member)
    return read_published(spark, [path]).select("is_first", "value")


def merge_one(
    spark: SparkSession,
    objects: DataFrame,
    bucket: str,
    pattern: str,
    output_prefix: str,
    out_root: str,
    explicit_header: str | None = None,
) -> DataFrame:
    """Merge one pattern into ``output_prefix-00000-of-00001.csv.gz``; read it back.

    Raises ``ValueError`` when the header cannot be discovered, nothing
    matches or a matched file is bad; nothing is published then.
    """
    run = merge_requests(spark, one_request(spark, bucket, pattern, output_prefix, explicit_header), objects, out_root)
    outcome = run.outcomes.collect()[0]
    if outcome.status != PUBLISHED:
        raise ValueError(f"merge of {bucket}/{pattern} into {output_name(output_prefix)} failed: {outcome.status}")
    return run.published_lines(spark).select("is_first", "value")
