"""Publish lines as one named gzip CSV object with the header on top.

Default: every task compresses its own part in parallel, then one executor
task joins the parts byte for byte behind a gzip member holding the header
(:mod:`csvstitch.sinks.publish`). A gzip file may consist of several members
(RFC 1952), which every complete gzip decoder reads as one text, so nothing
is decompressed, shuffled or collected.

``single_member=True`` serves readers that stop after the first member
(:mod:`csvstitch.sinks.single_member`). It is compressed in parallel as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources import streamed
from .publish import publish_batches
from .single_member import write_single_member
from .store import Store

OUTPUT_SUFFIX = "-00000-of-00001.csv.gz"


def output_name(output_prefix: str) -> str:
    """Name of the single merged object for an output prefix."""
    return output_prefix + OUTPUT_SUFFIX


def write_single_csv_gz(
    lines: DataFrame,
    output_prefix: str,
    header: str,
    single_member: bool = False,
    column: str = "value",
) -> str:
    """Write ``header`` then every line of ``lines`` to ``<output_prefix>-00000-of-00001.csv.gz``.

    Lines are written verbatim, each ending in LF, NULL as an empty line. The
    target appears only when complete and replaces an earlier object in one
    rename; on failure nothing is published. Returns the target path.
    """
    spark = lines.sparkSession
    target = output_name(output_prefix)
    stage = fresh_dir(spark, "stage")
    staging = Store(spark, stage)
    body = lines.select(F.coalesce(F.col(column), F.lit("")).alias("value"))
    try:
        if single_member:
            write_single_member(header, body, stage, target)
        else:
            body.write.option("compression", "gzip").text(stage)
            _publish_one(spark, header, stage, target)
    finally:
        staging.delete_own(stage)
    return target


def _publish_one(spark: SparkSession, header: str | None, parts_dir: str, target: str) -> None:
    job = spark.createDataFrame([(0, header, parts_dir, target)], "rid BIGINT, header STRING, parts_dir STRING, target STRING")
    job.mapInPandas(publish_batches, "rid BIGINT, target STRING, bytes BIGINT").collect()


def normalize_path(col):
    """Spark file paths without a ``file:`` scheme, to compare with plain local paths."""
    return F.regexp_replace(col, "^file:(//)?", "")


def read_published(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read objects back in full: ``path, line_number, value, is_first``.

    Every gzip member is decoded and the UTF-8 is checked; an incomplete or
    undecodable object fails the read. Objects are streamed by executor
    tasks in bounded chunks, so no object has to fit in one row.
    """
    if not paths:
        return spark.createDataFrame([], "path STRING, line_number BIGINT, value STRING, is_first BOOLEAN")
    lines = streamed.stream_lines(streamed.list_paths(spark, paths=paths))
    return lines.select(
        normalize_path(F.col("path")).alias("path"), "line_number", "value", (F.col("line_number") == 1).alias("is_first")
    )
