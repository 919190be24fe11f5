"""Merge the gzip CSV shards matching a file pattern into one gzip CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codec
from ..functions.patterns import name_matches
from ..operators.header import drop_header_lines
from ..sinks.single_file import output_name, write_single_csv_gz
from ..sources.files import first_shard, list_shards, read_first_bytes, read_lines


def discover_header(spark: SparkSession, pattern: str) -> DataFrame:
    """``path, header`` of the first header candidate, or no row if discovery fails.

    Only the first candidate (smallest path) is tried. As much of it is read as
    its first line takes.
    """
    first = first_shard(list_shards(spark, pattern)).collect()
    schema = "path STRING, header STRING"
    if not first:
        return spark.createDataFrame([], schema)
    wanted = codec.HEADER_PROBE_BYTES
    while True:
        data, size = read_first_bytes(spark, first[0].path, wanted)
        header, failure = codec.first_line_for_header(data, size, limit=None)
        if header is not None or wanted >= size or failure != "header_beyond_4096":
            break
        wanted *= 4
    if header is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(first[0].path, header)], schema)


def merge_csv(
    spark: SparkSession,
    pattern: str,
    output_prefix: str,
    header: str | None = None,
    single_member: bool = False,
) -> str:
    """Merge every file matching ``pattern`` into ``<output_prefix>-00000-of-00001.csv.gz``.

    ``header`` is written verbatim and compared stripped; NULL or ``""``
    discovers it from the first candidate and fails with ``ValueError`` before
    any scan if there is none. Every line equal to the header after strip is
    dropped wherever it is; all other lines are kept verbatim. Returns the
    output path.
    """
    target = output_name(output_prefix)
    if name_matches(pattern, target):
        raise ValueError(f"output {target!r} matches the input pattern; a rerun would read it back")
    if not header:
        found = discover_header(spark, pattern).collect()
        if not found:
            raise ValueError(f"no header could be discovered for {pattern!r}")
        header = found[0].header
    lines = read_lines(spark, pattern)
    body = drop_header_lines(lines, header)
    return write_single_csv_gz(body, output_prefix, header, single_member=single_member)
