"""Gzip CSV shards on a file system (local, HDFS, S3 or GCS).

The pattern follows the Matches rules of :mod:`csvstitch.functions.patterns`.
Folders below the pattern's literal part are listed by tasks, level by level,
and paths stay in a DataFrame. The files are then read in three ways:

* ordinary names ending in ``.gz`` go to Spark's native text scan, which
  streams and decompresses in the JVM, one task per file; the scan is given
  the folder and the pattern, and opens only files whose path matches;
* those over 32 MB are cut where gzip members begin, and many tasks share each
  (:mod:`csvstitch.sources.large_files`);
* names Spark's file index would skip (``_x``, ``.x``) or not decompress
  (no ``.gz`` ending) go to a fallback reader: ``mapInArrow`` tasks that
  read the bytes and use the same decoder as the object store.

All give one row per line; nothing is parsed as CSV.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SUFFIX, glob_to_regex
from ..session import fresh_dir
from ..sinks.publish import arrow_fs
from ..sinks.store import Store
from . import large_files
from .objects import decode_objects

_ENTRY = "path STRING, size BIGINT, is_folder BOOLEAN"
# A path segment that starts with "_" or ".", other than "." and "..".
_HIDDEN = r"(^|/)(_|\.(?!\.?(/|$)))"


def _split_pattern(pattern: str) -> tuple[str, str]:
    """(literal folder to list, pattern) for a path pattern."""
    lit = re.match(r"[^*?\[]*", pattern).group(0)
    root = lit[: lit.rfind("/") + 1] if "/" in lit else "./"
    return root, pattern


def _spread(rows: DataFrame) -> DataFrame:
    """Deal paths out to many tasks; each stands for far more work than its few bytes suggest."""
    spark = rows.sparkSession
    return rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), "path")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs as pafs

    for batch in batches:
        for folder in batch.column("path").to_pylist():
            fs, inner = arrow_fs(folder)
            found = fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
            folders = [f.type == pafs.FileType.Directory for f in found]
            paths = [f"{folder}{f.base_name}" + "/" * is_folder for f, is_folder in zip(found, folders)]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([f.size for f in found], pa.int64()), pa.array(folders, pa.bool_())], ["path", "size", "is_folder"])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below the folder ``root`` with its size: ``path, size`` (hidden names included).

    Paths begin with ``root`` as it is written. A folder that does not exist has no files.
    """
    listing, levels = fresh_dir(spark, "listing"), []
    folders = spark.createDataFrame([(root,)], "path STRING")
    while not levels or not folders.isEmpty():
        levels.append(f"{listing}/{len(levels)}")
        (_spread(folders) if len(levels) > 1 else folders).mapInArrow(_list_folders, _ENTRY).write.parquet(levels[-1])
        folders = spark.read.schema(_ENTRY).parquet(levels[-1]).where("is_folder").select("path")
    return spark.read.schema(_ENTRY).parquet(*levels).where("not is_folder").select("path", "size")


def resolve_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files whose whole path matches ``pattern``: ``path, size``."""
    root, _ = _split_pattern(pattern)
    manifest = list_files(spark, root)
    return manifest.where(F.col("path").rlike(glob_to_regex(pattern)))


def list_shards(spark: SparkSession, pattern: str) -> DataFrame:
    """Header candidates of ``pattern``: ``path, size``.

    Prefix = text before the first ``*``; suffix = text after the last ``*``
    (``.csv.gz`` if empty or absent); every deeper folder is listed; zero-byte
    files are not candidates.
    """
    prefix = pattern.split("*", 1)[0]
    tail = pattern.rsplit("*", 1)[-1] if "*" in pattern else ""
    suffix = tail or DEFAULT_SUFFIX
    root = prefix[: prefix.rfind("/") + 1] if "/" in prefix else "./"
    manifest = list_files(spark, root)
    keep = F.col("path").startswith(prefix) & F.col("path").endswith(suffix) & (F.col("size") > 0)
    return manifest.where(keep)


def first_shard(manifest: DataFrame) -> DataFrame:
    """The candidate with the smallest path in byte order (at most one row)."""
    return manifest.orderBy("path").limit(1)


def read_lines(spark: SparkSession, pattern: str, with_path: bool = False) -> DataFrame:
    """Every line of every file matching ``pattern``, as ``value`` (and ``path``).

    Lines split on LF, with one trailing CR removed; a lone CR stays. A file
    that is not complete gzip or not valid UTF-8 fails the job; so does a
    pattern that matches nothing.
    """
    files = resolve_files(spark, pattern)
    native, large = _is_native(F.col("path")), F.col("size") > large_files.PART_BYTES
    n_native, n_large, n_other = files.agg(F.count_if(native & ~large), F.count_if(native & large), F.count_if(~native)).first()
    if not n_native + n_large + n_other:
        raise FileNotFoundError(f"no file matches {pattern!r}")
    parts = []
    if n_native:
        parts.append(_native_lines(spark, pattern))
    if n_large:
        parts.append(large_files.large_file_lines(files.where(native & large), large_files.PART_BYTES))
    if n_other:
        parts.append(_fallback_lines(files.where(~native)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if with_path else out.select("value")


def _is_native(path: Column) -> Column:
    return path.endswith(".gz") & ~path.rlike(_HIDDEN)


def _native_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of the matching files that Spark's text source can read, without large ones.

    The condition on path and size is a condition on whole files, so Spark drops the
    others when it plans the scan and never opens them.
    """
    root, _ = _split_pattern(pattern)
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(_escape(root))
    # Spark gives paths in URL encoding, but with "+" as it is.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    local = lambda p: re.sub("^file:(//)?", "", p)
    matching = F.regexp_replace(path, "^file:(//)?", "")
    df = df.where(matching.rlike(glob_to_regex(local(pattern))) & _is_native(matching) & (F.col("_metadata.file_size") <= large_files.PART_BYTES))
    value = F.validate_utf8("value")
    value = F.when(value.endswith("\r"), F.regexp_replace(value, "\r\\z", "")).otherwise(value)
    return df.select(F.col("_metadata.file_path").alias("path"), value.alias("value"))


def _fallback_lines(files: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, inner = arrow_fs(path)
                with fs.open_input_stream(inner, compression=None) as f:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([f.readall()], pa.binary())], ["path", "content"])

    raw = _spread(files.select("path")).mapInArrow(read, "path STRING, content BINARY")
    lines = decode_objects(raw, ["path"], lines=True, strict=True).where(F.col("line_number") > 0)
    # Spark's line reader drops a byte-order mark at the start of a file; do the same here.
    first_bom = (F.col("line_number") == 1) & F.col("value").startswith("\ufeff")
    value = F.when(first_bom, F.substr("value", F.lit(2))).otherwise(F.col("value"))
    return lines.select("path", value.alias("value"))


def read_first_bytes(spark: SparkSession, path: str, limit: int) -> tuple[bytes, int]:
    """Up to ``limit`` leading bytes of one file and its size (a small driver read)."""
    store = Store(spark, path)
    p = store._path(path)
    size = int(store.fs.getFileStatus(p).getLen())
    stream = store.fs.open(p)
    try:
        want = size if size <= limit else limit
        data = spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, int(want))
        return bytes(data), size
    finally:
        stream.close()


def _escape(p: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", p)
