"""Jobs over what the stored exports say: their records, and how their lines change."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .functions import codec
from .functions.records import by_column, well_formed
from .jobs import read_table
from .operators.matching import files_under
from .plans.sizing import join_checked
from .plans.typed_tables import load_typed
from .session import fresh_dir
from .sources.objects import attach_content, inspect_objects, live_files, object_lines

RECORDS_PER_BATCH = 10_000
SHARD = r"^tenant=[^/]+/dt=[^/]+/[^/]+\.csv\.gz$"
BAD_FILE, BROKEN_QUOTING, FIELD_COUNT = "bad_file", "broken_quoting", "field_count"


def export_records(objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """Records of every feed's daily shards: ``feed_id, bucket, name, record, values, problem``.

    ``values`` follow the feed's declared columns, whatever order a file's header
    has. ``problem`` is null for good records. Records with another number of
    fields come as they are, with ``field_count``. A file that is not readable
    gzip text (``bad_file``) or not well-formed CSV (``broken_quoting``) gives one row without
    record and values.
    """
    feeds = feeds.select("feed_id", "bucket", "prefix", "column_names")
    under = files_under(feeds, live_files(objects))
    shards = under.where(F.substr("name", F.length("prefix") + 1).rlike(SHARD))
    opened = attach_content(objects, shards).select("feed_id", "bucket", "name", "column_names", "content")
    return opened.mapInArrow(_parse, "feed_id int, bucket string, name string, record bigint, values array<string>, problem string")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            feed_id, bucket, name, columns, content = (v.as_py() for v in row)
            _, _, text, _ = codec.decode_text(content or b"")
            if text is None:
                found = iter([(None, None, BAD_FILE)])
            elif not well_formed(text := text.removeprefix("\ufeff")):
                found = iter([(None, None, BROKEN_QUOTING)])
            else:
                found = ((n, fields, None if fits else FIELD_COUNT) for n, fields, fits in by_column(text, columns))
            for some in batched(found, RECORDS_PER_BATCH):
                record, values, problem = zip(*some)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(pa.scalar(feed_id, pa.int32()), len(some)), pa.repeat(bucket, len(some)), pa.repeat(name, len(some)),
                        pa.array(record, pa.int64()), pa.array(values, pa.list_(pa.string())), pa.array(problem, pa.string()),
                    ],
                    ["feed_id", "bucket", "name", "record", "values", "problem"],
                )


def _export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_records(read_table(spark, tables_dir, "objects"), read_table(spark, tables_dir, "feeds"))


def load_exports_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export shards as one table, each value under its declared column."""
    return _export_records(spark, tables_dir).where("problem is null").drop("problem")


def export_load_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the load leaves out: unreadable files, broken quoting and records with another number of fields."""
    return _export_records(spark, tables_dir).where("problem is not null")


def load_typed_exports(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load each feed's records into a table whose column types are found from all values; one row per column.

    The tables, and the records left out since a value does not fit, are written
    below ``out_root`` (see :func:`csvstitch.plans.typed_tables.load_typed`).
    """
    return load_typed(spark, load_exports_by_column(spark, tables_dir), read_table(spark, tables_dir, "feeds"), out_root or fresh_dir(spark, "typed"))


def snapshot_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each line was added to or removed from an object by each new version of it.

    A version is compared with the last readable one before it. Each version's lines
    count for itself and, negatively, for its successor, so versions are never
    joined with each other, however many a name has.
    """
    objects = read_table(spark, tables_dir, "objects")
    links = _version_links(objects, fresh_dir(spark, "versions"))
    use = F.explode(F.array(F.struct(F.col("object_id").alias("source"), F.lit(True).alias("own")), F.struct(F.col("previous_id").alias("source"), F.lit(False).alias("own"))))
    uses = links.select("object_id", use.alias("use")).groupBy(F.col("use.source").alias("source"))
    uses = uses.agg(F.max(F.when(F.col("use.own"), F.col("object_id"))).alias("own_id"), F.max(F.when(~F.col("use.own"), F.col("object_id"))).alias("next_id"))
    stored = objects.select(F.col("object_id").alias("source"), "content")
    opened = join_checked(stored, uses, ["source"]).dropDuplicates(["source"])
    sides = F.array(F.struct(F.col("own_id").alias("object_id"), F.lit(1).alias("copies")), F.struct(F.col("next_id").alias("object_id"), F.lit(-1).alias("copies")))
    lines = object_lines(opened, ["own_id", "next_id"]).select("value", F.inline(sides)).where("object_id is not null")
    changes = lines.groupBy("object_id", "value").agg(F.sum("copies").alias("change")).where("change != 0")
    return join_checked(changes, links, ["object_id"]).select("object_id", "bucket", "name", "generation", "previous_generation", "value", "change")


def _version_links(objects: DataFrame, folder: str) -> DataFrame:
    """Each readable version that has a readable predecessor, with that one's id and generation.

    One name can have a large share of all versions. They are dealt out by range, and
    only the last version of each range is carried over to the next.
    """
    spark = objects.sparkSession
    ids = objects.groupBy("bucket", "name").agg(F.min("object_id").alias("least"), F.max("object_id").alias("most"))
    ids.where("least < most").select("bucket", "name").write.parquet(f"{folder}/names")
    key = ["bucket", "name", "generation", "object_id"]
    several = join_checked(objects.select(*key, "content"), spark.read.parquet(f"{folder}/names"), ["bucket", "name"], "left_semi")
    inspect_objects(several, key).where(F.col("status").isin(*codec.READABLE)).select(key).write.parquet(f"{folder}/readable")
    ranges = spark.read.parquet(f"{folder}/readable").distinct().repartitionByRange(*key)
    ranges.withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")

    versions = spark.read.parquet(f"{folder}/ranges")
    version, part = F.struct("generation", "object_id"), ["bucket", "name", "range"]
    last = versions.groupBy(part).agg(F.max(version).alias("last"))
    carried = last.select(*part, F.lag("last").over(Window.partitionBy("bucket", "name").orderBy("range")).alias("carried"))
    within = versions.withColumn("before", F.lag(version).over(Window.partitionBy(part).orderBy("generation", "object_id")))
    before = F.coalesce("before", "carried")
    linked = join_checked(within, carried, part).select(*key, before["object_id"].alias("previous_id"), before["generation"].alias("previous_generation"))
    linked.where("previous_id is not null").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")
