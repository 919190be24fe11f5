"""What a bucket held at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.sizing import join_checked
from .matching import list_candidates, match_files

VERSION = ["generation", "object_id", "size", "created_at"]
DAY = 86_400_000_000
NOW = "9999-12-31 00:00:00"


def as_of(pairs: DataFrame, objects: DataFrame) -> DataFrame:
    """The version of each name that was live at ``seen_at``, the highest generation created until then.

    ``pairs`` has ``bucket, name, seen_at`` (null: now) and other columns, which stay.
    Added are ``generation, object_id, size, created_at`` and ``newest``, the highest
    generation of the name today. Names that did not exist yet give no row.

    Versions and questions of a name are put in order of time and read once, so
    no question meets all versions. Each day of a name is read on its own, from
    what the days before it left, since some names are overwritten all the time.
    """
    pairs = pairs.withColumn("seen_at", F.coalesce("seen_at", F.lit(NOW).cast("timestamp")))
    version = F.struct(*VERSION).alias("version")
    made = objects.select("bucket", "name", F.col("created_at").alias("at"), F.lit(False).alias("asked"), version)
    asked = pairs.select("bucket", "name", F.col("seen_at").alias("at"), F.lit(True).alias("asked"), F.lit(None).cast(made.schema["version"].dataType).alias("version"))
    events = made.unionByName(asked.distinct()).withColumn("day", F.floor(F.unix_micros("at") / F.lit(DAY)))

    name = Window.partitionBy("bucket", "name")
    earlier = F.max("version").over(name.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = events.groupBy("bucket", "name", "day").agg(F.max("version").alias("version"))
    days = days.select("bucket", "name", "day", earlier.alias("earlier"), F.max("version.generation").over(name).alias("newest"))
    today = F.max("version").over(Window.partitionBy("bucket", "name", "day").orderBy("at", "asked"))
    found = events.withColumn("today", today).where("asked").join(days, ["bucket", "name", "day"])
    found = found.select("bucket", "name", F.col("at").alias("seen_at"), F.greatest("earlier", "today").alias("version"), "newest").where("version is not null")
    return join_checked(pairs, found, ["bucket", "name", "seen_at"]).select(*pairs.columns, "version.*", "newest")


def _names(objects: DataFrame) -> DataFrame:
    return objects.select("bucket", "name").where(~F.col("name").endswith("/")).distinct()


def files_as_of(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Files that each request matches in the bucket as of its ``seen_at``, with the columns of :func:`as_of`."""
    return as_of(match_files(requests, _names(objects)), objects)


def first_candidates_as_of(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Each request's first header candidate as of its ``seen_at``: ``rid, bucket, name, generation, size``."""
    # Whether a name is empty depends on the time, so that comes last.
    named = list_candidates(requests, _names(objects).withColumn("size", F.lit(1))).select("rid", "bucket", "name", "seen_at")
    there = as_of(named, objects).where("size > 0")
    return there.groupBy("rid", "bucket").agg(F.min(F.struct("name", "generation", "size")).alias("c")).select("rid", "bucket", "c.*")
