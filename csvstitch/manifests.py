"""Export folders compared with the manifests that list their files."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.patterns import literal_dir
from .jobs import read_table
from .sources.objects import attach_content, live_files


def listed_files(content: bytes) -> list[str] | None:
    """Distinct names in the ``files`` of a manifest; ``None`` unless it is a JSON object with an array of strings there."""
    try:
        manifest = json.loads(content.decode("utf-8"))
    except (ValueError, RecursionError):
        return None
    names = manifest.get("files") if isinstance(manifest, dict) else None
    if not isinstance(names, list) or not all(isinstance(name, str) for name in names):
        return None
    # Half of a surrogate pair has no UTF-8 form, so no stored name holds one.
    return [name.encode("utf-8", "replace").decode() for name in dict.fromkeys(names)]


@F.arrow_udf(T.ArrayType(T.StringType()))
def _listed_files(contents: pa.Array) -> pa.Array:
    return pa.array([listed_files(content or b"") for content in contents.to_pylist()], pa.list_(pa.string()))


def manifest_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each folder's files agree with its manifest: ``bucket, name, listed, missing, late, unlisted``.

    ``missing`` files are listed but not there, ``late`` ones came after the manifest,
    and ``unlisted`` are ``.csv.gz`` files of the folder that it does not name. All
    four are null for a manifest that cannot be read.
    """
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects)
    manifests = attach_content(objects, files.where(F.col("name").endswith("/manifest.json")).select("bucket", "name", "generation", "created_at"))
    manifests = manifests.select("bucket", F.col("name").alias("manifest"), F.col("created_at").alias("made_at"), _listed_files("content").alias("files"))

    first_made = objects.groupBy("bucket", "name").agg(F.min("created_at").alias("first_made_at"))
    there = files.select("bucket", "name").join(first_made, ["bucket", "name"])
    listed = manifests.select("bucket", "manifest", "made_at", F.explode("files").alias("name"))
    listed = listed.join(there, ["bucket", "name"], "left").select(
        "bucket", "manifest", "name", F.col("first_made_at").isNull().alias("missing"), F.coalesce(F.col("first_made_at") > F.col("made_at"), F.lit(False)).alias("late")
    )
    shards = files.where(F.col("name").endswith(".csv.gz")).select("bucket", "name", literal_dir(F.col("name")).alias("folder"))
    within = shards.join(manifests.select("bucket", "manifest", literal_dir(F.col("manifest")).alias("folder")), ["bucket", "folder"])
    unlisted = within.join(listed, ["bucket", "manifest", "name"], "left_anti").groupBy("bucket", "manifest").agg(F.count("*").alias("unlisted"))
    counts = listed.groupBy("bucket", "manifest").agg(F.count("*").alias("listed"), F.count_if("missing").alias("missing"), F.count_if("late").alias("late"))
    found = manifests.join(counts, ["bucket", "manifest"], "left").join(unlisted, ["bucket", "manifest"], "left")
    number = lambda c: F.when(F.col("files").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return found.select("bucket", F.col("manifest").alias("name"), *[number(c) for c in ("listed", "missing", "late", "unlisted")])
