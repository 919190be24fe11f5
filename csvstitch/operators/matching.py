"""Select the files a request reads (Matches) and its header candidates.

Requests are rows ``rid, bucket, input_pattern, ...``; files are live file
metadata ``bucket, name, generation, size, created_at``. A file is paired
only with requests whose pattern's literal folder is one of the file's
folders: each file is exploded into its few ancestor folders and equi-joined
on ``(bucket, folder)``, so no request ever meets the files of unrelated
folders. The regex or prefix/suffix test then runs on those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import (
    candidate_prefix,
    candidate_suffix,
    folder_anchors,
    literal_dir,
    match_anchor,
    pattern_regex,
)
from ..plans.sizing import join_checked


def _pairs(requests: DataFrame, files: DataFrame, anchor) -> DataFrame:
    reqs = requests.withColumn("_anchor", anchor)
    exploded = files.withColumn("_anchor", F.explode(folder_anchors(F.col("name"))))
    # One join only: adaptive execution can split a folder that holds most files, but not for a second join on the same key.
    return join_checked(exploded, reqs, ["bucket", "_anchor"], "inner").drop("_anchor")


def match_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs (request, file) where the file's whole name matches the pattern.

    Returns the request columns plus ``name, generation, size, created_at``.
    """
    reqs = requests.withColumn("_regex", pattern_regex(F.col("input_pattern")))
    pairs = _pairs(reqs, files, match_anchor(F.col("input_pattern")))
    return pairs.where(F.expr("name rlike _regex")).drop("_regex")


def files_under(owners: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs (owner, file) of one bucket where the file's name starts with the owner's ``prefix``."""
    return _pairs(owners, files, literal_dir(F.col("prefix"))).where(F.col("name").startswith(F.col("prefix")))


def list_candidates(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs (request, candidate file) for header discovery.

    A candidate starts with the text before the pattern's first ``*``, ends
    with the text after its last ``*`` (``.csv.gz`` by default), lies in any
    deeper folder and has a positive size. ``?`` and ``[...]`` are literal
    here, so candidates may differ from the files actually merged.
    """
    reqs = requests.withColumn("_prefix", candidate_prefix(F.col("input_pattern"))).withColumn(
        "_suffix", candidate_suffix(F.col("input_pattern"))
    )
    pairs = _pairs(reqs, files, literal_dir(F.col("_prefix")))
    keep = F.col("name").startswith(F.col("_prefix")) & F.col("name").endswith(F.col("_suffix")) & (F.col("size") > 0)
    return pairs.where(keep).drop("_prefix", "_suffix")


def first_candidates(requests: DataFrame, files: DataFrame, key: str = "rid") -> DataFrame:
    """The smallest candidate name per request, in UTF-8 byte order.

    Spark compares strings by their UTF-8 bytes, so ``min`` is byte order.
    One partial aggregation per request; no sort of the listing.
    """
    cands = list_candidates(requests, files)
    best = F.min(F.struct("name", "generation", "size")).alias("c")
    return cands.groupBy(key, "bucket").agg(best).select(
        key,
        "bucket",
        F.col("c.name").alias("name"),
        F.col("c.generation").alias("generation"),
        F.col("c.size").alias("size"),
    )
