"""Requests whose patterns could match a common name, and shards that hold most of another's lines."""

from __future__ import annotations

import re
from collections import deque
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ..functions.patterns import name_matches
from ..plans.sizing import join_checked, join_written
from ..session import fresh_dir

# A run of stars, a character class, or one character.
PART = re.compile(r"\*+|\[[!^]?\]?[^\]]*\]|.", re.S)


@lru_cache(1 << 16)
def _takes(part: str, char: str) -> bool:
    return char != "/" if part == "*" else part[:2] == "**" or name_matches(part, char)


@lru_cache(1 << 12)
def _characters(part: str) -> frozenset[str]:
    """Characters that decide whether this part and another one have any in common."""
    if part[0] in "*?" or len(part) > 1:
        near = {chr(max(1, ord(c) + d)) for c in part for d in (-1, 0, 1)} if part[0] == "[" else set()
        return frozenset(near | {"a", "/"})
    return frozenset(part)


def common_name(first: str, second: str) -> str | None:
    """A shortest name that both patterns match, not empty and not ending in ``/``; none if there is no such name.

    Both patterns are read side by side, over the states that a name can bring them to.
    """
    a, b = PART.findall(first), PART.findall(second)
    start = (0, 0, "/")
    came: dict[tuple, tuple | None] = {start: None}
    todo = deque([start])
    while todo:
        state = todo.popleft()
        i, j, last = state
        if i == len(a) and j == len(b) and last != "/":
            name = []
            while state:
                before = came[state]
                name.append(before[1] if before else "")
                state = before and before[0]
            return "".join(reversed(name))
        # A run of stars may end here.
        steps = [((i + 1, j, last), "")] if i < len(a) and a[i][0] == "*" else []
        steps += [((i, j + 1, last), "")] if j < len(b) and b[j][0] == "*" else []
        if i < len(a) and j < len(b):
            for char in sorted(_characters(a[i]) | _characters(b[j])):
                if _takes(a[i], char) and _takes(b[j], char):
                    steps.append(((i + (a[i][0] != "*"), j + (b[j][0] != "*"), "/" if char == "/" else ""), char))
        for to, char in steps:
            if to not in came:
                came[to] = (state, char)
                # Steps without a character come first, so that names stay short.
                todo.append(to) if char else todo.appendleft(to)
    return None


@pandas_udf(StringType())
def _common_names(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([common_name(a, b) for a, b in zip(first, second)], dtype=object)


def conflicts(requests: DataFrame) -> DataFrame:
    """Pairs of requests of one bucket whose patterns could match the same name: ``request_id, other_request_id, example_name``.

    ``requests`` has ``request_id, bucket, input_pattern``. Each distinct pattern is
    compared once, and only with those whose text before the first wildcard begins
    its own: the patterns form a prefix tree, and one is joined with its ancestors.
    """
    patterns = requests.select("bucket", "input_pattern").distinct()
    patterns = patterns.withColumn("head", F.regexp_extract("input_pattern", r"^[^*?\[]*", 0)).withColumn("tail", F.regexp_extract("input_pattern", r"[^*?\]]*$", 0))
    above = patterns.select("bucket", F.col("input_pattern").alias("first"), F.col("head").alias("shared"), F.col("tail").alias("first_tail"))
    heads = F.transform(F.sequence(F.lit(0), F.length("head")), lambda n: F.substring("head", F.lit(1), n))
    below = patterns.select("bucket", F.col("input_pattern").alias("second"), "head", "tail", F.explode(heads).alias("shared"))
    pairs = above.join(below, ["bucket", "shared"]).where((F.col("shared") != F.col("head")) | (F.col("first") <= F.col("second")))
    pairs = pairs.where(F.col("tail").endswith(F.col("first_tail")) | F.col("first_tail").endswith(F.col("tail")))
    named = pairs.select("bucket", "first", "second", _common_names("first", "second").alias("example_name")).where("example_name is not null")
    one = requests.select("bucket", F.col("input_pattern").alias("first"), F.col("request_id").alias("a"))
    other = requests.select("bucket", F.col("input_pattern").alias("second"), F.col("request_id").alias("b"))
    found = named.join(one, ["bucket", "first"]).join(other, ["bucket", "second"])
    found = found.where((F.col("first") != F.col("second")) | (F.col("a") < F.col("b"))).where("a <> b")
    return found.select(F.least("a", "b").alias("request_id"), F.greatest("a", "b").alias("other_request_id"), "example_name")


def contained(lines: DataFrame, percent: int = 80) -> DataFrame:
    """Files of a group most of whose lines stand in another: ``group, name, container_name, lines, shared_lines``.

    ``lines`` has ``group, name, line``, each line of a file once. Files are compared by
    the lines that several of them hold; all others only count. A file that
    holds ``percent`` of another's lines holds at least one of its rarest few, so only
    these are used to find candidates; common lines bring no files together.
    Candidates are then compared in full.
    """
    spark, folder = lines.sparkSession, fresh_dir(lines.sparkSession, "shared-lines")
    # How many files hold a line, and how many lines a file has, from one pass.
    counts = lines.groupingSets([["group", "line"], ["group", "name"]], "group", "name", "line").agg(F.count("line").alias("n"))
    counts.where("name is not null or n > 1").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    held = counts.where("line is not null").select("group", "line", F.col("n").alias("files"))
    join_written(lines, held, ["group", "line"]).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    sizes = counts.where("name is not null").select("group", "name", F.col("n").alias("lines"))
    # Counted from the most common line, since a file's rarest lines may be held by no other.
    place = F.row_number().over(Window.partitionBy("group", "name").orderBy(F.desc("files"), F.desc("line")))
    ranked = join_checked(lines.withColumn("place", place), sizes, ["group", "name"])
    # Of n lines, so many may be missing in a container.
    spare = F.floor(F.col("lines") * (100 - percent) / 100)
    rare = ranked.where(F.col("place") >= F.col("lines") - spare).select("group", "name", "line", "lines")
    lines = lines.drop("files")
    others = lines.withColumnRenamed("name", "container_name")
    candidates = rare.join(others, ["group", "line"]).where("name <> container_name").select("group", "name", "container_name", "lines").distinct()
    both = candidates.join(lines, ["group", "name"]).join(others, ["group", "container_name", "line"])
    shared = both.groupBy("group", "name", "container_name", "lines").agg(F.count("*").alias("shared_lines"))
    return shared.where(100 * F.col("shared_lines") >= percent * F.col("lines"))
