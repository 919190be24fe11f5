"""Header discovery and header-copy removal."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions import codec
from ..functions.text import header_key, is_header_copy
from ..sources.objects import attach_content
from .matching import first_candidates

# Whether a request gives its header itself.
HAS_HEADER = "coalesce(explicit_header <> '', false)"

_HEADER_TYPE = T.StructType(
    [T.StructField("header", T.StringType()), T.StructField("failure", T.StringType())]
)


@pandas_udf(_HEADER_TYPE)
def header_from_content(content: pd.Series, size: pd.Series) -> pd.DataFrame:
    """Stripped first line of each object, or the reason discovery fails."""
    out = [codec.first_line_for_header(c or b"", s) for c, s in zip(content, size)]
    return pd.DataFrame(out, columns=["header", "failure"])


def discover_headers(requests: DataFrame, files: DataFrame, objects: DataFrame, key: str = "rid") -> DataFrame:
    """Discovered header per request: ``key, candidate_name, header, failure``.

    Only the first candidate is opened, and only its stored bytes up to the
    probe limit are shuffled and decoded; whether the probe was cut short is
    judged from the object's full stored length. Requests without a candidate get
    ``failure = 'no_candidate'``.
    """
    return read_headers(requests, first_candidates(requests, files, key), objects, key)


def read_headers(requests: DataFrame, firsts: DataFrame, objects: DataFrame, key: str = "rid") -> DataFrame:
    """As :func:`discover_headers`, from the first candidate of each request."""
    # Discovery reads no further than the probe limit, so only that prefix of each candidate leaves its scan.
    opened = attach_content(objects, firsts, prefix_bytes=codec.HEADER_PROBE_BYTES)
    probe = header_from_content("content", "stored_bytes").alias("h")
    found = opened.select(key, F.col("name").alias("candidate_name"), probe)
    found = found.select(key, "candidate_name", "h.header", "h.failure")
    ids = requests.select(key).distinct()
    return ids.join(found, key, "left").select(
        key,
        "candidate_name",
        "header",
        F.when(F.col("candidate_name").isNull(), F.lit("no_candidate")).otherwise(F.col("failure")).alias("failure"),
    )


def resolve_headers(requests: DataFrame, files: DataFrame, objects: DataFrame, key: str = "rid") -> DataFrame:
    """Header of every request: the explicit one when given, else the discovered one.

    Returns ``key, source ('explicit' | 'discovered' | 'failed'),
    candidate_name, header, failure``. Explicit headers are kept verbatim and
    open no file; ``""`` and NULL ask for discovery.
    """
    return choose_headers(requests, discover_headers(requests.where(f"not {HAS_HEADER}"), files, objects, key), key)


def choose_headers(requests: DataFrame, found: DataFrame, key: str = "rid") -> DataFrame:
    """As :func:`resolve_headers`, from the headers discovered for the requests that give none."""
    given = requests.where(HAS_HEADER).select(
        key,
        F.lit("explicit").alias("source"),
        F.lit(None).cast("string").alias("candidate_name"),
        F.col("explicit_header").alias("header"),
        F.lit(None).cast("string").alias("failure"),
    )
    discovered = found.select(
        key,
        F.when(F.col("header").isNull(), F.lit("failed")).otherwise(F.lit("discovered")).alias("source"),
        "candidate_name",
        "header",
        "failure",
    )
    return given.unionByName(discovered)


def drop_header_lines(lines: DataFrame, header: str | None, column: str = "value") -> DataFrame:
    """Drop lines whose strip equals strip(header); keep everything else verbatim.

    An empty or NULL header keeps every line, and NULL lines are kept.
    """
    key = header_key(header)
    if not key:
        return lines
    return lines.where(~is_header_copy(column, key))
