"""Jobs over an object inventory and its merge request log.

Every job takes a folder holding the tables as parquet (``objects``,
``merge_jobs``, ``feeds``, ``object_events``) and returns a DataFrame. Jobs
that publish merged objects write them below ``out_root``, by default a new
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .functions import codec
from .functions.text import WS, is_header_copy, strip_whitespace
from .operators.conflicts import conflicts, contained
from .operators.header import discover_headers, resolve_headers
from .operators.matching import files_under, match_files
from .operators.requests import as_merge_requests, effective_requests
from .plans import folders
from .plans.batch import PUBLISHED, merge_requests, restart_merge
from .plans.reshard import reshard
from .plans.sizing import join_checked
from .session import fresh_dir
from .sinks.single_file import OUTPUT_SUFFIX, normalize_path
from .sinks.store import Store
from .sources import streamed
from .sources.objects import (
    attach_content,
    decode_objects,
    inspect_objects,
    invalid_utf8_pieces,
    live_files,
    live_objects,
)
from .streaming import notifications


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_merge_requests(effective_requests(read_table(spark, tables_dir, "merge_jobs")))


def _out_root(spark: SparkSession, out_root: str | None) -> str:
    return out_root or fresh_dir(spark, "published")


# ---------------------------------------------------------------- listings


# Live objects in SQL: per (bucket, name) the highest generation, repeated rows once.
LIVE_OBJECTS_SQL = """
SELECT DISTINCT bucket, name, generation, size, created_at, name LIKE '%/' AS is_placeholder
FROM (
  SELECT bucket, name, generation, size, created_at,
         max(generation) OVER (PARTITION BY bucket, name) AS top
  FROM objects
) AS o
WHERE generation = top
"""


def live_object_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current object per (bucket, name), placeholders flagged."""
    return live_objects(read_table(spark, tables_dir, "objects"))


# Effective requests in SQL: latest submission per job name, ties to the larger request id.
EFFECTIVE_REQUESTS_SQL = """
WITH j AS (
  SELECT DISTINCT job_name, request_id, bucket, input_pattern, output_prefix, explicit_header, submitted_at
  FROM merge_jobs
),
stats AS (
  SELECT job_name, count(DISTINCT request_id) AS submissions, min(submitted_at) AS first_submitted_at
  FROM j GROUP BY job_name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY submitted_at DESC, request_id DESC) AS rn
  FROM j
)
SELECT r.job_name, r.request_id, r.bucket, r.input_pattern, r.output_prefix, r.explicit_header,
       r.submitted_at, s.submissions, s.first_submitted_at
FROM ranked AS r JOIN stats AS s ON r.job_name = s.job_name
WHERE r.rn = 1
"""


def effective_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One effective request per job name, with submission counts."""
    eff = effective_requests(read_table(spark, tables_dir, "merge_jobs"))
    return eff.select(
        "job_name", "request_id", "bucket", "input_pattern", "output_prefix", "explicit_header",
        "submitted_at", "submissions", "first_submitted_at",
    )


def resolve_pattern_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each effective request's scan reads."""
    files = live_files(read_table(spark, tables_dir, "objects"))
    return match_files(_requests(spark, tables_dir), files).select("request_id", "name", "size", "generation")


def hidden_or_misnamed_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched files common readers skip (hidden segments) or misread (no .gz ending)."""
    m = resolve_pattern_files(spark, tables_dir)
    hidden = F.exists(F.split("name", "/"), lambda s: s.startswith("_") | s.startswith("."))
    reason = F.when(hidden, F.lit("hidden")).when(~F.col("name").endswith(".gz"), F.lit("not_gz_suffix"))
    return m.select("request_id", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_shards_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched files created after their request was submitted."""
    reqs = _requests(spark, tables_dir)
    files = live_files(read_table(spark, tables_dir, "objects"))
    m = match_files(reqs, files)
    return m.where(F.col("created_at") > F.col("submitted_at")).select(
        "request_id", "name", "created_at", "submitted_at", "generation"
    )


def output_inside_input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs (A, B) where A's output name matches B's input pattern."""
    reqs = _requests(spark, tables_dir)
    outputs = reqs.select(
        "bucket",
        F.concat(F.col("output_prefix"), F.lit("-00000-of-00001.csv.gz")).alias("name"),
        F.col("request_id").alias("a_id"),
        F.lit(0).cast("bigint").alias("generation"),
        F.lit(0).cast("bigint").alias("size"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    b = reqs.select("bucket", "input_pattern", F.col("request_id").alias("b_id"))
    pairs = match_files(b, outputs)
    return pairs.select(
        F.col("a_id").alias("request_id"),
        F.col("name").alias("output_name"),
        F.when(F.col("a_id") == F.col("b_id"), F.lit(None)).otherwise(F.col("b_id")).cast("bigint").alias("other_request_id"),
    )


# Effective requests sharing one output name in one bucket, in SQL.
OUTPUT_NAME_COLLISIONS_SQL = """
WITH j AS (
  SELECT DISTINCT job_name, request_id, bucket, output_prefix, submitted_at FROM merge_jobs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY submitted_at DESC, request_id DESC) AS rn
  FROM j
),
named AS (
  SELECT bucket, output_prefix || '-00000-of-00001.csv.gz' AS output_name, request_id FROM ranked WHERE rn = 1
),
groups AS (
  SELECT bucket, output_name, count(*) AS requests FROM named GROUP BY bucket, output_name HAVING count(*) > 1
)
SELECT n.bucket, n.output_name, n.request_id, g.requests
FROM named AS n JOIN groups AS g ON n.bucket = g.bucket AND n.output_name = g.output_name
"""


def output_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective requests of one bucket that publish the same output name.

    Each such group overwrites one object, so only the request that publishes
    last survives. One row per request in a group of two or more:
    ``bucket, output_name, request_id, requests`` (the group's size).
    """
    reqs = _requests(spark, tables_dir)
    named = reqs.select("bucket", F.concat("output_prefix", F.lit(OUTPUT_SUFFIX)).alias("output_name"), "request_id")
    groups = named.groupBy("bucket", "output_name").agg(F.count("*").alias("requests")).where(F.col("requests") > 1)
    return named.join(groups, ["bucket", "output_name"]).select("bucket", "output_name", "request_id", "requests")


def conflicting_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of effective requests that could read a common file, with a name that both would match.

    The file need not exist yet. Such a file's lines would be published twice.
    """
    return conflicts(_requests(spark, tables_dir).select("request_id", "bucket", "input_pattern"))


def shard_size_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per effective request with matched files: how much of its input the largest shard holds.

    A gzip shard is read by one task, so a request whose largest shard holds
    most of its bytes merges at the speed of that one task, however many
    executors run. Returns ``request_id, files, total_bytes, largest_name,
    largest_bytes, largest_share``.
    """
    files = live_files(read_table(spark, tables_dir, "objects"))
    m = match_files(_requests(spark, tables_dir), files)
    per = m.groupBy("request_id").agg(
        F.count("*").alias("files"),
        F.sum("size").alias("total_bytes"),
        F.max(F.struct("size", "name")).alias("top"),
    )
    share = F.when(F.col("total_bytes") > 0, F.col("top.size") / F.col("total_bytes"))
    return per.select(
        "request_id",
        "files",
        "total_bytes",
        F.col("top.name").alias("largest_name"),
        F.col("top.size").alias("largest_bytes"),
        share.cast("double").alias("largest_share"),
    )


def shared_input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per effective request: how many of its matched files other effective requests also read.

    Two requests that read one file both publish its lines, so whoever reads
    both outputs sees those lines twice. Listing the request pairs would grow
    with the square of a popular file's readers; instead each matched file
    carries its reader count (one shuffle on the file), and each request is
    summarised from that. Returns ``request_id, files, shared_files,
    shared_bytes, max_readers`` for requests with at least one shared file.
    """
    files = live_files(read_table(spark, tables_dir, "objects"))
    m = match_files(_requests(spark, tables_dir), files).select("request_id", "bucket", "name", "size")
    readers = m.withColumn("readers", F.count("*").over(Window.partitionBy("bucket", "name")))
    shared = F.col("readers") > 1
    per = readers.groupBy("request_id").agg(
        F.count("*").alias("files"),
        F.count_if(shared).alias("shared_files"),
        F.coalesce(F.sum(F.when(shared, F.col("size"))), F.lit(0)).cast("bigint").alias("shared_bytes"),
        F.max("readers").alias("max_readers"),
    )
    return per.where(F.col("shared_files") > 0)


# ---------------------------------------------------------------- headers


def _headers(spark, tables_dir):
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects)
    reqs = _requests(spark, tables_dir)
    return reqs, files, objects, resolve_headers(reqs, files, objects)


def discover_headers_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of every effective request: explicit, discovered or failed."""
    _reqs, _files, _objects, h = _headers(spark, tables_dir)
    return h.select(F.col("rid").alias("request_id"), "source", "candidate_name", "header")


def discovery_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why discovery fails, for requests that rely on it."""
    _reqs, _files, _objects, h = _headers(spark, tables_dir)
    return h.where(F.col("source") == "failed").select(
        F.col("rid").alias("request_id"), F.col("failure").alias("reason"), "candidate_name"
    )


def header_from_unmerged_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered headers whose file is not among the files the request merges."""
    reqs, files, _objects, h = _headers(spark, tables_dir)
    found = h.where(F.col("source") == "discovered")
    matched = match_files(reqs, files).select("rid", F.col("name").alias("candidate_name"))
    return found.join(matched, ["rid", "candidate_name"], "left_anti").select(
        F.col("rid").alias("request_id"), "candidate_name", "header"
    )


def header_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's header against its feed's declared columns."""
    reqs, _files, _objects, h = _headers(spark, tables_dir)
    feeds = read_table(spark, tables_dir, "feeds").select(
        "feed_id", F.array_join("column_names", ",").alias("declared")
    )
    with_feed = reqs.select("rid", "feed_id").join(feeds, "feed_id")
    ok = h.where(F.col("header").isNotNull())
    out = ok.join(with_feed, "rid")
    return out.select(
        F.col("rid").alias("request_id"),
        "header",
        "declared",
        (strip_whitespace("header") == F.col("declared")).alias("matches"),
    )


def _matched_decoded(reqs, files, objects, h, lines: bool):
    """Matched files of requests with a header, decoded (summary rows + lines)."""
    keyed = h.where(F.col("header").isNotNull()).select(
        "rid", "header", strip_whitespace("header").alias("header_key")
    )
    m = match_files(reqs, files).select("rid", "bucket", "name", "generation")
    work = join_checked(m, keyed, ["rid"], "inner")
    opened = attach_content(objects, work)
    return decode_objects(opened, ["rid", "name", "header", "header_key"], lines=lines)


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched files whose first line is not a copy of the request's header."""
    reqs, files, objects, h = _headers(spark, tables_dir)
    files_dec = _matched_decoded(reqs, files, objects, h, lines=False)
    first = F.col("first_line")
    key = F.col("header_key")
    readable = (F.col("status") == codec.OK) & (F.col("lines") > 0)
    drifted = files_dec.where(readable & ~is_header_copy(first, key))
    bom = first.startswith("\ufeff") & (strip_whitespace(F.substr(first, F.lit(2))) == key)
    case = F.lower(strip_whitespace(first)) == F.lower(key)
    order = F.array_sort(F.split(strip_whitespace(first), ",")) == F.array_sort(F.split(key, ","))
    kind = F.when(bom, "bom").when(case, "case").when(order, "order").otherwise("other")
    return drifted.select(F.col("rid").alias("request_id"), "name", F.col("first_line"), kind.alias("kind"))


def mid_file_header_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header copies below the first line of a matched file."""
    reqs, files, objects, h = _headers(spark, tables_dir)
    dec = _matched_decoded(reqs, files, objects, h, lines=True)
    hits = dec.where((F.col("line_number") > 1) & is_header_copy("value", F.col("header_key")))
    return hits.select(F.col("rid").alias("request_id"), "name", "line_number", "value")


def explicit_header_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit headers that differ from the files' discovered header, with leaked lines."""
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects)
    reqs = _requests(spark, tables_dir)
    explicit = reqs.where(F.col("explicit_header").isNotNull() & (F.col("explicit_header") != ""))
    found = discover_headers(explicit, files, objects).where(F.col("header").isNotNull())
    differ = found.join(explicit.select("rid", "explicit_header"), "rid").where(
        strip_whitespace("explicit_header") != F.col("header")
    )
    keyed = differ.select("rid", "explicit_header", F.col("header").alias("discovered"))
    m = match_files(explicit, files).select("rid", "bucket", "name", "generation")
    work = join_checked(m, keyed.select("rid", F.col("discovered").alias("header_key")), ["rid"], "inner")
    dec = decode_objects(attach_content(objects, work), ["rid", "name", "header_key"], lines=True)
    per = dec.groupBy("rid").agg(
        F.count_if((F.col("line_number") == 0) & ~F.col("status").isin(*codec.READABLE)).alias("bad"),
        F.count_if((F.col("line_number") > 0) & is_header_copy("value", F.col("header_key"))).alias("leaked"),
    )
    return keyed.join(per.where(F.col("bad") == 0), "rid").select(
        F.col("rid").alias("request_id"), "explicit_header", "discovered", F.col("leaked").alias("leaked_lines")
    )


# ---------------------------------------------------------------- file audits


def _feed_files(spark, tables_dir, *columns):
    objects = read_table(spark, tables_dir, "objects")
    feeds = read_table(spark, tables_dir, "feeds").select(
        "feed_id", "bucket", "prefix", F.array_join("column_names", ",").alias("declared"), *columns
    )
    return objects, files_under(feeds, live_files(objects))


def preflight_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every file any effective request would read."""
    objects = read_table(spark, tables_dir, "objects")
    m = match_files(_requests(spark, tables_dir), live_files(objects))
    distinct_files = m.select("bucket", "name", "generation", "size").dropDuplicates(["bucket", "name"])
    info = inspect_objects(attach_content(objects, distinct_files), ["bucket", "name", "size"])
    members = F.when(F.col("status").isin(codec.OK, codec.BAD_UTF8), F.col("members"))
    lines = F.when(F.col("status") == codec.OK, F.col("lines"))
    return info.select("bucket", "name", "size", "status", members.alias("members"), lines.alias("lines"))


def invalid_utf8_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of complete-gzip files that hold invalid UTF-8."""
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects).where(F.col("size") > 0)
    opened = attach_content(objects, files.select("bucket", "name", "generation"))
    return invalid_utf8_pieces(opened, ["bucket", "name"])


def shard_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable shard under a feed: line counts, endings, blanks and header copies."""
    objects, under = _feed_files(spark, tables_dir)
    under = under.where(F.col("size") > 0)
    opened = attach_content(objects, under).select("bucket", "name", "feed_id", "declared", "content")
    counts = "lines bigint, crlf_lines bigint, blank_lines bigint, final_newline boolean, header_copies bigint, first_line string"
    return opened.mapInPandas(_profile, f"bucket string, name string, feed_id int, {counts}")


def _profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = ["lines", "crlf_lines", "blank_lines", "final_newline", "header_copies", "first_line"]
    for frame in frames:
        found = [codec.line_profile(c, h) for c, h in zip(frame["content"], frame["declared"])]
        readable = [f is not None for f in found]
        kept = frame.loc[readable, ["bucket", "name", "feed_id"]].reset_index(drop=True)
        yield kept.join(pd.DataFrame([f for f in found if f is not None], columns=counts))


def header_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, each distinct first line among its readable .csv.gz shards."""
    objects, under = _feed_files(spark, tables_dir)
    under = under.where(F.col("name").endswith(".csv.gz"))
    info = inspect_objects(attach_content(objects, under), ["feed_id", "declared", "name"])
    ok = info.where((F.col("status") == codec.OK) & (F.col("lines") > 0))
    return ok.groupBy("feed_id", "first_line").agg(
        F.count("*").alias("files"),
        F.first(strip_whitespace("first_line") == F.col("declared")).alias("is_declared"),
    )


def duplicate_shard_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of one bucket whose decompressed bytes are identical."""
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects).where(F.col("size") > 0)
    info = inspect_objects(attach_content(objects, files.select("bucket", "name", "generation")), ["bucket", "name"])
    ok = info.where((F.col("status") == codec.OK) & (F.col("lines") > 0)).select("bucket", "name", "text_hash", "lines")
    groups = ok.groupBy("bucket", "text_hash").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    ).where(F.col("group_size") >= 2)
    return ok.join(groups, ["bucket", "text_hash"]).select("bucket", "name", "group_name", "group_size", "lines")


def contained_shards(spark: SparkSession, tables_dir: str, percent: int = 80) -> DataFrame:
    """Shards of a feed most of whose lines stand in another shard of the feed, such as partial re-exports.

    Distinct lines are compared, without blank ones and headers (the feed's
    column names in any order and case).
    """
    objects, under = _feed_files(spark, tables_dir, "column_names")
    shards = attach_content(objects, under.where(F.col("name").endswith(".csv.gz")))
    lines = decode_objects(shards, ["feed_id", "name", "column_names"]).where(F.col("line_number") > 0)
    folded = lambda names: F.array_sort(F.transform(names, lambda c: F.lower(strip_whitespace(c))))
    fields = F.split(F.regexp_replace("value", "^\ufeff", ""), ",", -1)
    header = folded(fields) == folded(F.col("column_names"))
    lines = lines.where((strip_whitespace("value") != "") & ~header)
    # Lines are told apart by 128-bit digests.
    kept = fresh_dir(spark, "distinct-lines")
    lines.select(F.col("feed_id").alias("group"), "name", F.unhex(F.md5(F.col("value").cast("binary"))).alias("line")).distinct().write.parquet(kept)
    found = contained(spark.read.parquet(kept), percent)
    return found.select(F.col("group").alias("feed_id"), "name", "container_name", "lines", "shared_lines")


def odd_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with an odd number of double quotes, in readable files."""
    objects = read_table(spark, tables_dir, "objects")
    files = live_files(objects).where(F.col("size") > 0)
    dec = decode_objects(attach_content(objects, files.select("bucket", "name", "generation")), ["bucket", "name"])
    lines = dec.where(F.col("line_number") > 0)
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("bigint")
    return lines.select("bucket", "name", "line_number", quotes.alias("quotes")).where(F.col("quotes") % 2 == 1)


def approx_distinct_body_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publishable request: exact body lines and an estimate of distinct ones."""
    reqs, files, objects, h = _headers(spark, tables_dir)
    dec = _matched_decoded(reqs, files, objects, h, lines=True)
    body = (F.col("line_number") > 0) & ~is_header_copy("value", F.col("header_key"))
    per = dec.groupBy("rid").agg(
        F.count_if((F.col("line_number") == 0) & ~F.col("status").isin(*codec.READABLE)).alias("bad"),
        F.count_if(body).alias("body_lines"),
        F.approx_count_distinct(F.when(body, F.col("value")), 0.005).cast("double").alias("distinct_est"),
    )
    return per.where(F.col("bad") == 0).select(F.col("rid").alias("request_id"), "body_lines", "distinct_est")


def matched_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every effective request's files: ``rid, header, value, body, bad``.

    ``body`` marks lines that the merge writes. Each file also gives one row
    without a value, where ``bad`` says that the file makes the merge fail.
    """
    reqs, files, objects, h = _headers(spark, tables_dir)
    dec = _matched_decoded(reqs, files, objects, h, lines=True)
    line = F.col("line_number") > 0
    return dec.select("rid", "header", "value", (line & ~is_header_copy("value", F.col("header_key"))).alias("body"), (~line & ~F.col("status").isin(*codec.READABLE)).alias("bad"))


def frequent_body_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most repeated lines of each merged body: ``request_id, rank, value, copies``.

    Counts are exact. Equal counts are ranked by the lines' UTF-8 bytes. Lines are
    counted in the tasks that read them first, so a very common one is no burden.
    """
    lines = matched_line_rows(spark, tables_dir).where("body or bad")
    counts = lines.groupBy("rid", "value").agg(F.count("*").alias("copies"), F.max("bad").alias("bad")).where("bad or copies > 1")
    # A file that makes the merge fail comes first, and takes all lines of its request away.
    order = Window.partitionBy("rid").orderBy(F.desc("bad"), F.desc("copies"), "value")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    kept = ranked.withColumn("failed", F.max("bad").over(Window.partitionBy("rid"))).where("not failed")
    return kept.select(F.col("rid").alias("request_id"), "rank", "value", "copies")


# ---------------------------------------------------------------- merges


def merge_requests_batch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge every effective request; one outcome row per job name."""
    reqs = _requests(spark, tables_dir)
    run = merge_requests(spark, reqs, read_table(spark, tables_dir, "objects"), _out_root(spark, out_root))
    names = reqs.select("rid", "job_name", "request_id")
    return run.outcomes.join(names, "rid").select(
        "job_name", "request_id", "status", "output_name", "header", "files_read", "header_copies", "body_lines"
    )


def verify_published_outputs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge every request, then read each published object back in full and check it."""
    reqs = _requests(spark, tables_dir)
    run = merge_requests(spark, reqs, read_table(spark, tables_dir, "objects"), _out_root(spark, out_root))
    done = run.outcomes.where(F.col("status") == PUBLISHED).select(
        "rid", "output_name", normalize_path(F.col("output_path")).alias("output_path"), "header", "body_lines"
    )
    root = run.out_root
    if not Store(spark, root).exists(root):
        info = spark.createDataFrame([], streamed.SUMMARY_SCHEMA)
    else:
        # Objects are streamed in bounded chunks by executor tasks, never held whole in a row.
        info = streamed.stream_summaries(streamed.list_paths(spark, root=root))
    info = info.withColumnRenamed("path", "output_path").withColumn("output_path", normalize_path(F.col("output_path")))
    checked_dir = fresh_dir(spark, "verified")
    # Written, so that each object is read back once for the check and the result.
    done.join(info, "output_path", "left").write.parquet(checked_dir)
    checked = spark.read.parquet(checked_dir)
    good = (
        (F.col("status") == codec.OK)
        & (F.col("first_line") == F.col("header"))
        & (F.col("lines") == F.col("body_lines") + 1)
        & F.col("final_newline")
    )
    bad = checked.where(~F.coalesce(good, F.lit(False)))
    if bad.limit(1).count():
        raise RuntimeError("a published object does not read back as written")
    return checked.select(
        F.col("rid").alias("request_id"),
        "output_name",
        "first_line",
        F.col("lines").alias("total_lines"),
        "final_newline",
        (F.col("status") == codec.OK).alias("readable"),
    )


def merge_restart_after_stop(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stop a merge when half of its objects are published, restart it to completion, and read the result back."""
    reqs = _requests(spark, tables_dir)
    selfmatch = output_inside_input_check(spark, tables_dir).where(F.col("other_request_id").isNull())
    reqs = reqs.join(selfmatch.select(F.col("request_id").alias("rid")), "rid", "left_anti")
    objects = read_table(spark, tables_dir, "objects")
    root = _out_root(spark, out_root)
    stopped = merge_requests(spark, reqs, objects, root, stop_after=0.5)
    run = restart_merge(spark, stopped.run_dir, reqs, objects, root)
    return run.published_lines(spark).select(F.col("rid").alias("request_id"), "is_first", "value")


def merge_preserving_record_order(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge every effective request; each input file's lines stay together and in order.

    Returns every published line with its position in the object.
    """
    reqs = _requests(spark, tables_dir)
    run = merge_requests(spark, reqs, read_table(spark, tables_dir, "objects"), _out_root(spark, out_root))
    return run.published_lines(spark).select(F.col("rid").alias("request_id"), "line_number", "is_first", "value")


def _folder_merge(spark, tables_dir, build, cols, out_root, report=False):
    """Published lines of each folder's merge, or with ``report`` the outcome of each, failures included."""
    objects = read_table(spark, tables_dir, "objects")
    feeds = read_table(spark, tables_dir, "feeds")
    reqs = build(live_files(objects), feeds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = merge_requests(spark, reqs, objects, _out_root(spark, out_root))
        if report:
            named = run.outcomes.join(reqs.select("rid", *cols), "rid")
            return named.select(*cols, "status", "output_name", "header", "files_read", "header_copies", "body_lines")
        return run.published_lines(spark, reqs.select("rid", *cols)).select(*cols, "is_first", "value")
    finally:
        reqs.unpersist()


def merge_daily_folders(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One merged object per export folder (feed, tenant, day)."""
    return _folder_merge(spark, tables_dir, lambda f, _feeds: folders.daily_requests(f), ["bucket", "folder"], out_root)


def daily_folder_outcomes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge each export folder and report how it went, one row per folder."""
    return _folder_merge(spark, tables_dir, lambda f, _feeds: folders.daily_requests(f), ["bucket", "folder"], out_root, report=True)


def reshard_daily_folders(spark: SparkSession, tables_dir: str, out_root: str | None = None, lines_per_shard: int = 1000) -> DataFrame:
    """Rewrite each export folder's uneven shards as even ones with a header each: ``bucket, folder, name, body_lines``.

    ``out_root`` should be new, since shards of an earlier run can have other names.
    Folders that fail write nothing and are listed, with the reason, in the
    parquet table ``_failed_folders`` below ``out_root``.
    """
    objects, out_root = read_table(spark, tables_dir, "objects"), _out_root(spark, out_root)
    requests = folders.daily_requests(live_files(objects), "resharded", "part").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shards, outcomes = reshard(spark, requests, objects, out_root, lines_per_shard)
        named = requests.select("rid", "bucket", "folder")
        failed = outcomes.where(F.col("status") != PUBLISHED).join(named, "rid").select("bucket", "folder", "status")
        failed.write.mode("append").parquet(f"{out_root}/_failed_folders")
        return shards.join(named, "rid").select("bucket", "folder", "name", "body_lines")
    finally:
        requests.unpersist()


def tenant_backfill_outcomes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge each feed and tenant's shards and report how it went, one row per tenant."""
    return _folder_merge(spark, tables_dir, lambda f, _feeds: folders.tenant_requests(f), ["bucket", "feed", "tenant"], out_root, report=True)


def merge_with_declared_header(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One merged object per export folder under its feed's declared header."""
    return _folder_merge(spark, tables_dir, folders.declared_requests, ["bucket", "folder"], out_root)


def merge_tenant_backfill(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One merged object per feed and tenant, every day and folder below it."""
    return _folder_merge(
        spark, tables_dir, lambda f, _feeds: folders.tenant_requests(f), ["bucket", "feed", "tenant"], out_root
    )


def merge_monthly_rollup(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One merged object per feed, tenant and month."""
    return _folder_merge(
        spark, tables_dir, lambda f, _feeds: folders.monthly_requests(f), ["bucket", "feed", "tenant", "month"], out_root
    )


# ---------------------------------------------------------------- notifications


# Late notifications per bucket and UTC day in SQL, for a lateness of one hour.
LATE_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, bucket,
         epoch_us(event_time) AS t_us, epoch_us(publish_time) - epoch_us(event_time) AS delay_us
  FROM object_events
)
SELECT bucket, DATE '1970-01-01' + CAST(floor(t_us / 86400000000) AS INTEGER) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_events,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e
GROUP BY bucket, DATE '1970-01-01' + CAST(floor(t_us / 86400000000) AS INTEGER)
"""

# Each notification once, in SQL: rows equal in event_id are copies.
DISTINCT_EVENTS_SQL = """
SELECT DISTINCT event_id, bucket, name, generation, event_type, size, event_time, publish_time
FROM object_events
"""

# The listing notifications imply, in SQL: newest finalize per name unless a delete names it.
EVENT_LISTING_SQL = """
WITH fin AS (
  SELECT DISTINCT bucket, name, generation, size, event_time FROM object_events
  WHERE event_type = 'OBJECT_FINALIZE'
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, name ORDER BY generation DESC, size DESC, event_time DESC) AS rn
  FROM fin
),
del AS (
  SELECT DISTINCT bucket, name, generation FROM object_events WHERE event_type = 'OBJECT_DELETE'
)
SELECT t.bucket, t.name, t.generation, t.size, t.event_time
FROM top AS t
WHERE t.rn = 1
  AND NOT EXISTS (SELECT 1 FROM del AS d WHERE d.bucket = t.bucket AND d.name = t.name AND d.generation = t.generation)
"""

# Keys where the notification listing and the live inventory disagree, in SQL.
EVENT_INVENTORY_DIFF_SQL = """
WITH fin AS (
  SELECT DISTINCT bucket, name, generation, size, event_time FROM object_events
  WHERE event_type = 'OBJECT_FINALIZE'
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, name ORDER BY generation DESC, size DESC, event_time DESC) AS rn
  FROM fin
),
del AS (
  SELECT DISTINCT bucket, name, generation FROM object_events WHERE event_type = 'OBJECT_DELETE'
),
e AS (
  SELECT t.bucket, t.name, t.generation FROM top AS t
  WHERE t.rn = 1
    AND NOT EXISTS (SELECT 1 FROM del AS d WHERE d.bucket = t.bucket AND d.name = t.name AND d.generation = t.generation)
),
l AS (SELECT bucket, name, max(generation) AS generation FROM objects GROUP BY bucket, name)
SELECT coalesce(l.bucket, e.bucket) AS bucket, coalesce(l.name, e.name) AS name,
       l.generation AS inventory_generation, e.generation AS event_generation,
       CASE WHEN e.generation IS NULL THEN 'missing_event'
            WHEN l.generation IS NULL THEN 'missing_object'
            ELSE 'generation_mismatch' END AS issue
FROM l FULL OUTER JOIN e ON l.bucket = e.bucket AND l.name = e.name
WHERE e.generation IS NULL OR l.generation IS NULL OR e.generation <> l.generation
"""


def late_event_report(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per bucket and UTC day: distinct events, late ones and the largest delay."""
    return notifications.late_events(read_table(spark, tables_dir, "object_events"), lateness_seconds)


def stream_event_dedup(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the notifications and emit each event once."""
    return notifications.run_dedup_stream(spark, tables_dir, fresh_dir(spark, "stream") if out_root is None else out_root)


def stream_live_listing_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the notifications into a listing table upserted by (bucket, name)."""
    work = fresh_dir(spark, "stream") if out_root is None else out_root
    return notifications.run_listing_stream(spark, tables_dir, work, batch_bytes=notifications.BATCH_BYTES)


def reconcile_events_with_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the notification listing and the inventory disagree."""
    events = read_table(spark, tables_dir, "object_events")
    e = notifications.listing_from_events(events).select("bucket", "name", F.col("generation").alias("event_generation"))
    inv = live_objects(read_table(spark, tables_dir, "objects")).select(
        "bucket", "name", F.col("generation").alias("inventory_generation")
    )
    both = inv.join(e, ["bucket", "name"], "full_outer")
    issue = (
        F.when(F.col("event_generation").isNull(), "missing_event")
        .when(F.col("inventory_generation").isNull(), "missing_object")
        .when(F.col("event_generation") != F.col("inventory_generation"), "generation_mismatch")
    )
    return both.select("bucket", "name", "inventory_generation", "event_generation", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def stream_merge_on_arrival(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Re-merge each request when a notification for one of its files arrives."""
    root = _out_root(spark, out_root)
    return notifications.run_merge_stream(spark, tables_dir, root, fresh_dir(spark, "stream"))
