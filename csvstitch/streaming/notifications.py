"""Storage notifications: at-least-once, out of order, sometimes late or lost.

The notification table is read with Structured Streaming (file source, the
declared schema, progress in a checkpoint), so a stopped job resumes where
it left off. Each job's result lives in tables it writes under a work
folder; re-running a micro-batch rewrites that batch's own output, so a
restart never emits anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)


# Stored bytes of notifications in a micro-batch. Every batch opens all partitions of the state,
# so a backlog of many small files is read in few batches.
BATCH_BYTES = 64 * 1024 * 1024


def read_event_stream(spark: SparkSession, tables_dir: str, table: str = "object_events", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The notification table as a stream, at most ``batch_bytes`` of files per micro-batch, but one file at least.

    The table may be a single file or a folder of part files.
    """
    from ..sinks.store import Store

    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    stream = spark.readStream.schema(EVENT_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    if Store(spark, path).is_folder(path):
        return stream.parquet(path)
    # A stream lists folders, so a single file is picked out of the one it lies in.
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def dedup_events(events: DataFrame) -> DataFrame:
    """Each event once, however far apart its copies arrive (state keyed by event_id)."""
    return events.dropDuplicates(["event_id"])


def run_dedup_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Stream the notifications through :func:`dedup_events` into a parquet table."""
    stream = dedup_events(read_event_stream(spark, tables_dir))
    _run(stream.writeStream.format("parquet").option("path", f"{work}/events"), f"{work}/checkpoint")
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/events")


def _latest_finalize(events: DataFrame) -> DataFrame:
    fin = events.where(F.col("event_type") == FINALIZE)
    return fin.groupBy("bucket", "name").agg(F.max(F.struct("generation", "size", "event_time")).alias("f"))


def _deleted(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == DELETE).select("bucket", "name", "generation").distinct()


def _listing(latest: DataFrame, deleted: DataFrame) -> DataFrame:
    flat = latest.select("bucket", "name", "f.generation", "f.size", "f.event_time")
    return flat.join(deleted, ["bucket", "name", "generation"], "left_anti")


def listing_from_events(events: DataFrame) -> DataFrame:
    """Current listing implied by notifications: ``bucket, name, generation, size, event_time``.

    Per name, the finalize with the highest generation, unless a delete names
    that generation. The result does not depend on arrival order.
    """
    return _listing(_latest_finalize(events), _deleted(events))


# Micro-batches between two compactions of the listing's delta tables.
COMPACT_EVERY = 16

_LISTING_SCHEMA = "bucket STRING, name STRING, generation BIGINT, size BIGINT, event_time TIMESTAMP"


def run_listing_stream(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    table: str = "object_events",
    compact_every: int = COMPACT_EVERY,
    batch_bytes: int = 1,
) -> DataFrame:
    """Upsert each micro-batch into a listing table keyed by (bucket, name).

    Batch ``n`` writes only its own latest-finalize rows and delete markers
    (``delta/b=n``, ``deletes/b=n``), so a batch costs what it holds, not
    the listing's size. Every ``compact_every`` batches the last compacted
    version and the deltas since are folded into a new version
    ``latest/v=n``; readers take that version plus newer deltas. A replayed
    batch overwrites exactly the folders it wrote before, and both the fold
    and the read are order-independent maxima, so a restart yields the same
    listing.
    """
    latest_root = f"{work}/latest"
    delta_root = f"{work}/delta"
    deletes_root = f"{work}/deletes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        _latest_finalize(batch).write.mode("overwrite").parquet(f"{delta_root}/b={batch_id:012d}")
        _deleted(batch).write.mode("overwrite").parquet(f"{deletes_root}/b={batch_id:012d}")
        if (batch_id + 1) % compact_every == 0:
            folded = _folded(spark_, latest_root, delta_root, upto=batch_id)
            folded.write.mode("overwrite").parquet(f"{latest_root}/v={batch_id:012d}")

    stream = read_event_stream(spark, tables_dir, table, batch_bytes)
    _run(stream.writeStream.foreachBatch(upsert), f"{work}/checkpoint")
    latest = _folded(spark, latest_root, delta_root)
    if latest is None:
        return spark.createDataFrame([], _LISTING_SCHEMA)
    deleted = spark.read.parquet(deletes_root).select("bucket", "name", "generation").distinct()
    return _listing(latest, deleted)


def _versions(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """Completed ``<prefix><n>`` folders under ``root``, sorted by ``n``."""
    from ..sinks.store import Store

    store = Store(spark, root)
    if not store.exists(root):
        return []
    out = []
    for st in store.fs.listStatus(store._path(root)):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            path = st.getPath().toString()
            if store.exists(f"{path}/_SUCCESS"):
                out.append((int(name[len(prefix):]), path))
    return sorted(out)


def _folded(spark: SparkSession, latest_root: str, delta_root: str, upto: int | None = None) -> DataFrame | None:
    """Latest finalize per name as of batch ``upto`` (all batches when None).

    Reads the newest compacted version at or before ``upto`` and the deltas
    after it, and keeps the highest ``(generation, size, event_time)`` per
    name.
    """
    base = [(v, p) for v, p in _versions(spark, latest_root, "v=") if upto is None or v <= upto]
    since = base[-1][0] if base else -1
    paths = [p for b, p in _versions(spark, delta_root, "b=") if b > since and (upto is None or b <= upto)]
    if base:
        paths.append(base[-1][1])
    if not paths:
        return None
    parts = spark.read.parquet(*paths)
    return parts.groupBy("bucket", "name").agg(F.max("f").alias("f"))


def late_events(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per bucket and UTC day of event_time: events, late events, largest delay in seconds."""
    e = events.dropDuplicates(["event_id"])
    delay_us = F.unix_micros("publish_time") - F.unix_micros("event_time")
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    return (
        e.select("bucket", day.alias("day"), delay_us.alias("delay_us"))
        .groupBy("bucket", "day")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("delay_us") > lateness_seconds * 1_000_000).alias("late_events"),
            F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def run_merge_stream(spark: SparkSession, tables_dir: str, out_root: str, work: str) -> DataFrame:
    """Merge every request again that a finalize notification touches.

    Each micro-batch records the effective requests whose pattern matches a
    finalized name. Once the stream has caught up, each of them is merged once
    over the inventory's live objects, so files whose notification was lost
    still count. Returns their published objects, read back: ``request_id,
    is_first, value``.
    """
    from ..operators.matching import match_files
    from ..operators.requests import as_merge_requests, effective_requests
    from ..plans.batch import merge_requests
    from ..sinks.store import Store

    objects = spark.read.parquet(f"{tables_dir.rstrip('/')}/objects.parquet")
    jobs = spark.read.parquet(f"{tables_dir.rstrip('/')}/merge_jobs.parquet")
    reqs = as_merge_requests(effective_requests(jobs))
    touched = f"{work}/touched"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        written = (F.col("event_type") == FINALIZE) & ~F.col("name").endswith("/")
        names = batch.where(written).select("bucket", "name").distinct()
        match_files(reqs, names).select("rid").distinct().write.mode("overwrite").parquet(f"{touched}/b={batch_id:012d}")

    _run(read_event_stream(spark, tables_dir).writeStream.foreachBatch(on_batch), f"{work}/checkpoint")
    if not Store(spark, touched).exists(touched):
        return spark.createDataFrame([], "request_id BIGINT, is_first BOOLEAN, value STRING")
    due = reqs.join(spark.read.parquet(touched).select("rid").distinct(), "rid", "left_semi")
    lines = merge_requests(spark, due, objects, out_root).published_lines(spark)
    return lines.select(F.col("rid").alias("request_id"), "is_first", "value")
