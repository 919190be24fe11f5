"""Physical plan shape of the line path, and the notification streams."""

import gzip
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from csvstitch import jobs
from csvstitch.operators.header import drop_header_lines
from csvstitch.session import fresh_dir
from csvstitch.sources.files import read_lines
from csvstitch.streaming import notifications


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_and_filter_have_no_shuffle_and_no_python(spark, scratch):
    d = os.path.join(scratch, "plan")
    os.makedirs(d)
    for i in range(3):
        with open(f"{d}/s{i}.csv.gz", "wb") as f:
            f.write(gzip.compress(b"h\n1\n2\n"))
    df = drop_header_lines(read_lines(spark, f"{d}/*.csv.gz"), "h")
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert sorted(r.value for r in df.collect()) == ["1", "1", "1", "2", "2", "2"]


def test_listing_scan_prunes_content(spark, data_dir):
    plan = jobs.live_object_listing(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_stream_dedup_equals_distinct_events(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.stream_event_dedup(spark, tables, fresh_dir(spark, "test-stream"))
    ids = [r.event_id for r in got.collect()]
    want = {r["event_id"] for r in pq.read_table(f"{tables}/object_events.parquet").to_pylist()}
    assert len(ids) == len(set(ids)) and set(ids) == want


def test_stream_dedup_reads_waiting_files_in_one_batch(spark, data_dir, scratch):
    events = spark.read.parquet(f"{data_dir}/odd/object_events.parquet")
    events.repartition(6).write.parquet(f"{scratch}/object_events.parquet")
    got = jobs.stream_event_dedup(spark, scratch, f"{scratch}/work")
    assert sorted(got.collect()) == sorted(events.distinct().collect())
    assert [name for name in os.listdir(f"{scratch}/work/checkpoint/commits") if name.isdigit()] == ["0"]


def test_stream_listing_equals_batch_listing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    streamed = jobs.stream_live_listing_upsert(spark, tables, fresh_dir(spark, "test-stream"))
    batch = notifications.listing_from_events(spark.read.parquet(f"{tables}/object_events.parquet"))
    cols = ["bucket", "name", "generation", "size"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_stream_listing_with_compaction_equals_batch_listing(spark, data_dir, scratch):
    # The odd notification table cut into seven files, so the stream runs
    # seven micro-batches and folds its deltas three times.
    events = pq.read_table(f"{data_dir}/odd/object_events.parquet")
    step = -(-events.num_rows // 7)
    for i in range(7):
        pq.write_table(events.slice(i * step, step), f"{scratch}/events_part{i}.parquet")
    work = fresh_dir(spark, "test-stream")
    streamed = notifications.run_listing_stream(spark, scratch, work, table="events_part*", compact_every=2)
    batch = notifications.listing_from_events(spark.read.parquet(f"{data_dir}/odd/object_events.parquet"))
    cols = ["bucket", "name", "generation", "size", "event_time"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert len(os.listdir(f"{work.replace('file:', '')}/latest")) >= 3


def test_late_event_report_counts_each_event_once(spark, data_dir):
    tables = f"{data_dir}/odd"
    rep = jobs.late_event_report(spark, tables)
    events = {r["event_id"]: r for r in pq.read_table(f"{tables}/object_events.parquet").to_pylist()}
    assert rep.agg(F.sum("events")).first()[0] == len(events)
    late = sum(1 for e in events.values() if (e["publish_time"] - e["event_time"]).total_seconds() > 3600)
    assert rep.agg(F.sum("late_events")).first()[0] == late


def test_joins_of_large_tables_do_not_pass_through_the_driver(spark):
    from csvstitch.plans.sizing import join_checked

    side = lambda n: spark.range(n).select((F.col("id") * 11 % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text")).distinct()
    for rows, broadcast in ((1_000, True), (600_000, False)):
        joined = join_checked(side(1_500_000).select("k"), side(rows), ["k"]).agg(F.count("*"), F.max("text"))
        assert joined.collect()[0][0] == rows
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert ("BroadcastHashJoin" in plan) == broadcast
