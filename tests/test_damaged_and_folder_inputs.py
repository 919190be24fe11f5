"""Inputs that are damaged late in a file, made of many members, or stored as folders."""

import gzip
import os
import random
import time

import pytest

from csvstitch import jobs
from csvstitch.functions import codec
from csvstitch.plans.merge import merge_csv
from csvstitch.sinks.publish import join_files


def test_header_before_damage():
    rows = "".join(f"{random.Random(k).random()},{k}\n" for k in range(2000)).encode()
    whole = gzip.compress(b"a,b\n" + rows)
    small = gzip.compress(b"a,b\n1,2\n")
    assert codec.first_line_for_header(small[:-8] + b"12345678") == ("a,b", None)
    assert codec.first_line_for_header(whole[:2000] + b"damaged" * 5 + whole[2035:]) == ("a,b", None)
    assert codec.first_line_for_header(small[:12]) == (None, codec.NOT_GZIP)
    assert codec.first_line_for_header(b"a,b\n") == (None, codec.NOT_GZIP)
    assert codec.first_line_for_header(gzip.compress(b"a") + gzip.compress(b",b\n")) == ("a,b", None)


def test_many_members_take_linear_time():
    def seconds(n):
        data = gzip.compress(b"x" * 100) * n
        start = time.process_time()
        assert codec.gunzip_members(data)[1] == n
        return time.process_time() - start

    seconds(1000)
    # The best of several runs, as other work on the machine slows some of them down.
    assert min(seconds(16000) for _ in range(5)) < 20 * min(seconds(4000) for _ in range(5)) / 4


def test_invalid_bytes_in_a_long_line():
    # Deliberately corrupted text.
    assert codec.invalid_utf8_runs(b"a\xff\xfeb\xe2\x82c\xef\xbf\xbd") == (4, "a\ufffd\ufffdb\ufffdc\ufffd")
    start = time.process_time()
    assert codec.invalid_utf8_runs(b"\xffa" * 500_000)[0] == 500_000
    assert time.process_time() - start < 2


def test_long_header_on_a_file_system(spark, scratch):
    header = ",".join(f"column_{random.Random(k).getrandbits(64):x}" for k in range(2000))
    with gzip.open(f"{scratch}/a.csv.gz", "wt") as f:
        f.write(header + "\n1\n")
    with gzip.open(merge_csv(spark, f"{scratch}/*.csv.gz", f"{scratch}/out/all"), "rt") as f:
        assert f.read() == header + "\n1\n"


def test_patterns_may_name_a_file_system(spark, scratch):
    for name in ("a.csv.gz", "_b.csv.gz"):
        with gzip.open(f"{scratch}/{name}", "wt") as f:
            f.write(f"h\n{name}\n")
    with gzip.open(merge_csv(spark, f"file://{scratch}/*.csv.gz", f"file://{scratch}/out/all").removeprefix("file://"), "rt") as f:
        assert sorted(f) == ["_b.csv.gz\n", "a.csv.gz\n", "h\n"]


@pytest.mark.parametrize("job", [jobs.stream_event_dedup, jobs.stream_live_listing_upsert, jobs.stream_merge_on_arrival])
def test_events_stored_as_a_folder(spark, data_dir, scratch, job):
    source = f"{data_dir}/sf0.001"
    for table in ("objects", "merge_jobs"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{source}/object_events.parquet").repartition(3).write.parquet(f"{scratch}/object_events.parquet")
    want = sorted(map(str, job(spark, source).collect()))
    assert want and sorted(map(str, job(spark, scratch).collect())) == want


def test_contents_are_not_shuffled(spark, data_dir):
    from csvstitch.sources.objects import attach_content, live_files

    objects = spark.read.parquet(f"{data_dir}/odd/objects.parquet")
    opened = attach_content(objects, live_files(objects)).select("bucket", "name", "generation", "content")
    plan = opened._jdf.queryExecution().executedPlan().toString()
    assert "content#" in plan and "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    rows = opened.collect()
    want = {(r.bucket, r.name, r.generation): bytes(r.content) for r in objects.collect()}
    assert len(rows) == len({(r.bucket, r.name) for r in rows}) == live_files(objects).count()
    assert all(want[r.bucket, r.name, r.generation] == r.content for r in rows)


def test_large_request_tables_shuffle_contents_once(spark, data_dir, monkeypatch):
    from csvstitch.plans import sizing
    from csvstitch.sources.objects import attach_content, live_files

    monkeypatch.setattr(sizing, "BROADCAST_MAX_STORED", 0)
    objects = spark.read.parquet(f"{data_dir}/odd/objects.parquet")
    assert attach_content(objects, live_files(objects)).select("content").count() == live_files(objects).count()


@pytest.mark.parametrize(("job", "cols"), [(jobs.daily_folder_outcomes, ["bucket", "folder"]), (jobs.tenant_backfill_outcomes, ["bucket", "feed", "tenant"])])
def test_folder_outcomes_name_failures(spark, data_dir, job, cols):
    rows = job(spark, f"{data_dir}/odd").collect()
    assert rows and rows[0].__fields__[: len(cols)] == cols
    assert {r.status for r in rows} > {"published"}


def test_publish_that_dies_halfway_leaves_the_earlier_object(scratch):
    stage, out = f"{scratch}/run/parts", f"{scratch}/out"
    os.makedirs(stage)
    os.makedirs(out)
    for path, text in ((f"{stage}/a", b"new"), (f"{out}/merged.csv.gz", b"earlier")):
        with open(path, "wb") as f:
            f.write(text)
    with pytest.raises(OSError):
        join_files(b"header", [f"{stage}/a", f"{stage}/lost"], b"", stage, f"{out}/merged.csv.gz")
    assert os.listdir(out) == ["merged.csv.gz"]
    with open(f"{out}/merged.csv.gz", "rb") as f:
        assert f.read() == b"earlier"
