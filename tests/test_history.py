"""Earlier states of the bucket, and merges that take over earlier parts, against the plain-Python rules."""

import gzip
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

import brute
from csvstitch import history
from csvstitch.plans.incremental import merge_changes
from csvstitch.session import fresh_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def until(objects, time):
    return [o for o in objects if o["created_at"] <= time]


def test_listing_as_of_submission(spark, tables):
    objects, jobs = rows_of(tables, "objects"), {j["request_id"]: j for j in rows_of(tables, "merge_jobs")}
    newest, want = brute.live(objects), Counter()
    for rid, job in jobs.items():
        for (bucket, name), o in brute.files_of(until(objects, job["submitted_at"])).items():
            if bucket == job["bucket"] and brute.glob_match(job["input_pattern"], name):
                want[rid, name, o["generation"], o["size"], newest[bucket, name]["generation"] == o["generation"]] += 1
    found = history.listing_as_of_submission(spark, tables).collect()
    assert Counter((r.request_id, r.name, r.generation, r.size, r.still_live) for r in found) == want


def header_of(merged):
    return None if merged[0] != "published" else brute.strip(merged[1])


def test_incremental_merge(spark, tables, scratch):
    objects, want, bodies = rows_of(tables, "objects"), {}, {}
    for job in brute.effective(rows_of(tables, "merge_jobs")).values():
        request = job["bucket"], job["input_pattern"], job["explicit_header"]
        past = until(objects, job["submitted_at"])
        first, second = brute.merge(past, *request), brute.merge(objects, *request)
        if second[0] != "published":
            continue
        bodies[f"{job['bucket']}/{job['output_prefix']}-00000-of-00001.csv.gz"] = second[1:3]
        before = brute.files_of(past)
        for (bucket, name), o in brute.files_of(objects).items():
            if bucket == job["bucket"] and brute.glob_match(job["input_pattern"], name):
                same = header_of(first) == header_of(second) and (bucket, name) in before and before[bucket, name]["content"] == o["content"]
                key = header_of(second)
                lines = sum(not key or brute.strip(line) != key for line in brute.lines_of(o["content"]))
                want[job["request_id"], name] = (o["generation"], lines, "reused" if same else "merged")
    found = history.incremental_merge(spark, tables, scratch).collect()
    assert {(r.request_id, r.name): (r.generation, r.body_lines, r.part) for r in found} == want and len(found) == len(want)
    for path, (header, body) in bodies.items():
        with gzip.open(f"{scratch}/{path}", "rb") as f:
            lines = f.read().decode().split("\n")
        assert lines[0] == header and lines.pop() == "" and Counter(lines[1:]) == Counter(body)


def test_later_runs_open_only_changed_files(spark, scratch):
    """Made-up shards: some are replaced, then one is damaged, then it is mended."""
    schema = "object_id bigint, bucket string, name string, generation bigint, size bigint, created_at timestamp, content binary"
    request = spark.createDataFrame([(1, "b", "in/*.csv.gz", "out/all", None, None)], "rid bigint, bucket string, input_pattern string, output_prefix string, explicit_header string, seen_at timestamp")
    versions, path, record = [], f"{scratch}/out/b/out/all-00000-of-00001.csv.gz", None

    def run(*changes):
        nonlocal record
        for name, content in changes:
            versions.append((len(versions), "b", f"in/{name}.csv.gz", len(versions), len(content), datetime(2026, 10, 1), content))
        spark.createDataFrame(versions, schema).write.parquet(f"{scratch}/objects-{len(versions)}")
        before, record = record, fresh_dir(spark, "record")
        outcomes, parts = merge_changes(spark, request, spark.read.parquet(f"{scratch}/objects-{len(versions)}"), f"{scratch}/out", record, before)
        with gzip.open(path) as f:
            return outcomes.first().status, {r.name[3]: r.reused for r in parts.collect()}, f.read().decode()

    packed = lambda text: gzip.compress(text.encode(), mtime=0)
    assert run(("a", packed("h\n1\n")), ("b", packed("h\n2\n"))) == ("published", {"a": False, "b": False}, "h\n1\n2\n")
    written = os.stat(path).st_ino
    assert run(("b", packed("h\n2\n")))[1:] == ({"a": True, "b": True}, "h\n1\n2\n")
    assert os.stat(path).st_ino == written
    assert run(("b", packed("h\n3\n")), ("c", packed(""))) == ("published", {"a": True, "b": False, "c": False}, "h\n1\n3\n")
    assert run(("b", b"damaged")) == ("bad_file", {}, "h\n1\n3\n")
    assert run(("b", packed("h\n3\n"))) == ("published", {"a": True, "b": True, "c": True}, "h\n1\n3\n")
    assert run(("a", packed("new\n1\n"))) == ("published", {"a": False, "b": False, "c": False}, "new\n1\nh\n3\n")
