"""One-pattern operators over the inventory, checked against the plain-Python rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from csvstitch.plans import single
from csvstitch.session import fresh_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    tables = f"{data_dir}/{request.param}"
    objects = pq.read_table(f"{tables}/objects.parquet").to_pylist()
    best = None
    for j in brute.effective(pq.read_table(f"{tables}/merge_jobs.parquet").to_pylist()).values():
        status, header, body, _, _ = brute.merge(objects, j["bucket"], j["input_pattern"], None)
        if status == "published" and (best is None or len(body) > len(best[1])):
            best = (j, body, header)
    j, body, header = best
    return spark.read.parquet(f"{tables}/objects.parquet"), objects, j["bucket"], j["input_pattern"], body, header


def test_scan_and_union(spark, case):
    df, objects, bucket, pattern, _, _ = case
    files = brute.files_of(objects)
    want = Counter()
    for (b, n), o in files.items():
        if b == bucket and brute.glob_match(pattern, n):
            want.update((n, x) for x in brute.lines_of(o["content"]))
    assert Counter((r.name, r.value) for r in single.scan_gzip_lines(spark, df, bucket, pattern).collect()) == want
    assert Counter(r.value for r in single.union_all_shards(spark, df, bucket, pattern).collect()) == Counter(
        v for (_, v) in want.elements()
    )


def test_candidates_first_and_header(spark, case):
    df, objects, bucket, pattern, _, header = case
    files = brute.files_of(objects)
    cands = brute.candidates(files, bucket, pattern)
    assert sorted(r.name for r in single.list_shards(spark, df, bucket, pattern).collect()) == sorted(cands)
    assert [r.name for r in single.first_shard(spark, df, bucket, pattern).collect()] == cands[:1]
    assert [(r.name, r.header) for r in single.discover_header(spark, df, bucket, pattern).collect()] == [(cands[0], header)]


def test_drop_header_and_merge(spark, case):
    df, _, bucket, pattern, body, header = case
    kept = Counter(r.value for r in single.drop_header(spark, df, bucket, pattern, header).collect())
    assert kept == Counter(body)
    rows = single.merge_one(spark, df, bucket, pattern, "test/merged", fresh_dir(spark, "test-single")).collect()
    assert [r.value for r in rows if r.is_first] == [header]
    assert Counter(r.value for r in rows if not r.is_first) == Counter(body)


def test_failures_raise(spark, case):
    df, _, bucket, _, _, _ = case
    with pytest.raises(FileNotFoundError):
        single.scan_gzip_lines(spark, df, bucket, "no/such/folder/*.csv.gz").collect()
    with pytest.raises(ValueError):
        single.merge_one(spark, df, bucket, "no/such/folder/*.csv.gz", "test/none", fresh_dir(spark, "test-single"))
