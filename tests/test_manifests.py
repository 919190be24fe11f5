"""Manifests against the files of their folders, by the plain-Python rules."""

import json

import pyarrow.parquet as pq
import pytest

import brute
from csvstitch.manifests import listed_files, manifest_completeness_check


def test_listed_files():
    # Made-up manifests, some of them damaged.
    assert listed_files(b'{"files": ["a/\\u00e9", "a/\xc3\xa9", "b"]}') == ["a/é", "b"]
    assert listed_files(b'{"files": []}') == []
    for damaged in (b"", b"[]", b"{}", b'{"files": [1]}', b'{"files": "a"}', b'{"files": ["\xff"]}', b'{"files": ["a"]', b"[" * 100_000):
        assert listed_files(damaged) is None


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_manifest_completeness(spark, data_dir, size):
    objects = pq.read_table(f"{data_dir}/{size}/objects.parquet").to_pylist()
    files, first, want = brute.files_of(objects), {}, {}
    for o in objects:
        key = o["bucket"], o["name"]
        first[key] = min(first.get(key, o["created_at"]), o["created_at"])
    for (bucket, name), o in files.items():
        if name.endswith("/manifest.json"):
            folder = name[: -len("manifest.json")]
            inside = {n for b, n in files if b == bucket and n.rpartition("/")[0] + "/" == folder and n.endswith(".csv.gz")}
            try:
                names = set(json.loads(o["content"])["files"])
            except ValueError:
                want[bucket, name] = (None,) * 4
                continue
            there = {n for n in names if (bucket, n) in files}
            want[bucket, name] = (len(names), len(names - there), sum(first[bucket, n] > o["created_at"] for n in there), len(inside - names))
    found = manifest_completeness_check(spark, f"{data_dir}/{size}").collect()
    assert {(r.bucket, r.name): tuple(r)[2:] for r in found} == want and len(found) == len(want)
