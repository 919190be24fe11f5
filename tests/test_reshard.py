"""Even shards against the plain-Python merge of each folder."""

import gzip
import re
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import brute
import pytest

from csvstitch.jobs import reshard_daily_folders

FOLDER = re.compile(r"exports/([^/]+)/tenant=([^/]+)/dt=([^/]+)/[^/]+\.csv\.gz")


@pytest.mark.parametrize(("size", "limit"), [("sf0.001", 1000), ("sf0.001", 7), ("odd", 50)])
def test_even_shards(spark, data_dir, scratch, size, limit):
    objects = [r.asDict() for r in spark.read.parquet(f"{data_dir}/{size}/objects.parquet").collect()]
    files = brute.files_of(objects)
    folders = {(b, n.rpartition("/")[0]): FOLDER.fullmatch(n) for b, n in files if FOLDER.fullmatch(n)}
    found = reshard_daily_folders(spark, f"{data_dir}/{size}", scratch, limit).collect()
    shards = defaultdict(list)
    for row in sorted(found, key=lambda r: r.name):
        shards[row.bucket, row.folder].append((row.name, row.body_lines))
    failed = set()
    for (bucket, folder), m in folders.items():
        status, header, body, _, _ = brute.merge(objects, bucket, f"{folder}/*.csv.gz", None)
        new = shards.pop((bucket, folder), [])
        if status != "published":
            failed.add((bucket, folder, status))
            assert not new
            continue
        n = max(1, ceil(len(body) / limit))
        assert [name for name, _ in new] == [f"resharded/{m[1]}/tenant={m[2]}/{m[3]}/part-{s:05d}-of-{n:05d}.csv.gz" for s in range(n)]
        texts = [gzip.decompress(Path(scratch, bucket, name).read_bytes()).decode() for name, _ in new]
        assert all(text.endswith("\n") for text in texts)
        lines = [text.removesuffix("\n").split("\n") for text in texts]
        assert {first for first, *_ in lines} == {header}
        assert [len(rest) for _, *rest in lines] == [count for _, count in new] == [min(limit, len(body) - s * limit) for s in range(n)]
        merged = [line for _, *rest in lines for line in rest]
        assert Counter(merged) == Counter(body)
        # Each old file's lines stay together and in order.
        at = 0
        for name in sorted((k for b, k in files if b == bucket and brute.glob_match(f"{folder}/*.csv.gz", k)), key=str.encode):
            old = [line for line in brute.lines_of(files[bucket, name]["content"]) if brute.strip(line) != brute.strip(header)]
            assert merged[at : at + len(old)] == old
            at += len(old)
    assert not shards
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/_failed_folders").collect()} == failed
    assert len(list(Path(scratch).rglob("*.csv.gz"))) == len(found)
