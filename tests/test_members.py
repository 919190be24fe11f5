"""Gzip objects of many members, read in parts of any size, against one pass over the whole text."""

import gzip
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from csvstitch import publications
from csvstitch.sources.members import part_lines, parts_of


def lines_with_members(data):
    """Each line with its number and the member that holds its first byte, one byte at a time."""
    owner, text, number = [], b"", 0
    while data:
        number += 1
        d = zlib.decompressobj(31)
        more = d.decompress(data)
        owner += [number] * len(more)
        text, data = text + more, d.unused_data
    at, out = 0, []
    for k, line in enumerate(text.split(b"\n"), 1):
        if at < len(text):
            out.append((k, owner[at], line.decode().removesuffix("\r")))
        at += len(line) + 1
    return out


def test_parts_of_random_members():
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choices(["\n", "\r\n", "é", "ab", "日本", "x" * 9], k=draw.randrange(12))).encode()
        cuts = sorted(draw.randrange(len(text) + 1) for _ in range(draw.randrange(6)))
        data = b"".join(gzip.compress(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)]))
        for size in (1, 5, 1000):
            parts = parts_of(data, size)
            found = [row for p in parts for row in part_lines(data[p["start"] : p["start"] + p["stored"]], p["member"], p["line"], p["continued"], p["rest"])]
            assert found == lines_with_members(data)


@pytest.mark.parametrize(("size", "part_bytes"), [("sf0.001", 100), ("odd", 2000)])
def test_publications_in_parts(spark, data_dir, scratch, size, part_bytes):
    latest, want = {}, Counter()
    for p in pq.read_table(f"{data_dir}/{size}/publications.parquet").to_pylist():
        key = p["bucket"], p["name"]
        latest[key] = max(latest.get(key, p), p, key=lambda p: (p["published_at"], p["publication_id"]))
    for p in latest.values():
        if brute.lines_of(p["content"]) is not None:
            want.update((p["publication_id"], *line) for line in lines_with_members(p["content"]))
    found = publications.scan_large_shard_in_parts(spark, f"{data_dir}/{size}", f"{scratch}/index", part_bytes)
    assert Counter(map(tuple, found.collect())) == want
    bad = spark.read.parquet(f"{scratch}/index").where("problem is not null").count()
    assert bad == sum(brute.lines_of(p["content"]) is None for p in latest.values())
