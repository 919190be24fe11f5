"""Patterns with a common name and shards within shards, against comparison of all pairs."""

import random
from itertools import combinations, permutations, product

import pyarrow.parquet as pq
import pytest

import brute
from csvstitch import jobs
from csvstitch.operators.conflicts import common_name, contained


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_common_names_of_random_patterns():
    draw = random.Random(2)
    parts = ["a", "b", "/", "*", "**", "?", "[ab]", "[!a]", "[b-d]"]
    names = ["".join(n) for size in range(1, 5) for n in product("abc/", repeat=size) if n[-1] != "/"]
    for _ in range(400):
        one, other = ("".join(draw.choices(parts, k=draw.randrange(1, 5))) for _ in range(2))
        name = common_name(one, other)
        if name is None:
            assert not any(brute.glob_match(one, n) and brute.glob_match(other, n) for n in names), (one, other)
        else:
            assert name and name[-1] != "/" and brute.glob_match(one, name) and brute.glob_match(other, name), (one, other, name)


def test_conflicting_patterns(spark, tables):
    requests = sorted(brute.effective(rows_of(tables, "merge_jobs")).values(), key=lambda r: r["request_id"])
    patterns = {r["request_id"]: r["input_pattern"] for r in requests}
    want = {(a["request_id"], b["request_id"]) for a, b in combinations(requests, 2) if a["bucket"] == b["bucket"] and common_name(a["input_pattern"], b["input_pattern"])}
    found = jobs.conflicting_patterns(spark, tables).collect()
    assert {(r.request_id, r.other_request_id) for r in found} == want and len(found) == len(want)
    assert all(brute.glob_match(patterns[i], r.example_name) for r in found for i in r[:2])


def test_contained_shards(spark, tables):
    files, want = brute.files_of(rows_of(tables, "objects")), {}
    for feed in rows_of(tables, "feeds"):
        columns = sorted(c.strip().lower() for c in feed["column_names"])
        sets = {}
        for (bucket, name), o in files.items():
            if bucket == feed["bucket"] and name.startswith(feed["prefix"]) and name.endswith(".csv.gz"):
                lines = {line for line in brute.lines_of(o["content"]) or [] if brute.strip(line)}
                sets[name] = {line for line in lines if sorted(brute.strip(f).lower() for f in line.removeprefix("\ufeff").split(",")) != columns}
        for a, b in permutations(sets, 2):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a]):
                want[feed["feed_id"], a, b] = (len(sets[a]), len(sets[a] & sets[b]))
    found = jobs.contained_shards(spark, tables).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_contained_random_files(spark, scratch, percent):
    draw = random.Random(percent)
    # Line 0 is in nearly every file. Some files are parts of others, and some share no line.
    files = {(group, f"{n}"): {0} | set(draw.sample(range(1, 60), draw.randrange(30))) for group in (1, 2) for n in range(12)}
    files |= {(group, f"part of {n}"): set(sorted(files[group, n])[: draw.randrange(1, 9)]) | {100 + int(n)} for group, n in list(files)}
    files |= {(1, "own"): {200, 201}, (2, "copy"): files[2, "0"], (2, "own"): {200}}
    rows = [(group, name, str(line).encode()) for (group, name), lines in files.items() for line in lines]
    rows += [(None, "a", b"1"), (None, "b", b"1"), (1, None, b"1"), (1, "own", None)]
    spark.createDataFrame(rows, "group int, name string, line binary").write.parquet(f"{scratch}/lines")
    found = contained(spark.read.parquet(f"{scratch}/lines"), percent)
    want = {(a[0], a[1], b[1], len(files[a]), len(files[a] & files[b])) for a, b in permutations(files, 2) if a[0] == b[0] and 100 * len(files[a] & files[b]) >= percent * len(files[a])}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Files are compared without the lines that only one of them holds.
    assert not any(f"{scratch}/lines" in path for path in found.inputFiles())
