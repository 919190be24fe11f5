"""Jobs over the publication log, against plain Python over the collected tables."""

import gzip
from datetime import timedelta

import pytest
from brute import effective, files_of, glob_match, gunzip_all, merge

from csvstitch import publications
from csvstitch.publications import member_sizes

SUFFIX = "-00000-of-00001.csv.gz"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    path = f"{data_dir}/{request.param}"
    names = ("objects", "merge_jobs", "publications", "feeds")
    return path, {n: [r.asDict() for r in spark.read.parquet(f"{path}/{n}.parquet").collect()] for n in names}


def latest(rows):
    out = {}
    for p in rows:
        key = p["bucket"], p["name"]
        if key not in out or (p["published_at"], p["publication_id"]) > (out[key]["published_at"], out[key]["publication_id"]):
            out[key] = p
    return out


def test_stale_outputs(spark, tables):
    path, t = tables
    files, published, want = files_of(t["objects"]), latest(t["publications"]), set()
    for j in effective(t["merge_jobs"]).values():
        p = published.get((j["bucket"], j["output_prefix"] + SUFFIX))
        made = [f["created_at"] for (b, n), f in files.items() if b == j["bucket"] and glob_match(j["input_pattern"], n)]
        if p and any(m > p["published_at"] for m in made):
            want.add((j["request_id"], j["bucket"], p["name"], p["published_at"], max(made), sum(m > p["published_at"] for m in made)))
    assert {tuple(r) for r in publications.stale_output_report(spark, path).collect()} == want


def test_members(spark, tables):
    path, t = tables
    rows = {(r.bucket, r.name): r for r in publications.merge_members_report(spark, path).collect()}
    published = latest(t["publications"])
    assert rows.keys() == published.keys()
    for key, p in published.items():
        text = gunzip_all(p["content"]) if p["content"] else None
        assert rows[key].publication_id == p["publication_id"]
        assert (rows[key].members is None) == (text is None)
        if text is not None:
            first = gunzip_all(p["content"][: rows[key].first_member_bytes])
            assert text.startswith(first) and len(text) - len(first) == rows[key].unseen_bytes


def test_member_sizes_of_invented_objects():
    one, two = gzip.compress(b"a,b\n"), gzip.compress(b"1,2\n3")
    assert member_sizes(one) == (1, len(one), 0)
    assert member_sizes(one + two + gzip.compress(b"")) == (3, len(one), 5)
    for broken in (None, b"", b"a,b\n", one[:-1], one + b"x", one[:-8] + bytes(8)):
        assert member_sizes(broken) == (None, None, None)


def test_retention(spark, tables):
    path, t = tables
    files, published, want = files_of(t["objects"]), latest(t["publications"]), set()
    now = max(o["created_at"] for o in t["objects"])
    whole = {k for k, p in published.items() if p["content"] and gunzip_all(p["content"]) is not None}
    merges = []
    for j in effective(t["merge_jobs"]).values():
        key = j["bucket"], j["output_prefix"] + SUFFIX
        if key in whole and published[key]["published_at"] > j["submitted_at"]:
            merges.append((j["bucket"], j["input_pattern"], published[key]["published_at"]))
    for feed in t["feeds"]:
        for (bucket, name), f in files.items():
            if feed["retention_days"] is None or bucket != feed["bucket"] or not name.startswith(feed["prefix"]):
                continue
            if f["created_at"] + timedelta(days=feed["retention_days"]) < now:
                held = any(b == bucket and at > f["created_at"] and glob_match(p, name) for b, p, at in merges)
                want.add((feed["feed_id"], bucket, name, f["size"], f["created_at"], held))
    assert {tuple(r) for r in publications.retention_sweep(spark, path).collect()} == want


def test_refresh_merges_what_is_due(spark, tables, scratch):
    path, t = tables
    files, published, want = files_of(t["objects"]), latest(t["publications"]), {}
    for j in effective(t["merge_jobs"]).values():
        name = j["output_prefix"] + SUFFIX
        p = published.get((j["bucket"], name))
        made = [f["created_at"] for (b, n), f in files.items() if b == j["bucket"] and glob_match(j["input_pattern"], n)]
        if p and p["published_at"] >= max([j["submitted_at"], *made]):
            want[j["request_id"]] = (name, "current", None, None, None, None)
        else:
            status, header, body, copies, n = merge(t["objects"], j["bucket"], j["input_pattern"], j["explicit_header"])
            want[j["request_id"]] = (name, status, header, n, copies, None if body is None else len(body))
    got = publications.refresh_stale_outputs(spark, path, f"{scratch}/out", f"{scratch}/log").collect()
    assert {r.request_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    log = spark.read.parquet(f"{scratch}/log").collect()
    assert len({r.publication_id for r in log}) == len(log) == sum(w[1] == "published" for w in want.values())
