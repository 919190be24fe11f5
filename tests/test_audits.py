"""Audit jobs over requests and stored files, against plain Python over the collected tables."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from brute import candidates, discover, effective, files_of, glob_match, gunzip_all, lines_of, merge, strip

from csvstitch import jobs

SUFFIX = "-00000-of-00001.csv.gz"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request, spark, data_dir):
    path = f"{data_dir}/{request.param}"
    objects, log, feeds = ([r.asDict() for r in spark.read.parquet(f"{path}/{n}.parquet").collect()] for n in ("objects", "merge_jobs", "feeds"))
    files = files_of(objects)
    reqs = {j["request_id"]: j for j in effective(log).values()}
    found = {i: discover(files, j["bucket"], j["input_pattern"]) for i, j in reqs.items()}
    return SimpleNamespace(
        spark=spark, path=path, objects=objects, feeds=feeds, files=files, reqs=reqs, found=found,
        lines={k: lines_of(f["content"]) for k, f in files.items()},
        header={i: j["explicit_header"] or found[i] for i, j in reqs.items()},
        matched={i: [n for b, n in files if b == j["bucket"] and glob_match(j["input_pattern"], n)] for i, j in reqs.items()},
    )


def rows(t, job):
    return Counter(tuple(r) for r in job(t.spark, t.path).collect())


def readable(t):
    """Request, its stripped header, and name and lines of each readable file it matches."""
    for i, j in t.reqs.items():
        if t.header[i] is not None:
            for n in t.matched[i]:
                if t.lines[j["bucket"], n] is not None:
                    yield i, strip(t.header[i]), n, t.lines[j["bucket"], n]


def test_matched_files(t):
    hidden, late = Counter(), Counter()
    for i, names in t.matched.items():
        for n in names:
            f = t.files[t.reqs[i]["bucket"], n]
            if any(s[:1] in ("_", ".") for s in n.split("/") if s):
                hidden[i, n, "hidden"] += 1
            elif not n.endswith(".gz"):
                hidden[i, n, "not_gz_suffix"] += 1
            if f["created_at"] > t.reqs[i]["submitted_at"]:
                late[i, n, f["created_at"], t.reqs[i]["submitted_at"], f["generation"]] += 1
    assert rows(t, jobs.hidden_or_misnamed_inputs) == hidden
    assert rows(t, jobs.late_shards_per_request) == late


def test_outputs_that_are_inputs(t):
    want = Counter()
    for a, j in t.reqs.items():
        name = j["output_prefix"] + SUFFIX
        want.update((a, name, None if a == b else b) for b, k in t.reqs.items() if k["bucket"] == j["bucket"] and glob_match(k["input_pattern"], name))
    assert rows(t, jobs.output_inside_input_check) == want


def test_headers(t):
    declared = {f["feed_id"]: ",".join(f["column_names"]) for f in t.feeds}
    unmerged, schema, failed = Counter(), Counter(), set()
    for i, j in t.reqs.items():
        first = (candidates(t.files, j["bucket"], j["input_pattern"]) or [None])[0]
        if not j["explicit_header"] and t.found[i] is None:
            failed.add((i, first))
        elif not j["explicit_header"] and first not in t.matched[i]:
            unmerged[i, first, t.found[i]] += 1
        if t.header[i] is not None and j["feed_id"] in declared:
            schema[i, t.header[i], declared[j["feed_id"]], strip(t.header[i]) == declared[j["feed_id"]]] += 1
    assert rows(t, jobs.header_from_unmerged_file) == unmerged
    assert rows(t, jobs.header_schema_check) == schema
    got = jobs.discovery_failures(t.spark, t.path).collect()
    assert {(r.request_id, r.candidate_name) for r in got} == failed and len(got) == len(failed)
    for r in got:
        assert (r.reason == "no_candidate") == (r.candidate_name is None)
        if r.candidate_name and t.files[t.reqs[r.request_id]["bucket"], r.candidate_name]["content"][:2] != b"\x1f\x8b":
            assert r.reason == "not_gzip"


def test_header_copies_and_drift(t):
    copies, drift = Counter(), Counter()
    for i, key, n, lines in readable(t):
        copies.update((i, n, k, v) for k, v in enumerate(lines, 1) if k > 1 and key and strip(v) == key)
        if lines and not (key and strip(lines[0]) == key):
            first = lines[0]
            if first[:1] == "\ufeff" and key and strip(first[1:]) == key:
                kind = "bom"
            elif strip(first).lower() == key.lower():
                kind = "case"
            else:
                kind = "order" if sorted(strip(first).split(",")) == sorted(key.split(",")) else "other"
            drift[i, n, first, kind] += 1
    assert rows(t, jobs.mid_file_header_copies) == copies
    assert rows(t, jobs.header_drift_report) == drift


def test_explicit_headers_that_differ(t):
    want = Counter()
    for i, j in t.reqs.items():
        lines = [t.lines[j["bucket"], n] for n in t.matched[i]]
        if j["explicit_header"] and t.found[i] and strip(j["explicit_header"]) != t.found[i] and lines and None not in lines:
            want[i, j["explicit_header"], t.found[i], sum(strip(v) == t.found[i] for some in lines for v in some)] += 1
    assert rows(t, jobs.explicit_header_mismatch) == want


def test_file_contents(t):
    quotes, census, same = Counter(), Counter(), defaultdict(list)
    for (bucket, n), lines in t.lines.items():
        if not lines:
            continue
        quotes.update((bucket, n, k, v.count('"')) for k, v in enumerate(lines, 1) if v.count('"') % 2)
        same[bucket, gunzip_all(t.files[bucket, n]["content"])].append(n)
        for f in t.feeds:
            if f["bucket"] == bucket and n.startswith(f["prefix"]) and n.endswith(".csv.gz"):
                census[f["feed_id"], lines[0], strip(lines[0]) == ",".join(f["column_names"])] += 1
    assert rows(t, jobs.odd_quote_lines) == quotes
    assert rows(t, jobs.header_census) == Counter((i, v, n, d) for (i, v, d), n in census.items())
    groups = {k: v for k, v in same.items() if len(v) > 1}
    assert rows(t, jobs.duplicate_shard_content) == Counter((b, n, min(v), len(v), len(t.lines[b, n])) for (b, _), v in groups.items() for n in v)


def test_preflight(t):
    want = {}
    for i, names in t.matched.items():
        for n in names:
            f = t.files[t.reqs[i]["bucket"], n]
            data, lines = f["content"], t.lines[f["bucket"], n]
            bad = "not_gzip" if data[:2] != b"\x1f\x8b" else "corrupt_gzip" if gunzip_all(data) is None else "bad_utf8"
            status = "zero_bytes" if not data else bad if lines is None else "ok"
            want[f["bucket"], n] = (f["size"], status, len(lines) if status == "ok" else None)
    got = jobs.preflight_file_check(t.spark, t.path).collect()
    assert {(r.bucket, r.name): (r.size, r.status, r.lines) for r in got} == want and len(got) == len(want)
    assert all((r.members is not None) == (r.status in ("ok", "bad_utf8")) for r in got)


def test_published_objects(t):
    merged = {i: merge(t.objects, j["bucket"], j["input_pattern"], j["explicit_header"]) for i, j in t.reqs.items()}
    done = {i: m for i, m in merged.items() if m[0] == "published"}
    want = Counter((i, t.reqs[i]["output_prefix"] + SUFFIX, m[1], len(m[2]) + 1, True, True) for i, m in done.items())
    assert rows(t, jobs.verify_published_outputs) == want
    estimates = {r.request_id: r for r in jobs.approx_distinct_body_lines(t.spark, t.path).collect()}
    assert estimates.keys() == done.keys()
    for i, m in done.items():
        assert estimates[i].body_lines == len(m[2])
        assert abs(estimates[i].distinct_est - len(set(m[2]))) <= 0.02 * len(set(m[2]))


def test_restart_ends_like_one_clean_run(t):
    want = Counter()
    for i, j in t.reqs.items():
        status, header, body, _, _ = merge(t.objects, j["bucket"], j["input_pattern"], j["explicit_header"])
        if status == "published" and not glob_match(j["input_pattern"], j["output_prefix"] + SUFFIX):
            want.update([(i, True, header), *((i, False, v) for v in body)])
    assert rows(t, jobs.merge_restart_after_stop) == want
