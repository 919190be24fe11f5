"""Merge jobs over the inventory tables, checked against the plain-Python rules."""

import gzip
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from csvstitch import jobs
from csvstitch.operators.requests import as_merge_requests, effective_requests
from csvstitch.plans import batch
from csvstitch.plans.batch import OUTCOME_SCHEMA, MergeRun, merge_requests
from csvstitch.session import fresh_dir


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def merged(spark, tables):
    objects = spark.read.parquet(f"{tables}/objects.parquet")
    reqs = as_merge_requests(effective_requests(spark.read.parquet(f"{tables}/merge_jobs.parquet")))
    run = merge_requests(spark, reqs, objects, fresh_dir(spark, "test-out"))
    outcomes = {r.rid: r for r in run.outcomes.collect()}
    lines = run.published_lines(spark).collect()
    return outcomes, lines


def test_outcomes_match_rules(tables, merged):
    outcomes, _ = merged
    objects = _rows(f"{tables}/objects.parquet")
    eff = brute.effective(_rows(f"{tables}/merge_jobs.parquet"))
    assert len(outcomes) == len(eff)
    for job in eff.values():
        got = outcomes[job["request_id"]]
        status, header, body, copies, files = brute.merge(
            objects, job["bucket"], job["input_pattern"], job["explicit_header"]
        )
        assert got.status == status, job
        if status == "published":
            assert got.header == header
            assert got.files_read == files
            assert got.header_copies == copies
            assert got.body_lines == len(body)
            assert got.output_name == job["output_prefix"] + "-00000-of-00001.csv.gz"
        else:
            assert got.output_name is None and got.body_lines is None


def test_published_objects_hold_header_then_body(tables, merged):
    outcomes, lines = merged
    objects = _rows(f"{tables}/objects.parquet")
    eff = {j["request_id"]: j for j in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values()}
    by_rid = {}
    for r in lines:
        by_rid.setdefault(r.rid, []).append(r)
    published = [rid for rid, o in outcomes.items() if o.status == "published"]
    assert published
    assert set(by_rid) == set(published)
    for rid in published:
        job = eff[rid]
        _, header, body, _, _ = brute.merge(objects, job["bucket"], job["input_pattern"], job["explicit_header"])
        got = sorted(by_rid[rid], key=lambda r: r.line_number)
        assert got[0].is_first and got[0].value == header
        assert Counter(r.value for r in got[1:]) == Counter(body)


def test_each_file_stays_contiguous_and_in_order(tables, merged):
    """Every input file's surviving lines appear as one run, in file order."""
    outcomes, lines = merged
    objects = _rows(f"{tables}/objects.parquet")
    files = brute.files_of(objects)
    eff = {j["request_id"]: j for j in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values()}
    by_rid = {}
    for r in lines:
        by_rid.setdefault(r.rid, []).append(r)
    for rid, rows in by_rid.items():
        job = eff[rid]
        key = brute.strip(outcomes[rid].header)
        text = [r.value for r in sorted(rows, key=lambda r: r.line_number)][1:]
        joined = "\n".join(text)
        for (b, n), o in files.items():
            if b != job["bucket"] or not brute.glob_match(job["input_pattern"], n):
                continue
            kept = [x for x in brute.lines_of(o["content"]) if not (key and brute.strip(x) == key)]
            if kept:
                assert "\n".join(kept) in joined


def test_live_listing_matches_rules(spark, tables):
    got = {(r.bucket, r.name): r for r in jobs.live_object_listing(spark, tables).collect()}
    want = brute.live(_rows(f"{tables}/objects.parquet"))
    assert set(got) == set(want)
    for k, o in want.items():
        assert got[k].generation == o["generation"]
        assert got[k].size == o["size"]
        assert got[k].is_placeholder == k[1].endswith("/")


def test_effective_requests_match_rules(spark, tables):
    got = {r.job_name: r.request_id for r in jobs.effective_request_log(spark, tables).collect()}
    want = {k: v["request_id"] for k, v in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).items()}
    assert got == want


def test_resolved_files_match_rules(spark, tables):
    got = Counter((r.request_id, r.name) for r in jobs.resolve_pattern_files(spark, tables).collect())
    files = brute.files_of(_rows(f"{tables}/objects.parquet"))
    want = Counter()
    for j in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values():
        for (b, n) in files:
            if b == j["bucket"] and brute.glob_match(j["input_pattern"], n):
                want[(j["request_id"], n)] += 1
    assert got == want


def test_discovered_headers_match_rules(spark, tables):
    got = {r.request_id: r for r in jobs.discover_headers_per_request(spark, tables).collect()}
    files = brute.files_of(_rows(f"{tables}/objects.parquet"))
    for j in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values():
        r = got[j["request_id"]]
        if j["explicit_header"] not in (None, ""):
            assert (r.source, r.header) == ("explicit", j["explicit_header"])
        else:
            h = brute.discover(files, j["bucket"], j["input_pattern"])
            assert r.header == h
            assert r.source == ("failed" if h is None else "discovered")
            cands = brute.candidates(files, j["bucket"], j["input_pattern"])
            assert r.candidate_name == (cands[0] if cands else None)


def test_batch_job_reports_one_row_per_job_name(spark, tables):
    out = jobs.merge_requests_batch(spark, tables)
    names = [r.job_name for r in out.select("job_name").collect()]
    assert len(names) == len(set(names))
    assert out.where(F.col("status").isNull()).count() == 0


def test_output_name_collisions_match_rules(spark, tables):
    got = sorted((r.bucket, r.output_name, r.request_id, r.requests) for r in jobs.output_name_collisions(spark, tables).collect())
    groups = {}
    for j in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values():
        groups.setdefault((j["bucket"], j["output_prefix"] + "-00000-of-00001.csv.gz"), []).append(j["request_id"])
    want = sorted((b, n, rid, len(ids)) for (b, n), ids in groups.items() if len(ids) > 1 for rid in ids)
    assert got == want


def test_shard_size_skew_match_rules(spark, tables):
    got = {r.request_id: r for r in jobs.shard_size_skew(spark, tables).collect()}
    files = brute.files_of(_rows(f"{tables}/objects.parquet"))
    for j in brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values():
        sizes = {n: o["size"] for (b, n), o in files.items() if b == j["bucket"] and brute.glob_match(j["input_pattern"], n)}
        if not sizes:
            assert j["request_id"] not in got
            continue
        r = got[j["request_id"]]
        assert (r.files, r.total_bytes, r.largest_bytes) == (len(sizes), sum(sizes.values()), max(sizes.values()))
        assert sizes[r.largest_name] == r.largest_bytes


def test_shared_input_files_match_rules(spark, tables):
    got = {r.request_id: (r.files, r.shared_files, r.shared_bytes, r.max_readers) for r in jobs.shared_input_files(spark, tables).collect()}
    files = brute.files_of(_rows(f"{tables}/objects.parquet"))
    reqs = list(brute.effective(_rows(f"{tables}/merge_jobs.parquet")).values())
    reads = {
        j["request_id"]: {(b, n) for (b, n) in files if b == j["bucket"] and brute.glob_match(j["input_pattern"], n)}
        for j in reqs
    }
    readers = Counter(f for fs in reads.values() for f in fs)
    want = {}
    for rid, fs in reads.items():
        shared = [f for f in fs if readers[f] > 1]
        if shared:
            want[rid] = (len(fs), len(shared), sum(files[f]["size"] for f in shared), max(readers[f] for f in fs))
    assert got == want


def test_published_lines_stay_in_the_tasks_that_read_them(spark, tmp_path):
    target = tmp_path / "merged.csv.gz"
    target.write_bytes(gzip.compress(b"h\n1\r\n"))
    outcomes = spark.createDataFrame([(7, "published", "merged.csv.gz", str(target), "h", 1, 0, 1)], OUTCOME_SCHEMA)
    names = spark.createDataFrame([(7, "shipments")], "rid bigint, feed string")
    lines = MergeRun(outcomes, str(tmp_path)).published_lines(spark, names).select("rid", "feed", "is_first", "value", "line_number")
    assert sorted(map(tuple, lines.collect())) == [(7, "shipments", False, "1", 2), (7, "shipments", True, "h", 1)]
    assert "Join" not in str(MergeRun(outcomes, str(tmp_path)).published_lines(spark)._jdf.queryExecution().optimizedPlan())


def test_restarted_merge_decodes_no_file_again(spark, tmp_path, monkeypatch):
    # Made-up objects; the one without text is not gzip.
    content = {"in/a.csv.gz": b"h\n1\n\n", "in/b.csv.gz": b"h\n2\n1\n", "in/c.csv.gz": b"", "bad/a.csv.gz": b"h\n3\n", "bad/b.csv.gz": None}
    stored = [(n, "b", name, n, bytearray(b"h\n" if text is None else gzip.compress(text, mtime=0))) for n, (name, text) in enumerate(content.items())]
    # The inventory lists one object twice.
    objects = spark.createDataFrame(stored + stored[:1], "object_id bigint, bucket string, name string, generation bigint, content binary")
    objects.selectExpr("*", "octet_length(content) size", "timestamp'2026-01-01' created_at").write.parquet(f"{tmp_path}/objects.parquet")
    patterns = {1: "in/*", 2: "in/a*", 3: "bad/*", 4: "none/*", 5: "in/b*"}
    requests = [(f"job {n}", n, "b", pattern, f"out/{n}", None) for n, pattern in patterns.items()]
    log = spark.createDataFrame(requests, "job_name string, request_id bigint, bucket string, input_pattern string, output_prefix string, explicit_header string")
    log.selectExpr("*", "timestamp'2026-01-01' submitted_at").write.parquet(f"{tmp_path}/merge_jobs.parquet")
    want = sorted([*((n, True, "h") for n in (1, 2, 5)), *((n, False, v) for n, lines in ((1, ["1", "", "2", "1"]), (2, ["1", ""]), (5, ["2", "1"])) for v in lines)])

    decoded = []
    monkeypatch.setattr(batch, "write_bodies", lambda *args, write=batch.write_bodies: decoded.append(1) or write(*args))
    found = jobs.merge_restart_after_stop(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == want and len(decoded) == 1

    # A run that stopped before all files were decoded, and one that had ended and removed its parts.
    reqs, objects = as_merge_requests(effective_requests(spark.read.parquet(f"{tmp_path}/merge_jobs.parquet"))), spark.read.parquet(f"{tmp_path}/objects.parquet")
    early, ended = tmp_path / "early", tmp_path / "ended"
    for table in (early / "facts", ended / "facts", ended / "read", ended / "outcomes"):
        table.mkdir(parents=True)
        (table / "_SUCCESS").touch()
    for n, run_dir in enumerate((early, ended)):
        run = batch.restart_merge(spark, str(run_dir), reqs, objects, f"{tmp_path}/out-{n}")
        assert sorted(map(tuple, run.published_lines(spark).select("rid", "is_first", "value").collect())) == want
