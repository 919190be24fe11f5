"""Lines of merged bodies: the most repeated ones, and comparison with what was published."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from csvstitch import jobs, publications


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def merges(tables):
    """Header and body of every effective request whose merge publishes, by request."""
    rows = lambda name: pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    objects = rows("objects")
    requests = brute.effective(rows("merge_jobs")).values()
    done = {r["request_id"]: (r, brute.merge(objects, r["bucket"], r["input_pattern"], r["explicit_header"])) for r in requests}
    return {rid: (r, m[1], m[2]) for rid, (r, m) in done.items() if m[0] == "published"}


def test_frequent_body_lines(spark, tables, merges):
    found = defaultdict(list)
    for row in jobs.frequent_body_lines(spark, tables).orderBy("request_id", "rank").collect():
        found[row.request_id].append((row.value, row.copies))
        assert row["rank"] == len(found[row.request_id])
    want = {rid: sorted(((v, n) for v, n in Counter(body).items() if n > 1), key=lambda x: (-x[1], x[0].encode()))[:10] for rid, (_, _, body) in merges.items()}
    assert found == {rid: top for rid, top in want.items() if top}


def test_merged_multiset_check(spark, tables, merges):
    latest = {}
    for p in pq.read_table(f"{tables}/publications.parquet").to_pylist():
        key = p["bucket"], p["name"]
        if key not in latest or (p["published_at"], p["publication_id"]) > (latest[key]["published_at"], latest[key]["publication_id"]):
            latest[key] = p
    want = {}
    for rid, (request, header, body) in merges.items():
        name = request["output_prefix"] + "-00000-of-00001.csv.gz"
        if (p := latest.get((request["bucket"], name))) is None:
            continue
        lines, here = brute.lines_of(p["content"]), Counter(line.removesuffix("\r") for line in body)
        rest = [None] * 4
        if lines is not None:
            there = Counter(lines[1:])
            rest = [there.total(), (here - there).total(), (there - here).total(), lines[:1] == [header]]
        want[rid] = (rid, name, p["publication_id"], len(body), *rest)
    found = publications.merged_multiset_check(spark, tables).collect()
    assert want and {r.request_id: tuple(r) for r in found} == want and len(found) == len(want)
