"""Records, change logs and line profiles of stored exports, against plain Python over the collected tables."""

import re
from collections import Counter

import pytest
from brute import files_of, gunzip_all, lines_of, strip

from csvstitch import contents, jobs
from csvstitch.functions.records import by_column, records, well_formed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, {n: [r.asDict() for r in spark.read.parquet(f"{path}/{n}.parquet").collect()] for n in ("objects", "feeds")}


def text_of(data):
    return None if lines_of(data) is None else gunzip_all(data).decode()


def parse(text):
    """Records by one step per character; None if the quoting is broken."""
    out, fields, field, state, i = [], [], "", "start", 0
    while i < len(text):
        c = text[i]
        ends = 1 if c == "\n" else 2 if text.startswith("\r\n", i) else 0
        if state == "quoted":
            if c != '"':
                field += c
            elif text.startswith('""', i):
                field, i = field + '"', i + 1
            else:
                state = "closed"
        elif c == "," or ends:
            fields, field, state = [*fields, field], "", "start"
            if ends:
                out, fields, i = [*out, fields], [], i + ends - 1
        elif state == "closed":
            return None
        elif state == "start" and c == '"':
            state = "quoted"
        else:
            field, state = field + c, "plain"
        i += 1
    if state == "quoted":
        return None
    return [*out, [*fields, field]] if fields or state != "start" else out


# Made-up records, some of them broken on purpose.
TEXTS = [
    "", "a", "a,b\n", "a,b\r\nc,d", "a,\n", ",", 'a,"', '"a,b"\n', '"a\nb",c\n', '"a""b",""\r\n"x"', '"a"b,c\n', 'a"b,c"\n', "a\rb,c\r\n", '"a"\r', 'x,"y"\n\n,',
    'a\r,"b"\n', '"a', '""', '"a",\r\n', '"a",', "\n", '\r\n"b"\n', '"""",1\n', "a,b\r",
]


@pytest.mark.parametrize("text", TEXTS)
def test_records(text):
    want = parse(text)
    assert well_formed(text) == (want is not None)
    if want is not None:
        assert list(records(text)) == want


def test_header_orders_the_records_after_it():
    text = "1,2\n\n B , a\n3,4\n5\na,b\n6,7\n"
    assert list(by_column(text, ["a", "b"])) == [(1, ["1", "2"], True), (3, ["4", "3"], True), (4, ["5"], False), (6, ["6", "7"], True)]


def test_exports_by_column(spark, tables):
    path, t = tables
    good, left_out = Counter(), Counter()
    for feed in t["feeds"]:
        columns = feed["column_names"]
        for (bucket, name), f in files_of(t["objects"]).items():
            at = re.escape(feed["prefix"]) + r"tenant=[^/]+/dt=[^/]+/[^/]+\.csv\.gz"
            if bucket != feed["bucket"] or not re.fullmatch(at, name):
                continue
            text = text_of(f["content"])
            rows = None if text is None else parse(text[1:] if text[:1] == "\ufeff" else text)
            if rows is None:
                left_out[feed["feed_id"], name, "bad_file" if text is None else "broken_quoting"] += 1
                continue
            order, n = columns, 0
            for fields in rows:
                if len(fields) == 1 and not strip(fields[0]):
                    continue
                n += 1
                folded = [strip(x).lower() for x in fields]
                if sorted(folded) == sorted(columns):
                    order = folded
                elif len(fields) == len(columns):
                    good[feed["feed_id"], bucket, name, n, tuple(dict(zip(order, fields))[c] for c in columns)] += 1
                else:
                    left_out[feed["feed_id"], name, "field_count"] += 1
    got = Counter((r.feed_id, r.bucket, r.name, r.record, tuple(r["values"])) for r in contents.load_exports_by_column(spark, path).collect())
    assert good and got == good
    assert Counter((r.feed_id, r.name, r.problem) for r in contents.export_load_problems(spark, path).collect()) == left_out


def test_change_log(spark, tables):
    path, t = tables
    names = {}
    for o in t["objects"]:
        names.setdefault((o["bucket"], o["name"]), {})[o["generation"], o["object_id"]] = lines_of(o["content"])
    want = set()
    for (bucket, name), versions in names.items():
        readable = [(*k, Counter(v)) for k, v in sorted(versions.items()) if v is not None]
        for (before, _, old), (generation, object_id, new) in zip(readable, readable[1:]):
            want |= {(object_id, bucket, name, generation, before, v, new[v] - old[v]) for v in old | new if new[v] != old[v]}
    got = [tuple(r) for r in contents.snapshot_change_log(spark, path).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_line_profiles(spark, tables):
    path, t = tables
    want = set()
    for feed in t["feeds"]:
        for (bucket, name), f in files_of(t["objects"]).items():
            text = text_of(f["content"])
            if bucket != feed["bucket"] or not name.startswith(feed["prefix"]) or not f["size"] or text is None:
                continue
            lines, pieces = lines_of(f["content"]), text.split("\n")
            copies = sum(strip(x) == ",".join(feed["column_names"]) for x in lines)
            want.add((bucket, name, feed["feed_id"], len(lines), sum(p.endswith("\r") for p in pieces), sum(not strip(x) for x in lines), text.endswith("\n"), copies, lines[0] if lines else None))
    got = [tuple(r) for r in jobs.shard_line_stats(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want
