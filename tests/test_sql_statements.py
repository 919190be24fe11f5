"""Jobs compared with their SQL statements, run in DuckDB over the same tables."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from csvstitch import jobs

CASES = [
    (jobs.LIVE_OBJECTS_SQL, lambda s, d: jobs.live_object_listing(s, d)),
    (jobs.EFFECTIVE_REQUESTS_SQL, lambda s, d: jobs.effective_request_log(s, d)),
    (jobs.OUTPUT_NAME_COLLISIONS_SQL, lambda s, d: jobs.output_name_collisions(s, d)),
    (jobs.LATE_EVENTS_SQL, lambda s, d: jobs.late_event_report(s, d)),
    (jobs.EVENT_INVENTORY_DIFF_SQL, lambda s, d: jobs.reconcile_events_with_inventory(s, d)),
]

TABLES = ["objects", "merge_jobs", "object_events", "feeds", "customer"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    return v


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_job_equals_sql(spark, data_dir, which, case):
    sql, job = CASES[case]
    tables = f"{data_dir}/{which}"
    cols, want = _duck(tables, sql)
    df = job(spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_event_streams_equal_sql(spark, data_dir, which):
    from csvstitch.session import fresh_dir

    tables = f"{data_dir}/{which}"
    for sql, run in [
        (jobs.DISTINCT_EVENTS_SQL, jobs.stream_event_dedup),
        (jobs.EVENT_LISTING_SQL, jobs.stream_live_listing_upsert),
    ]:
        cols, want = _duck(tables, sql)
        df = run(spark, tables, fresh_dir(spark, "test-sql-stream"))
        assert df.columns == cols
        assert Counter(tuple(_norm(v) for v in r) for r in df.collect()) == Counter(want)
