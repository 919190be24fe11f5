"""Merges per folder, tenant and month against the plain-Python merge rules."""

import re
from collections import Counter

import pytest
from brute import files_of, merge

from csvstitch import jobs

DAILY = re.compile(r"(exports/([^/]+)/tenant=[^/]+/dt=[^/]+)/[^/]+\.csv\.gz")
TENANT = re.compile(r"exports/([^/]+)/tenant=([^/]+)/.+")
MONTH = re.compile(r"exports/([^/]+)/tenant=([^/]+)/dt=(\d{4}-\d{2})-\d{2}/[^/]+\.csv\.gz")


def daily(bucket, name, declared):
    m = DAILY.fullmatch(name)
    return m and ((bucket, m[1]), f"{m[1]}/*.csv.gz", None)


def with_declared_header(bucket, name, declared):
    m = DAILY.fullmatch(name)
    return m and m[2] in declared and ((bucket, m[1]), f"{m[1]}/*.csv.gz", declared[m[2]])


def tenant(bucket, name, declared):
    m = TENANT.fullmatch(name)
    return m and ((bucket, m[1], m[2]), f"exports/{m[1]}/tenant={m[2]}/**.csv.gz", None)


def monthly(bucket, name, declared):
    m = MONTH.fullmatch(name)
    return m and ((bucket, m[1], m[2], m[3]), f"exports/{m[1]}/tenant={m[2]}/dt={m[3]}-*/*.csv.gz", None)


@pytest.mark.parametrize(
    ("job", "request_of"),
    [(jobs.merge_daily_folders, daily), (jobs.merge_with_declared_header, with_declared_header), (jobs.merge_tenant_backfill, tenant), (jobs.merge_monthly_rollup, monthly)],
)
def test_folder_merges(spark, data_dir, job, request_of):
    tables = f"{data_dir}/sf0.001"
    objects = [r.asDict() for r in spark.read.parquet(f"{tables}/objects.parquet").collect()]
    declared = {r.feed_name: ",".join(r.column_names) for r in spark.read.parquet(f"{tables}/feeds.parquet").collect()}
    requests = {r for bucket, name in files_of(objects) if (r := request_of(bucket, name, declared))}
    want = Counter()
    for key, pattern, header in requests:
        status, top, body, _, _ = merge(objects, key[0], pattern, header)
        if status == "published":
            want[*key, True, top] += 1
            want.update((*key, False, line) for line in body)
    assert want and Counter(map(tuple, job(spark, tables).collect())) == want
