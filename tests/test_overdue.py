"""Overdue alerts against plain Python, over whole tables and over notifications in any order."""

import os
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from csvstitch.streaming.notifications import EVENT_SCHEMA
from csvstitch.streaming.overdue import CHANGES, overdue_shard_alerts

SHARD = re.compile(r"exports/([^/]+)/tenant=([^/]+)/dt=(\d{4}-\d\d-\d\d)/[^/]+\.csv\.gz", re.ASCII)
GRACE = timedelta(hours=4)


def expected(events):
    days, latest = defaultdict(dict), max(e["event_time"] for e in events)
    for e in events:
        shard = SHARD.fullmatch(e["name"])
        if shard and e["event_type"] == "OBJECT_FINALIZE":
            try:
                day = date.fromisoformat(shard[3])
            except ValueError:
                continue
            first = days[e["bucket"], shard[1], shard[2]]
            first[day] = min(e["event_time"], first.get(day, e["event_time"]))
    out = set()
    for series, first in days.items():
        day = min(first)
        while (due := datetime(day.year, day.month, day.day) + timedelta(days=1) + GRACE) < latest:
            if day not in first or first[day] > due:
                out.add((*series, day, due, first.get(day)))
            day += timedelta(days=1)
    return out


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, data_dir, size):
    events = [r.asDict() for r in spark.read.parquet(f"{data_dir}/{size}/object_events.parquet").collect()]
    found = [tuple(r) for r in overdue_shard_alerts(spark, f"{data_dir}/{size}").collect()]
    assert set(found) == expected(events) and len(found) == len(set(found))


def test_late_notifications_and_restart(spark, scratch):
    # Made-up notifications, one file for each list.
    def event(n, at, dt=None, name=None, kind="OBJECT_FINALIZE"):
        at = datetime.fromisoformat(at)
        return n, "b", name or f"exports/f/tenant=t/dt={dt}/a.csv.gz", n, kind, 1, at, at

    files = [
        [event(1, "2026-03-02T01:00:00", "2026-03-02"), event(2, "2026-03-02T02:00:00", "2026-02-30")],
        # Only the clock moves, to the very moment at which 2026-03-03 falls due, which is not after it.
        [event(3, "2026-03-04T04:00:00", name="other/x")],
        [event(4, "2026-03-04T04:00:00.000001", name="other/y", kind="OBJECT_DELETE")],
        # The shard was in time after all, and another one shows that the feed began earlier.
        [event(5, "2026-03-04T04:00:00", "2026-03-03"), event(6, "2026-03-03T00:00:00", "2026-02-27")],
        [event(6, "2026-03-03T00:00:00", "2026-02-27"), event(7, "2026-03-01T05:00:00", "2026-02-28"), event(8, "2026-03-09T00:00:00", "2026-03-05")],
    ]
    seen, sizes = [], []
    for file in files:
        spark.createDataFrame(file, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/object_events.parquet")
        seen += [dict(zip(EVENT_SCHEMA.names, e)) for e in file]
        found = {tuple(r) for r in overdue_shard_alerts(spark, scratch, f"{scratch}/work").collect()}
        assert found == expected(seen)
        sizes.append(len(found))
    assert sizes == [0, 0, 1, 3, 7]
    log = spark.read.schema(CHANGES).parquet(f"{scratch}/work/changes")
    rows = log.count()
    assert log.groupBy("bucket", "feed", "tenant", "change").count().count() == rows
    overdue_shard_alerts(spark, scratch, f"{scratch}/work")
    assert spark.read.schema(CHANGES).parquet(f"{scratch}/work/changes").count() == rows


def test_waiting_files_share_a_batch(spark, data_dir, scratch):
    events = spark.read.parquet(f"{data_dir}/sf0.001/object_events.parquet")
    events.repartition(6).write.parquet(f"{scratch}/object_events.parquet")
    found = {tuple(r) for r in overdue_shard_alerts(spark, scratch, f"{scratch}/work").collect()}
    assert found == expected([r.asDict() for r in events.collect()])
    # The second batch has no data: it lets the days fall due.
    assert sum(name.isdigit() for name in os.listdir(f"{scratch}/work/checkpoint/commits")) <= 2
