"""Alerts for export days whose first shard is not there in time.

The notifications are read as a stream. Each feed and tenant keeps the first arrival
of every day in its state, and one timer for the next day that falls due. The timer
follows the latest event time of all notifications, so a day is found overdue even if
nothing arrives for it, or for its whole feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..session import fresh_dir
from .notifications import FINALIZE, read_event_stream

SHARD = r"^exports/([^/]+)/tenant=([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\.csv\.gz\z"
GRACE_SECONDS = 4 * 3600
DAY_MS = 86_400_000
SERIES = ["bucket", "feed", "tenant"]
CHANGES = "bucket string, feed string, tenant string, day int, arrived_us bigint, overdue boolean, change bigint"
ROWS_PER_BATCH = 10_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class OverdueDays(StatefulProcessor):
    """Tells, for one feed and tenant, which days are overdue, and when that changes.

    Days are counted from 1970-01-01. All days from ``since`` up to, but without,
    ``until`` have been judged. A late notification judges its day again.
    """

    def __init__(self, grace_ms: int):
        self.grace_ms = grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.arrivals = handle.getMapState("arrivals", "day int", "arrived_us bigint")
        self.judged = handle.getValueState("judged", "since int, until int, changes bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        came: dict[int, int] = {}
        for some in rows:
            for day, arrived in some.groupby("day")["arrived_us"].min().items():
                came[int(day)] = min(int(arrived), came.get(int(day), int(arrived)))
        known = self._known()
        earlier = {day: arrived for day, arrived in came.items() if day not in known or arrived < known[day]}
        for day, arrived in earlier.items():
            self.arrivals.updateValue((day,), (arrived,))
        first = min(came)
        since, until, changes = self.judged.get() if self.judged.exists() else (first, first, 0)
        if since == until:
            since = until = min(since, first)
        # Only days that were overdue can change: an earlier arrival leaves the others in time.
        again = [day for day in earlier if since <= day < until and self._overdue(day, known)]
        known |= earlier
        new = range(min(since, first), since)
        yield from self._judge(key, again, new, known, (min(since, first), until, changes), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._judge(key, [], range(0), self._known(), self.judged.get(), timerValues)

    def _known(self) -> dict[int, int]:
        return {day: arrived for (day,), (arrived,) in self.arrivals.iterator()}

    def _due_ms(self, day: int) -> int:
        return (day + 1) * DAY_MS + self.grace_ms

    def _overdue(self, day: int, known: dict[int, int]) -> bool:
        return day not in known or known[day] > self._due_ms(day) * 1000

    def _judge(self, key, again: Iterable[int], new: range, known: dict[int, int], judged: tuple, timerValues) -> Iterator[pd.DataFrame]:
        """Rows for the days judged again, for overdue ones of ``new``, and for those that fell due since the last call."""
        since, until, changes = judged
        # The first day that is not due yet: its time is not before the watermark.
        due_until = max(until, -((self.grace_ms - timerValues.getCurrentWatermarkInMs()) // DAY_MS) - 1)
        overdue = (day for days in (new, range(until, due_until)) for day in days if self._overdue(day, known))
        for days in (again, overdue):
            for some in batched(days, ROWS_PER_BATCH):
                verdicts = [(*key, day, known.get(day), self._overdue(day, known), changes + n) for n, day in enumerate(some)]
                changes += len(some)
                rows = pd.DataFrame(verdicts, columns=[*SERIES, "day", "arrived_us", "overdue", "change"])
                yield rows.astype({"arrived_us": "Int64"})
        self.judged.update((since, due_until, changes))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        # A timer also fires at its very time, at which the day is not overdue yet.
        self.handle.registerTimer(self._due_ms(due_until) + 1)


def shard_arrivals(events: DataFrame) -> DataFrame:
    """``bucket, feed, tenant, day, arrived_us`` of each written shard; other notifications only move the clock."""
    part = lambda n: F.regexp_extract("name", SHARD, n)
    # Timers count in milliseconds. Rounded up, the clock passes a due time as soon as any event does.
    clock = F.timestamp_millis(F.expr("(unix_micros(event_time) + 999) div 1000"))
    day = F.unix_date(F.try_to_date(part(3), "yyyy-MM-dd"))
    timed = events.select("*", F.unix_micros("event_time").alias("arrived_us"), clock.alias("clock")).withWatermark("clock", "0 seconds")
    shards = timed.select("bucket", part(1).alias("feed"), part(2).alias("tenant"), day.alias("day"), "arrived_us", "event_type", "clock")
    # The condition reads the clock, so that it is not moved before the watermark, which counts every notification.
    written = F.when(F.col("clock").isNotNull(), (F.col("event_type") == FINALIZE) & F.col("day").isNotNull())
    # Without the clock column no late notification is dropped.
    return shards.where(written).select(*SERIES, "day", "arrived_us")


def run_overdue_stream(spark: SparkSession, tables_dir: str, work: str, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Log every raised, changed or withdrawn alert below ``work``, once each, and return those that stand.

    A stopped run goes on from its checkpoint.
    """
    found = shard_arrivals(read_event_stream(spark, tables_dir)).groupBy(*SERIES)
    changes = found.transformWithStateInPandas(OverdueDays(grace_seconds * 1000), CHANGES, "Append", "EventTime")
    log = changes.writeStream.format("parquet").option("path", f"{work}/changes").option("checkpointLocation", f"{work}/checkpoint")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = log.outputMode("append").trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return standing_alerts(spark.read.schema(CHANGES).parquet(f"{work}/changes"), grace_seconds)


def standing_alerts(changes: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """The last state of each logged alert, without withdrawn ones."""
    last = changes.groupBy(*SERIES, "day").agg(F.max_by(F.struct("overdue", "arrived_us"), "change").alias("last")).where("last.overdue")
    due = F.timestamp_seconds((F.col("day").cast("bigint") + 1) * 86_400 + grace_seconds)
    return last.select(*SERIES, F.date_from_unix_date("day").alias("day"), due.alias("due_at"), F.timestamp_micros("last.arrived_us").alias("arrived_at"))


def overdue_shard_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every feed, tenant and day whose first export shard was not there four hours after the day's end."""
    return run_overdue_stream(spark, tables_dir, work or fresh_dir(spark, "stream"))
