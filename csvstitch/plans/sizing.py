"""Joins whose strategy is chosen from measured sizes, not guesses, and batches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest measured side, in bytes, that adaptive execution may broadcast. All broadcasts pass through
# the driver, and a merge has dozens of joins.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024
# Stored bytes of a table that may be broadcast so that contents stay where they are read; in memory it takes a few times as much.
BROADCAST_MAX_STORED = 16 * 1024 * 1024

# Stored bytes handed to a Python worker at a time. A worker may hold two such batches besides the object it works on.
CONTENT_BATCH_BYTES = 4 * 1024 * 1024
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_contents(spark: SparkSession) -> None:
    """Keep batches of object contents small, unless the session sets their size itself.

    By default they grow with the part of a table that a task reads, up to 64 MB.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, str(CONTENT_BATCH_BYTES))


def configure_joins(spark: SparkSession) -> None:
    """Let adaptive execution pick broadcast joins from runtime sizes.

    With AQE on, each join first runs as a shuffle join plan; once the
    shuffle of a side has been written, Spark knows its real size and turns
    the join into a broadcast join only if that side is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``. Larger sides stay
    sort-merge joins, which AQE may also split for skewed keys.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) in (None, ""):
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(BROADCAST_MAX_BYTES))


def join_checked(big: DataFrame, small: DataFrame, on: Sequence[str] | object, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``; broadcast ``small`` only once its size is measured.

    No hint is given: the size check happens at runtime in adaptive
    execution (see :func:`configure_joins`), so no extra action evaluates
    ``small`` ahead of the join and nothing unmeasured is broadcast.
    """
    configure_joins(big.sparkSession)
    return big.join(small, on, how)


def join_written(big: DataFrame, written: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join ``big`` with a table just written, whose stored size is known.

    Up to 16 MB the table is broadcast, so that ``big`` is joined where it is
    read. A larger one is joined by a shuffle of both.
    """
    stored = int(written._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return big.join(F.broadcast(written), on) if stored <= BROADCAST_MAX_STORED else join_checked(big, written, on)
