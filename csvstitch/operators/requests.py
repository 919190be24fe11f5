"""The merge request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_FIELDS = ["request_id", "bucket", "input_pattern", "output_prefix", "explicit_header", "submitted_at"]


def effective_requests(merge_jobs: DataFrame) -> DataFrame:
    """One request per job_name: the latest submission, ties to the larger request_id.

    Repeated deliveries share a request_id and count once. A grouped
    ``max(struct)`` keeps this a map-side-combined aggregation even when one
    job name is resubmitted very often.
    """
    cols = ["submitted_at", "request_id"] + [c for c in REQUEST_FIELDS if c not in ("submitted_at", "request_id")]
    extra = [c for c in ("feed_id",) if c in merge_jobs.columns]
    latest = F.max(F.struct(*cols, *extra)).alias("r")
    return (
        merge_jobs.groupBy("job_name")
        .agg(
            latest,
            F.count_distinct("request_id").alias("submissions"),
            F.min("submitted_at").alias("first_submitted_at"),
        )
        .select(
            "job_name",
            *[F.col(f"r.{c}").alias(c) for c in REQUEST_FIELDS + extra],
            "submissions",
            "first_submitted_at",
        )
    )


def as_merge_requests(effective: DataFrame) -> DataFrame:
    """Effective requests shaped for the merge plans, keyed by ``rid``."""
    return effective.withColumn("rid", F.col("request_id"))
