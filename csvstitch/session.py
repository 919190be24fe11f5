"""Where a job may put its intermediate files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging parts and checkpoints go there because every executor and the
    driver can reach it; a machine-local temporary folder would not survive
    the loss of that machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, one per run."""
    return f"{shared_dir(spark)}/csvstitch-{purpose}/{uuid.uuid4().hex}"
