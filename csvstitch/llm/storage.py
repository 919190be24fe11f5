"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from csvstitch.session import fresh_dir

# Texts per batch that goes to Python; very long texts then still fit in a worker's memory.
BATCH_ROWS = 500


class Scratch:
    """Written tables of one run, below the cluster's shared checkpoint folder."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root, self.n = spark, fresh_dir(spark, purpose), 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write the table and read it back, which cuts its lineage and gives the planner its size."""
        self.n += 1
        path = f"{self.root}/{self.n}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def prepare(spark: SparkSession) -> None:
    """Let texts go to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
