"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvstitch.llm.benchmark_passages import passage_finder
from csvstitch.llm.jobs import byte_ranks, corpus_toxicity_scorer
from csvstitch.llm.near_duplicates import near_duplicates
from csvstitch.llm.packing import pack
from csvstitch.llm.repeated_lines import drop_repeated_lines
from csvstitch.llm.storage import Scratch

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score of 0.7 or more go."""
    score = corpus_toxicity_scorer(spark, sf_dir)
    return docs.where(score("text") < TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut out; documents left without text go."""
    cut = drop_repeated_lines(docs.withColumn("had_text", F.length(F.trim("text")) > 0))
    left = cut.where(~F.coalesce("had_text", F.lit(False)) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their word runs, one stays; of repeated rows, too."""
    columns, again = docs.columns, docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again"))
    scratch = Scratch(spark, "repeated-rows")
    again = scratch.keep(again)
    if again.isEmpty():
        copies = near_duplicates(docs).where("not kept").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(columns)
    repeats = F.col("doc_id").eqNullSafe(F.col("again"))
    rows = docs.join(again, repeats, "left_anti").unionByName(docs.join(again, repeats, "left_semi").distinct())
    # An id may have several texts, so each row is judged by its own. Rows without an id stay.
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64(*columns).alias("content")))
    rows = scratch.keep(rows.withColumn("row", row))
    copies = near_duplicates(rows, id_col="row").where("not kept").select("row")
    return rows.join(copies, "row", "left_anti").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item go."""
    find = passage_finder(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(find("text")["hit_words"]) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as training sequences of 1,024 tokens."""
    return pack(docs, byte_ranks(), max_segments=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written before the next one reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
