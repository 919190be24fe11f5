"""The text operators applied to whole tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvstitch.llm.benchmark_passages import passage_finder
from csvstitch.llm.html_text import extract_text
from csvstitch.llm.language_id import language_detector, learn_profiles
from csvstitch.llm.near_duplicates import near_duplicates
from csvstitch.llm.packing import pack
from csvstitch.llm.personal_data import KINDS, entity_spans, sanitiser
from csvstitch.llm.prefix_trie import branch, prefix_trie, turn_sequences
from csvstitch.llm.quality_rules import judge_quality
from csvstitch.llm.ranked_search import ranked_search
from csvstitch.llm.repeated_lines import drop_repeated_lines
from csvstitch.llm.storage import Scratch
from csvstitch.llm.token_counts import token_counter
from csvstitch.llm.toxicity import toxicity_scorer
from csvstitch.llm.vector_search import nearest


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words that covers."""
    find = passage_finder(_table(spark, tables_dir, "benchmark"))
    found = _table(spark, tables_dir, "documents").select("doc_id", find("text").alias("found"))
    n_hit = F.size("found.hit_words").cast("long")
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents"))


def corpus_toxicity_scorer(spark: SparkSession, tables_dir: str):
    """A toxicity scorer trained on the documents that are not held out."""
    return toxicity_scorer(_table(spark, tables_dir, "documents").where(~held_out()), _table(spark, tables_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score from 0 to 1 for every document."""
    score = corpus_toxicity_scorer(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def byte_ranks(folder: str | None = None) -> bytes:
    """The vocabulary of 50,000 byte-level tokens; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens; pieces are named by a checksum of their tokens."""
    pieces = pack(_table(spark, tables_dir, "documents"), byte_ranks(), max_segments=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, in order of kind, then place."""
    order = F.create_map(*[x for k, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(k))])
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    docs = _table(spark, tables_dir, "documents")
    spans = sanitiser(docs)
    found = docs.select("doc_id", spans("text").alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(_digest(base).cast("binary"), 256).alias("base_sha256"), _digest(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles of those that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    detect = language_detector(learn_profiles(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), detect("text").alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, tables_dir, "pages"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked; only masked places are encoded again."""
    build, apply = token_counter(spark, byte_ranks())
    counted = _table(spark, tables_dir, "documents").select("doc_id", "text", build("text").alias("tree"), entity_spans("text").alias("edits"))
    edited = counted.select("doc_id", F.aggregate("tree.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"), apply("text", "tree", "edits").alias("after"))
    return edited.select("doc_id", "n_tokens", F.col("after.n_tokens").alias("n_tokens_masked"), "after.encoded_chars")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs that spare good documents of every language."""
    judged = judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *[f"stats.{s}" for s in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    near = nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return near.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    found = ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversations that branch off the first one of their hundred after up to five turns."""
    conv = F.col("conv_id")
    told = Scratch(spark, "conversations").keep(turn_sequences(_table(spark, tables_dir, "conversations")))
    return prefix_trie(branch(told, conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6))
