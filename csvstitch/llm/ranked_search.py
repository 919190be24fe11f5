"""Ranked search for words, over bit-sliced Bloom signatures.

A signature holds the words of a document and, roughly, how often each occurs.
The signatures of many documents are stored as slices: one bitmap over the
documents for each bit. A word's slices, combined, give the documents that may
hold it, never fewer than do. From them follows an upper bound on every
document's score, and only documents whose bound reaches the best results
found so far are read and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from csvstitch.llm.best import Best, top
from csvstitch.llm.storage import Scratch, prepare
from csvstitch.llm.words import ALPHANUMERIC, Texts, mix, slices, words

# A word enters a signature once for each of these numbers of occurrences that it reaches: 1, 2, 3, 4, 6, 8, 12, 16, ...
LEVELS = np.array([1, *sorted(m << k for k in range(40) for m in (2, 3))], np.int64)
PROBES = 4
# Bits of a signature for each entry, at least.
BITS = 10
# Bits of the slices stored in one row.
BLOCK_BITS = 1 << 23
MOST_DOCUMENTS = 4096
# Documents whose bounds are summed at once.
TILE = 256
# Most documents whose keys, of 16 bytes, are broadcast.
BROADCAST_DOCUMENTS = 1 << 20
# Distinct words that are searched for at once; more queries take further passes.
QUERY_WORDS = 1 << 16

INDEX = "width bigint, ids array<bigint>, sizes array<bigint>, digests array<bigint>, slices binary, held array<bigint>"
HITS = "query bigint, score bigint, id bigint, digest bigint"


class Terms(NamedTuple):
    """Each text's distinct words: text number, hash and occurrences; and each text's number of words."""

    text: np.ndarray
    hash: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


def terms(texts: Texts) -> Terms:
    found = words(texts, ALPHANUMERIC)
    order = np.lexsort((found.hash, found.text))
    text, hashes = found.text[order], found.hash[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])) if len(text) else np.empty(0, np.int64)
    return Terms(text[first], hashes[first], np.diff(np.append(first, len(text))), np.bincount(text, minlength=len(texts)))


class Queries(NamedTuple):
    """``words`` are the distinct words of all queries, sorted. Query q has those at ``member[starts[q]:starts[q + 1]]``."""

    ids: list
    words: np.ndarray
    member: np.ndarray
    starts: np.ndarray

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are words of a query, and their places among ``words``."""
        at = np.searchsorted(self.words, hashes)
        hit = np.flatnonzero(self.words[np.minimum(at, len(self.words) - 1)] == hashes)
        return hit, at[hit]

    def sums(self, by_word: np.ndarray) -> np.ndarray:
        """For each query the sum over its words' rows."""
        return np.add.reduceat(by_word[self.member], self.starts[:-1], axis=0)


def read_queries(rows: list, limit: int) -> Iterator[Queries]:
    """Blocks of queries with about ``limit`` words; texts with the same id make one query, those without words none."""
    ids = list(dict.fromkeys(row[0] for row in rows))
    number = {i: k for k, i in enumerate(ids)}
    own: list[list[np.ndarray]] = [[] for _ in ids]
    for part in slices(pa.array([row[1] for row in rows], pa.string())):
        found = terms(part)
        for k in range(len(part)):
            own[number[rows[part.first + k][0]]].append(found.hash[found.text == k])
    block: list[tuple] = []
    for i, parts in zip(ids, own):
        hashes = np.unique(np.concatenate(parts))
        if len(hashes):
            block.append((i, hashes))
        if sum(len(h) for _, h in block) >= limit:
            yield _block(block)
            block = []
    if block:
        yield _block(block)


def _block(block: list[tuple]) -> Queries:
    flat = np.concatenate([h for _, h in block])
    distinct = np.unique(flat)
    return Queries([i for i, _ in block], distinct, np.searchsorted(distinct, flat), np.concatenate([[0], np.cumsum([len(h) for _, h in block])]))


def _probes(hashes: np.ndarray, level: np.ndarray, width: int) -> np.ndarray:
    """The bits of a signature of ``width`` bits, a power of two, that stand for each entry."""
    entry = mix(hashes + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = entry >> np.uint64(32) | np.uint64(1)
    return (entry[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & np.uint64(width - 1)


class _Pending:
    """Documents with signatures of one width, until they fill a row of the index."""

    def __init__(self, width: int):
        self.width, self.limit = width, min(MOST_DOCUMENTS, max(1, BLOCK_BITS // width))
        self.documents: list[tuple[int, int, int]] = []
        self.bits: list[np.ndarray] = []

    def row(self) -> dict:
        n = -(-len(self.documents) // 8) * 8
        table = np.zeros((self.width, n), bool)
        for k, bits in enumerate(self.bits):
            table[bits, k] = True
        ids, sizes, digests = zip(*self.documents)
        self.documents, self.bits = [], []
        return {"width": self.width, "ids": ids, "sizes": sizes, "digests": digests, "slices": np.packbits(table, axis=1).tobytes(), "held": None}


def build_index(docs: DataFrame, queries: Queries, scratch: Scratch) -> DataFrame:
    """Slices of the signatures of all documents, and per task how many documents hold each query word.

    ``docs`` has columns ``id, text, digest``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, _Pending] = {}
        held = np.zeros(len(queries.words), np.int64)
        for batch in batches:
            ids, digests = batch.column("id").to_pylist(), batch.column("digest").to_pylist()
            for texts in slices(batch.column("text")):
                found = terms(texts)
                held += np.bincount(queries.places(found.hash)[1], minlength=len(held))
                levels = np.searchsorted(LEVELS, found.times, "right")
                which = np.repeat(np.arange(len(levels)), levels)
                level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
                ends = np.searchsorted(found.text[which], np.arange(len(texts) + 1))
                for k in np.flatnonzero(found.sizes):
                    own = slice(ends[k], ends[k + 1])
                    width = 1 << max(6, int(BITS * (own.stop - own.start) - 1).bit_length())
                    to = pending.setdefault(width, _Pending(width))
                    to.documents.append((ids[texts.first + k], int(found.sizes[k]), digests[texts.first + k]))
                    to.bits.append(_probes(found.hash[which[own]], level[own], width).ravel().astype(np.uint32))
                    if len(to.documents) == to.limit:
                        yield pa.RecordBatch.from_pylist([to.row()], schema)
        for to in pending.values():
            if to.documents:
                yield pa.RecordBatch.from_pylist([to.row()], schema)
        yield pa.RecordBatch.from_pylist([{"width": 0, "ids": [], "sizes": [], "digests": [], "slices": b"", "held": held.tolist()}], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("width", pa.int64()), ("ids", longs), ("sizes", longs), ("digests", longs), ("slices", pa.binary()), ("held", longs)])
    return scratch.keep(docs.mapInArrow(run, INDEX))


class Scoring(NamedTuple):
    """Corpus totals and word weights. All arithmetic is in whole numbers."""

    documents: int
    all_words: int
    weights: np.ndarray

    def length_term(self, sizes: np.ndarray) -> np.ndarray:
        return np.array([50 + 50 * int(n) * self.documents // self.all_words for n in sizes], np.int64)

    @staticmethod
    def part(times: np.ndarray, length_term: np.ndarray) -> np.ndarray:
        """What a word of weight 1 adds to the score if it occurs so many times."""
        return 1_000_000_000 * times // np.maximum(1000 * times + 20 * length_term, 1)


def _totals(index: DataFrame, queries: Queries) -> Scoring:
    n, total = index.select(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    counts = np.zeros(len(queries.words), np.int64)
    held = index.where("width = 0").select(F.posexplode("held").alias("word", "held")).groupBy("word").agg(F.sum("held").alias("held"))
    for row in held.where("held > 0").collect():
        counts[row.word] = row.held
    n = n or 0
    return Scoring(n, total or 1, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in counts], np.int64))


def _bounds(row: dict, queries: Queries, scoring: Scoring) -> Iterator[tuple[int, np.ndarray]]:
    """Upper bounds on the scores of a row's documents: the first document of each tile, and queries by documents."""
    n = len(row["ids"])
    stored = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
    reached, alive = np.zeros((len(queries.words), n), np.uint8), np.arange(len(queries.words))
    present = np.full((len(alive), stored.shape[1]), 255, np.uint8)
    for level in range(len(LEVELS)):
        bits = _probes(queries.words[alive], np.full(len(alive), level), row["width"])
        for probe in range(PROBES):
            present &= stored[bits[:, probe]]
        some = present.any(axis=1)
        alive, present = alive[some], present[some]
        if not len(alive):
            break
        reached[alive] += np.unpackbits(present, axis=1, count=n)
    sizes = np.array(row["sizes"], np.int64)
    most = np.minimum(np.append(0, np.append(LEVELS[1:], LEVELS[-1] * 2) - 1)[:, None], sizes)[: reached.max(initial=0) + 1]
    parts = scoring.part(most, scoring.length_term(sizes))
    for first in range(0, n, TILE):
        tile = slice(first, first + TILE)
        yield first, queries.sums(parts[reached[:, tile], np.arange(n)[tile]] * scoring.weights[:, None])


def _promising(index: DataFrame, queries: Queries, scoring: Scoring, k: int, needed: np.ndarray | None) -> DataFrame:
    """Documents by their bounds: the ``k`` highest of each task for each query, or all that reach what is ``needed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k, np.int64)
        for batch in batches:
            for row in range(len(batch)):
                row = {c: batch.column(c)[row].as_py() for c in ("width", "ids", "sizes", "digests", "slices")}
                ids, digests = np.array(row["ids"], np.int64), np.array(row["digests"], np.int64)
                for first, bound in _bounds(row, queries, scoring):
                    which, at = np.nonzero(bound >= np.maximum(best.needed if needed is None else needed, 1)[:, None])
                    entries = which, bound[which, at], ids[at + first], digests[at + first]
                    if needed is None:
                        best.add(*entries)
                    else:
                        yield _hits(*entries)
        yield _hits(*best.entries)

    return index.where("width > 0").select("width", "ids", "sizes", "digests", "slices").mapInArrow(run, HITS)


def _hits(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "score", "id", "digest"])


def _score(docs: DataFrame, queries: Queries, scoring: Scoring, k: int) -> DataFrame:
    """Exact scores, the ``k`` highest for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k, np.int64)
        for batch in batches:
            ids = np.asarray(batch.column("id"), np.int64)
            for texts in slices(batch.column("text")):
                found = terms(texts)
                hit, word = queries.places(found.hash)
                parts = scoring.part(found.times[hit], scoring.length_term(found.sizes)[found.text[hit]]) * scoring.weights[word]
                for first in range(0, len(texts), TILE):
                    own = slice(*np.searchsorted(found.text[hit], [first, first + TILE]))
                    table = np.zeros((len(queries.words), min(TILE, len(texts) - first)), np.int64)
                    table[word[own], found.text[hit][own] - first] = parts[own]
                    score = queries.sums(table)
                    which, at = np.nonzero(score >= np.maximum(best.needed, 1)[:, None])
                    best.add(which, score[which, at], ids[texts.first + first + at])
        yield _hits(*best.entries)

    return top(docs.select("id", "text").mapInArrow(run, HITS), k, "query", "score", "id").select("query", "rank", "id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query's words best: ``query_id, rank, id, score``.

    Words are runs of digits, letters and characters outside ASCII, with A to Z
    lower-cased. A word counts more the fewer documents hold it and the more often
    it occurs in a document, less so in long ones. Only scores above 0 are listed,
    and equal ones by ascending id. Every document gets a bound, and every
    document whose bound reaches the ``k``-th best score is scored exactly.

    Null and empty texts match nothing and don't count as documents, nor do rows
    without an id. Repeated rows count and rank as documents of their own.
    Queries that share an id are one query. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "ranked-search")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest")).where("id is not null and text is not null")
    kind, results = queries.schema[query_id].dataType.simpleString(), None
    for block in read_queries(queries.select(query_id, query_text).collect(), QUERY_WORDS):
        found = _search(docs, block, k, scratch)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query bigint, query_id {kind}")
        part = found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")
        results = part if results is None else results.unionByName(part)
    return spark.createDataFrame([], f"query_id {kind}, rank int, id bigint, score bigint") if results is None else results


def _search(docs: DataFrame, queries: Queries, k: int, scratch: Scratch) -> DataFrame:
    index = build_index(docs, queries, scratch)
    scoring = _totals(index, queries)
    likely = scratch.keep(top(_promising(index, queries, scoring, k, None), k, "query", "score", "id").select("id", "digest").distinct())
    # At most k documents a query.
    first = _score(docs.join(F.broadcast(likely), ["id", "digest"], "left_semi"), queries, scoring, k)
    needed = np.zeros(len(queries.ids), np.int64)
    for row in first.where(F.col("rank") == k).collect():
        needed[row.query] = row.score
    # Of equal texts, no more than the k smallest ids can be listed.
    copies = Window.partitionBy("query", "digest").orderBy("id")
    open_ = _promising(index, queries, scoring, k, needed).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k)
    open_ = scratch.keep(open_.select("id", "digest").distinct())
    if open_.count() <= BROADCAST_DOCUMENTS:
        # Then the texts are scored where they are read, and not shuffled.
        open_ = F.broadcast(open_)
    return _score(docs.join(open_, ["id", "digest"], "left_semi"), queries, scoring, k)
