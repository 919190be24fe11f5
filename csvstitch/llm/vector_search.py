"""Nearest vectors by one-bit codes of randomly rotated vectors.

Every vector is turned by the same random rotation, and only the sign of each
of its coordinates is kept, with one number that says how well the signs fit
the vector. From the signs and that number follows an estimate of its cosine
with a query, together with a bound on the estimate's error. Only vectors whose
upper bound reaches a query's best results so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvstitch.llm.best import Best, top
from csvstitch.llm.storage import Scratch

# Bits for each coordinate of a rotated query.
QUERY_BITS = 6
# Standard errors that the bound on an estimate allows for.
CONFIDENCE = 3.0
# Queries that go to the tasks at once, in bytes of their vectors.
QUERY_BYTES = 8 << 20
# Queries and vectors that are compared at once, and pairs whose exact cosine is computed at once.
TILE_QUERIES, TILE_VECTORS, TILE_PAIRS = 128, 4096, 1 << 16


@lru_cache(4)
def rotation(dims: int) -> np.ndarray:
    """A random rotation of ``dims`` coordinates into the next multiple of 64."""
    width = -(-dims // 64) * 64
    turned, _ = np.linalg.qr(np.random.default_rng(dims).standard_normal((width, width)))
    return turned[:dims]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of each rotated vector as 64-bit words, and the cosine between the vector and its signs."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    codes = np.packbits(turned > 0, axis=1).view(np.uint64)
    return codes, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


class Queries:
    """Vectors of one length, ready to be compared with codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.length = ids, vectors, np.linalg.norm(vectors, axis=1)
        turned = vectors / self.length[:, None] @ rotation(vectors.shape[1])
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-12) / (2**QUERY_BITS - 1)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        rounded = self.low[:, None] + level * self.step[:, None]
        self.total, self.lost = rounded.sum(axis=1), np.linalg.norm(turned - rounded, axis=1)
        self.planes = [np.packbits(level >> bit & 1, axis=1).view(np.uint64) for bit in range(QUERY_BITS)]

    def estimate(self, rows: slice, codes: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of some queries with coded vectors, and how far each may be off."""
        width = codes.shape[1] * 64
        dot = np.zeros((len(self.ids[rows]), len(codes)), np.float32)
        for bit, plane in enumerate(self.planes):
            shared = np.zeros(dot.shape, np.uint16)
            for word in range(codes.shape[1]):
                shared += np.bitwise_count(plane[rows, word, None] & codes[None, :, word])
            dot += shared * np.float32(2**bit)
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        dot = self.low[rows, None] * ones + self.step[rows, None] * dot
        guess = (2 * dot - self.total[rows, None]) / np.sqrt(width) / fit
        off = np.sqrt(np.maximum(1 - fit**2, 0)) * CONFIDENCE / np.sqrt(width - 1)
        return guess, (off + self.lost[rows, None]) / fit + 1e-6


def first_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that ``k`` equal vectors with smaller ids precede; they cannot be among the ``k`` nearest."""
    order = np.argsort(ids, kind="stable")
    whole = np.ascontiguousarray(vectors[order]).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    _, group = np.unique(whole, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    rank = np.arange(len(group)) - np.searchsorted(group[by_group], group[by_group])
    return order[by_group[rank < k]]


def compare(queries: Queries, best: Best, numbers: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fit: np.ndarray) -> None:
    """Offer each query's list the vectors that its error bounds don't rule out."""
    length = np.linalg.norm(vectors, axis=1)
    for q in range(0, len(queries.ids), TILE_QUERIES):
        rows = slice(q, q + TILE_QUERIES)
        for v in range(0, len(ids), TILE_VECTORS):
            part = slice(v, v + TILE_VECTORS)
            guess, off = queries.estimate(rows, codes[part], fit[part])
            needed = best.needed[numbers[rows]]
            if guess.shape[1] > best.k:
                # One more than the list holds, since the query itself may be among them.
                needed = np.maximum(needed, -np.partition(off - guess, best.k, axis=1)[:, best.k])
            near, found = np.nonzero(guess + off >= needed[:, None])
            near, found = near + q, found + v
            other = queries.ids[near] != ids[found]
            near, found = near[other], found[other]
            for p in range(0, len(near), TILE_PAIRS):
                a, b = near[p : p + TILE_PAIRS], found[p : p + TILE_PAIRS]
                cosine = (queries.vectors[a] * vectors[b]).sum(axis=1) / (queries.length[a] * length[b])
                best.add(numbers[a], cosine, ids[b])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch, for each number of coordinates."""
    column = batch.column("vector")
    places, flat = np.asarray(column.offsets), np.asarray(column.values, np.float64)
    sizes = np.diff(places)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[places[rows][:, None] + np.arange(size)]


def build_index(vectors: DataFrame, scratch: Scratch, id_col: str, vector_col: str) -> DataFrame:
    """Every usable vector with its code: ``id, vector, code, fit``, one row for each id."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in _by_size(batch):
                codes, fit = encode(own)
                part = batch.take(pa.array(rows))
                binary = pa.array([code.tobytes() for code in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), binary, pa.array(fit)], ["id", "vector", "code", "fit"])

    return scratch.keep(rows.mapInArrow(coded, "id bigint, vector array<double>, code binary, fit double"))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of the largest cosine with each query: ``query_id, rank, id, score``.

    ``queries`` is a condition that picks the queries among the rows; each is
    compared with every other row. Ties go to the smaller id. Scores are exact.
    A true neighbour is missed only if its estimate is off by more than three
    standard errors.

    Vectors that are null, empty or zero, or hold a null or a number that is not
    finite, take no part, nor do rows without an id. Repeated rows count once, and
    an id with several vectors has the least of them. Only vectors of the same
    number of coordinates are compared. An empty table gives an empty result.
    Queries go to the tasks in blocks of 8 MB, each compared with the whole index.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    index = build_index(vectors, scratch, id_col, vector_col)
    asked = index.join(vectors.where(queries).select(F.col(id_col).cast("bigint").alias("id")), "id", "left_semi").select("id", "vector")
    asked = scratch.keep(asked)
    size = asked.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    blocks = max(1, -(-size // QUERY_BYTES))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    found = [_search(index, asked.where(block == b), k) for b in range(blocks)]
    return reduce(DataFrame.unionByName, [scratch.keep(part) for part in found] if blocks > 1 else found)


def _search(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """One block of queries against the whole index."""
    table = asked.toArrow().combine_chunks()
    ids = np.asarray(table["id"], np.int64)
    groups = [(rows, Queries(ids[rows], own)) for batch in table.to_batches() for rows, own in _by_size(batch)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k, np.float64)
        for batch in batches:
            own_ids, fit = np.asarray(batch.column("id"), np.int64), np.asarray(batch.column("fit"))
            codes = batch.column("code").to_pylist()
            for rows, own in _by_size(batch):
                rows_kept = first_copies(own_ids[rows], own, k + 1)
                rows, own = rows[rows_kept], own[rows_kept]
                code = np.frombuffer(b"".join(codes[r] for r in rows), np.uint64).reshape(len(rows), -1)
                for numbers, queries in groups:
                    if queries.vectors.shape[1] == own.shape[1]:
                        compare(queries, best, numbers, own_ids[rows], own, code, fit[rows])
        which, score, near, _ = best.entries
        yield pa.RecordBatch.from_arrays([pa.array(ids[which]), pa.array(near), pa.array(score)], ["query_id", "id", "score"])

    rows = index.mapInArrow(run, "query_id bigint, id bigint, score double")
    return top(rows, k, "query_id", "score", "id").select("query_id", "rank", "id", "score")
