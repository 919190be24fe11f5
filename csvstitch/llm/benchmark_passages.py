"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Every run of ten benchmark words is a pattern. The search looks at one block of
three words at a time. A table tells how far the text can be skipped when a
block occurs in no pattern, or only early in one. Where nothing can be
skipped, the block's hash selects the patterns that end with it, and these
are compared with the text word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvstitch.llm.storage import prepare
from csvstitch.llm.words import ALPHANUMERIC, run_hash, slices, words

# Benchmark text that one search holds at a time; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8 << 20
FOUND = "struct<n_words: bigint, hit_words: array<int>, items: array<string>>"


class Patterns(NamedTuple):
    """All patterns of one length."""

    rows: np.ndarray  # one row of word hashes for each pattern, by their last block
    last_block: np.ndarray
    shift: np.ndarray
    block: int
    items: list[list[str]]


def passage_finder(benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> Callable[[Column | str], Column]:
    """A function that finds the benchmark's passages in a column of texts.

    It gives a struct: ``n_words``, ``hit_words`` (places of the words that lie in
    any occurrence of ``window`` consecutive words of an item) and ``items`` (ids
    of the items found). An item of fewer words counts as one passage; one
    without words or text is never found. Words consist of digits, letters
    a to z in either case, and all characters outside ASCII. An item without an
    id marks words but is not listed. A null text has no words.
    """
    spark = benchmark.sparkSession
    prepare(spark)
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    finders = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        finders.append(_finder(spark.sparkContext.broadcast(compile_patterns(part["id"].to_pylist(), part["text"], window))))

    def find(text: Column | str) -> Column:
        found = [finder(text) for finder in finders]
        if len(found) == 1:
            return found[0]
        union = lambda field: reduce(F.array_union, [f[field] for f in found]).alias(field)
        return F.struct(found[0]["n_words"].alias("n_words"), union("hit_words"), union("items"))

    return find


def _finder(patterns):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return find_passages(texts, patterns.value)

    return find


def compile_patterns(ids: list[str | None], texts: pa.Array, window: int, block: int = 3) -> list[Patterns]:
    """The search tables, one for each length of pattern."""
    by_length: dict[int, dict[bytes, set[str]]] = {}
    for part in slices(texts):
        found = words(part, ALPHANUMERIC)
        first = np.searchsorted(found.text, np.arange(len(part) + 1))
        for t in range(len(part)):
            own = found.hash[first[t] : first[t + 1]]
            length = min(window, len(own))
            for k in range(len(own) - length + 1 if length else 0):
                by_length.setdefault(length, {}).setdefault(own[k : k + length].tobytes(), set()).update(filter(None, [ids[part.first + t]]))
    out = []
    for length, patterns in by_length.items():
        rows = np.frombuffer(b"".join(patterns), np.uint64).reshape(-1, length)
        width = min(block, length)
        blocks = np.stack([run_hash(row, width) for row in rows])
        order = np.argsort(blocks[:, -1])
        names = [sorted(x) for x in patterns.values()]
        room = 1 << max(16, int(blocks.size * 16).bit_length())
        shift = np.full(room, length - width + 1, np.uint8 if length < 256 else np.uint16)
        for k in range(blocks.shape[1]):
            np.minimum.at(shift, (blocks[:, k] & np.uint64(room - 1)).astype(np.int64), blocks.shape[1] - 1 - k)
        out.append(Patterns(rows[order], blocks[order, -1], shift, width, [names[k] for k in order]))
    return out


def occurrences(patterns: Patterns, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last word and pattern of each occurrence; text ``t`` has the words from ``first[t]`` to ``first[t + 1]``.

    The search runs along many stretches of text at once. A stretch is as long
    as the largest skip, so most end after a single look at the table.
    """
    length, none = patterns.rows.shape[1], np.empty(0, np.int64)
    blocks = run_hash(hashes, patterns.block)
    step = length - patterns.block + 1
    counts = np.maximum(np.diff(first) - length + 1, 0)
    looks = -(-counts // step)
    if not looks.sum():
        return none, none
    text = np.repeat(np.arange(len(counts)), looks)
    place = np.arange(looks.sum()) - np.repeat(np.cumsum(looks) - looks, looks)
    at = first[text] + length - 1 + place * step
    stop = np.minimum(at + step, first[text + 1])
    ends = []
    while len(at):
        skip = patterns.shift[(blocks[at - patterns.block + 1] & np.uint64(len(patterns.shift) - 1)).astype(np.int64)]
        ends.append(at[skip == 0])
        at = at + np.maximum(skip, 1)
        more = at < stop
        at, stop = at[more], stop[more]
    ends = np.concatenate(ends)
    last = blocks[ends - patterns.block + 1]
    low, high = np.searchsorted(patterns.last_block, last, "left"), np.searchsorted(patterns.last_block, last, "right")
    n = high - low
    ends = np.repeat(ends, n)
    row = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    same = np.ones(len(ends), bool)
    for k in range(length):
        same &= hashes[ends - length + 1 + k] == patterns.rows[row, k]
    return ends[same], row[same]


def find_passages(texts: pa.Array, tables: list[Patterns]) -> pa.Array:
    n_words, hits, items = [], [], []
    for part in slices(texts):
        found = words(part, ALPHANUMERIC)
        first = np.searchsorted(found.text, np.arange(len(part) + 1))
        change = np.zeros(len(found.hash) + 1, np.int64)
        names: dict[int, set[str]] = {}
        for patterns in tables:
            ends, row = occurrences(patterns, found.hash, first)
            np.add.at(change, ends - patterns.rows.shape[1] + 1, 1)
            np.add.at(change, ends + 1, -1)
            for pair in np.unique(found.text[ends] * len(patterns.rows) + row):
                t, k = divmod(int(pair), len(patterns.rows))
                names.setdefault(t, set()).update(patterns.items[k])
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        text = found.text[hit]
        places, cuts = hit - first[text], np.searchsorted(text, np.arange(len(part) + 1))
        n_words.append(np.diff(first))
        hits += [places[cuts[t] : cuts[t + 1]] for t in range(len(part))]
        items += [sorted(names.get(t, ())) for t in range(len(part))]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
        ["n_words", "hit_words", "items"],
    )
