"""Near-duplicate groups by a chosen-path set similarity join.

A text is the set of its runs of five words. In each of many independent
trees a text follows a path of min-wise tokens: at every branching a fresh
hash function picks the text's smallest token, and texts that pick the same
one go on together. Similar texts pick the same token with a probability equal
to their similarity, so they tend to end in one node. Branching stops as
soon as a node is small; then all its texts are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvstitch.llm.components import components
from csvstitch.llm.storage import Scratch, prepare
from csvstitch.llm.words import mix, shingle_sets, slices

FIRST_DEPTH, DEPTHS = 3, 3
# Texts that are compared with each other at once, and texts of a crowded node that every part of it sees.
NODE_TEXTS, PIVOTS = 256, 24


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    trees: int = 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group the texts whose sets of word runs have a similarity of at least ``percent``.

    Returns ``id_col``, ``n_shingles``, ``component_id`` and ``kept``, one row per
    input row. ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the row that has it. Links hold only after a comparison of
    full sets; a pair at the threshold itself is missed with a probability of
    ``(1 - s ** 5) ** trees`` at most, about 8 in 10,000 for s = 0.8 and 18 trees.

    Null, empty and blank texts have no set, link with nothing and are kept.
    Rows that repeat an id count as one document. A row without an id is kept
    and links nothing. Only the two named columns are read.
    """
    spark = docs.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType

    sketch_type = T.StructType(
        [T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()), T.StructField("paths", T.ArrayType(T.ArrayType(T.LongType())))]
    )
    sketches = scratch.keep(docs.mapInArrow(_sketcher(shingle_words, trees), sketch_type))
    full = sketches.where("n_shingles > 0")
    # Equal sets need no comparison: their smallest id stands for all of them.
    classes = scratch.keep(full.where("id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("class_id")))
    chosen = full.join(classes, ["set_a", "set_b"]).where("id = class_id").select("id", "n_shingles", "paths").dropDuplicates(["id", "n_shingles"])

    nodes, crowded = _branch(chosen, scratch)
    links = scratch.keep(_compare(_cells(nodes, crowded), docs, percent, shingle_words))
    groups = components(links, scratch)
    if crowded is not None:
        rest = _unsettled(crowded, groups, scratch)
        if rest is not None:
            links = links.unionByName(scratch.keep(_compare(rest, docs, percent, shingle_words)))
            groups = components(links, scratch)

    named = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select("set_a", "set_b", F.coalesce("component", "class_id").alias("component_id"))
    grouped = full.join(named, ["set_a", "set_b"], "left").select("id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def _sketcher(shingle_words: int, trees: int):
    """Per text: size and hash of its set, and for each tree the nodes on its path."""
    functions = np.random.default_rng(23).integers(0, 2**62, trees * (FIRST_DEPTH + DEPTHS - 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                tokens, first = shingle_sets(texts, shingle_words)
                sizes = np.diff(first)
                own = np.flatnonzero(sizes)
                sums, paths = np.zeros((2, len(texts)), np.uint64), [None] * len(texts)
                if len(own):
                    starts = first[own]
                    for k in range(2):
                        sums[k, own] = np.add.reduceat(mix(tokens + np.uint64(k + 1)), starts)
                    least = np.stack([np.minimum.reduceat(tokens * f, starts) for f in functions]).reshape(trees, -1, len(own))
                    node = np.broadcast_to(np.arange(1, trees + 1, dtype=np.uint64)[:, None], (trees, len(own)))
                    levels = []
                    for k in range(least.shape[1]):
                        node = mix(node * np.uint64(0x9E3779B97F4A7C15) + least[:, k])
                        levels.append(node.view(np.int64))
                    found = np.stack(levels[FIRST_DEPTH - 1 :], -1).transpose(1, 0, 2)
                    for k, t in enumerate(own):
                        paths[t] = found[k].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(paths, pa.list_(pa.list_(pa.int64())))],
                    ["id", "n_shingles", "set_a", "set_b", "paths"],
                )

    return sketch


def _branch(chosen: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame | None]:
    """Branch until nodes are small. Returns the texts of small nodes, and of nodes still crowded at full depth."""
    rows, small = chosen.select("id", F.explode("paths").alias("path")), []
    for depth in range(DEPTHS):
        rows = rows.withColumn("node", F.col("path")[depth])
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
        rows = scratch.keep(rows.join(sizes, "node"))
        small.append(rows.where(F.col("n") <= NODE_TEXTS).select("node", "id", "n", "members"))
        rows = rows.where(F.col("n") > NODE_TEXTS).select("id", "path", "node", "n")
        if rows.isEmpty():
            rows = None
            break
        if depth < DEPTHS - 1:
            rows = rows.select("id", "path")
    nodes = reduce(DataFrame.unionByName, small)
    # Trees often agree on a group; one node for each set of members is enough.
    first = nodes.groupBy("n", "members").agg(F.min("node").alias("node"))
    return nodes.join(first, ["n", "members", "node"], "left_semi").select("node", "id"), rows


def _cells(nodes: DataFrame, crowded: DataFrame | None) -> DataFrame:
    """Groups of bounded size whose texts are all compared with each other.

    A small node is one cell. A crowded node is dealt out to several, and a few
    pivots go to each of them, so that what links to a pivot is joined up
    without a comparison of everything with everything.
    """
    cells = nodes.select(F.col("node").alias("cell"), "id")
    if crowded is None:
        return cells
    parts = F.ceil(F.col("n") / NODE_TEXTS)
    own = F.array(F.pmod(F.xxhash64("id", "node"), parts))
    is_pivot = F.pmod(F.xxhash64("node", "id", F.lit("pivot")), F.col("n")) < PIVOTS
    spread = crowded.withColumn("part", F.explode(F.when(is_pivot, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(own)))
    return cells.unionByName(spread.select(F.xxhash64("node", "part").alias("cell"), "id"))


def _unsettled(crowded: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Cells for the pairs of crowded nodes that the pivots left open; None if there are none.

    Texts already in one group need no further links. What is left are the texts
    outside a node's largest group: each meets every text of the node.
    """
    rows = crowded.join(groups, "id", "left").select("id", "node", "n", F.coalesce("component", "id").alias("component"))
    largest = rows.groupBy("node", "component").count().groupBy("node").agg(F.max_by("component", "count").alias("largest"), (F.sum("count") - F.max("count")).alias("outside"))
    rows = scratch.keep(rows.join(largest.where("outside > 0"), "node"))
    if rows.isEmpty():
        return None
    half = NODE_TEXTS // 2
    here, there = F.ceil(F.col("outside") / half), F.ceil(F.col("n") / half)
    every = lambda parts: F.sequence(F.lit(0).cast("long"), parts - 1)
    place = lambda parts: F.pmod(F.xxhash64("id", "node"), parts)
    outside = rows.where("component <> largest").select("id", "node", place(here).alias("a"), F.explode(every(there)).alias("b"))
    inside = rows.select("id", "node", F.explode(every(here)).alias("a"), place(there).alias("b"))
    return outside.unionByName(inside).select(F.xxhash64("node", "a", "b").alias("cell"), "id").distinct()


def _compare(cells: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links between texts of a cell, just enough to join up each group in it."""
    id_type = docs.schema["id"].dataType
    wanted = docs.join(cells.select("id").distinct(), "id", "left_semi")
    sets = wanted.mapInArrow(_set_reader(shingle_words), T.StructType([T.StructField("id", id_type), T.StructField("tokens", T.BinaryType())]))
    grouped = cells.join(sets, "id").repartition("cell").sortWithinPartitions("cell")
    return grouped.select("cell", "id", "tokens").mapInArrow(_comparer(percent), T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))


# A token of a full set travels as six bytes: two sets of 10,000 differ by chance once in a million pairs.
TOKEN_BYTES = 6


def _set_reader(shingle_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                tokens, first = shingle_sets(texts, shingle_words)
                packed = tokens.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES]
                sets = [packed[first[t] : first[t + 1]].tobytes() for t in range(len(texts))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(sets, pa.binary())], ["id", "tokens"])

    return read


def _comparer(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if pairs := joined(sets, percent):
                yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in side], id_type) for side in zip(*pairs, strict=True)], ["a", "b"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, one, tokens in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if key != cell:
                    yield from links()
                    cell, ids, sets = key, [], []
                ids.append(one)
                sets.append(tokens)
        yield from links()

    return compare


def joined(sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs (first, other) that join up all sets linked by a similarity of at least ``percent``."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) // TOKEN_BYTES for s in sets])
    wide = np.zeros((sizes.sum(), 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, TOKEN_BYTES)
    tokens, owner = wide.view(np.uint64)[:, 0], np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])[: len(tokens)]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    if not len(owner):
        return []
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for at in range(0, int(column[-1]) + 1, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    pairs, open_ = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not open_[start]:
            continue
        open_[start], edge = False, [start]
        while len(edge):
            reached = np.flatnonzero(linked[edge].any(0) & open_)
            open_[reached] = False
            pairs += [(start, int(k)) for k in reached]
            edge = reached
    return pairs
