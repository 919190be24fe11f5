"""The trie of what conversations have in common, built in ranges.

Conversations are sorted by their turns and cut into ranges. The task of a
range numbers the distinct turns, builds a ternary search tree over those
numbers and sums up its subtrees. Only nodes on a range's first and last path
can also lie in a neighbouring range; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvstitch.llm.storage import Scratch

# Turns in a range, about; one task keeps a range in memory.
RANGE_TURNS = 200_000
# Conversation ids written to one row for a node that several ranges share.
IDS_PER_PIECE = 50_000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
PART = NODE + ", key binary, parent_key binary, chars bigint, ends string"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as digests and lengths: ``conv_id, path, chars``.

    ``turns`` has ``conv_id, turn, role, text``. A null turn number comes first, and
    equal ones are ordered by their digests. A null role or text is an empty one.
    Rows without a conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).cast("bigint").alias("chars")).alias("t"))
    told = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    # array_sort puts null elements last, but null fields first.
    return told.select("conv_id", F.col("t.digest").alias("path"), F.col("t.chars").alias("chars"))


def branch(told: DataFrame, base: Column, shared: Column) -> DataFrame:
    """Each conversation with its first ``shared`` turns replaced by those of conversation ``base``.

    A base with fewer turns gives all it has, and a missing one none.
    """
    own = told.select("conv_id", "path", "chars", base.alias("base"), shared.cast("int").alias("shared"))
    bases = told.join(own.select(F.col("base").alias("conv_id")).distinct(), "conv_id", "left_semi")
    most = own.agg(F.max("shared")).first()[0] or 0
    bases = bases.select(F.col("conv_id").alias("base"), *[F.slice(c, 1, most).alias(f"base_{c}") for c in ("path", "chars")])
    part = lambda c: F.concat(
        F.slice(F.coalesce(f"base_{c}", F.array().cast(told.schema[c].dataType)), F.lit(1), F.col("shared")),
        F.slice(c, F.col("shared") + 1, F.greatest(F.size(c), F.lit(1))),
    ).alias(c)
    return own.join(bases, "base", "left").select("conv_id", part("path"), part("chars"))


class RangeTrie:
    """A ternary search tree over the turns of sorted conversations; node 0 is the root, which has no turn.

    ``turn`` holds a node's turn number, ``less`` and ``more`` lead to its siblings
    with smaller and larger ones, and ``down`` leads to its children.
    """

    def __init__(self):
        self.turn, self.less, self.more, self.down, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]
        self.chars, self.members, self.least, self.ends = [0], [0], [None], [[]]

    def child(self, node: int, turn: int, chars: int) -> int:
        """The child with this turn, new if there is none."""
        link, at = self.down, node
        while link[at]:
            at = link[at]
            if turn == self.turn[at]:
                return at
            link = self.less if turn < self.turn[at] else self.more
        new = link[at] = len(self.turn)
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.down, 0), (self.parent, node), (self.depth, self.depth[node] + 1), (self.chars, chars), (self.members, 0), (self.least, None), (self.ends, [])):
            column.append(value)
        return new

    def insert(self, path: list[int], chars: list[int], ids: list[int]) -> list[int]:
        """Add equal conversations with ascending ``ids``; returns their nodes."""
        nodes = [0]
        for turn, size in zip(path, chars):
            nodes.append(self.child(nodes[-1], turn, size))
        for node in nodes:
            self.members[node] += len(ids)
            self.least[node] = ids[0] if self.least[node] is None else min(self.least[node], ids[0])
        self.ends[nodes[-1]] = ids
        return nodes


def build_range(paths: list[tuple[list[bytes], list[int], list[int]]]) -> tuple[RangeTrie, dict[int, bytes]]:
    """The trie of distinct, sorted conversations, and a key for each node that other ranges may share."""
    number = {digest: k for k, digest in enumerate(sorted({d for path, _, _ in paths for d in path}))}
    trie, edge = RangeTrie(), {0: b""}
    # The middle one first, then those of each half, so that siblings form balanced trees.
    todo = deque([(0, len(paths))])
    while todo:
        first, end = todo.popleft()
        if first < end:
            middle = (first + end) // 2
            path, chars, ids = paths[middle]
            nodes = trie.insert([number[d] for d in path], chars, ids)
            if middle in (0, len(paths) - 1):
                for node, up, digest in zip(nodes[1:], nodes, path):
                    edge[node] = hashlib.md5(edge[up] + digest).digest()
            todo += [(first, middle), (middle + 1, end)]
    return trie, edge


def _summed(trie: RangeTrie, edge: dict[int, bytes]) -> Iterator[dict]:
    """Rows of :data:`PART`; a shared node's sums leave out its shared children."""
    n = len(trie.turn)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    # A node comes after its parent, so going backwards every subtree is complete when its top is reached.
    for node in range(n - 1, -1, -1):
        shared, up = node in edge, trie.parent[node]
        if not shared:
            leaves[node] = leaves[node] or 1
            saved[node] += (trie.members[node] - 1) * trie.chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(n):
        up, ids = trie.parent[node], trie.ends[node]
        row = {"conv_id": trie.least[node], "depth": trie.depth[node], "n_convs": trie.members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node], "chars": trie.chars[node]}
        if node:
            row |= {"parent_key": edge[up]} if up in edge else {"parent_conv_id": trie.least[up]}
        if node not in edge:
            yield row | {"ends_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()}
            continue
        yield row | {"key": edge[node]}
        for k in range(0, len(ids), IDS_PER_PIECE):
            piece = ids[k : k + IDS_PER_PIECE]
            yield {"key": edge[node], "conv_id": piece[0], "ends": ",".join(map(str, piece))}


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths: list[tuple[list[bytes], list[int], list[int]]] = []
    for batch in batches:
        for conv, path, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "chars"))):
            if paths and paths[-1][0] == path:
                paths[-1][2].append(conv)
            else:
                paths.append((path, chars, [conv]))
    if paths:
        yield from _batches(_summed(*build_range(paths)), PART_SCHEMA)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
PART_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in PART.split(", "))])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node, of its ids in order, which arrive in pieces."""
    key, digest = None, None
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        for own, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                digest.update(b"," + piece.encode())
            else:
                if digest:
                    yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}], schema)
                key, digest = own, hashlib.sha256(piece.encode())
    if digest:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}], schema)


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each shared node, then sum up the trie that these nodes form, from the deepest to the root."""
    nodes: dict[bytes, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if (node := nodes.setdefault(row["key"], row)) is not row:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += row[c]
    for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        if node["depth"]:
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            up = nodes[node["parent_key"]]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = up["conv_id"]
    yield from _batches(iter(nodes.values()), PART_SCHEMA)


def prefix_trie(told: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``told`` (``conv_id, path, chars``).

    A node stands for the first ``depth`` turns of its members, the root for none.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent,
    ``n_convs`` the members and ``n_children`` the children. Over the whole subtree,
    ``n_leaves`` counts nodes without children and ``saved_tokens`` the characters
    that need not be processed again if each beginning is processed once.
    ``ends_sha256`` is a digest of the members that end at the node.

    An empty table gives an empty result. Conversations without turns end at the
    root. Equal conversations share all their nodes. Conversation ids must be unique.
    """
    scratch = Scratch(told.sparkSession, "prefix-trie")
    told = scratch.keep(told.select("conv_id", "path", "chars"))
    size = told.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ranges = max(-(-size // RANGE_TURNS), int(told.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["path", "conv_id"]
    parts = scratch.keep(told.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(_range_nodes, PART))
    shared = parts.where("key is not null")
    # A digest takes its input in order, so one task reads all ids that end at a node, a piece at a time.
    ends = shared.where("ends is not null").repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    # There are at most two paths for each range.
    merged = scratch.keep(shared.where("ends is null").coalesce(1).mapInArrow(_merge_shared, PART))
    columns = [field.split()[0] for field in NODE.split(", ")]
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    tops = merged.drop("ends_sha256").join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    own = parts.where("key is null")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    hung = own.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return own.where("parent_key is null").select(columns).unionByName(hung.select(columns)).unionByName(tops.select(columns))
