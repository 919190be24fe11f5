"""Token counts that follow edits without a new pass over the text.

A text is cut into short segments, and a tree holds the number of characters and
tokens in each part of them. An edit touches a few segments. Only these are encoded
again, with a neighbour where the edit reaches their border, and only the sums above
them change. Segments are cut between a character that is no white space and one
that is: no token spans such a place, whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from csvstitch.llm.packing import encoder
from csvstitch.llm.storage import prepare

SEGMENT_CHARS = 256
TREE = "struct<chars: array<int>, tokens: array<int>>"


class TokenTree:
    """Characters and tokens of each segment, with their sums in a binary tree (root at 1)."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(len(chars) - 1, 0).bit_length()
        self.n = len(chars)
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + len(chars)] = np.stack([chars, tokens], 1) if chars else 0
        for k in range(self.leaves - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        cuts = segment_cuts(text)
        return cls([b - a for a, b in zip(cuts, cuts[1:], strict=False)], [count(text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, char: int) -> tuple[int, int]:
        """The segment that holds a character, and where the segment starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def set(self, segment: int, chars: int, tokens: int) -> None:
        node = segment + self.leaves
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded again."""
        first, low = self.find(max(start - 1, 0))
        last, high = self.find(max(end, start))
        high += int(self.sums[last + self.leaves, 0])
        edited = text[:start] + new + text[end:]
        grown = len(edited) - len(text)
        while low > 0 and not is_cut(edited, low):
            first, low = self.find(low - 1)
        while high < len(text) and not is_cut(edited, high + grown):
            last, high = self.find(high)
            high += int(self.sums[last + self.leaves, 0])
        part = edited[low : high + grown]
        cuts = segment_cuts(part)
        # The segments keep their number: what is too much goes to the last one.
        room = last - first + 1
        cuts = cuts[:room] + [len(part)] if len(cuts) > room + 1 else cuts
        for k in range(room):
            piece = part[cuts[k] : cuts[k + 1]] if k + 1 < len(cuts) else ""
            self.set(first + k, len(piece), count(piece) if piece else 0)
        return edited, len(part)


def is_cut(text: str, at: int) -> bool:
    return at <= 0 or at >= len(text) or (not text[at - 1].isspace() and text[at].isspace())


def segment_cuts(text: str) -> list[int]:
    """Borders of segments of about ``SEGMENT_CHARS`` characters, the ends included."""
    cuts = [0]
    while (at := cuts[-1] + SEGMENT_CHARS) < len(text):
        while at < len(text) and not is_cut(text, at):
            at += 1
        cuts.append(at)
    return cuts if cuts[-1] == len(text) else [*cuts, len(text)]


def token_counter(spark: SparkSession, ranks: bytes) -> tuple[Callable[[Column | str], Column], Callable[..., Column]]:
    """Two functions of columns: one builds the trees of texts, one applies edits to them.

    ``build(text)`` gives the segments' ``chars`` and ``tokens``; keep them with the document.
    ``apply(text, tree, edits)`` takes edits as an array of ``start``, ``end`` and ``new``, in
    characters of the old text and without overlaps, and gives the edited ``text``, its
    ``tree``, ``n_tokens`` and ``encoded_chars``. Null and empty texts have no tokens,
    and null edits are none. Special tokens in a text count as plain text.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(ranks)
    ready: list = []

    def count(text: str) -> int:
        if not ready:
            ready.append(encoder(shared.value, special=False))
        return len(ready[0](text))

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        return _trees([TokenTree.of(text or "", count) for text in texts.to_pylist()])

    @F.arrow_udf(f"struct<text: string, tree: {TREE}, n_tokens: bigint, encoded_chars: bigint>")
    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        out, after, encoded = [], [], []
        for text, tree, own in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist(), strict=True):
            held, touched = TokenTree(tree["chars"], tree["tokens"]), 0
            # From the end on, so that earlier places keep their numbers.
            for e in sorted(own or (), key=lambda e: e["start"], reverse=True):
                text, n = held.edit(text or "", e["start"], e["end"], e["new"], count)
                touched += n
            out.append(held)
            after.append(text)
            encoded.append(touched)
        return pa.StructArray.from_arrays(
            [pa.array(after, pa.string()), _trees(out), pa.array([t.tokens for t in out], pa.int64()), pa.array(encoded, pa.int64())], ["text", "tree", "n_tokens", "encoded_chars"]
        )

    return build, apply


def _trees(trees: list[TokenTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.sums[t.leaves : t.leaves + t.n, k].astype(np.int32) for t in trees], kind) for k in range(2)], ["chars", "tokens"])
