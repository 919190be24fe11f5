"""Training sequences packed by a vector bin-packing heuristic.

A sequence has three limits at once: tokens, segments, and tokens that bear loss.
Each task fills one sequence at a time from a pool of pending pieces. Of those
that fit, it takes the piece whose needs point the most in the direction of the
room that is left, by dot product. Where no whole piece fits, it cuts one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvstitch.llm.storage import prepare

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space, as the vocabulary's pattern sees it, in runs that the pattern search cannot take whole.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")
# Pieces among which a task chooses.
POOL = 512


def encoder(ranks: bytes, special: bool = True) -> Callable[[str], np.ndarray]:
    """Token ids of a text, from the contents of a byte-level vocabulary file of ranks.

    With ``special`` the end-of-text mark in a text is one token, else it is plain text.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def part(text: str) -> list[int]:
        return encoding.encode(text, allowed_special="all") if special and END_OF_TEXT in text else encoding.encode_ordinary(text)

    def encode(text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # A run is encoded by itself, but for its last character if a word follows.
            end = run.end() - (run.end() < len(text))
            ids += part(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
            at = end
        return np.array(ids + part(text[at:]), np.uint32)

    return encode


def pack(
    docs: DataFrame,
    ranks: bytes,
    max_tokens: int = 1024,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Pack all texts into sequences; every token lies in exactly one piece.

    Returns a row per piece: ``id_col``, ``start`` (tokens of its text before it),
    ``length``, ``ids`` (its tokens, as little-endian 32-bit numbers), ``doc_tokens``,
    ``loss_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).

    A text is encoded and ends with ``end_id``. The tokens of ``prompt_col``, if given,
    come first and bear no loss. Null counts as empty, so such a row still
    gives one token. Repeated rows are packed once each. Only the named columns
    are read. A task's last sequence may stay short.
    """
    prepare(docs.sparkSession)
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(prompt.cast("string"), F.lit("")).alias("prompt"))
    fields = [("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("loss_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *(T.StructField(*f) for f in fields)])
    limits = np.array([max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens])
    if limits.min() < 1:
        raise ValueError("every limit must be at least 1")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text, prompt in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                free = encode(prompt) if prompt else np.empty(0, np.uint32)
                packer.add(key, np.concatenate([free, encode(text), np.array([end_id], np.uint32)]), len(free))
            yield packer.batch(id_type)
        packer.finish()
        if packer.rows:
            yield packer.batch(id_type)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


class Packer:
    """Fills the sequences of one task."""

    def __init__(self, limits: np.ndarray, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.pieces: list[tuple] = []  # id, all tokens, tokens without loss, start, end
        self.needs = np.zeros((2 * POOL, 3), np.int64)
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray, free: int) -> None:
        start = 0
        while start < len(ids):
            end = self._cut(start, len(ids), free, self.limits)
            piece = (key, ids, free, start, end)
            if end - start == self.limits[0]:
                self._write([piece])
            else:
                self._hold(piece)
            start = end
        while len(self.pieces) >= POOL:
            self._fill()

    def finish(self) -> None:
        while self.pieces:
            self._fill()

    def batch(self, id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 8
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"])

    @staticmethod
    def _cut(start: int, stop: int, free: int, room: np.ndarray) -> int:
        """The furthest end of a piece from ``start`` that fits the room."""
        return int(min(stop, start + room[0], max(start, free) + room[2]))

    @staticmethod
    def _needs(piece: tuple) -> tuple[int, int, int]:
        _, _, free, start, end = piece
        return end - start, 1, max(0, end - max(start, free))

    def _hold(self, piece: tuple) -> None:
        if len(self.pieces) == len(self.needs):
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.pieces)] = self._needs(piece)
        self.pieces.append(piece)

    def _take(self, k: int) -> tuple:
        piece, last = self.pieces[k], self.pieces.pop()
        if k < len(self.pieces):
            self.pieces[k] = last
            self.needs[k] = self.needs[len(self.pieces)]
        return piece

    def _fill(self) -> None:
        room, chosen = self.limits.copy(), []
        while self.pieces and room[0] > 0 and room[1] > 0:
            needs = self.needs[: len(self.pieces)]
            fits = (needs <= room).all(1)
            if fits.any():
                # Each limit counts alike, whatever its unit.
                match = np.where(fits, (needs / self.limits) @ (room / self.limits), -1)
                piece = self._take(int(match.argmax()))
            else:
                key, ids, free, start, end = self._take(int(needs[:, 0].argmax()))
                cut = self._cut(start, end, free, room)
                self._hold((key, ids, free, cut if cut > start else start, end))
                if cut == start:
                    break
                piece = (key, ids, free, start, cut)
            chosen.append(piece)
            room = room - self._needs(piece)
        self._write(chosen)

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            key, ids, _, start, end = piece
            self.rows.append((key, start, end - start, ids[start:end].tobytes(), len(ids), self._needs(piece)[2], self.sequence, offset))
            offset += end - start
        self.sequence += 1
