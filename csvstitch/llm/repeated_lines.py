"""Runs of lines that repeat across documents, found by winnowing.

A gram is the shortest run of lines from some line on that holds ``min_words``
words. A window is the shortest run that holds ``sure_words`` words. Each window
selects its gram with the smallest hash as a fingerprint, so two places that
share a run of ``sure_words`` words share a fingerprint, though only part of
the grams is kept. From each fingerprint the match is extended line by line
in both directions, as far as an earlier place in the corpus has the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvstitch.llm.storage import prepare

MASK = (1 << 64) - 1


def drop_repeated_lines(docs: DataFrame, min_words: int = 25, sure_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier run of lines; all columns stay.

    Places are in order of the id, then of the line. A run of at least
    ``sure_words`` words that occurred earlier always goes, one of fewer than
    ``min_words`` never goes on its own, and the first copy always stays. Lines
    are compared without the white space around them.

    Null and empty texts stay as they are, and so do rows without an id. Rows that
    repeat an id and its text count as one document. Different texts with the same
    id are documents of their own. A text of which nothing is left becomes empty.
    """
    runs = repeated_runs(docs, min_words, sure_words, id_col, text_col)
    own = runs.select(F.col("id").alias("__runs_id"), F.col("digest").alias("__runs_digest"), F.col("runs").alias("__runs"))
    joined = docs.join(own, (docs[id_col] == own["__runs_id"]) & (F.xxhash64(docs[text_col]) == own["__runs_digest"]), "left")
    text = F.when(F.col("__runs").isNull(), docs[text_col]).otherwise(_cut(docs[text_col], F.col("__runs")))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def repeated_runs(docs: DataFrame, min_words: int = 25, sure_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to delete of each text: ``id``, ``digest`` (the text's ``xxhash64``) and ``runs``, an array of (first, last) line numbers from 0."""
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), *(T.StructField(c, t) for c, t in (("digest", T.LongType()), ("hash", T.LongType()), ("first", T.IntegerType()), ("last", T.IntegerType())))])
    places = texts.mapInArrow(_fingerprinter(min_words, sure_words), schema)
    earliest = places.groupBy("hash").agg(F.min(F.struct("id", "digest", "first")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = places.join(earliest, "hash").where(F.struct("id", "digest", "first") > F.col("earliest"))
    return later.groupBy("id", "digest").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def _fingerprinter(min_words: int, sure_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, firsts, lasts = [], [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for value, first, last in fingerprints(text, min_words, sure_words):
                    rows.append(row)
                    hashes.append(value)
                    firsts.append(first)
                    lasts.append(last)
            own = [batch.column(k).take(pa.array(rows, pa.int32())) for k in range(2)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(hashes, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], ["id", "digest", "hash", "first", "last"])

    return read


def fingerprints(text: str, min_words: int, sure_words: int) -> Iterator[tuple[int, int, int]]:
    """Hash, first and last line of each fingerprint and of its extensions, without duplicates."""
    lines = [(k, len(line.split()), line) for k, line in enumerate(text.split("\n")) if line and not line.isspace()]
    sizes = [n for _, n, _ in lines]
    codes = [xxhash.xxh3_64_intdigest(line.strip()) for _, _, line in lines]

    def reach(words: int) -> list[int]:
        """For each line the last line of the shortest run from there with so many words."""
        out, last, held = [], -1, 0
        for first in range(len(lines)):
            while held < words and last + 1 < len(lines):
                last += 1
                held += sizes[last]
            out.append(last if held >= words else len(lines))
            held -= sizes[first]
        return out

    def code(first: int, last: int) -> int:
        value = 0
        for k in range(first, last + 1):
            value = (value * 0x9E3779B97F4A7C15 + codes[k] + 1) & MASK
            value ^= value >> 29
        return value

    gram_end, window_end = reach(min_words), reach(sure_words)
    grams = [code(k, end) if end < len(lines) else 0 for k, end in enumerate(gram_end)]
    chosen = set()
    for first, end in enumerate(window_end):
        if end < len(lines):
            inside = [k for k in range(first, end + 1) if gram_end[k] <= end]
            chosen.add(min(inside, key=lambda k: (grams[k], -k)))
    found = {}
    for first in chosen:
        last = gram_end[first]
        found[first, last] = grams[first]
        after, held = last + 1, 0
        while after < len(lines) and (held := held + sizes[after]) < sure_words:
            found[first, after] = code(first, after)
            after += 1
        before, held = first - 1, 0
        while before >= 0 and (held := held + sizes[before]) < sure_words:
            found[before, last] = code(before, last)
            before -= 1
    for (first, last), value in found.items():
        yield value - (1 << 64) if value >> 63 else value, lines[first][0], lines[last][0]


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        if text is not None and own:
            gone = {k for run in own for k in range(run["first"], run["last"] + 1)}
            text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
        out.append(text)
    return pa.array(out, pa.string())
