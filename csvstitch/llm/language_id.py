"""Language of a text by rank-order profiles.

A profile lists the most frequent three-byte pieces of words, in order. A text
gets the language whose profile differs least from its own: each piece adds the
number of places by which its ranks differ, or the most there is if the
language's profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from csvstitch.llm.storage import prepare
from csvstitch.llm.words import Texts, slices

RANKS = 300
UNKNOWN = "und"
_BYTES = np.arange(256)
LETTERS = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """For each language its most frequent pieces, most frequent first.

    Counts cover every row of ``docs`` that has a text and a language. Each task adds up
    its own counts before they are shuffled.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                for part in slices(pc.utf8_lower(batch.column(1).filter(pc.equal(batch.column(0), lang)))):
                    grams, n = np.unique(pieces(part)[1], return_counts=True)
                    old = totals.get(lang, np.zeros((2, 0), np.int64))
                    every, place = np.unique(np.concatenate([old[0], grams]), return_inverse=True)
                    totals[lang] = np.stack([every, np.bincount(place, np.concatenate([old[1], n])).astype(np.int64)])
        for lang, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RANKS).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
    return {row["lang"]: np.array([g["gram"] for g in row["grams"]]) for row in best.toLocalIterator()}


def pieces(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of each run of three bytes in lower-cased words, with a space before and after each word."""
    inside = LETTERS[part.data]
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    after = np.zeros(len(inside), bool)
    after[1:] = inside[:-1] & ~inside[1:]
    # One space follows each word, and the space that follows one word precedes the next.
    kept = inside | after
    data, text = np.where(inside, part.data, 32)[kept].astype(np.int64), text[kept]
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    whole = text[2:] == text[:-2]
    return text[:-2][whole], (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[whole]


def distances(part: Texts, profiles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Out-of-place distance of each text to each profile, and the largest possible one."""
    text, gram = pieces(part)
    keys = text << 24 | gram
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    n = np.diff(np.append(first, len(keys)))
    text, gram = keys[first] >> 24, keys[first] & 0xFFFFFF
    order = np.lexsort((gram, -n, text))
    text, gram = text[order], gram[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    top = rank < RANKS
    text, gram, rank = text[top], gram[top], rank[top]
    out = np.zeros((len(profiles), len(part)))
    for k, profile in enumerate(profiles):
        by_gram = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile[by_gram], gram), len(profile) - 1)
        other = by_gram[at]
        out[k] = np.bincount(text, np.where(profile[other] == gram, np.abs(other - rank), RANKS), len(part))
    return out, np.bincount(text, minlength=len(part)) * RANKS


def language_detector(profiles: dict[str, np.ndarray]):
    """A function from a text column to a struct ``lang_pred``, ``score``.

    The score is 1 for a text with the language's own profile and 0 for one that shares no
    piece with it. ``lang_pred`` is ``und`` and the score 0 where the text is null or
    has no letters. Of languages at the same distance the first by name wins.
    """
    names = sorted(profiles)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def detect(texts: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        langs, scores = [], []
        for part in slices(pc.utf8_lower(texts)):
            far, most = distances(part, [profiles[x] for x in names]) if names else (np.zeros((1, len(part))), np.zeros(len(part)))
            best = far.argmin(0)
            score = 1 - far.min(0) / np.maximum(most, 1)
            for t in range(len(part)):
                sure = bool(names) and known[part.first + t]
                langs.append(names[best[t]] if sure else UNKNOWN)
                scores.append(float(score[t]) if sure and most[t] else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return detect
