"""Quality rules whose cutoffs keep a promise about good documents.

Each rule rejects texts in which some share, such as that of symbols, is high. Its
cutoff is chosen for every stratum from documents labelled good: going from
lenient to strict, an exact binomial test must show each time that no more
than the allowed share of good documents would go. The first failure ends
the search, so a chain of tests needs no correction; the number of chains does.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvstitch.llm.storage import prepare
from csvstitch.llm.words import SPACED, bounds, prefix_sums, run_hash, slices, span_hash, words

_BYTES = np.arange(256)
SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
NOT_NEWLINE = _BYTES != 10
CHARACTER_STARTS = (_BYTES & 0xC0) != 0x80
WINDOW = 5
# Shares are compared with cutoffs of 1/200 to 1.
LEVELS = 200
STATS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def text_stats(text: Column | str) -> Column:
    """Counts for each text as a struct of longs; all are 0 for a null or empty text.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, and ``n_repeat_words`` the words in runs of five
    that occur twice or more in the text.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{s}: bigint" for s in STATS) + ">")
    def stats(texts: pa.Array) -> pa.Array:
        parts = [count(part) for part in slices(texts)] or [np.zeros((len(STATS), 0), np.int64)]
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, 1)], list(STATS))

    return stats(text)


def count(part) -> np.ndarray:
    """One row per statistic, one column per text."""
    n = len(part)
    inside = SPACED[part.data]
    per_text = lambda found: np.diff(np.concatenate([[0], np.cumsum(found)])[part.offsets])
    found = words(part, fold=False)
    text, start, end = bounds(part, NOT_NEWLINE)
    seen = np.concatenate([[0], np.cumsum(inside)])
    full = seen[end] > seen[start]
    text, start, end = text[full], start[full], end[full]
    lines = per_text_keys(text, span_hash(prefix_sums(part.data), start, end))
    _, firsts = np.unique(lines, return_index=True)
    n_lines = np.bincount(text, minlength=n)
    return np.stack(
        [
            np.bincount(found.text, minlength=n),
            per_text(inside & CHARACTER_STARTS[part.data]),
            per_text(SYMBOLS[part.data]),
            per_text(CAPITALS[part.data]),
            n_lines,
            n_lines - np.bincount(text[firsts], minlength=n),
            repeated_words(found.hash, found.text, n),
        ]
    )


def per_text_keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    return (hashes ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)


def repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    runs = run_hash(hashes, WINDOW)
    whole = np.flatnonzero(text[: len(runs)] == text[WINDOW - 1 :]) if len(runs) else np.empty(0, np.int64)
    keys = per_text_keys(text[whole], runs[whole])
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, whole[again], 1)
    np.add.at(change, whole[again] + WINDOW, -1)
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=n_texts)


def rule_values(stats: str = "stats") -> dict[str, Column]:
    """The share that each rule limits, from 0 to 1."""
    s = lambda name: F.col(f"{stats}.{name}")
    share = lambda part, whole: F.least(F.lit(1.0), part / F.greatest(whole, F.lit(1)))
    return {
        "symbols": share(s("n_symbols"), s("word_chars")),
        "capitals": share(s("n_capitals"), s("word_chars")),
        "repeated_lines": share(s("n_dup_lines"), s("n_lines")),
        "repeated_words": share(s("n_repeat_words"), s("n_words")),
        "word_length": share(s("word_chars"), s("n_words") * 40),
    }


def _level(value: Column) -> Column:
    """A share as a whole number of steps. Cutoffs are chosen and applied on these, so that both see the same documents."""
    return F.floor(value * LEVELS + 1e-9).cast("int")


def chosen_cutoffs(good: DataFrame, stratum: str, max_rejected: float = 0.02, confidence: float = 0.95) -> dict[str, dict[str, int]]:
    """Cutoffs by stratum and rule, in steps of 1/200, from the ``stats`` of documents labelled good.

    With the given confidence, all rules together reject at most ``max_rejected`` of the
    good documents in every stratum. A stratum with too few labels for
    such a promise gets no cutoff, and its documents all stay.
    """
    rules = rule_values()
    levels = F.array(*[F.struct(F.lit(name).alias("rule"), _level(value).alias("level")) for name, value in rules.items()])
    # At most LEVELS + 1 counts for each stratum and rule.
    counts: dict[tuple[str, str], np.ndarray] = {}
    for row in good.select(F.col(stratum).alias("stratum"), F.inline(levels)).groupBy("stratum", "rule", "level").count().toLocalIterator():
        counts.setdefault((row["stratum"], row["rule"]), np.zeros(LEVELS + 1, np.int64))[row["level"]] = row["count"]
    out: dict[str, dict[str, int]] = {}
    for (where, rule), found in counts.items():
        n, cutoff = int(found.sum()), None
        for level in range(LEVELS, 0, -1):
            if not surely_below(int(found[level:].sum()), n, max_rejected / len(rules), (1 - confidence) / len(counts)):
                break
            cutoff = level
        if cutoff is not None:
            out.setdefault(where, {})[rule] = cutoff
    return out


def surely_below(rejected: int, n: int, share: float, risk: float) -> bool:
    """Whether so few rejections among ``n`` would have a probability of at most ``risk`` if the true share were ``share``."""
    if rejected > share * n:
        return False
    k = np.arange(rejected + 1)
    logs = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in k]) + k * math.log(share) + (n - k) * math.log1p(-share)
    return float(np.exp(logs - logs.max()).sum() * math.exp(logs.max())) <= risk


def judge_quality(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", **promise: float) -> DataFrame:
    """Per document ``id_col``, ``stats``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words, or with over 20 % of their words in
    repeated runs. Of the others, those stay that pass the cutoffs of their
    stratum (see :func:`chosen_cutoffs`). ``labels`` gives 1 for good documents.
    Null texts have no words and fail. A null stratum is one of its own. Rows
    that repeat an id are judged each on its own text.
    """
    prepare(docs.sparkSession)
    measured = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), text_stats(text_col).alias("stats"))
    failed = (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct()
    cutoffs = chosen_cutoffs(measured.where(~failed).join(good, "id", "left_semi"), "stratum", **promise)
    rules = rule_values()
    breaks = [(F.col("stratum") == where) & (_level(rules[rule]) >= cutoff) for where, own in sorted(cutoffs.items()) for rule, cutoff in sorted(own.items())]
    rejected = reduce(Column.__or__, breaks, F.lit(False))
    return measured.select(F.col("id").alias(id_col), "stats", failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
