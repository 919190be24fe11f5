"""Toxicity scores from weak supervision.

Lexicons mined from a sample of labelled rows and two text patterns vote on every
document of the corpus. A generative model explains the counts of all vote
combinations by a hidden label: it estimates how accurate each voter is, and
how far voters repeat each other. Its posterior labels then train a linear
classifier over the terms of a text, and this classifier gives the scores.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvstitch.llm.storage import prepare
from csvstitch.llm.words import ALPHANUMERIC, LOWER, Texts, bounds, prefix_sums, slices, span_hash

TERM_BITS = 20
# Rows that train the lexicons and the classifier; vote counts cover every document.
SAMPLE_ROWS = 12_000
LEXICONS, LEXICON_TERMS, CLASSIFIER_TERMS = 10, 1000, 4000
VOTERS = LEXICONS + 2
STEMS = (4, 6)
# Standard errors by which a term's log odds must differ from chance.
CERTAIN = 3
# A lexicon's terms occur in so many toxic texts for each clean one.
MOSTLY = 10


class Classifier(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    bias: float


def toxicity_scorer(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Callable[[Column | str], Column]:
    """Train on ``docs`` and ``labels``; returns a function from a text column to scores from 0 to 1.

    Both tables should hold training rows only. ``labels`` gives 0 or 1 for some ids;
    null labels are ignored, and ``sample_rows`` of them at most are used, chosen
    by a hash of the id. The vote counts come from all of ``docs``. A null or empty text
    scores as one without any known term. Without labels of both kinds every
    score is the share of toxic labels.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sample = marked.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    # At most sample_rows short rows, so the broadcast has a fixed bound.
    rows = texts.join(F.broadcast(sample), "id").select("label", _terms("text").alias("terms"), _patterns("text").alias("patterns")).toArrow()
    truth = rows["label"].to_numpy().astype(float)
    terms = rows["terms"].combine_chunks() if len(rows) else pa.array([], pa.list_(pa.int32()))
    index, first = terms.flatten().to_numpy(), np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
    if len(set(truth)) < 2:
        return scorer(Classifier(np.zeros(1, np.int64), np.zeros(1), _logit(truth.mean() if len(truth) else 0.0)))

    lexicon = _mine(index, first, truth)
    votes = _voter(lexicon)
    counts = np.zeros(1 << VOTERS)
    for votes_cast, n in texts.groupBy(votes("text").alias("votes")).count().toLocalIterator():
        counts[votes_cast] = n
    posterior = label_model(counts, truth.mean())
    term_votes = np.bitwise_or.reduceat(np.append(lexicon[index], 0), np.minimum(first[:-1], len(index))) * (np.diff(first) > 0)
    row_votes = term_votes | rows["patterns"].to_numpy().astype(np.int64) << LEXICONS
    return scorer(calibrate(train(index, first, posterior[row_votes]), index, first, truth))


def _logit(p: float) -> float:
    p = min(max(p, 1e-4), 1 - 1e-4)
    return float(np.log(p / (1 - p)))


def text_terms(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms, as numbers: whole words and the first bytes of longer ones."""
    data = LOWER[part.data]
    text, start, end = bounds(part, ALPHANUMERIC, data)
    sums = prefix_sums(data)
    found = [(text, span_hash(sums, start, end))]
    for size in STEMS:
        longer = end - start > size
        found.append((text[longer], span_hash(sums, start[longer], start[longer] + size) + np.uint64(size)))
    keys = np.concatenate([(t.astype(np.int64) << TERM_BITS) | (h >> np.uint64(64 - TERM_BITS)).astype(np.int64) for t, h in found])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    return keys & ((1 << TERM_BITS) - 1), np.searchsorted(keys, np.arange(len(part) + 1) << TERM_BITS)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _terms(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices(texts):
        terms, first = text_terms(part)
        terms = terms.astype(np.int32)
        out += [terms[first[t] : first[t + 1]] for t in range(len(part))]
    return pa.array(out, pa.list_(pa.int32()))


def _mine(index: np.ndarray, first: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """For each term a bit mask of the lexicons that hold it: those found mostly in toxic texts."""
    row = np.repeat(np.arange(len(truth)), np.diff(first))
    toxic = np.bincount(index, truth[row], 1 << TERM_BITS)
    clean = np.bincount(index, 1 - truth[row], 1 << TERM_BITS)
    odds, error = np.log((toxic + 0.5) / (clean + 0.5)), np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    best = np.flatnonzero((odds > np.log(MOSTLY)) & (odds - _logit(truth.mean()) > CERTAIN * error))
    best = best[np.argsort(-toxic[best], kind="stable")][:LEXICON_TERMS]
    masks = np.zeros(1 << TERM_BITS, np.int64)
    masks[best] = 1 << (np.arange(len(best)) % LEXICONS)
    return masks


def _voter(masks: np.ndarray):
    terms = np.flatnonzero(masks)
    bits = masks[terms]

    @F.arrow_udf("int")
    def vote(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << TERM_BITS, np.int64)
        table[terms] = bits
        out = [np.zeros(0, np.int64)]
        for part in slices(texts):
            found, first = text_terms(part)
            own = np.bitwise_or.reduceat(np.append(table[found], 0), first[:-1]) * (np.diff(first) > 0)
            out.append(own | pattern_votes(part) << LEXICONS)
        return pa.array(np.concatenate(out), pa.int32())

    return vote


def pattern_votes(part: Texts) -> np.ndarray:
    """Bit 0: a tenth or more of the letters are capitals. Bit 1: two or more exclamation marks in 100 bytes."""
    size = np.maximum(np.diff(part.offsets), 1)
    share = lambda found: np.diff(np.concatenate([[0], np.cumsum(found)])[part.offsets]) / size
    return (share((part.data >= 65) & (part.data <= 90)) > 0.1).astype(np.int64) | (share(part.data == 33) > 0.02).astype(np.int64) << 1


@F.arrow_udf(T.IntegerType())
def _patterns(texts: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int64), *map(pattern_votes, slices(texts))]), pa.int32())


def label_model(counts: np.ndarray, prior: float, rounds: int = 100) -> np.ndarray:
    """Probability of the hidden label 1 for each combination of votes, given how often each occurs.

    Expectation maximisation over all combinations. After each step the voters'
    correlations within the two classes are measured, and voters that repeat
    others count for less.
    """
    votes = (np.arange(len(counts))[:, None] >> np.arange(VOTERS)) & 1
    total = max(counts.sum(), 1)
    # A start that takes the word of the lexicons.
    posterior = np.where(votes[:, :LEXICONS].any(1), 0.9, 0.02)
    for _ in range(rounds):
        logs, weights = [], np.ones(VOTERS)
        repeats = np.zeros((VOTERS, VOTERS))
        for p in (posterior, 1 - posterior):
            mass = counts * p
            rate = (mass @ votes + 0.5) / (mass.sum() + 1)
            logs.append((np.log(rate), np.log1p(-rate)))
            both = (votes * mass[:, None]).T @ votes / max(mass.sum(), 1)
            spread = np.sqrt(rate * (1 - rate))
            repeats += mass.sum() / total * np.clip((both - np.outer(rate, rate)) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 0)
        weights /= 1 + repeats.sum(1)
        evidence = [(votes * yes + (1 - votes) * no) @ weights for yes, no in logs]
        new = 1 / (1 + np.exp(np.clip(evidence[1] - evidence[0] - _logit(prior), -500, 500)))
        moved, posterior = np.abs(new - posterior) @ counts / total, new
        if moved < 1e-6:
            break
    return posterior


def train(index: np.ndarray, first: np.ndarray, target: np.ndarray, rounds: int = 300) -> Classifier:
    """Logistic regression on the presence of the terms that best separate the posterior labels."""
    row = np.repeat(np.arange(len(target)), np.diff(first))
    yes, no = np.bincount(index, target[row], 1 << TERM_BITS), np.bincount(index, 1 - target[row], 1 << TERM_BITS)
    strength = np.log((yes + 0.5) / (no + 0.5)) - _logit(target.mean())
    strength = np.abs(strength) / np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    terms = np.argsort(-strength, kind="stable")[:CLASSIFIER_TERMS]
    terms = np.sort(terms[strength[terms] > CERTAIN])
    place = np.full(1 << TERM_BITS, -1)
    place[terms] = np.arange(len(terms))
    known = place[index] >= 0
    row, column = row[known], place[index[known]]
    weights, bias = np.zeros(len(terms)), _logit(target.mean())
    speed, bias_speed = np.zeros(len(terms)), 0.0
    for _ in range(rounds):
        score = bias + np.bincount(row, weights[column], len(target))
        error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - target
        slope = np.bincount(column, error[row], len(terms)) + 0.02 * weights
        speed += slope**2
        bias_speed += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(speed + 1e-9)
        bias -= 0.5 * error.sum() / np.sqrt(bias_speed + 1e-9)
    return Classifier(terms, weights, float(bias))


def calibrate(model: Classifier, index: np.ndarray, first: np.ndarray, truth: np.ndarray) -> Classifier:
    """Stretch and shift the scores so that they are probabilities of the true label (Platt scaling).

    The label model doubts texts with a single telling term, and the labelled rows correct that.
    """
    weights = np.zeros(1 << TERM_BITS)
    weights[model.terms] = model.weights
    raw = model.bias + np.diff(np.concatenate([[0], np.cumsum(weights[index])])[first])
    x = np.stack([np.clip(raw, -20, 20), np.ones(len(raw))], 1)
    # Targets just inside 0 and 1 keep the slope finite where the classes are apart.
    target = np.where(truth == 1, 1 - 1 / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target))
        line -= np.clip(step, -1, 1)
    slope = max(line[0], 1e-3)
    return Classifier(model.terms, model.weights * slope, float(model.bias * slope + line[1]))


def scorer(model: Classifier) -> Callable[[Column | str], Column]:
    """The model as a function of a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << TERM_BITS)
        weights[model.terms] = model.weights
        out = [np.zeros(0)]
        for part in slices(texts):
            terms, first = text_terms(part)
            sums = np.concatenate([[0], np.cumsum(weights[terms])])
            out.append(1 / (1 + np.exp(-np.clip(model.bias + np.diff(sums[first]), -500, 500))))
        return pa.array(np.concatenate(out), pa.float64())

    return score
