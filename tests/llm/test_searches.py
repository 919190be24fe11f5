"""Nearest vectors, ranked search and the conversation trie, against plain Python. All inputs are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from csvstitch.llm import jobs, ranked_search
from csvstitch.llm.prefix_trie import prefix_trie, turn_sequences
from csvstitch.llm.vector_search import nearest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def save(rows, schema, spark, scratch, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")


def true_neighbours(vectors, query, k):
    near = [(-np.dot(vectors[query], v) / np.linalg.norm(vectors[query]) / np.linalg.norm(v), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted((round(s, 12), i) for s, i in near)[:k]]


def test_nearest_vectors_agree_with_all_comparisons(spark, scratch):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((20, 48))
    vectors = {i: (centres[i % 20] + 0.3 * draw.standard_normal(48)).tolist() for i in range(1500)}
    vectors |= {i: vectors[50] for i in range(1500, 1900)}
    useless = [(2000, None), (2050, [0.0] * 48), (2001, [float("nan")] * 48), (2002, [1.0, None]), (2003, []), (None, vectors[1])]
    save([*vectors.items(), *useless, (7, vectors[7])], "vec_id bigint, embedding array<double>", spark, scratch, "embeddings")
    found = defaultdict(list)
    for row in jobs.nearest_embeddings(spark, scratch).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
        assert row.score == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]) / np.linalg.norm(vectors[row.query_id]) / np.linalg.norm(vectors[row.vec_id]), abs=1e-12)
    assert set(found) == {i for i in vectors if i % 50 == 0}
    hits = sum(len(set(ids) & set(true_neighbours(vectors, q, 5))) for q, ids in found.items())
    assert hits >= 0.98 * 5 * len(found)
    assert found[50] == [1500, 1501, 1502, 1503, 1504]


def test_few_vectors_of_several_lengths(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, [1.0, 0.0, 0.0])], "vec_id bigint, embedding array<double>")
    assert [(r.query_id, r["rank"], r.id) for r in nearest(rows, F.lit(True)).where("query_id in (0, 3)").orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(rows.limit(0), F.lit(True)).collect() == []


def rank_all(docs, items):
    lower = lambda t: WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(lower(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    held = Counter(w for _, c in counts for w in c)
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(lower(text)))
            scores += [(-score, i)] if score > 0 else []
        out[item] = [(i, -s) for s, i in sorted(scores)[:50]]
    return {k: v for k, v in out.items() if v}


def test_ranked_search_agrees_with_scoring_every_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", 20)
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "kalomé" for b in ("x", "Y7", "ß", "", "zz", "q")]
    text = lambda n: " ".join(draw.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=n))
    docs = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(400)] + [(i, "kx ky7, lx!") for i in range(400, 600)]
    docs += [(600, None), (601, ""), (602, "... --"), (603, text(60_000)), (5, docs[5][1])]
    items = [(1, "KX lß; unseen"), (2, text(12)), (3, None), (4, "-"), (5, "ky7"), (6, text(30)), (6, "azz")]
    save(docs, "doc_id bigint, text string", spark, scratch, "documents")
    save(items, "item_id bigint, text string", spark, scratch, "benchmark")
    found = defaultdict(list)
    for row in jobs.benchmark_rankings(spark, scratch).orderBy("item_id", "rank").collect():
        found[row.item_id].append((row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    items[-2:] = [(6, f"{items[-2][1]} azz")]
    assert found == rank_all(docs, items)


def test_ranked_search_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert ranked_search.ranked_search(docs, items).collect() == []
    assert ranked_search.ranked_search(docs, items.limit(0)).collect() == []


def trie_of(sequences):
    """Rows of the trie by comparing every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = Counter()
    for top, own in members.items():
        below = [n for n in members if n[: len(top)] == top]
        children = {n for n in below if len(n) == len(top) + 1}
        leaves = sum(not any(m[:-1] == n for m in below if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[top]))).encode()).hexdigest()
        rows[min(own), len(top), min(members[top[:-1]]) if top else None, len(own), len(children), leaves, saved, digest] += 1
    return rows


def test_trie_of_rebuilt_conversations(spark, scratch):
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(["Hi", "Why?", "", None, "Tell me more"])) for c in [*range(40), *range(100, 130), 205] for t in range(draw.randrange(1, 7))]
    rows += [(c, 0, "user", "Hi") for c in range(300, 420)] + [(7, None, "user", "first of all")]
    save(rows, "conv_id bigint, turn bigint, role string, text string", spark, scratch, "conversations")
    told = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        told[conv].append((role or "", text or ""))
    shared = lambda c: zlib.crc32(str(c).encode()) % 6
    rebuilt = {c: told.get(c - c % 100, [])[: shared(c)] + own[shared(c) :] for c, own in list(told.items())}
    assert Counter(map(tuple, jobs.conversation_prefixes(spark, scratch).collect())) == trie_of(rebuilt)


def test_trie_of_long_repeated_and_no_conversations(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(c, t, "user", "again") for c in (1, 2) for t in range(3000)] + [(None, 0, "user", "lost")]
    nodes = prefix_trie(turn_sequences(spark.createDataFrame(rows, schema))).orderBy("depth").collect()
    assert len(nodes) == 3001 and nodes[0].saved_tokens == 3000 * len("again") and {n.n_leaves for n in nodes} == {1}
    assert prefix_trie(turn_sequences(spark.createDataFrame([], schema))).collect() == []
