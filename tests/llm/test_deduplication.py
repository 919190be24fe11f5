"""Near-duplicate groups, repeated lines and benchmark passages against brute force. All texts are made up."""

import random
from itertools import combinations

from csvstitch.llm.benchmark_passages import passage_finder
from csvstitch.llm.near_duplicates import near_duplicates
from csvstitch.llm.repeated_lines import drop_repeated_lines

ODD = [None, "", " \n\t", "one", "one", "One  TWO\n\n", "é " * 3000, "a" * 200_000]


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(texts, percent):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def check(found, texts, percent):
    rows = {r.doc_id: r for r in found.collect()}
    want = groups(texts, percent)
    assert [rows[k].component_id for k in range(len(texts))] == want
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(rows[k].kept == (want[k] == k) for k in rows)


def test_near_duplicates(table):
    rng = random.Random(5)
    texts = list(ODD)
    for size in (6, 40, 120, 400):
        base = sentence(rng, size)
        texts += [base, base, *(edited(rng, base, rng.randrange(1, 5)) for _ in range(12))]
    check(near_duplicates(table(texts)), texts, 80)


def test_crowded_near_duplicates(table):
    """More similar texts than are compared at once, some of them linked only through others."""
    rng = random.Random(6)
    base = sentence(rng, 100)
    texts = [edited(rng, base, rng.randrange(4)) for _ in range(420)]
    check(near_duplicates(table(texts), percent=85), texts, 85)


def test_near_duplicates_of_nothing(table):
    assert near_duplicates(table([])).count() == 0
    rows = near_duplicates(table(["a b", "a b", "a b"], ids=[None, 7, 7])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, 7), (7, 7)}


def test_repeated_lines(table):
    rng = random.Random(7)
    passages = [sentence(rng, 60), "\n".join(sentence(rng, 9) for _ in range(7)), "\n".join([sentence(rng, 30), "", sentence(rng, 30)])]
    own = [[sentence(rng, rng.randrange(3, 40)) for _ in range(6)] for _ in range(30)]
    texts = list(ODD)
    for k, lines in enumerate(own):
        texts.append("\n".join([*lines[:3], passages[k % 3], *lines[3:]]))
    docs = table(texts)
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    rows = {r.doc_id: r.text for r in found.collect()}
    assert [rows[k] for k in range(len(ODD))] == ODD
    for k, lines in enumerate(own):
        # The first copy of each passage stays, later ones go, and all other lines stay.
        assert rows[len(ODD) + k].replace("\n\n", "\n") == (texts[len(ODD) + k] if k < 3 else "\n".join(lines)).replace("\n\n", "\n")


def test_texts_that_share_an_id_keep_their_own_lines(table):
    passage = "\n".join(" ".join(f"w{k}x{j}" for j in range(12)) for k in range(5))
    unique = " ".join(f"only{k}" for k in range(60))
    docs = table([passage, f"head\n{passage}\ntail", f"a\n{unique}\nb\nc\nd\ne\nf", passage], ids=[1, 5, 5, 1])
    left = sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect())
    assert left == [(1, passage), (1, passage), (5, f"a\n{unique}\nb\nc\nd\ne\nf"), (5, "head\ntail")]


def test_repeated_lines_within_a_text(table):
    line = " ".join(map(str, range(60)))
    # The short line goes too, as it belongs to the repeated run.
    assert drop_repeated_lines(table([f"{line}\nshort\n{line}\nshort\nend"])).first().text == f"{line}\nshort\nend"
    assert drop_repeated_lines(table([])).count() == 0


def test_benchmark_passages(spark, table):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(40)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [text(25), text(12), "w1, W2; w3", "w1 w2 w3", None, "...", text(10)]
    texts = [*ODD, *(text(50) for _ in range(30))]
    texts += [f"{text(20)} {item.upper()} {text(9)}" for item in items if item] + [items[0][10:70]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    find = passage_finder(benchmark)
    rows = {r.doc_id: r.found for r in table(texts).select("doc_id", find("text").alias("found")).collect()}

    split = lambda t: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "").lower()).split()
    for k, t in enumerate(texts):
        own, hit, names = split(t), set(), set()
        for name, item in enumerate(map(split, items)):
            n = min(10, len(item))
            windows = {tuple(item[a : a + n]) for a in range(len(item) - n + 1)} if n else set()
            for a in range(len(own) - n + 1 if n else 0):
                if tuple(own[a : a + n]) in windows:
                    hit.update(range(a, a + n))
                    names.add(str(name))
        assert (rows[k].n_words, rows[k].hit_words, rows[k].items) == (len(own), sorted(hit), sorted(names))


def test_large_benchmarks_are_searched_in_blocks(spark, table, monkeypatch):
    from csvstitch.llm import benchmark_passages

    items = spark.createDataFrame([(k, " ".join(f"{k}x{n}" for n in range(12))) for k in range(9)], "item_id int, text string")
    docs = table([" ".join(f"{k}x{n}" for k in range(9) for n in range(12))])
    whole = docs.select(passage_finder(items)("text").alias("f")).first().f
    monkeypatch.setattr(benchmark_passages, "BLOCK_BYTES", 200)
    parts = docs.select(passage_finder(items)("text").alias("f")).first().f
    assert (whole.n_words, len(whole.hit_words), len(whole.items)) == (108, 108, 9)
    assert (parts.n_words, sorted(parts.hit_words), sorted(parts.items)) == tuple(whole)
