"""Toxicity, language, quality and personal data on made-up texts."""

import math
import random
import re

from csvstitch.llm import toxicity
from csvstitch.llm.language_id import language_detector, learn_profiles
from csvstitch.llm.personal_data import find_entities, luhn, sanitised, sanitiser
from csvstitch.llm.quality_rules import judge_quality, surely_below
from csvstitch.llm.toxicity import toxicity_scorer

ODD = [None, "", "   ", "!!! 123", "é", "a" * 100_000]


def words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_toxicity_on_held_out_texts(table):
    rng = random.Random(1)
    vocabulary = [words(rng, "abcdefghijkl", 1) for _ in range(300)]
    bad = ["zorgish", "vexling", "quarnish", "blurtz", "snivok"]

    def text(toxic):
        out = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 120))]
        for _ in range(3 * toxic):
            out.insert(rng.randrange(len(out)), rng.choice(bad))
        return " ".join(out)

    labels = [int(rng.random() < 0.2) for _ in range(900)]
    docs = table([text(x) for x in labels], toxic=labels)
    train = docs.where("doc_id < 600")
    score = toxicity_scorer(train, train)
    rows = docs.where("doc_id >= 600").select("toxic", score("text").alias("s")).collect()
    assert sum((r.s >= 0.7) == bool(r.toxic) for r in rows) > 0.97 * len(rows)
    odd = table(ODD).select(score("text").alias("s")).collect()
    assert all(0 <= r.s < 0.7 for r in odd)


def test_patterns_vote_on_the_training_rows(table, monkeypatch):
    targets, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda index, first, target: targets.append(target) or train(index, first, target))
    rng = random.Random(11)
    calm = [words(rng, "abcdefghijkl", 40) for _ in range(200)]
    # Made-up insults, half of them in capitals: same terms, other votes.
    rude = [f"{words(rng, 'abcdefghijkl', 40)} zorgish" for _ in range(40)]
    docs = table([*calm, *rude, *(t.upper() for t in rude)], toxic=[0] * 200 + [1] * 80)
    toxicity_scorer(docs, docs)
    assert len(set(targets[0].tolist())) == 3


def test_toxicity_without_labels(table):
    empty = table([], toxic=[])
    score = toxicity_scorer(empty, empty)
    assert all(r.s < 0.01 for r in table(ODD).select(score("text").alias("s")).collect())


def test_languages(table):
    rng = random.Random(2)
    letters = {"aa": "abcdeiou", "bb": "eioustrn", "cc": "éèàçolm"}
    langs = [rng.choice(list(letters)) for _ in range(300)]
    docs = table([words(rng, letters[x], 60) for x in langs], lang=langs)
    detect = language_detector(learn_profiles(docs.where("doc_id < 200")))
    rows = docs.where("doc_id >= 200").select("lang", detect("text").alias("f")).collect()
    assert all(r.f.lang_pred == r.lang and 0 < r.f.score <= 1 for r in rows)
    odd = [r.f for r in table(ODD).select(detect("text").alias("f")).collect()]
    assert [f.lang_pred for f in odd[:4]] == ["und"] * 4 and all(0 <= f.score <= 1 for f in odd)
    nothing = language_detector(learn_profiles(table([], lang=[])))
    assert {r.f.lang_pred for r in table(ODD).select(nothing("text").alias("f")).collect()} == {"und"}


def test_binomial_bound():
    for n, rejected, share in ((50, 0, 0.05), (400, 3, 0.02), (400, 9, 0.02), (100, 6, 0.05)):
        chance = sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(rejected + 1))
        for risk in (chance * 0.999, chance * 1.001):
            assert surely_below(rejected, n, share, risk) == (rejected <= share * n and chance <= risk)


def test_quality(table):
    rng = random.Random(3)
    good = [words(rng, "abcdefghijklmnopqrstuvwxyz", 40) for _ in range(3000)]
    junk = [" ".join(w + "###" for w in t.split()) for t in good[:200]]
    texts = [*ODD, *good, *junk, "same five words come again " * 5]
    docs = table(texts, lang=["aa"] * len(texts), quality=[0] * len(ODD) + [1] * 3000 + [0] * 201)
    rows = {r.doc_id: r for r in judge_quality(docs, docs).collect()}
    n = len(ODD)
    assert sum(not rows[n + k].kept for k in range(3000)) <= 0.02 * 3000
    assert not any(rows[n + 3000 + k].kept for k in range(201))
    assert all(rows[k].base_failed for k in range(n)) and rows[n + 3200].base_failed
    assert rows[n + 3200].stats.n_repeat_words == 25
    # Too few labels for a promise: nothing but the base rules applies.
    few = table([*good[:20], *junk[:5]], lang=[None] * 25, quality=[1] * 20 + [0] * 5)
    assert all(r.kept for r in judge_quality(few, few).collect())


def test_entities():
    text = "mail a.b@c.de+x@y.org, @z, 10.0.0.256 or 010.2.3.4.5, card 4111 1111 1111 1111, call +49 (30) 123-4567."
    found = {(kind, text[a:b]) for kind, a, b in find_entities(text)}
    assert found == {("email", "a.b@c.de"), ("email", "+x@y.org"), ("ip", "010.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")}
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_entities_match_plain_patterns():
    rng = random.Random(4)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(3000):
        text = "".join(rng.choice("a1.@-+ 2") for _ in range(40))
        found = find_entities(text)
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(x) <= 255 for x in m[0].split("."))]
            assert [(a, b) for k, a, b in found if k == kind] == want, text


def test_disclosing_words(table):
    rng = random.Random(9)
    filler = lambda n: words(rng, "abcdefgh", n)
    texts = [f"{filler(20)} Wolfram {filler(2)} w.t@example.org {filler(20)}" for _ in range(6)]
    texts += [f"{filler(30)} common {filler(9)}" for _ in range(60)] + ["common w.t@example.org"] + ODD
    docs = table(texts)
    spans = sanitiser(docs)
    rows = {r.doc_id: r for r in docs.select("doc_id", "text", spans("text").alias("s")).withColumn("clean", sanitised("text", "s")).collect()}
    for k in range(6):
        assert "Wolfram" not in rows[k].clean and "example" not in rows[k].clean and "[EMAIL]" in rows[k].clean
    assert rows[66].clean == "common [EMAIL]"
    assert [rows[67 + k].clean for k in range(len(ODD))] == ODD
    assert table([]).select(sanitiser(table([]))("text")).count() == 0


def test_short_names_far_from_the_entity(table):
    rng = random.Random(10)
    filler = lambda n: words(rng, "abcdefghijkl", n)
    # Made-up letters: a name in the greeting, a number in the signature.
    texts = [f"Dear Kim, {filler(60)} call +49 30 1234567" for _ in range(4)]
    # One letter and a copy of it with another ending show nothing about its words.
    letter = f"Dear Zoe, {filler(60)} call +49 30 7654321 {filler(20)}"
    texts += [letter, letter, letter + " soon"] + [f"Dear all, {filler(60)} call" for _ in range(300)]
    docs = table(texts)
    spans = sanitiser(docs)
    clean = [r.clean for r in docs.select("doc_id", "text", spans("text").alias("s")).select("doc_id", sanitised("text", "s").alias("clean")).orderBy("doc_id").collect()]
    assert all("Kim" not in text and "Dear" in text and "[PHONE]" in text for text in clean[:4])
    assert clean[4] == letter.replace("+49 30 7654321", "[PHONE]")
    assert clean[7:] == texts[7:]


def test_cutoffs_spare_good_documents_at_every_share(spark):
    from csvstitch.llm.quality_rules import judge_quality

    # Of 29 capitals in 100 characters, 0.29 * 200 is a little under 58 in floating point.
    texts = ["ABCDEFGHIJ KLMNOPQRST UVWXYZABCd " + " ".join(f"{chr(97 + k)}bcdefghij" for k in range(7))] * 3000
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.range(3000).selectExpr("id as doc_id", "1 as quality")
    judged = judge_quality(docs, labels)
    row = judged.first().stats
    assert (row.n_capitals, row.word_chars) == (29, 100)
    assert judged.where("kept").count() == 3000
