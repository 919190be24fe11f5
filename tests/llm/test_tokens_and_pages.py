"""Packing, token counts under edits, page texts and the pipeline. All texts are made up."""

import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from csvstitch.llm.html_text import extract_text, parse, render
from csvstitch.llm.packing import encoder, pack
from csvstitch.llm.token_counts import TokenTree, token_counter

ODD = [None, "", " ", "\n\n  x", "it's <|endoftext|> here", "x" * 5000, "é ü 123  \t4", "日本語 text"]


def test_packing_keeps_every_token(table, ranks):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.randrange(1, 900))) for _ in range(80)]
    prompts = [None if k % 2 else "Say it:" for k in range(len(texts))]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = lambda text: reference.encode(text or "", add_special_tokens=False).ids
    docs = table(texts, prompt=prompts)
    for limits in ({}, {"max_tokens": 256, "max_segments": 3, "max_loss_tokens": 100, "prompt_col": "prompt"}):
        pieces, sequences = defaultdict(dict), defaultdict(list)
        for r in pack(docs, ranks, **limits).collect():
            pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
            sequences[r.sequence_id].append(r)
        for k, text in enumerate(texts):
            want = (ids(prompts[k]) if limits else []) + ids(text) + [0]
            assert sum((pieces[k][s] for s in sorted(pieces[k])), []) == want
        for rows in sequences.values():
            rows.sort(key=lambda r: r.offset)
            assert [r.offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
            assert sum(r.length for r in rows) <= limits.get("max_tokens", 1024)
            assert len(rows) <= limits.get("max_segments", 64)
            assert sum(r.loss_tokens for r in rows) <= limits.get("max_loss_tokens", 1024)
        if not limits:
            assert sum(r.length for rows in sequences.values() for r in rows) > 1024 * (len(sequences) - 5)
    assert pack(table([]), ranks).count() == 0
    with pytest.raises(ValueError):
        pack(docs, ranks, max_segments=0)


def test_edits_give_the_counts_of_a_new_pass(ranks):
    encode = encoder(ranks, special=False)
    count = lambda text: len(encode(text))
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "'s", "12", "!?", "é", " the", "longer words here ", "x" * 300]
    text = "".join(rng.choice(parts) for _ in range(2000))
    tree = TokenTree.of(text, count)
    encoded = 0
    for _ in range(300):
        start = rng.randrange(len(text) + 1)
        end = min(len(text), start + rng.choice([0, 1, 5, 700]))
        text_before = text
        text, n = tree.edit(text, start, end, new := "".join(rng.choice(parts) for _ in range(rng.randrange(4))), count)
        assert text == text_before[:start] + new + text_before[end:]
        assert (tree.tokens, tree.sums[1, 0]) == (count(text), len(text))
        encoded += n
    assert encoded < 300 * len(text) / 4


def test_token_counts_of_odd_texts(spark, table, ranks):
    build, apply = token_counter(spark, ranks)
    edits = F.when(F.length("text") > 2, F.array(F.struct(F.lit(1).alias("start"), F.lit(2).alias("end"), F.lit("new").alias("new"))))
    rows = table(ODD).select("doc_id", apply("text", build("text"), edits).alias("a")).orderBy("doc_id").collect()
    encode = encoder(ranks, special=False)
    for text, row in zip(ODD, rows, strict=True):
        want = text if text is None or len(text) < 3 else text[0] + "new" + text[2:]
        assert (row.a.text, row.a.n_tokens) == (want, len(encode(want or "")))


def test_page_layout():
    page = """<!doctype html><head><title>no</title><style>p{}</style></head><body><!-- no --><h1>Head &amp; tail</h1>
      <p>One<b> two</b>
      three<p hidden>no<p>Next<br>line<ul><li>a<li><p>b</p><ol start=3><li>c</ol></ul>
      <div style="display: none">no</div><script>if (a < b) "</p>"</script><div>x</div><div>y</div>
      <table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b</td><td>22</table><pre>  a
    b</pre><span style="visibility:hidden">no<i style="visibility:visible">yes</i></span>"""
    assert render(parse(page)) == (
        "Head & tail\n\nOne two three\n\nNext\nline\n\n- a\n- b\n  3. c\n\nx\ny\n\n"
        "name       n\nlong name  1\nb          22\n\n  a\n    b\n\nyes"
    )


def test_pages_that_leave_out_head_and_body_tags():
    shown = lambda page: render(parse(page))
    assert shown("<head><title>T</title><p>Hello") == "Hello"
    assert shown("<html><head>\n<meta charset=utf-8><!-- no --><style>p{}</style>Hello <b>you</b>") == "Hello you"
    assert shown("<head><noscript><img alt=no></noscript><template><p>no</template><link rel=x><body>Hello") == "Hello"
    assert shown("<head><title>T</title></head>Hello") == "Hello"


def test_tables_with_missing_and_stray_tags():
    shown = lambda page: render(parse(page))
    assert shown("<table><td>A<td>B</table>") == "A  B"
    assert shown("<table><tbody><td>A<tr><td>B</table>") == "A\nB"
    assert shown("<table><tr><form><td>A<td>B</form><tr><b><td>C</table>D") == "A  B\nC\n\nD"
    assert shown("x<table>one <b>two</b> <i>three</i><tr>four<td>A</td><div>five</div></table>y") == "x\none two three\nfour\nfive\n\nA\n\ny"
    assert shown("<table><tr><td>A<table><td>B</table>C<td>D</table>") == "A B C  D"
    assert shown("<table><tr><td>A<template><tr><td>no</template></table>") == "A"
    assert shown("<table><caption>T<tr><td>A<table></table></table><tr><td>B") == "T\nA\n\nB"


def test_drawings_and_formulas():
    shown = lambda page: render(parse(page))
    assert shown("<p><svg/> Price 5</p><p><math/>six") == "Price 5\n\nsix"
    assert shown("<p>a<svg><title/><style/><g><path d='M0'/><text x=1>One <tspan>two</tspan></text><text>three</text></g></svg>b") == "a One two three b"
    assert shown("<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><g display=none><text>no</text></g></svg>yes") == "yes"
    assert shown("<svg><foreignObject><div/>in<p>side</foreignObject></svg>") == "in\n\nside"
    assert shown("<svg><path d=M0><p>after") == "after"
    assert shown("so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>.") == "so x= 1 2."


def test_style_sheets_hide_and_show():
    # Made-up pages; every text says whether it shows.
    def shown(sheet, body):
        return " ".join(render(parse(f"<style>{sheet}</style>{body}")).split())

    assert shown(".a{display:none}", "<p class='b a'>no<p class=b>yes") == "yes"
    assert shown("p.a , #i{DISPLAY : none}", "<p class=a>no<div class=a>yes</div><b id=i>no</b>") == "yes"
    assert shown("/* .a{} */ .a .b{display:none}", "<i class=b>yes</i><p class=a><i><i class=b>no</i></i><i>yes</i></p><i class=b>yes</i>") == "yes yes yes"
    assert shown("p p{display:none}", "<p>yes") == "yes"
    assert shown(".a{visibility:hidden} .b{visibility:visible}", "<div class=a>no<b class=b>yes</b></div>") == "yes"
    # The more telling selector, the later rule, the element's own style and important rules prevail, in rising order.
    assert shown("#i{display:block} p{display:none}", "<p id=i>yes<p>no") == "yes"
    assert shown("p{display:none} p{display:block}", "<p>yes") == "yes"
    assert shown("p{display:none}", "<p style='display:block'>yes") == "yes"
    assert shown("p{display:none!important}", "<p style='display:block'>no") == ""
    assert shown("[hidden]{display:none} p{display:block}", "<p hidden>yes") == "yes"
    # Rules for other media, and selectors that are not read, hide nothing.
    assert shown("@media print{p{display:none}} @font-face{display:none} @media screen{b{display:none}}", "<p>yes<b>no</b>") == "yes"
    assert shown("div > p, p:hover, p[x]{display:none} } p{color:red", "<div><p x>yes") == "yes"
    assert render(parse("<style media=print>p{display:none}</style><p>yes")) == "yes"


def test_closed_parts_and_forms():
    shown = lambda page: " ".join(render(parse(page)).split())
    assert shown("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    assert shown("<details>no<summary>yes</summary><p>no</details><details open><summary>a</summary>b</details>") == "yes a b"
    assert shown("<textarea>a &amp; <b></textarea><select><option>c<option>d</select>") == "a & <b> c d"


def test_broken_pages(spark):
    pages = [None, "", "<", "<p", "a < b", "<div>" * 5000 + "deep", "<table><tr><td>" * 300 + "x", "</p></x>t", '<a href="x>y</a>', "<li>" * 50, "<script>never closed"]
    rows = extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows[:3]] == [None, "", "<"]
    assert rows[4].text == "a < b" and rows[5].text == "deep" and rows[6].text == "x" and rows[7].text == "t" and rows[10].text == ""


def test_pipeline_judges_near_duplicates_by_row(table):
    import corpus_pipeline

    rng = random.Random(12)
    text = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(200))
    a, b, c, d = (text() for _ in range(4))
    # Delivered twice: id 1 and a row without id. Id 5 has two texts, one of them nearly that of id 2.
    docs = table([a, a, b, b + " end", c, d, d], ids=[1, 1, 2, 5, 5, None, None])
    left = corpus_pipeline.drop_near_duplicates(docs.sparkSession, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, d), (1, a), (2, b), (5, c)]


def test_pipeline_on_the_sample_tables(spark, data_dir):
    import corpus_pipeline

    for size in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{size}/documents.parquet")
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            before = docs.count()
            docs = stage(spark, docs, f"{data_dir}/{size}")
            assert docs.columns == columns and 0.6 * before < docs.count() <= before, name
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 100


def test_very_long_white_space(ranks):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encode = encoder(ranks)
    for text in (" " * 1_200_000, "a" + "\n " * 600_000 + "b", "x\t" + " \u00a0" * 100_000 + "\n", " " * 150_000 + "<|endoftext|>" + "\n" * 150_000 + "word  end"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("part", ["<font>", "<a ", '<a href="', "<section>", "<td>", "</b>"])
def test_long_broken_pages_take_linear_time(part):
    def seconds(n):
        start = time.process_time()
        parse(part * n)
        return time.process_time() - start

    short = min(seconds(10_000) for _ in range(3))
    assert min(seconds(40_000) for _ in range(3)) < 10 * short + 0.05
