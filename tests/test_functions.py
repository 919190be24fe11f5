"""Whitespace stripping, header comparison, gzip codec and pattern rules."""

import gzip
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from csvstitch.functions import codec
from csvstitch.functions.patterns import candidate_prefix, candidate_suffix, name_matches, pattern_regex
from csvstitch.functions.text import WS, header_key, is_header_copy, strip_whitespace
from csvstitch.operators.header import drop_header_lines


def test_ws_is_python_strip_set():
    every = [chr(c) for c in range(0x3001)]
    assert sorted(WS) == [c for c in every if c.strip() == ""]
    assert "﻿".strip(WS) == "﻿" and "​".strip(WS) == "​"


def test_strip_whitespace_matches_python(spark):
    rng = random.Random(7)
    pool = list(WS) + ["a", "b", ",", "﻿", "​", "x y"]
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 8))) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = [r.s for r in df.select(strip_whitespace("value").alias("s")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_header_copy_rules(spark):
    rows = ["ID,Name", "  ID,Name\t", "　ID,Name ", "id,name", "ID, Name", "Name,ID", "", "  ", None, "﻿ID,Name"]
    df = spark.createDataFrame([(v,) for v in rows], "value STRING")
    kept = [r.value for r in drop_header_lines(df, " ID,Name ").collect()]
    assert kept == ["id,name", "ID, Name", "Name,ID", "", "  ", None, "﻿ID,Name"]
    # An empty or whitespace-only header turns the filter off.
    assert drop_header_lines(df, "").count() == len(rows)
    assert drop_header_lines(df, " \t ").count() == len(rows)
    assert drop_header_lines(df, None).count() == len(rows)
    assert header_key(" a ") == "a"
    flags = [r.c for r in df.select(is_header_copy("value", F.lit("ID,Name")).alias("c")).collect()]
    assert flags == [True, True, True, False, False, False, False, False, False, False]


def test_gunzip_members_statuses():
    one = gzip.compress(b"a\nb\n")
    two = one + gzip.compress(b"c\n")
    assert codec.gunzip_members(b"") == (codec.ZERO_BYTES, 0, b"")
    assert codec.gunzip_members(two) == (codec.OK, 2, b"a\nb\nc\n")
    assert codec.gunzip_members(b"plain,text\n")[0] == codec.NOT_GZIP
    assert codec.gunzip_members(one[:-3])[0] == codec.CORRUPT_GZIP
    assert codec.gunzip_members(one + b"junk")[0] == codec.CORRUPT_GZIP
    assert codec.gunzip_members(gzip.compress(b""))[:2] == (codec.OK, 1)
    assert codec.decode_text(gzip.compress(b"ok\n\xff\xfe\n"))[0] == codec.BAD_UTF8


def g(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"))


def test_header_discovery_line_ends_and_limits():
    assert codec.first_line_for_header(g(" a,b \r\n1,2\n")) == ("a,b", None)
    assert codec.first_line_for_header(g("a,b\rc\n")) == ("a,b", None)
    assert codec.first_line_for_header(g("﻿a,b\n")) == ("﻿a,b", None)
    assert codec.first_line_for_header(g("a,b")) == ("a,b", None)
    assert codec.first_line_for_header(g("\n1,2\n")) == (None, "blank_first_line")
    assert codec.first_line_for_header(b"a,b\n") == (None, codec.NOT_GZIP)
    assert codec.first_line_for_header(gzip.compress(b"a,\xffb\n")) == ("a,�b", None)
    # A header split across members is still one line.
    assert codec.first_line_for_header(g("a,") + g("b\n1\n")) == ("a,b", None)
    # Beyond the stored-byte probe the line end is never seen.
    rng = random.Random(1)
    wide = ",".join("".join(rng.choice("abcdefghij") for _ in range(12)) for _ in range(2000))
    data = gzip.compress((wide + "\n1\n").encode())
    assert len(data) > codec.HEADER_PROBE_BYTES
    assert codec.first_line_for_header(data) == (None, "header_beyond_4096")


def test_invalid_utf8_runs():
    assert codec.invalid_utf8_runs(b"ab\xff\xfecd") == (2, "ab��cd")
    assert codec.invalid_utf8_runs(b"ok") == (0, "ok")


NAMES = ["a/x.csv.gz", "a/b/x.csv.gz", "a/.x.csv.gz", "a/_x.csv.gz", "a/x.txt.gz", "a/x1.csv.gz", "a/x?.csv.gz",
         "a/[x].csv.gz", "a/x+y.csv.gz", "a/x.csv.gz/", "b/x.csv.gz", "a/dt=1/x.csv.gz", "a/x", "ax.csv.gz"]
PATTERNS = ["a/*.csv.gz", "a/**.csv.gz", "a/**", "a/x?.csv.gz", "a/x[0-9].csv.gz", "a/x[!0-9].csv.gz", "a/x.csv.gz",
            "a/*/x.csv.gz", "a/[x].csv.gz", "*", "**", "a/x+y.csv.gz", "a/*x*", "a/dt=*/*.csv.gz"]


def test_matches_agree_with_plain_matcher(spark):
    for p in PATTERNS:
        for n in NAMES:
            assert name_matches(p, n) == brute.glob_match(p, n), (p, n)
    pairs = [(p, n) for p in PATTERNS for n in NAMES]
    df = spark.createDataFrame(pairs, "p STRING, n STRING").withColumn("re", pattern_regex("p"))
    got = {(r.p, r.n) for r in df.where(F.expr("n rlike re")).collect()}
    assert got == {(p, n) for p, n in pairs if brute.glob_match(p, n)}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab/*?.", max_size=8), st.text(alphabet="ab/.", max_size=8))
def test_matches_property(pattern, name):
    assert name_matches(pattern, name) == brute.glob_match(pattern, name)


def test_candidate_prefix_and_suffix(spark):
    cases = {
        "exports/a/*.csv.gz": ("exports/a/", ".csv.gz"),
        "exports/a/*": ("exports/a/", ".csv.gz"),
        "exports/a/x.csv.gz": ("exports/a/x.csv.gz", ".csv.gz"),
        "exports/*/tenant=*/part-*.gz": ("exports/", ".gz"),
        "exports/a/x?.csv": ("exports/a/x?.csv", ".csv.gz"),
    }
    df = spark.createDataFrame([(p,) for p in cases], "p STRING")
    got = {r.p: (r.pre, r.suf) for r in df.select("p", candidate_prefix(F.col("p")).alias("pre"), candidate_suffix(F.col("p")).alias("suf")).collect()}
    assert got == cases


def test_text_in_blocks_equals_the_whole_text(monkeypatch):
    # Texts and damage made up for the test.
    members = [gzip.compress(t) for t in (b"a,b\r\n1,\xc3", b"\xa9\n", b"", b"\n\nlong line " * 9 + b"\r")]
    whole = b"".join(members)
    bad = gzip.compress(b"ok\n\xff\n")
    for size in (1, 7, 1 << 20):
        monkeypatch.setattr(codec, "TEXT_BLOCK", size)
        for data in (whole, whole[:-3], whole + b"x", b"x" + whole, b"", members[2], bad + whole, bad + whole[:-3]):
            blocks = codec.TextBlocks(memoryview(data))
            found = list(blocks)
            status, count, text, _ = codec.decode_text(data)
            assert (blocks.status, blocks.members) == (status, count)
            if text is not None:
                assert "".join(found) == text
                assert [line for block in found for line in codec.split_lines(block)] == codec.split_lines(text)
