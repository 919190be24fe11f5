"""Small merges over shards the test writes, one rule each.

Each case is a list of shards (lines joined with LF) in name order, the
header argument and the expected output: first line exact, rest as a
multiset; an exception type means the merge must fail and publish nothing.
"""

import gzip
import os
from collections import Counter

import pytest

from csvstitch.plans.merge import merge_csv

H = "ID,Name,Value"


def gz(lines):
    return gzip.compress("".join(x + "\n" for x in lines).encode("utf-8"), mtime=0)


def _half(data: bytes) -> bytes:
    return data[: len(data) // 2]


CASES = {
    "duplicates_kept": ([gz([H, "a"]), gz([H, "a"])], None, [H, "a", "a"]),
    "mid_file_copy_dropped": ([gz([H, "a", H, "b"])], None, [H, "a", "b"]),
    "headerless_shard_keeps_first_row": ([gz([H, "a"]), gz(["b"])], None, [H, "a", "b"]),
    "padding_kept_on_data": ([gz([" " + H + " ", " a "])], None, [H, " a "]),
    "reordered_header_is_data": ([gz([H, "a"]), gz(["Name,ID,Value", "b"])], None, [H, "a", "Name,ID,Value", "b"]),
    "blank_lines_kept": ([gz([H, "", " ", "a"])], None, [H, "", " ", "a"]),
    "explicit_header_not_a_rename": ([gz([H, "a"])], "X,Y,Z", ["X,Y,Z", H, "a"]),
    "explicit_header_verbatim": ([gz([H, "a"])], " " + H + " ", [" " + H + " ", "a"]),
    "empty_explicit_header_discovers": ([gz([H, "a"])], "", [H, "a"]),
    "blank_explicit_header_filters_nothing": ([gz([H, "", "a"])], " ", [" ", H, "", "a"]),
    "only_headers": ([gz([H]), gz([H])], None, [H]),
    "zero_byte_file_skipped": ([b"", gz([H, "a"])], None, [H, "a"]),
    "gzip_of_nothing_fails_discovery": ([gzip.compress(b""), gz([H, "a"])], None, ValueError),
    "blank_first_line_fails_discovery": ([gz(["", H, "a"])], None, ValueError),
    "lone_cr_is_data": ([gzip.compress(f"{H}\r\na\rb\r\n".encode())], None, [H, "a\rb"]),
    "invalid_utf8_fails": ([gz([H]) + gzip.compress(b"a\xffb\n")], None, Exception),
    "truncated_gzip_fails": ([gz([H, "a"]), _half(gz([str(i * 7919) for i in range(2000)]))], H, Exception),
    "plain_text_fails": ([gz([H, "a"]), b"b,c\n"], H, Exception),
    "bom_at_file_start_dropped": ([gz([H, "a"]), gz(["﻿" + H, "b"])], None, [H, "a", "b"]),
    "quoted_newline_lines_kept": ([gz([H, '1,"x', 'y",2'])], None, [H, '1,"x', 'y",2']),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_edge_case(spark, scratch, name):
    shards, header, expected = CASES[name]
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    for i, data in enumerate(shards):
        with open(os.path.join(d, f"s{i:02d}.csv.gz"), "wb") as f:
            f.write(data)
    prefix = os.path.join(scratch, "out", "m")
    if isinstance(expected, type):
        with pytest.raises(expected):
            merge_csv(spark, f"{d}/*.csv.gz", prefix, header=header)
        assert not os.path.exists(prefix + "-00000-of-00001.csv.gz")
        return
    out = merge_csv(spark, f"{d}/*.csv.gz", prefix, header=header)
    with gzip.open(out, "rb") as f:
        text = f.read().decode("utf-8")
    assert text.endswith("\n")
    lines = text[:-1].split("\n")
    assert lines[0] == expected[0]
    assert Counter(lines[1:]) == Counter(expected[1:])


@pytest.mark.parametrize("hidden", ["x.dat", "_x.csv.gz", ".x.csv.gz"])
def test_misnamed_and_hidden_files_are_merged(spark, scratch, hidden):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with open(os.path.join(d, hidden), "wb") as f:
        f.write(gz(["﻿" + H, "a"]))
    out = merge_csv(spark, os.path.join(d, hidden), os.path.join(scratch, "out", "m"), header=H)
    with gzip.open(out, "rb") as f:
        assert f.read().decode("utf-8") == f"{H}\na\n"


def test_single_named_file_without_wildcard(spark, scratch):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with open(os.path.join(d, "x.gz"), "wb") as f:
        f.write(gz([H, "a"]))
    # Candidates default to the .csv.gz suffix, so discovery finds nothing here.
    with pytest.raises(ValueError):
        merge_csv(spark, os.path.join(d, "x.gz"), os.path.join(scratch, "o1", "m"))
    out = merge_csv(spark, os.path.join(d, "x.gz"), os.path.join(scratch, "o2", "m"), header=H)
    with gzip.open(out, "rb") as f:
        assert f.read().decode("utf-8") == f"{H}\na\n"


def test_pattern_matching_nothing_fails(spark, scratch):
    with pytest.raises(Exception):
        merge_csv(spark, f"{scratch}/none/*.csv.gz", f"{scratch}/out/m", header=H)
