"""The streaming read-back must give the same facts and lines as the in-row decoder.

Objects are written by the test: plain gzip, several members, CRLF, lone CR,
empty members, zero bytes, plain text, truncated gzip, trailing garbage and
invalid UTF-8.
"""

import gzip
import io
import os
import zlib

import pytest

from csvstitch.functions import codec
from csvstitch.sources import streamed
from csvstitch.sources.objects import inspect_objects, object_lines


def gz(text: bytes) -> bytes:
    return gzip.compress(text, mtime=0)


BIG = "".join(f"{i},{i * 7919 % 1000003},é\n" for i in range(40000)).encode()

OBJECTS = {
    "plain": gz(b"h,a\n1,2\n3,4\n"),
    "members": gz(b"h,a\n") + gz(b"1,2\n") + gz(b"3,4"),
    "crlf": gz(b"h,a\r\n1,2\r\nx\ry\r\n"),
    "empty_member_between": gz(b"h\n") + gz(b"") + gz(b"1\n"),
    "gzip_of_nothing": gz(b""),
    "zero_bytes": b"",
    "plain_text": b"h,a\n1,2\n",
    "one_byte": b"\x1f",
    "truncated": gz(BIG)[:5000],
    "trailing_garbage": gz(b"h\n1\n") + b"xx",
    "bad_utf8": gz(b"h\n") + gz(b"a\xffb\n"),
    "no_final_newline": gz(b"h\n\n1"),
    "big": gz(BIG),
    "bom": gz("﻿h\n1\n".encode()),
}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streamed")
    for name, data in OBJECTS.items():
        (root / f"{name}.gz").write_bytes(data)
    return str(root)


def _in_row(spark, root):
    raw = spark.read.format("binaryFile").load(root)
    return streamed.normalized(raw.select("path", "content"))


def test_summaries_match_in_row_decoder(spark, written):
    cols = ["path", "status", "members", "lines", "final_newline", "text_hash", "first_line"]
    got = streamed.normalized(streamed.stream_summaries(streamed.list_paths(spark, root=written)))
    want = inspect_objects(_in_row(spark, written), ["path"]).select(*cols)
    got_rows = {r.path: r.asDict() for r in got.select(*cols).collect()}
    want_rows = {r.path: r.asDict() for r in want.collect()}
    # Spark's file listing skips zero-byte files, for both readers alike.
    assert len(got_rows) == len(OBJECTS) - 1
    assert got_rows == want_rows
    statuses = {os.path.basename(p): r["status"] for p, r in got_rows.items()}
    assert statuses["truncated.gz"] == codec.CORRUPT_GZIP
    assert statuses["trailing_garbage.gz"] == codec.CORRUPT_GZIP
    assert statuses["plain_text.gz"] == codec.NOT_GZIP
    assert statuses["bad_utf8.gz"] == codec.BAD_UTF8
    assert "zero_bytes.gz" not in statuses


def test_lines_match_in_row_decoder(spark, written):
    readable = [os.path.join(written, f"{n}.gz") for n in ("plain", "members", "crlf", "empty_member_between", "gzip_of_nothing", "zero_bytes", "no_final_newline", "big", "bom")]
    got = streamed.normalized(streamed.stream_lines(streamed.list_paths(spark, paths=readable)))
    raw = streamed.normalized(spark.read.format("binaryFile").load(readable).select("path", "content"))
    want = object_lines(raw, ["path"]).select("path", "line_number", "value")
    got_rows = sorted(tuple(r) for r in got.collect())
    want_rows = sorted(tuple(r) for r in want.collect())
    assert got_rows == want_rows
    assert len(got_rows) > 40000


@pytest.mark.parametrize("name", ["truncated", "bad_utf8", "plain_text"])
def test_lines_fail_on_unreadable_object(spark, written, name):
    paths = streamed.list_paths(spark, paths=[os.path.join(written, f"{name}.gz")])
    with pytest.raises(Exception, match="unreadable object"):
        streamed.stream_lines(paths).collect()


@pytest.mark.parametrize("read_chunk,out_chunk", [(1, 1), (3, 7), (64, 5), (1 << 20, 3)])
def test_chunk_boundaries_do_not_change_lines(monkeypatch, read_chunk, out_chunk):
    monkeypatch.setattr(streamed, "READ_CHUNK", read_chunk)
    monkeypatch.setattr(streamed, "OUT_CHUNK", out_chunk)
    data = OBJECTS["members"] + OBJECTS["crlf"] + gz(BIG[:3000])
    counts: dict = {}
    pieces = list(streamed.split_lines(streamed.gunzip_chunks(io.BytesIO(data), "x", counts)))
    _status, members, raw = codec.gunzip_members(data)
    want = raw.split(b"\n")
    if raw.endswith(b"\n"):
        want = want[:-1]
    assert pieces == want
    assert counts["members"] == members == 5


def test_bad_checksum_is_corrupt():
    data = bytearray(gz(b"h\n1\n"))
    data[-8] ^= 0xFF
    with pytest.raises(streamed.Unreadable) as err:
        list(streamed.gunzip_chunks(io.BytesIO(bytes(data)), "x", {}))
    assert err.value.status == codec.CORRUPT_GZIP
    with pytest.raises(zlib.error):
        zlib.decompress(bytes(data), 31)
