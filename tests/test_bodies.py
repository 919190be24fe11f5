"""Requests listed with the files they read, and files on their way to the tasks that pack them."""

import gzip
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from csvstitch.sinks.bodies import packed_bodies, readers_of_files
from csvstitch.sources.objects import _line_batches, attach_content, decode_objects, stored_bytes


def test_a_file_with_many_readers_takes_several_rows(spark):
    work = [(rid, "b", "hot", 1) for rid in range(25)] + [(3, "b", "cold", 1)]
    rows = readers_of_files(spark.createDataFrame(work, "rid bigint, bucket string, name string, generation bigint"), F.struct("rid"), 10).collect()
    assert sorted((r.name, len(r.readers)) for r in rows) == [("cold", 1), ("hot", 5), ("hot", 10), ("hot", 10)]
    assert Counter((reader.rid, r.bucket, r.name, r.generation) for r in rows for reader in r.readers) == Counter(work)


def test_contents_reach_python_in_small_batches(spark, scratch):
    columns = ["'b' as bucket", "concat('f', id) as name", "1L as generation", "cast(repeat('x', 1000000) as binary) as content"]
    spark.range(0, 40, 1, 1).selectExpr(*columns).write.parquet(f"{scratch}/objects")
    objects = spark.read.parquet(f"{scratch}/objects")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes], "files": [batch.num_rows]})

    found = attach_content(objects, objects.select("bucket", "name", "generation")).mapInArrow(sizes, "bytes bigint, files bigint").collect()
    assert sum(f.files for f in found) == 40
    assert max(f.bytes for f in found) < 6_000_000


def test_a_large_object_is_packed_without_holding_its_text():
    # Random text made up for the test, as it does not compress well.
    text = b"h\n" + random.Random(1).randbytes(20_000_000).hex("\n", 500).encode() + b"\n"
    stored = gzip.compress(text, 1)
    tracemalloc.start()
    try:
        with packed_bodies(stored, {"h", ""}) as (status, lines, bodies):
            peak = tracemalloc.get_traced_memory()[1]
            members = {}
            for key, body in bodies.items():
                body.member.seek(0)
                members[key] = gzip.decompress(body.member.read())
    finally:
        tracemalloc.stop()
    assert (status, lines, bodies["h"].copies) == ("ok", 40_001, 1)
    assert members == {"h": text[2:], "": text}
    assert peak < len(text) / 3


def test_lines_of_a_large_object_are_decoded_block_by_block():
    text = "".join(f"{n},{'x' * 1000}\n" for n in range(20_000))
    content = pa.scalar(gzip.compress(text.encode(), 1), pa.binary())
    schema = pa.schema([("name", pa.string()), ("line_number", pa.int64()), ("value", pa.string()), ("crlf", pa.bool_())])
    batches = list(_line_batches(stored_bytes(content), {"name": pa.scalar("f")}, schema))
    assert pa.Table.from_batches(batches).column("value").to_pylist() == text.splitlines()
    assert [n for b in batches for n in b.column("line_number").to_pylist()] == list(range(1, 20_001))
    assert max(b.nbytes for b in batches) < 3_000_000


def test_unreadable_objects_have_a_status_and_no_lines(spark):
    # Damaged objects made up for the test.
    contents = {"cut": gzip.compress(b"a\nb\n")[:-3], "plain": b"a\nb\n", "latin": gzip.compress(b"a\n\xe9\n"), "none": None, "good": gzip.compress(b"a\nb")}
    objects = spark.createDataFrame(list(contents.items()), "name string, content binary").coalesce(1)
    found = decode_objects(objects, ["name"]).select("name", "status", "lines", "line_number", "value").collect()
    summaries = {r.name: (r.status, r.lines) for r in found if r.line_number == 0}
    assert summaries == {"cut": ("corrupt_gzip", None), "plain": ("not_gzip", None), "latin": ("bad_utf8", None), "none": ("zero_bytes", 0), "good": ("ok", 2)}
    assert sorted((r.name, r.line_number, r.value) for r in found if r.line_number) == [("good", 1, "a"), ("good", 2, "b")]
