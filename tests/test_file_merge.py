"""Merging gzip shards on a file system, decoded back with Python's gzip."""

import gzip
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from csvstitch.plans.merge import discover_header, merge_csv
from csvstitch.sinks.single_file import write_single_csv_gz
from csvstitch.sources.files import first_shard, list_shards, read_lines

H = "id,name,qty"


def put(folder, rel, data: bytes):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def gz(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"), mtime=0)


def output_lines(path):
    with gzip.open(path, "rb") as f:
        text = f.read().decode("utf-8")
    assert text.endswith("\n")
    return text[:-1].split("\n")


@pytest.fixture()
def shards(scratch):
    """Made-up export shards with the layouts real exports show."""
    d = os.path.join(scratch, "in")
    put(d, "p-00.csv.gz", gz(f"{H}\n1,a,1\n2,b,2\n"))
    put(d, "p-01.csv.gz", gz(f"{H}\r\n3,c,3\r\n4,d\r,4\r\n"))
    put(d, "p-02.csv.gz", gz(f"  {H}　\n5,e,5\n\n   \n{H}\n6,f,6\n{H}"))
    put(d, "p-03.csv.gz", gz("7,g,7\n7,g,7\n8,\"x\ny\",8"))
    put(d, "p-04.csv.gz", gz("ID,NAME,QTY\n9,h,9\n") + gz("10,i,10\n"))
    put(d, "p-05.csv.gz", gz(""))
    put(d, "_p-06.csv.gz", gz(f"{H}\n11,j,11\n"))
    put(d, "p-07.dat", gz("12,k,12\n"))
    put(d, "sub/p-08.csv.gz", gz("13,l,13\n"))
    return d


EXPECTED_BODY = [
    "1,a,1", "2,b,2", "3,c,3", "4,d\r,4", "5,e,5", "", "   ", "6,f,6",
    "7,g,7", "7,g,7", "8,\"x", "y\",8", "ID,NAME,QTY", "9,h,9", "10,i,10", "11,j,11",
]


def test_read_lines_keeps_every_line(spark, shards):
    got = Counter(r.value for r in read_lines(spark, f"{shards}/*.csv.gz").collect())
    want = Counter(EXPECTED_BODY + [H, f"  {H}　", H, H, H, H])
    assert got == want


def test_only_matching_files_are_opened(spark, scratch):
    put(scratch, "in/a+b c%41/é{1}.csv.gz", gz("x\n"))
    put(scratch, "in/a+b c%41/deeper/y.csv.gz", gz("y\n"))
    put(scratch, "in/a+b c%41/damaged.csv.gz", b"not gzip")
    put(scratch, "in/a+b c%41/_hidden/z.csv.gz", gz("z\n"))
    assert [r.value for r in read_lines(spark, f"{scratch}/in/a+b c%41/é*.csv.gz").collect()] == ["x"]
    assert sorted(r.value for r in read_lines(spark, f"file://{scratch}/in/**/?.csv.gz").collect()) == ["y", "z"]
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{scratch}/nowhere/*.csv.gz")


def test_misnamed_file_is_read_as_gzip(spark, shards):
    assert [r.value for r in read_lines(spark, f"{shards}/*.dat").collect()] == ["12,k,12"]


def test_merge_discovers_header_and_drops_copies(spark, shards, scratch):
    out = merge_csv(spark, f"{shards}/*.csv.gz", f"{scratch}/out/merged")
    assert out.endswith("merged-00000-of-00001.csv.gz")
    lines = output_lines(out)
    assert lines[0] == H
    assert Counter(lines[1:]) == Counter(EXPECTED_BODY)


def test_explicit_header_written_verbatim(spark, shards, scratch):
    out = merge_csv(spark, f"{shards}/*.csv.gz", f"{scratch}/out/x", header=f" {H}\t")
    lines = output_lines(out)
    assert lines[0] == f" {H}\t"
    assert Counter(lines[1:]) == Counter(EXPECTED_BODY)


def test_explicit_header_is_not_a_rename(spark, shards, scratch):
    out = merge_csv(spark, f"{shards}/p-0[0-1].csv.gz", f"{scratch}/out/y", header="a,b,c")
    lines = output_lines(out)
    assert lines[0] == "a,b,c"
    assert Counter(lines[1:]) == Counter([H, "1,a,1", "2,b,2", H, "3,c,3", "4,d\r,4"])


def test_each_file_stays_together_and_in_order(spark, shards, scratch):
    out = merge_csv(spark, f"{shards}/**.csv.gz", f"{scratch}/out/z")
    text = "\n".join(output_lines(out))
    assert "7,g,7\n7,g,7\n8,\"x\ny\",8" in text
    assert "5,e,5\n\n   \n6,f,6" in text


def test_candidates_and_first_shard(spark, shards):
    names = sorted(os.path.relpath(r.path, shards) for r in list_shards(spark, f"{shards}/p-*.csv.gz").collect())
    # Zero bytes are skipped, deeper folders and gzip of nothing are kept.
    assert names == ["p-00.csv.gz", "p-01.csv.gz", "p-02.csv.gz", "p-03.csv.gz", "p-04.csv.gz", "p-05.csv.gz"]
    first = first_shard(list_shards(spark, f"{shards}/*.csv.gz")).collect()
    assert os.path.basename(first[0].path) == "_p-06.csv.gz"
    found = discover_header(spark, f"{shards}/*.csv.gz").collect()
    assert found[0].header == H


def test_discovery_failure_raises_before_any_scan(spark, scratch):
    d = os.path.join(scratch, "blank")
    put(d, "a.csv.gz", gz("\n1,2\n"))
    put(d, "b.csv.gz", gz("h\n1,2\n"))
    with pytest.raises(ValueError):
        merge_csv(spark, f"{d}/*.csv.gz", f"{scratch}/out/blank")
    assert not os.path.exists(f"{scratch}/out/blank-00000-of-00001.csv.gz")


def test_bad_file_fails_and_publishes_nothing(spark, scratch):
    d = os.path.join(scratch, "bad")
    put(d, "a.csv.gz", gz("h\n1\n"))
    put(d, "b.csv.gz", gz("h\n2\n")[:-6])
    with pytest.raises(Exception):
        merge_csv(spark, f"{d}/*.csv.gz", f"{scratch}/out/bad", header="h")
    assert not os.path.exists(f"{scratch}/out/bad-00000-of-00001.csv.gz")


def test_rerun_replaces_output_and_keeps_old_on_failure(spark, scratch):
    d = os.path.join(scratch, "re")
    put(d, "a.csv.gz", gz("h\n1\n"))
    out = merge_csv(spark, f"{d}/*.csv.gz", f"{scratch}/out/re")
    assert output_lines(out) == ["h", "1"]
    put(d, "b.csv.gz", b"\x1f\x8b broken")
    with pytest.raises(Exception):
        merge_csv(spark, f"{d}/*.csv.gz", f"{scratch}/out/re")
    assert output_lines(out) == ["h", "1"]


def test_output_matching_input_is_rejected(spark, scratch):
    d = os.path.join(scratch, "self")
    put(d, "a.csv.gz", gz("h\n1\n"))
    with pytest.raises(ValueError):
        merge_csv(spark, f"{d}/*.csv.gz", f"{d}/merged")


def test_merge_is_idempotent_on_its_output(spark, shards, scratch):
    first = merge_csv(spark, f"{shards}/*.csv.gz", f"{scratch}/o1/m")
    again = merge_csv(spark, first, f"{scratch}/o2/m", header=H)
    assert Counter(output_lines(again)) == Counter(output_lines(first))


def test_empty_body_still_holds_header(spark, scratch):
    d = os.path.join(scratch, "only")
    put(d, "a.csv.gz", gz("h\nh\n  h\n"))
    out = merge_csv(spark, f"{d}/*.csv.gz", f"{scratch}/out/only")
    assert output_lines(out) == ["h"]


def test_single_member_output(spark, scratch):
    rows = spark.createDataFrame([("a",), ("",), (None,), ("b",)], "value STRING")
    out = write_single_csv_gz(rows, f"{scratch}/sm/x", "h", single_member=True)
    with open(out, "rb") as f:
        data = f.read()
    # A reader that stops after the first member still sees every line.
    text = zlib.decompress(data, 31).decode()
    assert text.split("\n")[0] == "h" and Counter(text.split("\n")[1:-1]) == Counter(["a", "", "", "b"])
    multi = write_single_csv_gz(rows, f"{scratch}/mm/x", "h")
    assert Counter(output_lines(multi)) == Counter(text[:-1].split("\n"))


def test_large_files_are_shared_by_many_tasks(spark, scratch, monkeypatch):
    from csvstitch.sources import large_files

    # Made-up text; members end anywhere, also inside a line or a character, and one line spans several parts.
    line = lambda n: f"{n},é{zlib.crc32(str(n).encode()):x}" + "\r" * (n % 3 == 0)
    text = "\ufeff" + "\n".join([*map(line, range(3000)), "".join(map(line, range(1, 9000, 3))), "", *map(line, range(500))])
    data = text.encode()
    members = [gzip.compress(data[at : at + 1501], mtime=0) for at in range(0, len(data), 1501)]
    put(scratch, "in/many.csv.gz", b"".join(members))
    put(scratch, "in/one.csv.gz", gz(text + "\n"))
    put(scratch, "in/small.csv.gz", gz("a\nb"))
    monkeypatch.setattr(large_files, "PART_BYTES", 5000)

    lines = read_lines(spark, f"{scratch}/in/*.csv.gz", with_path=True).withColumn("task", F.spark_partition_id()).collect()
    want = [piece.removesuffix("\r") for piece in text.removeprefix("\ufeff").split("\n")]
    for name in ("many", "one"):
        assert [r.value for r in lines if r.path.endswith(f"/{name}.csv.gz")] == want
    assert sorted(r.value for r in lines if r.path.endswith("/small.csv.gz")) == ["a", "b"]
    assert len({r.task for r in lines if r.path.endswith("/many.csv.gz")}) > 3

    put(scratch, "cut/x.csv.gz", b"".join(members)[:-9])
    with pytest.raises(Exception, match="unreadable object"):
        read_lines(spark, f"{scratch}/cut/*.csv.gz").collect()
