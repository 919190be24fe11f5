"""Single-member gzip written by several tasks."""

import random
import zlib

from csvstitch.sinks.single_file import write_single_csv_gz
from csvstitch.sinks.single_member import joined_crc


def test_joined_checksums():
    rng = random.Random(3)
    for sizes in ((0, 0), (5, 0), (0, 5), (1, 1), (1000, 70_001)):
        a, b = (rng.randbytes(n) for n in sizes)
        assert joined_crc(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)


def test_a_reader_of_the_first_member_sees_every_line(spark, scratch):
    lines = spark.range(0, 5000, 1, 7).selectExpr("concat(id, ',\u00e9') as value")
    path = write_single_csv_gz(lines, f"{scratch}/out", "n,x", single_member=True)
    with open(path, "rb") as f:
        reader = zlib.decompressobj(31)
        text = reader.decompress(f.read())
    assert reader.eof and not reader.unused_data
    assert text.decode().split("\n") == ["n,x", *(f"{k},\u00e9" for k in range(5000)), ""]


def test_no_lines(spark, scratch):
    path = write_single_csv_gz(spark.createDataFrame([], "value string"), f"{scratch}/out", "n", single_member=True)
    with open(path, "rb") as f:
        assert zlib.decompress(f.read(), 31) == b"n\n"
