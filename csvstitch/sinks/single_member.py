"""One gzip member, compressed by many tasks.

Some readers stop after a file's first gzip member. A member holds a series of
compressed blocks, and tasks can write those independently if each ends its own
on a byte border. They are then joined under one gzip header, and the checksum
of the whole is worked out from the checksums and lengths of the parts.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .publish import arrow_fs, join_files

GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
LAST_BLOCK = b"\x03\x00"
# The checksum's polynomial with its lowest power in the highest bit, and x^0 and x^8 in that notation.
POLYNOMIAL, ONE, BYTE = 0xEDB88320, 1 << 31, 1 << 23


def _product(a: int, b: int) -> int:
    """Product of two polynomials modulo the checksum's."""
    out = 0
    for power in range(31, -1, -1):
        if a >> power & 1:
            out ^= b
        b = b >> 1 ^ (POLYNOMIAL if b & 1 else 0)
    return out


def joined_crc(first: int, second: int, second_length: int) -> int:
    """CRC-32 of two runs of bytes in a row, from that of each and the length of the second."""
    shift, square = ONE, BYTE
    while second_length:
        if second_length & 1:
            shift = _product(shift, square)
        square = _product(square, square)
        second_length >>= 1
    return _product(shift, first) ^ second


def write_single_member(header: str, body: DataFrame, staging: str, target: str) -> None:
    """Write the header and the lines of ``body`` (one string column) as one gzip member.

    Only a name, a checksum and a length for each task come to the driver. A
    task that runs twice writes two files, and the one it reported is used.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = arrow_fs(staging)
        fs.create_dir(folder, recursive=True)
        path, crc, length = f"{folder}/{uuid.uuid4().hex}", 0, 0
        packer = zlib.compressobj(wbits=-15)
        with fs.open_output_stream(path, compression=None) as out:
            for batch in batches:
                text = "".join(f"{line}\n" for line in batch.column(0).to_pylist()).encode()
                crc, length = zlib.crc32(text, crc), length + len(text)
                out.write(packer.compress(text))
            out.write(packer.flush(zlib.Z_FULL_FLUSH))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "crc": [crc], "length": [length]})

    parts = sorted(body.mapInArrow(compress, "part bigint, path string, crc bigint, length bigint").collect())
    first = (header + "\n").encode()
    packer = zlib.compressobj(wbits=-15)
    before = GZIP_HEADER + packer.compress(first) + packer.flush(zlib.Z_FULL_FLUSH)
    crc, length = zlib.crc32(first), len(first)
    for part in parts:
        crc, length = joined_crc(crc, part.crc, part.length), length + part.length
    after = LAST_BLOCK + struct.pack("<II", crc, length & 0xFFFFFFFF)
    paths = [part.path for part in parts]

    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"bytes": [join_files(before, paths, after, staging, target) for _ in frame["id"]]})

    body.sparkSession.range(1).coalesce(1).mapInPandas(publish, "bytes bigint").collect()
