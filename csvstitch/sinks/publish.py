"""Publish staged gzip parts as single objects, from executor tasks.

A publish row names a folder of gzip parts and a target object. The task
that gets the row writes a gzip member holding the header, then the bytes of
every part in name order, to a file in the staging area (or a hidden sibling of
the target, if that is on another file system), and renames it over the target. Nothing is decompressed, and the bytes never pass through
the driver; requests publish in parallel, one task per partition of rows.

A retried task writes the same bytes again and renames again, so a lost
executor only costs the time of its publishes.
"""

from __future__ import annotations

import gzip
import os
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd

CHUNK = 1 << 20


def arrow_fs(path: str):
    """``(filesystem, inner path)`` for a Spark-style path, via ``pyarrow.fs``."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    place, separator, rest = path.partition("://")
    # Spark's paths are plain text, while a URI has special characters encoded.
    return pafs.FileSystem.from_uri(place + separator + quote(rest)) if separator else (pafs.LocalFileSystem(), path)


def part_files(fs, folder: str) -> list[str]:
    """Data files directly in ``folder``, in name order; marker files excluded."""
    from pyarrow import fs as pafs

    try:
        infos = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    except FileNotFoundError:
        return []
    names = [i.path for i in infos if i.type == pafs.FileType.File and not i.base_name.startswith(("_", "."))]
    return sorted(names)


def put_once(fs, folder: str, name: str, data: bytes | BinaryIO) -> None:
    """Write a file that is complete as soon as it has its name; one that is there already stays.

    ``data`` is what the file is to hold, or an open file to copy from its start.
    """
    target, tmp = f"{folder}/{name}", f"{folder}/.{name}.{uuid.uuid4().hex}"
    info = fs.get_file_info(target)
    if info.type == info.type.File:
        return
    fs.create_dir(folder, recursive=True)
    with fs.open_output_stream(tmp, compression=None) as out:
        if isinstance(data, bytes):
            out.write(data)
        else:
            data.seek(0)
            while block := data.read(CHUNK):
                out.write(block)
    fs.move(tmp, target)


def same_volume(a: str, b: str) -> bool:
    """Whether a file can be renamed from one folder to the other; local folders may be on different disks."""
    return not (os.path.isdir(a) and os.path.isdir(b)) or os.stat(a).st_dev == os.stat(b).st_dev


def header_member(header: str) -> bytes:
    """A gzip member holding just the header line."""
    return gzip.compress((header + "\n").encode("utf-8"), mtime=0)


def publish_object(header: str | None, parts_dir: str | None, target: str) -> int:
    """Write ``header`` (if any) and the parts in ``parts_dir`` to ``target``; returns bytes written."""
    parts: list[str] = []
    if parts_dir:
        src_fs, inner = arrow_fs(parts_dir)
        parts = part_files(src_fs, inner)
    return join_files(b"" if header is None else header_member(header), parts, b"", parts_dir, target)


def join_files(before: bytes, parts: list[str], after: bytes, staging: str | None, target: str) -> int:
    """Write some bytes, the contents of files in order, and more bytes to ``target``; returns bytes written.

    ``parts`` are paths within the file system of ``staging``, the folder they lie in.
    """
    fs, tgt = arrow_fs(target)
    parent, _, name = tgt.rpartition("/")
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.inprogress"
    src_fs = fs
    if staging:
        src_fs, inner = arrow_fs(staging)
        if src_fs.equals(fs) and same_volume(inner.rstrip("/").rpartition("/")[0], parent):
            # In the staging area, where no input pattern finds what a killed task leaves.
            tmp = f"{inner.rstrip('/')}.{uuid.uuid4().hex}.inprogress"
    written = len(before) + len(after)
    try:
        with fs.open_output_stream(tmp, compression=None) as out:
            out.write(before)
            for p in parts:
                with src_fs.open_input_stream(p, compression=None) as src:
                    while buf := src.read(CHUNK):
                        out.write(buf)
                        written += len(buf)
            out.write(after)
        fs.move(tmp, tgt)
    finally:
        info = fs.get_file_info(tmp)
        if info.type != info.type.NotFound:
            fs.delete_file(tmp)
    return written


def publish_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: rows ``rid, header, parts_dir, target`` -> ``rid, target, bytes``."""
    for pdf in frames:
        sizes = [
            publish_object(h, d, t) for h, d, t in zip(pdf["header"], pdf["parts_dir"], pdf["target"])
        ]
        yield pd.DataFrame({"rid": pdf["rid"], "target": pdf["target"], "bytes": sizes})
