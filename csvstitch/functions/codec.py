"""Gzip and line codec used inside Spark tasks.

Everything here works on one object's bytes at a time and is called from
Arrow-batched Spark tasks (``mapInArrow`` / pandas UDFs); Spark decides which
task sees which object.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

GZIP_MAGIC = b"\x1f\x8b"

# Largest compressed prefix read when discovering a header, in stored bytes.
HEADER_PROBE_BYTES = 4096

# Stored bytes decompressed at a time.
MEMBER_BLOCK = 16384

# Text bytes handled at a time; a block ends with a line, however long that is.
TEXT_BLOCK = 1 << 20

# File statuses, in the order the checks are applied.
ZERO_BYTES = "zero_bytes"
NOT_GZIP = "not_gzip"
CORRUPT_GZIP = "corrupt_gzip"
BAD_UTF8 = "bad_utf8"
OK = "ok"

READABLE = (ZERO_BYTES, OK)


def member_pieces(data: bytes | memoryview) -> Iterator[tuple[bytes, int]]:
    """Decompressed pieces of each gzip member of ``data``, with the member's stored length beside its last piece, else 0.

    Raises ``zlib.error`` at the first byte that is not part of a complete, valid
    member. Takes time in proportion to the data, however many members it has.
    """
    view = memoryview(data)
    pos = 0
    while pos < len(view):
        start = pos
        if view[pos : pos + len(GZIP_MAGIC)] != GZIP_MAGIC:
            raise zlib.error("not a gzip member")
        d = zlib.decompressobj(31)
        # In blocks, as zlib copies what it was given beyond the end of a member.
        while not d.eof and pos < len(view):
            block = view[pos : pos + MEMBER_BLOCK]
            piece = d.decompress(block)
            pos += len(block) - len(d.unused_data)
            yield piece, pos - start if d.eof else 0
        if not d.eof:
            raise zlib.error("truncated member")


def members_of(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Stored length and decompressed bytes of each gzip member of ``data``; raises as :func:`member_pieces`."""
    out = []
    for piece, stored in member_pieces(data):
        out.append(piece)
        if stored:
            yield stored, b"".join(out)
            out = []


class TextBlocks:
    """The text of one object, in blocks of whole lines, so that a large object is never held decompressed.

    Once all blocks are read, ``status`` and ``members`` are those of
    :func:`decode_text`. Blocks of an object that turns out to be bad must then be
    discarded.
    """

    def __init__(self, data: bytes | memoryview):
        self.data = data
        self.status: str | None = None
        self.members: int | None = None

    def __iter__(self) -> Iterator[str]:
        self.status, self.members = (OK if len(self.data) else ZERO_BYTES), 0
        try:
            for block in self._blocks():
                # Bytes after invalid text are still checked.
                if self.status == OK:
                    try:
                        text = block.decode("utf-8")
                    except UnicodeDecodeError:
                        self.status = BAD_UTF8
                    else:
                        yield text
        except zlib.error:
            self.status = CORRUPT_GZIP if self.data[: len(GZIP_MAGIC)] == GZIP_MAGIC else NOT_GZIP
            self.members = None

    def _blocks(self) -> Iterator[bytes]:
        def pieces() -> Iterator[bytes]:
            for piece, stored in member_pieces(self.data):
                self.members += stored > 0
                yield piece

        return line_blocks(pieces())


def line_blocks(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The bytes of ``pieces`` in blocks of whole lines, each of about 1 MB or one longer line."""
    held, size = [], 0
    for piece in pieces:
        cut = piece.rfind(b"\n") + 1
        if cut and size + cut >= TEXT_BLOCK:
            yield b"".join([*held, piece[:cut]])
            held, size, piece = [], 0, piece[cut:]
        held.append(piece)
        size += len(piece)
    if size:
        yield b"".join(held)


def gunzip_members(data: bytes) -> tuple[str, int | None, bytes | None]:
    """Decompress every gzip member of ``data``.

    Returns ``(status, members, raw_text)``. ``raw_text`` is the concatenated
    decompressed bytes for ``ok`` and ``bad_utf8`` (UTF-8 is not checked here),
    ``b""`` for zero bytes and ``None`` when the bytes are not complete gzip.
    Truncation, a bad checksum and trailing bytes that do not start another
    member all count as corrupt.
    """
    if not data:
        return ZERO_BYTES, 0, b""
    if not data.startswith(GZIP_MAGIC):
        return NOT_GZIP, None, None
    try:
        texts = [text for _, text in members_of(data)]
    except zlib.error:
        return CORRUPT_GZIP, None, None
    return OK, len(texts), b"".join(texts)


def decode_text(data: bytes) -> tuple[str, int | None, str | None, bytes | None]:
    """Decompress and strictly decode ``data``.

    Returns ``(status, members, text, raw)``; ``text`` is set only for readable
    files and ``raw`` holds the decompressed bytes for ``bad_utf8``.
    """
    status, members, raw = gunzip_members(data)
    if raw is None:
        return status, members, None, None
    try:
        return status, members, raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return BAD_UTF8, members, None, raw


def split_lines(text: str) -> list[str]:
    """Lines end at LF and lose one trailing CR; nothing follows a final LF."""
    lines = text.replace("\r\n", "\n").split("\n")
    last = lines.pop()
    return [*lines, last.removesuffix("\r")] if last else lines


def line_profile(data: bytes, header: str) -> tuple | None:
    """Lines, lines ending in CRLF, blank lines, whether the text ends in LF, copies of ``header``, first line.

    ``None`` for unreadable data.
    """
    _, _, text, _ = decode_text(data)
    if text is None:
        return None
    lines = split_lines(text)
    stripped = [line.strip() for line in lines]
    crlf = text.count("\r\n") + text.endswith("\r")
    return len(lines), crlf, stripped.count(""), text.endswith("\n"), stripped.count(header), lines[0] if lines else None


def first_line_for_header(data: bytes, size: int | None = None, limit: int | None = HEADER_PROBE_BYTES) -> tuple[str | None, str | None]:
    """Discover a header from one object's stored bytes.

    Returns ``(header, failure)``: the first line, decoded with invalid bytes
    as U+FFFD, ended by LF, CRLF or a lone CR, stripped of white space; or
    ``None`` and one of ``not_gzip``, ``header_beyond_4096``,
    ``blank_first_line``. ``data`` may be the start of an object of ``size`` bytes.
    At most ``limit`` stored bytes are read (``None``: all of ``data``), and a first
    line that does not end inside the text they decompress to fails. Damage
    after the end of the first line does not matter.
    """
    probe = data if limit is None else data[:limit]
    limited = (len(data) if size is None else size) > len(probe)
    line = bytearray()
    d = None
    for pos in range(len(probe)):
        if d is None:
            if not probe.startswith(GZIP_MAGIC, pos):
                return None, NOT_GZIP
            d = zlib.decompressobj(31)
        try:
            # Byte by byte, so that an error further on cannot take the first line with it.
            text = d.decompress(probe[pos : pos + 1])
        except zlib.error:
            return None, NOT_GZIP
        ends = [i for i in (text.find(b"\n"), text.find(b"\r")) if i >= 0]
        line += text[: min(ends)] if ends else text
        if ends:
            return _finish_header(bytes(line))
        if d.eof:
            d = None
    if limited:
        return None, "header_beyond_4096"
    if d is not None or not probe:
        return None, NOT_GZIP
    return _finish_header(bytes(line))


def _finish_header(line: bytes) -> tuple[str | None, str | None]:
    header = line.decode("utf-8", errors="replace").strip()
    if not header:
        return None, "blank_first_line"
    return header, None


def invalid_utf8_runs(piece: bytes) -> tuple[int, str]:
    """Count bytes in maximal invalid UTF-8 subsequences and decode leniently.

    Python's UTF-8 decoder reports each maximal invalid subsequence as one
    error, as the Unicode standard recommends, so each error becomes one
    U+FFFD and adds its length to the count.
    """
    text = piece.decode("utf-8", errors="replace")
    # U+FFFD may also stand in the piece itself.
    runs = text.count("\ufffd") - piece.count("\ufffd".encode())
    return len(piece) - (len(text.encode()) - 3 * runs), text
