"""Plain-Python statement of the merge rules, used to check the Spark jobs.

It works row by row on collected test tables and is written from the rules,
not from the library: its own pattern matcher, its own line splitter and its
own header discovery.
"""

from __future__ import annotations

import io
import zlib

WS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def strip(s: str) -> str:
    return s.strip(WS)


def glob_match(pattern: str, name: str) -> bool:
    """Matches rule by recursion: ** any text, * no '/', ? one non-'/' char, [...] a class."""

    def go(i: int, j: int) -> bool:
        if i == len(pattern):
            return j == len(name)
        c = pattern[i]
        if pattern.startswith("**", i):
            k = i
            while k < len(pattern) and pattern[k] == "*":
                k += 1
            return any(go(k, t) for t in range(j, len(name) + 1))
        if c == "*":
            t = j
            while True:
                if go(i + 1, t):
                    return True
                if t == len(name) or name[t] == "/":
                    return False
                t += 1
        if j == len(name):
            return False
        if c == "?":
            return name[j] != "/" and go(i + 1, j + 1)
        if c == "[":
            end = pattern.find("]", i + 2 if pattern[i + 1 : i + 2] in ("!", "^") else i + 1)
            body_start = i + 1
            neg = pattern[body_start : body_start + 1] in ("!", "^")
            if neg:
                body_start += 1
            end = pattern.find("]", body_start + 1) if pattern[body_start : body_start + 1] == "]" else pattern.find("]", body_start)
            if end < 0:
                return name[j] == "[" and go(i + 1, j + 1)
            body = pattern[body_start:end]
            hit = False
            k = 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    hit = hit or body[k] <= name[j] <= body[k + 2]
                    k += 3
                else:
                    hit = hit or body[k] == name[j]
                    k += 1
            return (hit != neg) and go(end + 1, j + 1)
        return name[j] == c and go(i + 1, j + 1)

    return go(0, 0)


def live(objects: list[dict]) -> dict[tuple[str, str], dict]:
    best: dict[tuple[str, str], dict] = {}
    for o in objects:
        k = (o["bucket"], o["name"])
        if k not in best or o["generation"] > best[k]["generation"]:
            best[k] = o
    return best


def files_of(objects: list[dict]) -> dict[tuple[str, str], dict]:
    return {k: v for k, v in live(objects).items() if not k[1].endswith("/")}


def gunzip_all(data: bytes) -> bytes | None:
    """Every member decompressed; None when the bytes are not complete gzip."""
    if not data:
        return b""
    out = io.BytesIO()
    rest = data
    while rest:
        if rest[:2] != b"\x1f\x8b":
            return None
        d = zlib.decompressobj(31)
        try:
            out.write(d.decompress(rest))
        except zlib.error:
            return None
        if not d.eof:
            return None
        rest = d.unused_data
    return out.getvalue()


def lines_of(data: bytes) -> list[str] | None:
    raw = gunzip_all(data)
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text == "":
        return []
    pieces = text.split("\n")
    if text.endswith("\n"):
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def candidates(files: dict, bucket: str, pattern: str) -> list[str]:
    prefix = pattern.split("*", 1)[0]
    tail = pattern.rsplit("*", 1)[1] if "*" in pattern else ""
    suffix = tail or ".csv.gz"
    names = [n for (b, n), o in files.items() if b == bucket and n.startswith(prefix) and n.endswith(suffix) and o["size"] > 0]
    return sorted(names, key=lambda n: n.encode("utf-8"))


def discover(files: dict, bucket: str, pattern: str) -> str | None:
    c = candidates(files, bucket, pattern)
    if not c:
        return None
    data = files[(bucket, c[0])]["content"]
    cut = len(data) > 4096
    probe = data[:4096] if cut else data
    if probe[:2] != b"\x1f\x8b":
        return None
    text = b""
    complete = True
    at = 0
    while at < len(probe) and complete and b"\n" not in text and b"\r" not in text:
        d = zlib.decompressobj(31)
        if probe[at : at + 2] != b"\x1f\x8b":
            complete = False
        # What comes out before an error still counts.
        while complete and not d.eof and at < len(probe) and b"\n" not in text and b"\r" not in text:
            try:
                text += d.decompress(probe[at : at + 1])
            except zlib.error:
                complete = False
            at += 1
        complete = complete and d.eof
    ends = [i for i in (text.find(b"\n"), text.find(b"\r")) if i >= 0]
    if ends:
        first = text[: min(ends)]
    elif cut or not complete:
        return None
    else:
        first = text
    return strip(first.decode("utf-8", errors="replace")) or None


def merge(objects: list[dict], bucket: str, pattern: str, explicit: str | None):
    """('status', header, body lines, copies, files) for one request."""
    files = files_of(objects)
    header = explicit if explicit not in (None, "") else discover(files, bucket, pattern)
    if header is None:
        return "no_header", None, None, None, None
    matched = [n for (b, n) in files if b == bucket and glob_match(pattern, n)]
    if not matched:
        return "no_match", None, None, None, None
    key = strip(header)
    body: list[str] = []
    copies = 0
    for n in matched:
        ls = lines_of(files[(bucket, n)]["content"])
        if ls is None:
            return "bad_file", None, None, None, None
        for line in ls:
            if key != "" and strip(line) == key:
                copies += 1
            else:
                body.append(line)
    return "published", header, body, copies, len(matched)


def effective(jobs: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for j in jobs:
        k = j["job_name"]
        if k not in best or (j["submitted_at"], j["request_id"]) > (best[k]["submitted_at"], best[k]["request_id"]):
            best[k] = j
    return best
