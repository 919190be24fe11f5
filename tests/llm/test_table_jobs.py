"""The jobs over whole tables, every column against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from csvstitch.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_packed_documents(spark, tables):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want = defaultdict(list)
    for d in rows_of(tables, "documents"):
        want[d["doc_id"]].append([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 0])
    sequences, covered = defaultdict(list), defaultdict(int)
    for p in jobs.packed_documents(spark, tables).collect():
        sums = {zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) for ids in want[p.doc_id] if len(ids) == p.doc_tokens}
        assert p.ids_crc32 in sums
        covered[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered == {i: sum(map(len, texts)) for i, texts in want.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(pieces[-1]) <= 1024


def test_document_benchmark_passages(spark, tables):
    words = lambda text: WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item in rows_of(tables, "benchmark"):
        own = words(item["text"])
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item["item_id"])
    sizes, want = {len(w) for w in windows}, []
    for d in rows_of(tables, "documents"):
        own, hit, items = words(d["text"]), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        want.append((d["doc_id"], len(own), len(hit), len(items), digest, bool(hit)))
    assert sorted(map(tuple, jobs.document_benchmark_passages(spark, tables).collect())) == sorted(want)


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_document_personal_data(spark, tables):
    digits = lambda m: re.sub(r"[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = []
    for d in rows_of(tables, "documents"):
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, d["text"] or "") if valid(m[0])] for kind, (pattern, valid) in kinds.items()}
        digest = hashlib.sha256(",".join(s for own in spans.values() for s in own).encode()).hexdigest()
        want.append((d["doc_id"], *map(len, spans.values()), digest))
    found = jobs.document_personal_data(spark, tables).select("doc_id", *[f"n_{kind}" for kind in kinds], "base_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_document_quality(spark, tables):
    want = []
    for d in rows_of(tables, "documents"):
        text = d["text"] or ""
        words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list), set()
        for k in range(len(words) - 4):
            seen[tuple(words[k : k + 5])].append(k)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(k + j for k in places for j in range(5))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want.append((d["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    rows = jobs.document_quality(spark, tables).collect()
    assert sorted(tuple(r)[:7] for r in rows) == sorted(want) and not any(r.base_failed and r.kept for r in rows)
