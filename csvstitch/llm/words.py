"""Words of many texts at once, as NumPy arrays.

The text operators need a hash for each word of each text. Splitting every
text into Python strings costs far more than the work that follows, so a
column of texts is cut into slices of a few megabytes and each slice is
handled as one array of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Words between ASCII white space.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Words of digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C17
_ODD = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts(NamedTuple):
    """Some consecutive texts: rows ``first`` to ``first + len(offsets) - 1``, in UTF-8."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` gives the hash of any run of bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, _room(len(data)))[: len(data)], out=out[1:])
    return out


def _room(n: int) -> int:
    return max(SLICE_BYTES * 2, 1 << int(n).bit_length())


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    back = _powers(pow(_BASE, -1, 2**64), _room(len(sums)))
    return mix((sums[end] - sums[start]) * back[start])


def bounds(texts: Texts, kind: np.ndarray, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of each run of bytes of the given kind; no run crosses two texts."""
    inside = kind[texts.data if data is None else data]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    before[cuts], after[cuts - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    return np.searchsorted(texts.offsets, start, "right") - 1, start, np.flatnonzero(inside & ~after) + 1


def words(texts: Texts, kind: np.ndarray = SPACED, fold: bool = True) -> Words:
    """The words of each text, A to Z lower-cased if ``fold``, with a 64-bit hash each."""
    data = LOWER[texts.data] if fold else texts.data
    text, start, end = bounds(texts, kind, data)
    return Words(span_hash(prefix_sums(data), start, end), text, start, end)


def run_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive numbers, in order."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k : len(hashes) - n + 1 + k] * _ODD[k]
    return mix(total)


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``n`` words, as sorted hashes, and where each text's begin.

    A text with fewer words gives its whole sequence as one run, and a text
    without words gives none. The second array has one entry more than texts.
    """
    found = words(texts)
    counts = np.bincount(found.text, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(counts)])
    runs = run_hash(found.hash, n)
    sets, sizes = [], np.zeros(len(texts), np.int64)
    for t in np.flatnonzero(counts):
        if counts[t] >= n:
            own = np.sort(runs[first[t] : first[t + 1] - n + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = run_hash(found.hash[first[t] : first[t + 1]], int(counts[t])) + np.uint64(counts[t])
        sets.append(own)
        sizes[t] = len(own)
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), np.concatenate([[0], np.cumsum(sizes)])
