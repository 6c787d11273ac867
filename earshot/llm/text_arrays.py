"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
UTF-8 keeps those bytes out of longer characters, so working on bytes gives
the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RNG.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words in reading order: the text each stands in, its bytes, and a 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bytes: np.ndarray


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, next row, bytes, offsets) of consecutive rows with about ``most`` bytes; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
        yield lo, hi, buf[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1]


def span_hash(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, from prefix sums of one polynomial over the buffer."""
    up, down = _power(len(low) + 1)
    total = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(_BYTE[low] * up[:len(low)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(buf: np.ndarray, offsets: np.ndarray) -> Words:
    low = _FOLD[buf]
    if not len(buf):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), low)
    inside = ~_GAP[buf]
    edge = np.zeros(len(buf) + 1, bool)
    edge[offsets] = True
    before, after = edge.copy(), edge
    before[1:] |= ~inside
    after[:-1] |= ~inside
    start = np.flatnonzero(inside & before[:-1])
    end = np.flatnonzero(inside & after[1:]) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hash(low, start, end), low)


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per text, and where each text's hashes begin.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    count = np.bincount(found.text, minlength=rows)
    first = np.concatenate([[0], np.cumsum(count)])
    n = len(found.hash)
    many = np.zeros(n + size, np.uint64)
    many[:n] = found.hash
    left = first[found.text + 1] - np.arange(n) if n else np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += np.where(left > j, many[j:n + j] * _PLACE[j], np.uint64(0))
    whole = (left >= size) | (np.arange(n) == first[found.text])
    total, text = mix(total[whole] + np.minimum(left, size)[whole].astype(np.uint64)), found.text[whole]
    at = np.searchsorted(text, np.arange(rows + 1))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.searchsorted(text[new], np.arange(rows + 1))
