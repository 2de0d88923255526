"""Words and word k-grams of whole Arrow text columns, as NumPy arrays.

Tasks that look at every word of a corpus read the UTF-8 bytes of an Arrow column in place: a
word is a span of bytes, named by a 64-bit hash.  Texts are taken in slices of a few megabytes,
so memory does not grow with a batch; one text is never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
LONG_WORD = 512

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15
_U33 = np.uint64(33)

_ALL = np.arange(256)
#: Bytes of words that are cut at ASCII white space only.
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of words of digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


class Words(NamedTuple):
    """Words of some consecutive texts: rows ``first``.., one hash and byte span for each word."""

    first: int
    bounds: np.ndarray   # word index at which each text begins, and the total
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray     # the bytes that start and end point into

    def rows(self) -> np.ndarray:
        """The text of each word, counted from ``first``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> _U33)
    h *= _M1
    h ^= h >> _U33
    h *= _M2
    h ^= h >> _U33
    return h


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    a = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(a.buffers()[1], dtype=np.int64)[a.offset:a.offset + len(a) + 1]
    raw = a.buffers()[2]
    return (np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding at most ``limit`` bytes each, or a single longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    size = end - start
    h = size.astype(np.uint64) * np.uint64(_BASE)
    h = mix(h ^ (eight[start] & _KEEP[np.minimum(size, 8)]))
    more = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    at = 8
    while len(more):
        h[more] = mix(h[more] ^ (eight[start[more] + at] & _KEEP[np.minimum(size[more] - at, 8)]))
        at += 8
        more = more[size[more] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        h[i] = np.frombuffer(digest, dtype="<u8")[0]
    return h


def split_words(column: pa.Array, inside: np.ndarray = SPACED, lower: bool = False,
                limit: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text of a column, slice by slice; ``lower`` folds A-Z first."""
    data, offsets = utf8(column)
    for i, j in slices(offsets, limit):
        part = data[offsets[i]:offsets[j]]
        if lower:
            part = LOWER[part]
        at = offsets[i:j + 1] - offsets[i]
        word = inside[part]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        cuts = at[:-1][at[:-1] < at[1:]]
        begins[cuts] = word[cuts]
        cuts = cuts[cuts > 0]
        ends[cuts - 1] = word[cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(i, np.searchsorted(start, at), hash_spans(part, start, end), start, end, part)


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive words, for every word that starts one."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, size = None, 0
    power, width = hashes, 1
    bits = k
    while bits:
        if bits & 1:
            if out is None:
                out, size = power, width
            else:
                m = len(hashes) - size - width + 1
                out = out[:m] * np.uint64(pow(_BASE, width, 1 << 64)) + power[size:size + m]
                size += width
        bits >>= 1
        if bits:
            m = len(power) - width
            power = power[:m] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:width + m]
            width *= 2
    return mix(out[:n])


def whole_grams(bounds: np.ndarray, k: int) -> np.ndarray:
    """Which starts of a run of ``k`` words stay within one text."""
    n = int(bounds[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return row[:n] == row[k - 1:]
