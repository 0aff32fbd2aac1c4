"""Words of UTF-8 text as 64-bit hashes, found by array operations on Arrow's
text buffers instead of a loop over words.

A 256-entry table says which bytes belong to words and what they fold to;
every byte of a multi-byte character is a word byte. Words are hashed as polynomials in the byte values
modulo 2^64 and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Texts in a chunk at most, so that a text's number fits beside a hash.
CHUNK_TEXTS = 1 << 12
SHINGLE_BITS = 52

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """Fold table: 0 for bytes between words, else the byte in lower case (A-Z
    only); a NUL in a word folds to 255, which UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255
    table[list(separators)] = 0
    return table


#: Words are whatever stands between ASCII white space.
SPACED = byte_table(b" \t\n\v\f\r")
#: Words are ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Chunk(NamedTuple):
    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a column (null: empty) in runs of about ``most`` bytes,
    with their bytes and offsets; a text is never split."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1
        hi = min(max(hi, lo + 1), lo + CHUNK_TEXTS, len(column))
        yield Chunk(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * CHUNK_BYTES)
        steps = np.full(n, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(steps)


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # number of the first word of each segment, and the end

    def segments(self, lo: int, hi: int) -> Words:
        """The words of segments lo to hi - 1."""
        a, b = self.first[lo], self.first[hi]
        return Words(self.hashes[a:b], self.starts[a:b], self.ends[a:b], self.first[lo:hi + 1] - a)


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """All words of the segments that ``offsets`` cuts ``data`` into."""
    folded = table[data]
    inside = folded != 0
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    stop = np.ones(len(data) + 1, bool)
    stop[:-1] = ~inside
    stop[offsets] = True
    ends = np.flatnonzero(inside & stop[1:]) + 1
    _grow(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * _powers[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each sequence of words, from word ``starts`` up to ``ends``."""
    _grow(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers[:len(hashes)], out=total[1:])
    return mix((total[ends] - total[starts]) * _inverses[starts])


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct k-word shingles of each segment, sorted: (hashes, first).
    A segment of fewer words, but not none, has one: its whole sequence."""
    n, first = len(words.hashes), words.first
    counts = np.diff(first)
    assert len(counts) <= CHUNK_TEXTS
    out = np.zeros(n, np.uint64)
    weight = 1
    for j in range(min(k, n)):
        out[:n - j] += words.hashes[j:] * np.uint64(weight)
        weight = weight * _STEP % (1 << 64)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    valid = np.arange(n) + k <= np.repeat(first[1:], counts)
    for s in np.flatnonzero((counts > 0) & (counts < k)).tolist():
        h, weight = 0, 1
        for x in words.hashes[first[s]:first[s + 1]].tolist():
            h = (h + x * weight) % (1 << 64)
            weight = weight * _STEP % (1 << 64)
        out[first[s]] = h
        valid[first[s]] = True
    keyed = (owner[valid] << np.uint64(SHINGLE_BITS)) | (mix(out[valid]) >> np.uint64(64 - SHINGLE_BITS))
    keyed.sort()
    if len(keyed):
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])]
    starts = np.searchsorted(keyed >> np.uint64(SHINGLE_BITS), np.arange(len(counts) + 1, dtype=np.uint64))
    return keyed & np.uint64((1 << SHINGLE_BITS) - 1), starts


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each segment of ``values``, 0 for empty ones."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
