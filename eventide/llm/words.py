"""Vectorised words, word hashes and shingles over Arrow text columns.

Texts are handled as the UTF-8 bytes that Arrow already holds. All functions work on
slices of a batch, so memory follows the slice and not the batch.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Longer words are hashed one by one, since ``span_hash`` gives some long ones the same hash.
LONG_WORD = 512

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Gives memory that was freed inside the heap back to the system, where the C library can do so.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the len+1 offsets of its rows; null is empty.

    Memory that earlier batches of the worker no longer need goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    _trim(0)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def prefix_hash(raw: np.ndarray) -> np.ndarray:
    """len+1 sums from which ``span_hash`` gets the hash of any span of bytes."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * powers(_BASE, len(raw)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes; equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(sums))[start])


def word_hash(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of words; different words differ in them, however long they are."""
    out = span_hash(prefix_hash(raw), start, end)
    for place in np.flatnonzero(end - start > LONG_WORD):
        own = raw[start[place]:end[place]]
        out[place] = int.from_bytes(hashlib.blake2b(own, digest_size=8).digest())
    return out


def split_words(raw: np.ndarray, offsets: np.ndarray, letters: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the len+1 word offsets of the rows."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = letters[raw]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[filled] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[-1] = False
    after[filled[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def hashed_words(raw: np.ndarray, offsets: np.ndarray, letters: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word in lower-case ASCII, and the word offsets of the rows."""
    lower = LOWER[raw]
    start, end, rows = split_words(lower, offsets, letters)
    return word_hash(lower, start, end), rows


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and their row offsets.

    A row of fewer words, but not none, has one shingle of them all.
    """
    count = np.diff(rows)
    have = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out = np.zeros(len(rows), np.int64)
    np.cumsum(have, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(rows[:-1] - out[:-1], have)
    end = np.repeat(rows[1:], have)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for step in range(size):
        inside = at + step < end
        total = total * _STEP + np.where(inside, padded[at + step], np.uint64(step))
    return mix(total), out
