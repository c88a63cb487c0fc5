"""Encodes texts piecewise: units that a tokenizer treats apart are encoded once and kept.

A unit is a run of letters, or of marks, or of anything else, cut only where no token can
span the cut. Units are found, hashed and looked up with numpy for a whole slice of texts;
only units not seen before reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from eventide.llm.words import LOWER, word_hash

_SPACE, _LETTER, _MARK, _OTHER, _FOREIGN = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[[b for b in b"""!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""]] = _MARK
_CLASS[128:] = _FOREIGN

#: Units that are remembered at once.
_KEPT = 1 << 19


class HashTable:
    """Open-addressing map from 64-bit keys to small integers; -1 stands for no entry."""

    def __init__(self, bits: int):
        self.mask = (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(20)).astype(np.int64) & self.mask
        out = self.values[slot]
        rest = np.flatnonzero((self.keys[slot] != keys) & (out >= 0))
        out[rest] = -1
        slot = slot[rest]
        while len(rest):
            slot = (slot + 1) & self.mask
            value = self.values[slot]
            hit = (self.keys[slot] == keys[rest]) & (value >= 0)
            out[rest[hit]] = value[hit]
            on = ~hit & (value >= 0)
            rest, slot = rest[on], slot[on]
        return out

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that aren't there yet."""
        slot = (keys >> np.uint64(20)).astype(np.int64) & self.mask
        while len(keys):
            free = np.flatnonzero(self.values[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & self.mask


def classes(raw: np.ndarray) -> np.ndarray:
    """Class of each byte; accented Latin letters of two bytes count as letters."""
    kind = _CLASS[raw]
    lead = np.flatnonzero(raw[:-1] == 0xC3)
    lead = lead[(raw[lead + 1] != 0x97) & (raw[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    return kind


def cut(raw: np.ndarray, offsets: np.ndarray, keep_space: bool
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each unit, and the unit offsets of the rows.

    White space belongs to the unit after it with ``keep_space`` and to none without.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = classes(raw)
    before = np.empty_like(kind)
    before[0], before[1:] = _SPACE, kind[:-1]
    change = ((kind ^ before) == (_LETTER ^ _MARK)) & (kind != _SPACE) & (before != _SPACE) \
        & (kind <= _MARK) & (before <= _MARK)
    if keep_space:
        change |= (kind == _SPACE) & (before != _SPACE) & (before != _FOREIGN)
    else:
        change |= (kind != _SPACE) & (before == _SPACE)
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    change[filled] = True if keep_space else kind[filled] != _SPACE
    start = np.flatnonzero(change)
    rows = np.searchsorted(start, offsets)
    if keep_space:
        return start, np.append(start[1:], len(raw)), rows
    stop = np.zeros(len(raw) + 1, bool)
    stop[:-1] = (kind == _SPACE) & (before != _SPACE)
    stop[start] = True
    stop[filled] = True
    stop[-1] = True
    stops = np.flatnonzero(stop)
    return start, stops[np.searchsorted(stops, start, "right")], rows


class UnitEncoder:
    """Remembers the ids of units. ``encode_new`` gives the ids of units not yet known.

    With ``fold``, ASCII letters count in lower case, except before a combining mark.
    """

    def __init__(self, encode_new: Callable[[list[bytes]], list[np.ndarray]],
                 keep_space: bool, fold: bool):
        self.encode_new, self.keep_space, self.fold = encode_new, keep_space, fold
        self._clear()

    def _clear(self) -> None:
        self.table = HashTable(20)
        self.count = 0
        self.first = np.zeros(_KEPT, np.int64)
        self.size = np.zeros(_KEPT, np.int32)
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``raw`` and the id offsets of the rows."""
        if self.fold:
            lower = LOWER[raw]
            marked = np.flatnonzero((lower[:-1] != raw[:-1]) & (raw[1:] >= 0x80) & (raw[1:] != 0xC3))
            lower[marked] = raw[marked]
            raw = lower
        start, end, rows = cut(raw, offsets, self.keep_space)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        keys = word_hash(raw, start, end)
        entry = self.table.find(keys)
        new = np.flatnonzero(entry < 0)
        if self.count + len(new) > _KEPT - 1:
            self._clear()
            new = np.arange(len(keys))
        if len(new):
            distinct, at = np.unique(keys[new], return_index=True)
            if len(distinct) > len(self.first):
                self.first, self.size = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int32)
                self.table = HashTable(int(len(distinct)).bit_length() + 1)
            text, at = raw.tobytes(), new[at]
            ids = self.encode_new([text[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
            self._keep(distinct, ids)
            entry = self.table.find(keys)
        size = self.size[entry].astype(np.int64)
        total = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        source = np.repeat(self.first[entry] - total[:-1], size) + np.arange(total[-1])
        return self.ids[source], total[rows]

    def _keep(self, keys: np.ndarray, ids: list[np.ndarray]) -> None:
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.concatenate(ids).astype(np.int32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        place = slice(self.count, self.count + len(keys))
        self.first[place] = self.used + np.cumsum(size) - size
        self.size[place] = size
        self.table.insert(keys, np.arange(self.count, self.count + len(keys), dtype=np.int32))
        self.count += len(keys)
        self.used += len(flat)
