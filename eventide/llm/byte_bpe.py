"""Byte-level BPE: texts to token ids and back, with the merges done on numpy matrices.

Pieces of a text that the split pattern yields are encoded apart from each other. New
pieces are put into padded matrices by length; in each round every row merges its leftmost
pair of the lowest rank, and rows that have no pair left leave the matrix. Pairs are looked
up in a hash table held in two arrays. Ids of common pieces are remembered per worker.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from eventide.llm.units import UnitEncoder
from eventide.llm.words import slices, text_bytes

#: Split pattern that belongs to the 50k rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

NO_PAIR = np.int64(2**62)
_PAD = -1
_WIDEST_MATRIX = 96
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Open-addressing hash table from (left id, right id) to the merged id."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, NO_PAIR, np.int64)
        key = np.array([left << 32 | right for left, right in pairs], np.int64)
        merged = np.array(list(pairs.values()), np.int64)
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            _, first = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            first = first[free[first]]
            self.keys[slot[first]], self.ids[slot[first]] = key[first], merged[first]
            rest = np.ones(len(key), bool)
            rest[first] = False
            key, merged = key[rest], merged[rest]
            slot = (slot[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.view(np.uint64) * _MULTIPLIER) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, ``NO_PAIR`` where the pair doesn't merge; padding never does."""
        key = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(key)
        there = self.keys[slot]
        out = np.where(there == key, self.ids[slot], NO_PAIR)
        open_ = np.flatnonzero((there != key) & (there != -1) & (key >= 0))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & (len(self.keys) - 1)
            there = self.keys[slot]
            hit = there == key[open_]
            out[open_[hit]] = self.ids[slot[hit]]
            on = ~hit & (there != -1)
            open_, slot = open_[on], slot[on]
        out[key < 0] = NO_PAIR
        return out.reshape(np.shape(left))


class ByteBPE:
    """Encoder and decoder of one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.token_bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.token_size = np.zeros(max(tokens) + 1, np.int64)
        self.token_size[list(tokens)] = [len(token) for token in tokens.values()]
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.pattern = regex.compile(pattern)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairTable({
            (ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks})
        self.units = UnitEncoder(self._encode, keep_space=True, fold=False)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``raw`` and the id offsets of the rows."""
        ids, at = self.units.encode(raw, offsets)
        return ids.astype("<u4"), at

    def _encode(self, units: list[bytes]) -> list[np.ndarray]:
        pieces = [self.pattern.findall(unit.decode()) for unit in units]
        distinct = {piece: None for own in pieces for piece in own}
        distinct = dict(zip(distinct, self._merge([piece.encode() for piece in distinct])))
        return [distinct[own[0]] if len(own) == 1 else np.concatenate([distinct[x] for x in own])
                for own in pieces]

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        out: list = [None] * len(pieces)
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        order = np.argsort(sizes, kind="stable")
        first = int(np.searchsorted(sizes[order], 1))
        while first < len(order):
            width = int(sizes[order[first]])
            if width > _WIDEST_MATRIX:
                for row in order[first:]:
                    out[row] = self._merge_long(pieces[row])
                break
            widest = min(width + width // 4, _WIDEST_MATRIX)
            last = int(np.searchsorted(sizes[order], widest, "right"))
            last = min(last, first + (1 << 19) // widest)
            rows = order[first:last]
            for row, ids in zip(rows, self._merge_matrix([pieces[i] for i in rows], widest)):
                out[row] = ids
            first = last
        return out

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        sizes = np.array([len(piece) for piece in pieces])
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)
        ids = self.single[raw.reshape(-1, width)]
        ids[np.arange(width) >= sizes[:, None]] = _PAD
        final = ids.copy()
        rows = np.arange(len(pieces))
        ranks = np.full(ids.shape, NO_PAIR)
        ranks[:, :-1] = self.pairs.find(ids[:, :-1], ids[:, 1:])
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            merged = ranks[each, at]
            on = merged != NO_PAIR
            if not on.all():
                final[rows[~on]] = ids[~on]
                rows, ids, ranks, at, merged = rows[on], ids[on], ranks[on], at[on], merged[on]
                each = each[:len(rows)]
                if not len(rows):
                    break
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, source, 1)
            ranks = np.take_along_axis(ranks, source, 1)
            ids[:, -1] = _PAD
            ranks[:, -1] = NO_PAIR
            ids[each, at] = merged
            right = np.where(at + 1 < width, ids[each, np.minimum(at + 1, width - 1)], _PAD)
            ranks[each, at] = self.pairs.find(merged, right)
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self.pairs.find(
                ids[each[inner], at[inner] - 1], merged[inner])
        keep = final != _PAD
        flat, ends = final[keep], np.cumsum(keep.sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """One long piece: merges all places of the lowest pair at once where the order
        can't matter, that is, where no pair that arises ranks as low."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            merged = ranks.min()
            if merged == NO_PAIR:
                break
            at = np.flatnonzero(ranks == merged)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            left, right = ids[at[at > 0] - 1], ids[at[at + 2 < len(ids)] + 2]
            arise = np.concatenate([self.pairs.find(left, np.full(len(left), merged)),
                                    self.pairs.find(np.full(len(right), merged), right),
                                    self.pairs.find(np.array([merged]), np.array([merged]))])
            if arise.min() <= merged:
                at = at[:1]
            ids[at] = merged
            ids = np.delete(ids, at + 1)
        return ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids and the byte offsets of the rows."""
        size = self.token_size[ids]
        if not size.all():
            raise ValueError("an id is not in the vocabulary")
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(size, out=ends[1:])
        source = np.repeat(self.token_start[ids] - ends[:-1], size) + np.arange(ends[-1])
        return self.token_bytes[source], ends[offsets]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


_codecs: dict[bytes, ByteBPE] = {}


def _codec(content: bytes, pattern: str) -> ByteBPE:
    """The codec of a vocabulary, built once per worker."""
    key = hashlib.sha256(content + pattern.encode()).digest()
    if key not in _codecs:
        _codecs[key] = ByteBPE(parse_ranks(content), pattern)
    return _codecs[key]


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of values as one binary column."""
    at = pa.py_buffer((ends * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, at, pa.py_buffer(values)]).cast(pa.binary())


def with_tokens(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` and ``decoded`` to ``docs``, whose column ``text`` is encoded.

    Ids are little-endian unsigned 32-bit integers; ``decoded`` has the bytes that they stand for.
    Null and empty texts have no ids and no bytes. Columns with these names are replaced. The rank
    file is read on the driver and broadcast; its size is that of the vocabulary. Texts go through
    a worker in small slices, so that its memory doesn't follow the size of a batch.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = docs.drop(*[c for c in docs.columns if c.lower() in ("ids", "decoded")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets):
                ids, ends = codec.encode(raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, _binary(ids, ends), _binary(*codec.decode(ids, ends))],
                    [*batch.schema.names, "ids", "decoded"])

    return kept.mapInArrow(code, StructType([*kept.schema, StructField("ids", BinaryType()),
                                             StructField("decoded", BinaryType())]))


def token_digests(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; report sizes and digests of ids and bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_tokens(docs, path).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
