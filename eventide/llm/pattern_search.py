"""Finds passages of test sets in documents by Wu-Manber search for many strings.

Texts are reduced to words of digits, lower-case letters and non-ASCII characters, each
between single spaces. Every window of ten consecutive words of an item is one search string.
A table of shifts by block of bytes tells how far the next possible occurrence lies; where
the shift is zero, the strings with the same block at the same place are compared directly.
The search steps through all documents of a slice at once, one position for each stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventide.llm.words import ALPHANUMERIC, LOWER, slices, split_words, text_bytes

WINDOW_WORDS = 10
#: Search strings are broadcast in blocks of items with at most so many bytes of text.
ITEM_BLOCK_BYTES = 32 << 20

_SPACE = 32
_STRETCH = 512
_WORD_BYTES = np.where(ALPHANUMERIC[LOWER], LOWER, _SPACE).astype(np.uint8)


def normalised(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with one space before each and one after the last of a row.

    Returns the bytes, the start of each word in them and the word offsets of the rows.
    """
    start, end, rows = split_words(_WORD_BYTES[raw], offsets, ALPHANUMERIC)
    count = np.diff(rows)
    row = np.repeat(np.arange(len(count)), count)
    filled = np.cumsum(count > 0)
    size = end - start + 1
    at = np.cumsum(size) - size + 1 + (filled[row] - 1 if len(row) else 0)
    out = np.full(int(size.sum()) + int(filled[-1] if len(filled) else 0), _SPACE, np.uint8)
    length = end - start
    source = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(at, length) + source] = _WORD_BYTES[raw[np.repeat(start, length) + source]]
    return out, at, rows


class Patterns:
    """The tables of shifts and buckets for a set of search strings."""

    def __init__(self, strings: list[bytes], owners: list[list[int]]):
        self.strings, self.owners = strings, owners
        self.reach = min(map(len, strings))
        self.block = min(8, self.reach)
        self.bits = 20
        raw = np.frombuffer(b"".join(s[:self.reach] for s in strings), np.uint8)
        table = raw.reshape(-1, self.reach)
        hashes = self.hashes(np.ascontiguousarray(table).ravel()).reshape(-1)
        steps = self.reach - self.block
        self.shift = np.full(1 << self.bits, steps + 1, np.int64)
        first = np.arange(len(strings)) * self.reach
        for place in range(steps + 1):
            self.shift[hashes[first + place]] = np.minimum(
                self.shift[hashes[first + place]], steps - place)
        suffix = hashes[first + steps]
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]

    def hashes(self, raw: np.ndarray) -> np.ndarray:
        """Hash of the block that starts at each byte; blocks run on past the end in spaces."""
        padded = np.concatenate([raw, np.full(8, _SPACE, np.uint8)])
        word = np.zeros(len(raw), np.uint64)
        for step in range(self.block):
            word |= padded[step:step + len(raw)].astype(np.uint64) << np.uint64(8 * step)
        word *= np.uint64(0x9E3779B97F4A7C15)
        return (word >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, raw: np.ndarray) -> list[tuple[int, int]]:
        """Every occurrence as (position, string), in no given order."""
        steps = self.reach - self.block
        shifts = self.shift[self.hashes(raw)]
        limit = len(raw) - self.reach
        at = np.arange(0, max(limit + 1, 0), _STRETCH)
        ends = np.minimum(at + _STRETCH, limit + 1)
        possible = []
        while len(at):
            shift = shifts[at + steps]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < ends
            at, ends = at[on], ends[on]
        at = np.concatenate(possible) if possible else np.zeros(0, np.int64)
        at = at[raw[at] == _SPACE]
        found = []
        if len(at):
            suffix = self.hashes(raw)[at + steps]
            low = np.searchsorted(self.suffix, suffix, "left")
            high = np.searchsorted(self.suffix, suffix, "right")
            text = raw.tobytes()
            for place, first, last in zip(at.tolist(), low.tolist(), high.tolist()):
                for number in self.order[first:last].tolist():
                    if text.startswith(self.strings[number], place):
                        found.append((place, number))
        return found


def item_patterns(texts: pa.Array, size: int) -> tuple[list[bytes], list[list[int]]]:
    """Distinct windows of ``size`` words and the rows of ``texts`` that hold each."""
    raw, offsets = text_bytes(texts)
    words, at, rows = normalised(raw, offsets)
    text, windows = words.tobytes(), {}
    for row, (first, last) in enumerate(zip(rows, rows[1:])):
        for start in range(first, max(last - size, first) + 1) if last > first else ():
            stop = min(start + size, last) - 1
            end = text.index(b" ", at[stop])
            windows.setdefault(text[at[start] - 1:end + 1], {})[row] = None
    return list(windows), [list(owners) for owners in windows.values()]


def _items(items: DataFrame) -> Iterator[pa.Table]:
    """The items in blocks that are small enough to broadcast."""
    weight = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(weight // ITEM_BLOCK_BYTES) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        yield items.where(part == number).select(F.col("item_id").cast("string"), "text").toArrow()


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add to ``docs`` what its ``text`` shares with the texts of ``items`` (item_id, text).

    New columns: ``n_words``; ``hits``, the runs of words inside any occurrence as (first,
    last) with counts from 0; ``items``, the sorted distinct ids of items with occurring
    windows. An item of fewer words is one window; null, empty and wordless texts have no
    windows and no hits. Columns of ``docs`` with these names are replaced. Each block of
    items is one more pass over the documents in the same stage.
    """
    spark = docs.sparkSession
    span = ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType())]))
    kinds = {"n_words": LongType(), "hits": span, "items": ArrayType(StringType())}
    taken = [c for c in docs.columns if c.lower() in kinds]
    out = docs.drop(*taken)
    carried = out.columns
    for number, table in enumerate(_items(items)):
        strings, owners = item_patterns(table["text"], window)
        ids = table["item_id"].to_pylist()
        known = spark.sparkContext.broadcast(
            (strings, [[ids[row] for row in own if ids[row] is not None] for own in owners]))
        schema = StructType([*docs.select(*carried).schema, *(StructField(k, v) for k, v in kinds.items())])
        out = out.mapInArrow(_searcher(known, window, number > 0), schema)
    return out


def _searcher(known, window: int, again: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, owners = known.value
        patterns = Patterns(strings, owners) if strings else None
        sizes = np.array([s.count(b" ") - 1 for s in strings], np.int64)
        for batch in batches:
            texts = batch.column("text")
            raw, offsets = text_bytes(texts)
            counts, hits, items = [], [], []
            for first, last in slices(offsets):
                words, at, rows = normalised(raw[offsets[first]:offsets[last]],
                                             offsets[first:last + 1] - offsets[first])
                counts += np.diff(rows).tolist()
                own_hits = [[] for _ in range(last - first)]
                own_items = [set() for _ in range(last - first)]
                for place, string in patterns.find(words) if patterns else ():
                    word = int(np.searchsorted(at, place + 1))
                    row = int(np.searchsorted(rows, word, "right")) - 1
                    start = word - int(rows[row])
                    own_hits[row].append((start, start + int(sizes[string]) - 1))
                    own_items[row].update(owners[string])
                hits += own_hits
                items += own_items
            if again:
                hits = [new + [(x["first"], x["last"]) for x in old]
                        for new, old in zip(hits, batch.column("hits").to_pylist())]
                items = [new | set(old) for new, old in zip(items, batch.column("items").to_pylist())]
            merged = [[{"first": a, "last": b} for a, b in runs(own)] for own in hits]
            kept = [c for c in batch.schema.names if c not in ("n_words", "hits", "items")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                 pa.array([sorted(own) for own in items], pa.list_(pa.string()))],
                [*kept, "n_words", "hits", "items"])

    return search


def runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining spans joined to maximal runs."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def contamination(spark: SparkSession, base: str) -> DataFrame:
    """Report for every document the benchmark items whose passages it repeats."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
