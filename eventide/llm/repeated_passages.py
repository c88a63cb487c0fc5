"""Removes passages that occur earlier in the corpus, found in sorted suffixes.

A passage is any string of 100 bytes. Each one has an anchor, the 32 bytes of the least hash in
it, so equal passages have equal anchors. Stretches of text whose passages share an anchor
that occurs again are brought together by anchor; all others can't repeat. There the suffixes
are sorted in two stages: those smaller than their successor directly, the rest by scans over
the buckets of first bytes. Suffixes next to each other with 100 bytes in common are one
passage, and all but its earliest place are removed. Where an anchor has too many stretches to be
sorted at a time, their passages are brought together by the hash of all their bytes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunks import answered, chunked, corpus_counts, ranges, with_answers
from eventide.llm.words import SLICE_BYTES, mix, prefix_hash, slices, span_hash, text_bytes

PASSAGE = 100
_ANCHOR = 32
#: Bytes of stretches that are sorted at a time; one anchor's stretches stay together.
SORT_BYTES = 1 << 20
#: Most stretches of an anchor that are sorted; each has less than twice the bytes of a passage.
SORT_STRETCHES = SORT_BYTES // (2 * PASSAGE)

_PLACE = np.uint64(24)


def stretches(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passages with the same anchor, as (row, start in row, passages, anchor, digest).

    Arrays come for a slice of rows at a time; a long row comes in several slices.
    """
    for first, last in slices(offsets):
        for begin in range(offsets[first], offsets[last], SLICE_BYTES):
            end = min(begin + SLICE_BYTES + PASSAGE - 1, int(offsets[last]))
            own = np.clip(offsets[first:last + 1], begin, end) - begin
            if end - begin < PASSAGE:
                continue
            sums = prefix_hash(raw[begin:end])
            at = np.arange(end - begin - _ANCHOR + 1)
            hashes = span_hash(sums, at, at + _ANCHOR)
            least = (hashes >> _PLACE << _PLACE) | at.astype(np.uint64)
            width, window = 1, PASSAGE - _ANCHOR + 1
            while width * 2 <= window:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:len(least) - window + width], least[window - width:])
            anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
            row = np.repeat(np.arange(first, last), np.diff(own))[:len(anchor)]
            inside = np.arange(len(anchor)) + PASSAGE <= own[row - first + 1]
            change = np.ones(len(anchor), bool)
            change[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
            start = np.flatnonzero(change & inside)
            ends = np.append(np.flatnonzero(change | ~inside), len(anchor))
            count = ends[np.searchsorted(ends, start, "right")] - start
            # Least hashes crowd at the low end; mixed again they spread evenly over all parts.
            yield (row[start], start + begin - offsets[row[start]], count, mix(~hashes[anchor[start]]),
                   span_hash(sums, start, start + count + PASSAGE - 1))


def sorted_suffixes(text: np.ndarray, depth: int = PASSAGE) -> np.ndarray:
    """All places of ``text`` in the order of the ``depth`` bytes that start there.

    ``text`` counts as followed by zero bytes. Places with the same bytes are in any order.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    word = np.ndarray(n + depth, ">u8", padded, strides=(1,))
    differs = np.append(np.flatnonzero(padded[:n] != padded[1:n + 1]), n)
    at = differs[np.searchsorted(differs, np.arange(n))]
    smaller = padded[at] < padded[at + 1]
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(word[direct].astype(np.uint64), kind="stable")]
    value = word[direct].astype(np.uint64)
    tied = _tied(value[1:] == value[:-1])
    group = np.cumsum(np.concatenate([[True], value[1:] != value[:-1]]))[tied] if len(tied) else tied
    for step in range(8, depth, 8):
        if not len(tied):
            break
        place = direct[tied]
        value = word[place + step].astype(np.uint64)
        order = np.lexsort((value, group))
        value = value[order]
        direct[tied] = place[order]
        same = (value[1:] == value[:-1]) & (group[1:] == group[:-1])
        group = np.cumsum(np.concatenate([[True], ~same]))
        keep = _tied(same)
        tied, group = tied[keep], group[keep]

    begins = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and not smaller[-1]:
        induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        front = induced[byte]
        wave = np.concatenate(front) if front else np.zeros(0, np.int64)
        bucket = [wave]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
            bucket.append(wave)
        bucket.append(direct[begins[byte]:begins[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        cuts = np.searchsorted(first[order], np.arange(byte + 1, 257))
        for other, a, b in zip(range(byte + 1, 256), cuts, cuts[1:]):
            if b > a:
                induced[other].append(before[order[a:b]])
    return np.concatenate(out)


def _tied(same: np.ndarray) -> np.ndarray:
    """Places that are the same as a neighbour, from comparisons of each with the next."""
    return np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))


def common_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int = PASSAGE) -> np.ndarray:
    """Whether each suffix but the first has ``depth`` bytes in common with the one before."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    word = np.ndarray(len(text) + depth, ">u8", padded, strides=(1,))
    rest = np.arange(len(suffixes) - 1)
    for step in (*range(0, depth - 7, 8), depth - 8):
        rest = rest[word[suffixes[rest] + step] == word[suffixes[rest + 1] + step]]
    out = np.zeros(max(len(suffixes) - 1, 0), bool)
    out[rest] = True
    return out


def later_passages(text: np.ndarray, begins: np.ndarray, counts: np.ndarray, order: np.ndarray
                   ) -> np.ndarray:
    """Marks the passages of some stretches that also start at an earlier place.

    ``text`` holds the stretches one after the other, ``begins`` where each begins, ``counts``
    its passages. ``order`` ranks the stretches by place in the corpus. The result has a
    flag for every byte of ``text``.
    """
    owner = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(text)))
    suffixes = sorted_suffixes(text)
    suffixes = suffixes[suffixes - begins[owner[suffixes]] < counts[owner[suffixes]]]
    same = common_prefix(text, suffixes)
    group = np.cumsum(np.concatenate([[0], ~same])) if len(suffixes) else suffixes
    # Stretches of one text may overlap in bytes but never in passages, so their rank decides.
    rank = order[owner[suffixes]] * np.int64(1 << 32) + (suffixes - begins[owner[suffixes]])
    earliest = np.full(int(group[-1]) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, rank)
    out = np.zeros(len(text), bool)
    out[suffixes[rank > earliest[group]]] = True
    return out


def _packed(*arrays: np.ndarray) -> bytes:
    return np.stack([x.astype(np.int64) for x in arrays]).astype("<i8").tobytes() if len(arrays[0]) else b""


def _unpacked(values: pa.ChunkedArray, fields: int) -> np.ndarray:
    parts = [np.frombuffer(x.as_py(), "<i8").reshape(fields, -1) for x in values]
    return np.concatenate([np.zeros((fields, 0), np.int64), *parts], axis=1)


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a chunk in an order that doesn't depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found = [anchor for _, _, _, anchor, _ in stretches(*text_bytes(table["text"]))]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)


def passage_hashes(raw: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hashes of the passages of stretches that begin at these bytes, one after the other."""
    size = count + PASSAGE - 1
    out = [np.zeros(0, np.uint64)]
    for a, b in slices(np.concatenate([[0], np.cumsum(size)])):
        first = np.cumsum(size[a:b]) - size[a:b]
        sums = prefix_hash(raw[np.repeat(begin[a:b] - first, size[a:b]) + np.arange(size[a:b].sum())])
        at = _each(first, count[a:b])
        out.append(span_hash(sums, at, at + PASSAGE))
    return np.concatenate(out)


def _each(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ``count`` numbers from each start on."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _collect(bits: int):
    """Send the stretches whose anchor occurs again to the part of their anchor.

    Equal stretches of a chunk are sent once; the later ones are only named. Of anchors with
    more than ``SORT_STRETCHES``, the earliest place of each passage in the chunk goes to the part
    of its hash (``passages``); what comes later in the chunk is settled here (``later``).
    """

    def collect(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"part": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()),
                             "places": pa.array([], pa.binary()), "text": pa.array([], pa.binary()),
                             "passages": pa.array([], pa.binary()), "later": pa.array([], pa.binary())})
        table = _ordered(table)
        ids = np.nan_to_num(table["doc_id"].to_pandas().to_numpy(float, na_value=-1.0)) if \
            table["doc_id"].null_count else table["doc_id"].to_numpy()
        raw, offsets = text_bytes(table["text"])
        found = [np.concatenate(x) for x in zip(*stretches(raw, offsets))]
        if not found:
            return collect(table.slice(0, 0), answers)
        row, start, count, anchor, digest = found
        keys = np.unique(anchor)
        total = answered(answers)[np.searchsorted(keys, anchor)]
        again = total > 1
        row, start, count, anchor, digest, total = (x[again] for x in (*found, total))
        order = np.lexsort((start, row, ids[row], digest, anchor))
        row, start, count, anchor, digest, total = (x[order] for x in (row, start, count, anchor, digest, total))
        new = np.ones(len(row), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])
        many = total > SORT_STRETCHES
        passages, later = _earliest(raw, offsets, ids, *(x[many] for x in (row, start, count, new)))
        row, start, count, anchor, digest, new = (x[~many] for x in (row, start, count, anchor, digest, new))
        cuts, passage_cuts = ranges(anchor, bits), ranges(passages[0].view(np.uint64), bits)
        parts, places, texts, hashed = [], [], [], []
        for part in np.flatnonzero(np.diff(cuts) + np.diff(passage_cuts)):
            own = slice(cuts[part], cuts[part + 1])
            parts.append(part)
            places.append(_packed(ids[row[own]], row[own], start[own], count[own],
                                  anchor[own].view(np.int64), digest[own].view(np.int64), new[own]))
            first = (offsets[row[own]] + start[own])[new[own]]
            size = count[own][new[own]] + PASSAGE - 1
            texts.append(raw[_each(first, size)].tobytes())
            hashed.append(_packed(*passages[:, passage_cuts[part]:passage_cuts[part + 1]]))
        chunk = table["chunk"][0].as_py()
        settled = [b""] * len(parts)
        if parts:
            settled[chunk % len(parts)] = _packed(*later)
        return pa.table({"part": pa.array(parts, pa.int32()),
                         "chunk": pa.array([chunk] * len(parts), pa.int32()),
                         "places": pa.array(places, pa.binary()), "text": pa.array(texts, pa.binary()),
                         "passages": pa.array(hashed, pa.binary()), "later": pa.array(settled, pa.binary())})

    return collect


def _earliest(raw: np.ndarray, offsets: np.ndarray, ids: np.ndarray, row: np.ndarray, start: np.ndarray,
              count: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct passages of a chunk's stretches, as (hash, doc_id, row, start) of the earliest
    place in the order of their hashes, and all later ones as runs (row, start, count).

    Of equal stretches the first is ``new``.
    """
    again = np.stack([row, start, count])[:, ~new]
    order = np.flatnonzero(new)
    order = order[np.lexsort((start[order], row[order], ids[row[order]]))]
    row, start, count = row[order], start[order], count[order]
    hashes = passage_hashes(raw, offsets[row] + start, count)
    row, start = np.repeat(row, count), _each(start, count)
    keys, first = np.unique(hashes, return_index=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    row_later, start_later = row[later], start[later]
    begins = np.ones(len(row_later), bool)
    begins[1:] = (row_later[1:] != row_later[:-1]) | (start_later[1:] != start_later[:-1] + 1)
    begins = np.flatnonzero(begins)
    runs = np.stack([row_later[begins], start_later[begins], np.diff(begins, append=len(row_later))])
    return (np.stack([keys.view(np.int64), ids[row[first]].astype(np.int64), row[first], start[first]]),
            np.concatenate([again, runs], axis=1))


def _with_chunk(table: pa.Table, name: str, fields: int) -> np.ndarray:
    """The chunk and the fields of all that a packed column holds."""
    size = [len(x.as_py()) // (8 * fields) for x in table[name]]
    return np.concatenate([np.repeat(table["chunk"].to_numpy(), size)[None], _unpacked(table[name], fields)])


def _compare(table: pa.Table) -> pa.Table:
    """Find the later passages of one part and send them back to their chunks."""
    chunk, passage, ids, row, start = _with_chunk(table, "passages", 4)
    order = np.lexsort((chunk, ids, passage))
    order = order[1:][passage[order][1:] == passage[order][:-1]]
    found = np.concatenate([_with_chunk(table, "later", 3), _later_in_stretches(table), np.stack(
        [chunk, row, start, np.ones_like(row)])[:, order]], axis=1)
    found = found[:, np.argsort(found[0], kind="stable")]
    chunks, cuts = np.unique(found[0], return_index=True)
    return pa.table({"chunk": pa.array(chunks, pa.int32()), "later": pa.array(
        [_packed(*found[1:, a:b]) for a, b in zip(cuts, np.append(cuts[1:], found.shape[1]))], pa.binary())})


def _later_in_stretches(table: pa.Table) -> np.ndarray:
    """Later passages of the stretches that were sent whole, as runs (chunk, row, start, count)."""
    chunk, ids, row, start, count, anchor, digest, new = _with_chunk(table, "places", 7)
    if not len(chunk):
        return np.zeros((4, 0), np.int64)
    text = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    size = np.where(new == 1, count + PASSAGE - 1, 0)
    begin = np.cumsum(size) - size
    rank = np.empty(len(ids), np.int64)
    rank[np.lexsort((start, row, chunk, ids))] = np.arange(len(ids))
    order = np.lexsort((rank, digest, anchor))
    first = np.ones(len(order), bool)
    first[1:] = (anchor[order][1:] != anchor[order][:-1]) | (digest[order][1:] != digest[order][:-1])
    group = np.cumsum(first) - 1
    later = [np.stack([chunk, row, start, count])[:, order[~first]]]
    # The text of a group came with the first stretch of each chunk; any of them will do.
    held = order[new[order] == 1]
    where = np.zeros(group[-1] + 1, np.int64)
    where[group[new[order] == 1]] = begin[held]
    kept = order[first]
    length = count[kept] + PASSAGE - 1
    several = np.concatenate([[True], anchor[kept][1:] != anchor[kept][:-1]])
    edges = np.append(np.flatnonzero(several), len(kept))
    total = np.concatenate([[0], np.cumsum(length)])
    at = 0
    while at < len(edges) - 1:
        stop = int(np.searchsorted(total[edges], total[edges[at]] + SORT_BYTES, "right")) - 1
        stop = min(max(stop, at + 1), len(edges) - 1)
        own = slice(edges[at], edges[stop])
        begins = total[own] - total[edges[at]]
        source = np.repeat(where[own] - begins, length[own]) + np.arange(length[own].sum())
        flags = later_passages(text[source], begins, count[kept[own]], rank[kept[own]])
        change = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
        run, end = change[::2], change[1::2]
        owner = np.searchsorted(begins, run, "right") - 1
        stretch = kept[own][owner]
        later.append(np.stack([chunk[stretch], row[stretch], start[stretch] + run - begins[owner], end - run]))
        at = stop
    return np.concatenate(later, axis=1)


def _remove(table: pa.Table, later: pa.Table) -> pa.Table:
    """Cut the bytes of the later passages out of a chunk's texts."""
    table = _ordered(table)
    raw, offsets = text_bytes(table["text"])
    row, start, count = _unpacked(later["later"], 3)
    begin = offsets[row] + start
    cover = np.zeros(len(raw) + 1, np.int32)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + count + PASSAGE - 1, -1)
    gone = np.cumsum(cover[:-1], dtype=np.int32) > 0
    kept, spans = [], []
    for first, last in zip(offsets.tolist(), offsets[1:].tolist()):
        own = gone[first:last]
        text = raw[first:last]
        if own.any():
            edges = np.flatnonzero(np.diff(own.view(np.int8), prepend=0, append=0)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            text = text[~own]
        else:
            spans.append([])
        kept.append(text.tobytes())
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return (table.drop_columns(["chunk"]).append_column("kept", pa.array(kept, pa.binary()))
            .append_column("removed", pa.array(spans, span)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (doc_id, text and others) the text without passages that start earlier.

    Earlier means in a document of smaller doc_id or before in the same one; rows of the same
    doc_id are taken in a fixed order, those without one first. Passages are judged on the
    input, may overlap and never cross documents. New columns: ``kept``, the bytes that are
    left, which may end inside a character, and ``removed``, the maximal runs (start, end) of
    bytes taken out. A null text has no bytes. Columns with these names are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("kept", "removed", "chunk")])
    chunks, bits = chunked(docs)
    found = (with_answers(chunks, corpus_counts(chunks, bits, _anchors), _collect(bits),
                          "part int, chunk int, places binary, text binary, passages binary, later binary")
             .groupBy("part").applyInArrow(_compare, "chunk int, later binary"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return with_answers(chunks, found, _remove,
                        f"{fields}, kept binary, removed array<struct<start:long,end:long>>")


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Size, removed bytes and digest of what is left of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
