"""Scores texts with a bigram model whose counts live in log-frequency Bloom filters.

Counts of word pairs are rounded to powers of two. A pair enters a filter once for each
power up to its own, so probing powers in turn until one is missing recovers the count; it
can only come out too high. Pairs are dealt by hash over filters whose number grows with the
corpus, each as large as its pairs need, so every pair is held. Chunks of texts ask the filters
for their own pairs. Counts of single words are exact and come the same way. The two are
interpolated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunks import chunked, ranges, with_answers
from eventide.llm.words import NOT_SPACE, hashed_words, mix, slices, text_bytes

#: Bits of a filter for each power of a pair; with so many, one absent power in 16,000 seems held.
ENTRY_BITS = 32
PROBES = 5
#: Weight of the pair counts against single words.
PAIR_WEIGHT = 0.2

_END = np.uint64(0x1F3D5B79A2C4E6F8)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row and one end after them, and their row offsets."""
    words, rows = hashed_words(raw, offsets, NOT_SPACE)
    return np.insert(words, rows[1:], _END), rows + np.arange(len(rows))


def pairs(token: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first follows an end."""
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[rows[:-1]] = _END
    return mix(before * _PAIR + token)


def _places(pair: np.ndarray, power: int, probe: int, bits: int) -> np.ndarray:
    """The bit of each pair in a filter, for one power and one probe."""
    first = mix(pair + np.asarray(power).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    step = first >> np.uint64(32) | np.uint64(1)
    place = (first + np.uint64(probe) * step) & np.uint64(0xFFFFFFFF)
    return (place % np.uint64(bits)).astype(np.int64)


def pair_filter(pair: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A filter that holds all these pairs with their counts, which are 1 at least."""
    power = np.log2(count).astype(np.int64)
    table = np.zeros(int((power + 1).sum()) * ENTRY_BITS + 1, bool)
    for level in range(power.max(initial=-1) + 1):
        own = pair[power >= level]
        for probe in range(PROBES):
            table[_places(own, level, probe, len(table))] = True
    return table


def held_powers(table: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """How many powers of two, from 1 on, a filter holds of each pair; 0 for unknown pairs."""
    out = np.zeros(len(pair), np.uint8)
    rest, power = np.arange(len(pair)), 0
    while len(rest):
        for probe in range(PROBES):
            rest = rest[table[_places(pair[rest], power, probe, len(table))]]
        power += 1
        out[rest] = power
    return out


def _text_tokens(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    raw, offsets = text_bytes(table["text"])
    return [tokens(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]


def training_counts(chunks: DataFrame, bits: int) -> DataFrame:
    """What each chunk of texts needs to know of the rows where ``training``.

    A chunk sends its distinct words and pairs with their training counts to the 2**bits parts
    that their hashes belong to. Every part answers every chunk: (chunk, part, n_tokens,
    n_distinct, words, pairs), with the tokens and distinct words of the part, the counts of the
    chunk's words and the powers held of its pairs, both in the order of their hashes.
    """

    def ask(table: pa.Table) -> pa.Table:
        found = _text_tokens(table)
        seen = np.repeat(table["training"].to_numpy(), np.concatenate([np.diff(rows) for _, rows in found]))
        columns = {"part": pa.array(range(1 << bits), pa.int32()),
                   "chunk": pa.array([table["chunk"][0].as_py()] * (1 << bits), pa.int32())}
        for name, kind, values in (("word", np.uint64, [token for token, _ in found]),
                                   ("pair", np.uint32, [pairs(*x) for x in found])):
            keys, inverse = np.unique(np.concatenate(values), return_inverse=True)
            count = np.bincount(inverse, weights=seen, minlength=len(keys)).astype(np.uint32)
            at = ranges(keys, bits)
            # The part stands for the upper bits of a pair, so its lower ones are enough.
            keys = (keys & np.uint64(np.iinfo(kind).max)).astype(kind)
            for field, own in ((f"{name}s", keys), (f"{name}_counts", count)):
                columns[field] = pa.array([own[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
        return pa.table(columns)

    def answer(table: pa.Table) -> pa.Table:
        def met(name: str, kind: type) -> tuple[np.ndarray, ...]:
            asked = [np.frombuffer(x.as_py(), kind) for x in table[f"{name}s"]]
            count = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table[f"{name}_counts"]])
            keys, inverse = np.unique(np.concatenate(asked), return_inverse=True)
            return (keys, np.bincount(inverse, weights=count, minlength=len(keys)), inverse,
                    np.cumsum([0, *map(len, asked)]))

        cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
        _, total, inverse, at = met("word", np.uint64)
        words = cut(np.minimum(total, 2**32 - 1).astype(np.uint32)[inverse], at)
        pair, count, inverse, at = met("pair", np.uint32)
        pair = pair.astype(np.uint64)
        powers = held_powers(pair_filter(pair[count > 0], count[count > 0]), pair)
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "n_tokens": pa.array([int(total.sum())] * len(table), pa.int64()),
                         "n_distinct": pa.array([int(np.count_nonzero(total))] * len(table), pa.int64()),
                         "words": words, "pairs": cut(powers[inverse], at)})

    return (chunks.groupBy("chunk")
            .applyInArrow(ask, "part int, chunk int, words binary, word_counts binary, "
                               "pairs binary, pair_counts binary")
            .groupBy("part").applyInArrow(
                answer, "chunk int, part int, n_tokens long, n_distinct long, words binary, pairs binary"))


def score_texts(docs: DataFrame, training: Column, weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score all ``docs`` (doc_id, text) after learning from the rows where ``training``.

    Words are lower-case in ASCII and end at ASCII white space; each text has an end after
    its words, so null and empty texts are one token. Result: doc_id, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score and score, the log10 probabilities of the text
    under single words with one added to each count, and under the model.
    """
    chunks, bits = chunked(docs.select("doc_id", "text", training.alias("training")))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        n_tokens, n_distinct = (int(answers[name].to_numpy().sum()) for name in ("n_tokens", "n_distinct"))
        count = np.frombuffer(b"".join(answers["words"].to_pylist()), np.uint32).astype(float)
        powers = np.frombuffer(b"".join(answers["pairs"].to_pylist()), np.uint8)
        parts = _text_tokens(table)
        keys = np.unique(np.concatenate([token for token, _ in parts]))
        _, pair = np.unique(np.concatenate([pairs(*x) for x in parts]), return_inverse=True)
        columns: list[list[np.ndarray]] = [[], [], [], []]
        done = 0
        for token, rows in parts:
            size = np.diff(rows)
            row = np.repeat(np.arange(len(size)), size)
            own = count[np.searchsorted(keys, token)]
            before = np.empty_like(own)
            before[1:] = own[:-1]
            before[rows[:-1]] = count[np.searchsorted(keys, _END)]
            alone = (own + 1) / (n_tokens + n_distinct + 1)
            held = powers[pair[done:done + len(token)]]
            done += len(token)
            both = np.minimum(np.where(held > 0, 2.0 ** (held - 1.0), 0), np.minimum(own, before))
            value = np.log10(weight * both / np.maximum(before, 1) + (1 - weight) * alone)
            for out, values in zip(columns, (None, own > 0, np.log10(alone), value)):
                out.append(size if values is None else np.bincount(row, weights=values, minlength=len(size)))
        size, seen, base, value = (np.concatenate(x) for x in columns)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": pa.array(size, pa.int64()),
                         "n_known": pa.array(seen.astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(size), n_tokens, np.int64)),
                         "base_score": base, "score": value})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_answers(
        chunks, training_counts(chunks, bits), score,
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def corpus_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model of those outside the held-out seventh."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
