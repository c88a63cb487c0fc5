"""Tells the language of texts from words, and from parts of words that it never saw.

Each language has a frequency for every word of its learned texts. A known word adds the logarithm
of its frequency in each language to a text's score. An unseen word is judged by its longest known
character n-grams: all of five characters first, then of four, down to single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import written
from eventide.llm.words import NOT_SPACE, mix, prefix_hash, slices, span_hash, split_words, text_bytes

#: Lengths of the character n-grams, in the order in which they are tried.
GRAMS = (5, 4, 3, 2, 1)
#: Learned rows of a language on average, and languages, the most frequent ones.
LANGUAGE_ROWS, LANGUAGES = 5_000, 500
#: Bytes of text whose words are counted at once in learning.
LEARNED_BYTES = 1 << 21
#: Frequencies that the model holds at most, those of the most frequent words and n-grams.
MODEL_ENTRIES = 1 << 20
#: How often a word or n-gram counts as seen in a language that lacks it.
UNSEEN = 0.1


def only_letters(text: Column) -> Column:
    """Words of letters in lower case with a space between them; null if there is no letter."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), plain)


def gram_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, size: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size`` characters from each place of each word, and the word of each.

    The space before and after a word is one of its characters.
    """
    begins = np.flatnonzero((raw & 0xC0) != 0x80)
    first = np.searchsorted(begins, start - 1)
    stop = np.searchsorted(begins, end + 1)
    count = np.maximum(stop - first - size + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + first[word]
    begins = np.append(begins, [len(raw)] * size)
    return mix(span_hash(prefix_hash(raw), begins[at], begins[at + size]) + np.uint64(size)), word


def spaced(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before and after each."""
    out = np.full(len(raw) + 2 * (len(offsets) - 1), 32, np.uint8)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out[np.arange(len(raw)) + 2 * row + 1] = raw
    return out, offsets + 2 * np.arange(len(offsets))


def _added_up(hashes: np.ndarray, lang: np.ndarray, n: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each pair of hash and language stands first, the hashes there, and the summed counts."""
    both = mix(hashes + lang.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, group = np.unique(both, return_index=True, return_inverse=True)
    return first, hashes[first], np.bincount(group, n, len(first)).astype(np.int64)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each language."""
    for batch in batches:
        langs, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
        raw, offsets = text_bytes(batch.column("text"))
        for a, b in slices(offsets, LEARNED_BYTES):
            own, at = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            start, end, rows = split_words(own, at, NOT_SPACE)
            of = np.repeat(lang[a:b], np.diff(rows))
            first, _, n = _added_up(span_hash(prefix_hash(own), start, end), of, np.ones(len(start)))
            text = own.tobytes()
            words = [text[x:y].decode() for x, y in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[of[first]], pa.string()), pa.array(words, pa.string()), pa.array(n)],
                ["lang", "word", "n"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of counted words (size 0) and of their n-grams, with their counts."""
    for batch in batches:
        langs, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
        raw, offsets = spaced(*text_bytes(batch.column("word")))
        start, end, n = offsets[:-1] + 1, offsets[1:] - 1, batch.column("n").to_numpy()
        for size in (0, *GRAMS):
            hashes, word = (gram_hashes(raw, start, end, size) if size else
                            (span_hash(prefix_hash(raw), start, end), np.arange(len(start))))
            first, hashes, total = _added_up(hashes, lang[word], n[word])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), size, np.int32)), pa.array(hashes.view(np.int64)),
                 pa.array(langs[lang[word[first]]], pa.string()), pa.array(total)], ["size", "hash", "lang", "n"])


@dataclass
class Frequencies:
    """Log frequencies of hashed words, or of n-grams of one length, by language.

    ``first`` and ``last`` bound the entries of a hash; an entry is a language and what its log
    frequency is above that of a word which the language lacks.
    """

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    lang: np.ndarray
    gain: np.ndarray
    absent: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lang: np.ndarray, n: np.ndarray, totals: np.ndarray) -> Frequencies:
        order = np.argsort(hashes, kind="stable")
        keys, first = np.unique(hashes[order], return_index=True)
        return cls(keys, first, np.append(first[1:], len(order)), lang[order],
                   np.log((n[order] + UNSEEN) / UNSEEN), np.log(UNSEEN / (totals + UNSEEN * (len(keys) + 1))))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)

    def add(self, scores: np.ndarray, place: np.ndarray, row: np.ndarray, weight: np.ndarray) -> None:
        """Add the weighted log frequencies of known hashes to the scores of their rows."""
        count = self.last[place] - self.first[place]
        one = np.repeat(np.arange(len(place)), count)
        entry = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + self.first[place][one]
        cell = row[one] * scores.shape[1] + self.lang[entry]
        scores += np.bincount(cell, self.gain[entry] * weight[one], scores.size).reshape(scores.shape)
        scores += np.bincount(row, weight, len(scores))[:, None] * self.absent


@dataclass
class LanguageModel:
    """Languages with their log shares of the rows, and the frequencies by n-gram length."""

    langs: list[str]
    shares: np.ndarray
    tables: dict[int, Frequencies]

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log probability of each text in each language, up to a constant for each text."""
        raw, offsets = spaced(raw, offsets)
        start, end, rows = split_words(raw, offsets, NOT_SPACE)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
        out = np.tile(self.shares, (len(offsets) - 1, 1))
        place = self.tables[0].known(span_hash(prefix_hash(raw), start, end))
        seen = place >= 0
        self.tables[0].add(out, place[seen], row[seen], np.ones(seen.sum()))
        start, end, row = start[~seen], end[~seen], row[~seen]
        for size in GRAMS:
            if not len(start):
                break
            hashes, word = gram_hashes(raw, start, end, size)
            place = self.tables[size].known(hashes)
            place, word = place[place >= 0], word[place >= 0]
            count = np.bincount(word, minlength=len(start))
            self.tables[size].add(out, place, row[word], 1 / count[word])
            start, end, row = start[count == 0], end[count == 0], row[count == 0]
        return out


def _least_count(counts: DataFrame, entries: int) -> int:
    """The least n from which at most ``entries`` rows of ``counts`` are left.

    Rows with different n are few, at most the root of twice their sum.
    """
    rows = counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).toPandas().sort_values("n", ascending=False)
    kept = rows[rows["rows"].cumsum() <= entries]["n"]
    return int(kept.min()) if len(kept) else 1 if rows.empty else int(rows["n"].max()) + 1


def fit(texts: DataFrame, language_rows: int = LANGUAGE_ROWS, languages: int = LANGUAGES,
        entries: int = MODEL_ENTRIES) -> LanguageModel:
    """Learn from the rows of ``texts`` (doc_id, text, lang) that have a text and a language.

    The most frequent ``languages`` are learned. A language with more than ``language_rows`` rows
    is learned from about so many, picked by the hash of their ids. The model has at most ``entries``
    pairs of a language and a word or n-gram, the most frequent ones.
    """
    spark = texts.sparkSession
    rows = texts.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    common = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(languages).collect()
    langs = sorted(row["lang"] for row in common)
    n_rows = {row["lang"]: row["n"] for row in common}
    bounds = F.broadcast(spark.createDataFrame(
        [(x, language_rows / n_rows[x]) for x in langs], "lang string, share double"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    counts = written(rows.join(bounds, "lang").where(draw < F.col("share"))
                     .select("lang", only_letters(F.col("text")).alias("text"))
                     .mapInArrow(_words, "lang string, word string, n long")
                     .groupBy("lang", "word").agg(F.sum("n").alias("n"))
                     .mapInArrow(_parts, "size int, hash long, lang string, n long")
                     .groupBy("size", "hash", "lang").agg(F.sum("n").alias("n")), "counts")
    totals = {(row["size"], row["lang"]): row["n"] for row in
              counts.groupBy("size", "lang").agg(F.sum("n").alias("n")).collect()}
    held = counts.where(F.col("n") >= _least_count(counts, entries)).toArrow()
    size, n = held["size"].to_numpy(), held["n"].to_numpy()
    hashes = held["hash"].to_numpy().view(np.uint64)
    lang = np.searchsorted(np.array(langs, object), held["lang"].to_numpy()) if langs else np.zeros(0, np.int64)
    tables = {k: Frequencies.of(hashes[size == k], lang[size == k], n[size == k],
                                np.array([totals.get((k, x), 0) for x in langs], float)) for k in (0, *GRAMS)}
    share = np.array([n_rows[x] for x in langs], float)
    return LanguageModel(langs, np.log(share / share.sum()) if langs else share, tables)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (text and any other columns).

    The score is the probability of the language among the learned ones. A text that is null or
    has no letter, and any text if nothing was learned, is ``und`` with a score of 0. Columns with
    these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def best(column: pa.Array) -> pa.Array:
        model = known.value
        raw, offsets = text_bytes(column)
        lang, score = np.full(len(column), "und", object), np.zeros(len(column))
        for a, b in slices(offsets) if model.langs else ():
            found = model.scores(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            top = found.argmax(axis=1)
            lang[a:b] = np.array(model.langs, object)[top]
            score[a:b] = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
        empty = column.is_null().to_numpy(zero_copy_only=False)
        lang[empty], score[empty] = "und", 0.0
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    own = "_" + "_".join(docs.columns)  # a name that no column has
    found = docs.select(*kept, best(only_letters(F.col("text"))).alias(own))
    return found.select(*kept, F.col(f"`{own}`.lang_pred"), F.col(f"`{own}`.score"))


def held_out(doc_id: Column) -> Column:
    """The third of the documents that isn't learned from, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out third."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return (predict(docs.select("doc_id", "text"), model).drop("text")
            .withColumn("held_out", held_out(F.col("doc_id"))))
