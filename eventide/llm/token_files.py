"""Token ids of a corpus as Parquet files that can be read in part.

One row per document, in ascending document order over all files: ``doc_id``, ``file`` (the
ordinal of its file), ``first`` (ids of the file before the document), ``n_tokens`` and the
list column ``ids``. Row groups and pages are small enough that the page index lets a reader
fetch single documents, and the columns besides ``ids`` can be read without it. Ids are
dictionary-encoded while a column chunk has few distinct ones and delta-encoded beyond that.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.shared import shared_path, shuffle_partitions
from eventide.llm.units import UnitEncoder
from eventide.llm.words import slices, text_bytes

#: Parquet settings: version 2 pages allow delta encoding; sizes are in bytes.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


class WordTokenizer:
    """The library's tokenizer for texts whose tokens never span ASCII white space.

    Runs of letters skip the splitting rules and are encoded many at a time.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        content = json.loads(definition)
        content |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                "use_regex": False}]}}
        self.letters = Tokenizer.from_str(json.dumps(content))
        suffix, vocabulary = content["model"]["end_of_word_suffix"], content["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.units = UnitEncoder(self._encode, keep_space=False, fold=True)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``raw`` and the id offsets of the rows."""
        return self.units.encode(raw, offsets)

    def _encode(self, units: list[bytes]) -> list[np.ndarray]:
        texts = [x.decode() for x in units]
        out: list = [None] * len(texts)
        plain = [i for i, x in enumerate(texts) if x.isalpha()]
        normal = self.tokenizer.normalizer.normalize_str(" ".join([texts[i] for i in plain]))
        both = [(i, x) for i, x in zip(plain, normal.split(" ")) if x.isalpha()]
        joined = [" ".join([x for _, x in both[at:at + 512]]) for at in range(0, len(both), 512)]
        coded = self.letters.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for own in coded for i in own.ids], np.int32)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        for (i, _), first, last in zip(both, [0, *ends], ends):
            out[i] = ids[first:last]
        rest = [i for i, own in enumerate(out) if own is None]
        for at in range(0, len(rest), 4096):
            some = rest[at:at + 4096]
            coded = self.tokenizer.encode_batch_fast([texts[i] for i in some], add_special_tokens=False)
            for i, own in zip(some, coded):
                out[i] = np.array(own.ids, np.int32)
        return out


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    if definition not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files to a new ``folder``.

    ``end_id`` follows each document's ids; a null or empty text has that id alone. Rows
    with the same or no doc_id stay apart, null ids first. Documents are sorted by ranges
    of their id, so no task holds more than its range.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, total = _tokenizer(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets):
                own = slice(offsets[first], offsets[last])
                ids, at = tokenizer.encode(raw[own], offsets[first:last + 1] - offsets[first])
                ids = np.insert(ids, at[1:], end_id)
                ends = at[1:] + np.arange(1, len(at))
                counts = np.diff(ends, prepend=0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     pa.array(np.full(last - first, part, np.int32)),
                     pa.array(total + ends - counts), pa.array(counts), lists],
                    ["doc_id", "file", "first", "n_tokens", "ids"])
                total += int(ends[-1])

    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(shuffle_partitions(spark), "doc_id")
               .sortWithinPartitions("doc_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encoded, f"doc_id {kind}, file int, first long, n_tokens long, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files with ``start``, the number of ids before each.

    Only the offsets of the files, a row for each, are summed up in one place.
    """
    rows = spark.read.parquet(folder)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    starts = files.select("file", before.alias("before"))
    return (rows.join(F.broadcast(starts), "file")
            .withColumn("start", F.col("before") + F.col("first")).drop("before", "first", "file"))


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(column: pa.Array) -> pa.Array:
        at = column.offsets.to_numpy()
        raw = memoryview(np.ascontiguousarray(column.values.to_numpy(), "<i4")).cast("B")
        return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at, at[1:])], pa.int64())

    return crc(ids)


def token_file_digests(spark: SparkSession, base: str,
                       tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token files and report what each document's row holds."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = shared_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{base}/documents.parquet"), folder, path, end_id=1)
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
