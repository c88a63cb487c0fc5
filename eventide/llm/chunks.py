"""Facts about the whole corpus for each chunk of documents, without a row per fact.

Documents are dealt into chunks of a few megabytes. A chunk sends the distinct 64-bit keys of
its texts, cut into ranges of keys, to where each range is counted over the corpus; the
answers return as one array for each chunk and range. So a key that every text has is sent
once per chunk, and no task sees more than a range of keys or a chunk of texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import shuffle_partitions

CHUNK_BYTES = 6 << 20

Keys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def chunked(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a column ``chunk``, co-located by it, and the bits of a key's range.

    Chunks depend on id and text alone, so missing or repeated ids don't pile up.
    """
    weight = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(weight // CHUNK_BYTES) + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    spread = shuffle_partitions(docs.sparkSession)
    return docs.withColumn("chunk", chunk).repartition(spread, "chunk"), max(3, count.bit_length())


def ranges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits ranges begins in sorted keys, and the end of the last."""
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def corpus_counts(chunks: DataFrame, bits: int, keys: Keys) -> DataFrame:
    """Total count of each chunk's keys over the corpus: (chunk, part, counts).

    ``keys`` gives a chunk's sorted distinct keys and their counts. ``counts`` holds unsigned
    32-bit totals, at most 2**32 - 1, in the order of the keys of that ``part``.
    """

    def ask(table: pa.Table) -> pa.Table:
        own, count = keys(table)
        at = ranges(own, bits)
        parts = np.flatnonzero(np.diff(at))
        cut = lambda values: [values[at[p]:at[p + 1]].tobytes() for p in parts]
        chunk = table["chunk"][0].as_py()
        return pa.table({"part": pa.array(parts, pa.int32()),
                         "chunk": pa.array([chunk] * len(parts), pa.int32()),
                         "keys": pa.array(cut(own), pa.binary()),
                         "counts": pa.array(cut(count.astype(np.uint32)), pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
        count = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]])
        _, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(inverse, weights=count)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)[inverse]
        at = np.cumsum([0, *map(len, asked)])
        return pa.table({"chunk": table["chunk"].cast(pa.int32()), "part": table["part"].cast(pa.int32()),
                         "counts": pa.array([total[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    return (chunks.groupBy("chunk")
            .applyInArrow(ask, "part int, chunk int, keys binary, counts binary")
            .groupBy("part").applyInArrow(answer, "chunk int, part int, counts binary"))


def answered(answers: pa.Table) -> np.ndarray:
    """A chunk's answers as one array in the order of its keys."""
    order = np.argsort(answers["part"].to_numpy())
    parts = answers["counts"].to_pylist()
    return np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(parts[i], np.uint32) for i in order)])


def with_answers(chunks: DataFrame, answers: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work(texts, answers)`` for each chunk; both are Arrow tables."""
    spread = shuffle_partitions(chunks.sparkSession)
    return (chunks.groupBy("chunk").cogroup(answers.repartition(spread, "chunk").groupBy("chunk"))
            .applyInArrow(work, schema))
