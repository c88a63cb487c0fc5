"""User-supplied ordered folds per key.

A fold is an initializer, an aggregator ``(key, record, acc) -> acc`` and,
optionally, a merger ``(acc_a, acc_b) -> acc`` for folds whose steps combine
associatively. Records are visited in arrival (``seq``) order.

With a merger the work is split: each (key, seq-range) chunk folds its own
records in one task and the chunk results are merged in chunk order, so a hot
key is spread over many tasks. Without a merger the fold is a sequential scan:
rows are hash-partitioned by key, sorted, and streamed through
``mapInPandas`` with one accumulator per key as the only state.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per chunk when a merger lets a key be folded in pieces.
DEFAULT_CHUNK_ROWS = 1 << 16


@dataclass
class Fold:
    initializer: Callable[[], dict]
    aggregator: Callable[[object, dict, dict], dict]
    merger: Callable[[dict, dict], dict] | None = None


_ACC_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("acc", T.StringType()),
])


def _scan(fold: Fold, value_cols: list[str], per_chunk: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_id = None
        acc = None
        out: list = []
        for pdf in batches:
            values = pdf[value_cols].astype(object)
            records = values.where(values.notna(), None).to_dict("records")
            for key, chunk, rec in zip(pdf["_key"], pdf["_chunk"], records):
                ident = (key, chunk) if per_chunk else key
                if ident != current_id:
                    if current_id is not None:
                        out.append(_emit(current_id, acc, per_chunk))
                    current_id, acc = ident, fold.initializer()
                acc = fold.aggregator(key, rec, acc)
            if out:
                yield pd.DataFrame(out, columns=_ACC_SCHEMA.fieldNames())
                out = []
        if current_id is not None:
            yield pd.DataFrame([_emit(current_id, acc, per_chunk)],
                               columns=_ACC_SCHEMA.fieldNames())
    return run


def _emit(ident, acc, per_chunk: bool):
    key, chunk = ident if per_chunk else (ident, 0)
    return key, int(chunk), json.dumps(acc)


def fold_per_key(df: DataFrame, key_col: str, seq_col: str, value_cols: list[str],
                 fold: Fold, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per key: ``key`` and ``acc`` (the JSON text of the final accumulator)."""
    data = df.select(F.col(key_col).cast("string").alias("_key"),
                     F.floor(F.col(seq_col) / F.lit(chunk_rows)).cast("long").alias("_chunk"),
                     F.col(seq_col), *value_cols)
    if fold.merger is None:
        data = data.withColumn("_chunk", F.lit(0).cast("long"))
        part = ["_key"]
    else:
        part = ["_key", "_chunk"]
    ordered = data.repartition(*part).sortWithinPartitions(*part, seq_col)
    chunks = ordered.mapInPandas(_scan(fold, value_cols, per_chunk=True), _ACC_SCHEMA)
    if fold.merger is None:
        return chunks.select("key", "acc")

    merger = fold.merger

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        accs = [json.loads(a) for a in pdf["acc"]]
        total = accs[0]
        for nxt in accs[1:]:
            total = merger(total, nxt)
        return pd.DataFrame([(pdf["key"].iloc[0], json.dumps(total))], columns=["key", "acc"])

    # One row per chunk reaches the merge step: at most rows/chunk_rows per key.
    return chunks.groupBy("key").applyInPandas(merge_group, "key string, acc string")
