"""Hard negatives for embeddings, found by scanning their dimensions one after another.

A hard negative is a row of another label that is nearly as close to an anchor as one of its
positives, but not so close that it is likely a positive without the right label.

The rows are held by dimension. Each anchor reads the dimensions in descending order of its own
magnitudes there. At any point the inner product of a row lies between two bounds: what is summed
up so far, and the least or the most that the remaining dimensions can add, from their smallest
and largest values. Rows that can't get into a wanted window any more leave the candidates, so
most rows are dropped after a few dimensions; the products of the rest are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import shared_path, shuffle_partitions, written

#: Components are compared as whole numbers of this fraction.
SCALE = 256
#: A vector with a component of this size or more counts as broken, since products would not fit.
LIMIT = 2.0 ** 17
#: Anchors that are broadcast and scanned at once, and the most values that they may have.
ANCHORS, ANCHOR_VALUES = 1 << 14, 1 << 21

_ENDLESS = np.iinfo(np.int64).max


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as the columns of a matrix with a row for each dimension; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = values
    return out


def scan(anchor: np.ndarray, columns: np.ndarray, spans: tuple[np.ndarray, np.ndarray],
         rows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that may be among the first ``k`` of a window, and their exact products.

    ``columns`` has a row for each dimension, ``spans`` the least and greatest value of each.
    A window w takes products from low[w] to high[w], the greatest first.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weight = anchor[order]
    ends = np.sort([weight * spans[0][order], weight * spans[1][order]], axis=0)
    rest = np.zeros((2, len(order) + 1), columns.dtype)
    rest[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
    floor, done = low.copy(), 0
    total = np.zeros(len(rows), columns.dtype)
    for stop in dict.fromkeys([len(order) // 8, len(order) // 4, len(order) // 2, len(order)]):
        read = order[done:stop]
        if len(rows) == columns.shape[1]:
            total += weight[done:stop] @ columns[read]
        else:
            total += weight[done:stop] @ columns[read[:, None], rows]
        done = stop
        least, most = total + rest[0, stop], total + rest[1, stop]
        alive = np.zeros(len(rows), bool)
        for w in range(len(low)):
            sure = least[(least >= floor[w]) & (most <= high[w])]
            if len(sure) >= k:
                floor[w] = np.partition(sure, len(sure) - k)[len(sure) - k]
            alive |= (most >= floor[w]) & (least <= high[w])
        rows, total = rows[alive], total[alive]
        if not len(rows):
            break
    return rows, total


def _searcher(known, k: int, same_label: bool):
    """Scans all rows of a task for all anchors and gives the first ``k`` of every window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, lows, highs = known.value
        best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own) for own in lows]
        for batch in batches:
            own_ids, own_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            columns = matrix(batch.column("vector"))
            wide = max(len(columns), len(vectors))
            columns = np.pad(columns, ((0, wide - len(columns)), (0, 0)))
            asked = np.pad(vectors, ((0, wide - len(vectors)), (0, 0)))
            largest = float(np.abs(columns).max(initial=0)) * float(np.abs(asked).max(initial=0)) * wide
            kind = np.float64 if largest < 2 ** 53 else np.int64
            columns, asked = columns.astype(kind), asked.astype(kind)
            spans = columns.min(axis=1), columns.max(axis=1)
            for place, anchor in enumerate(ids):
                alike = own_labels == labels[place]
                rows = np.flatnonzero(alike & (own_ids != anchor) if same_label else ~alike)
                if not len(rows) or not len(lows[place]):
                    continue
                floor = np.array([scores[-1] if len(scores) == k else low
                                  for low, (scores, _) in zip(lows[place], best[place])])
                rows, scores = scan(asked[:, place], columns, spans, rows, floor, highs[place], k)
                scores = scores.astype(np.int64)
                for w, (low, high) in enumerate(zip(floor, highs[place])):
                    fit = (scores >= low) & (scores <= high)
                    if fit.any():
                        all_scores = np.concatenate([best[place][w][0], scores[fit]])
                        all_ids = np.concatenate([best[place][w][1], own_ids[rows[fit]]])
                        first = np.lexsort((all_ids, -all_scores))[:k]
                        best[place][w] = all_scores[first], all_ids[first]
        found = [(anchor, w, scores, own) for anchor, windows in zip(ids, best)
                 for w, (scores, own) in enumerate(windows) if len(own)]
        if found:
            sizes = [len(own) for *_, own in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([x[0] for x in found], sizes), pa.int64()),
                 pa.array(np.repeat([x[1] for x in found], sizes), pa.int32()),
                 pa.array(np.concatenate([x[3] for x in found])),
                 pa.array(np.concatenate([x[2] for x in found]))],
                ["anchor_id", "place", "vec_id", "score"])

    return search


def _first_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool,
                      percent: tuple[int, int] | None = None) -> DataFrame:
    """The first ``k`` rows of each anchor's windows: anchor_id, place, rank, vec_id, score.

    ``anchors`` has vec_id, label, vector and targets, one product for each window, of which
    ``percent`` gives the least and greatest share; without it a window takes every product.
    The anchors go out in broadcasts of bounded size, each with a pass over all rows.
    """
    spark = rows.sparkSession
    n, wide = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    passes = -(-n // max(1, min(ANCHORS, ANCHOR_VALUES // max(1, wide or 1)))) or 1
    path = shared_path(spark, "windows")
    for number in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        targets = [np.array(x, np.int64) for x in own["targets"].to_pylist()]
        low = [-(-x * percent[0] // 100) if percent else np.full(len(x), -_ENDLESS) for x in targets]
        high = [x * percent[1] // 100 if percent else np.full(len(x), _ENDLESS) for x in targets]
        known = spark.sparkContext.broadcast(
            (own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"]), low, high))
        (rows.mapInArrow(_searcher(known, k, same_label), "anchor_id long, place int, vec_id long, score long")
         .write.mode("append").parquet(path))
        known.destroy()
    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema("anchor_id long, place int, vec_id long, score long").parquet(path)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that ``is_anchor`` picks.

    Components become whole 256ths, rounded down, and a score is the inner product of these;
    higher scores come first, then smaller ids. An anchor's positives are the first others of its
    label. For each, the result has the first rows of another label that score from percent[0]
    to percent[1] hundredths of the positive's score: anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score. A positive without such rows gives none.

    Rows without an id, label or vector, and vectors with a null, infinite or oversized (2**17)
    component, take no part. Rows that share an id count once, the least by label and components.
    Components that a shorter vector lacks are zero. ``is_anchor`` may use vec_id and label.
    """
    spark = vectors.sparkSession
    value = lambda x: x.cast("double")
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
              .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(value(x)) < LIMIT)))
              .dropna(subset=["vec_id", "label"])
              .select("vec_id", F.struct("label", F.transform(
                  "embedding", lambda x: F.floor(value(x) * SCALE).cast("int")).alias("vector")).alias("own")))
    rows = written(usable.repartition(shuffle_partitions(spark), "vec_id").groupBy("vec_id")
                   .agg(F.min("own").alias("own")).select("vec_id", "own.*"), "vectors")
    anchors = rows.where(is_anchor)
    near = written(_first_in_windows(rows, anchors.withColumn("targets", F.array(F.lit(0).cast("long"))),
                                     positives, True), "positives")
    targets = near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("targets"))
    asked = written(anchors.join(targets, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _first_in_windows(rows, asked, negatives, False, percent)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return (found.join(positive, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
