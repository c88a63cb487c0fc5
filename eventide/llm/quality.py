"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class of labelled documents is a normal distribution of transformed statistics of the
text. Its covariance is shrunk towards its diagonal and kept as a Cholesky factor. The score
is the probability of the better class, from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import written
from eventide.llm.words import LOWER, NOT_SPACE, mix, prefix_hash, slices, span_hash, split_words, text_bytes

SHRINKAGE = 0.05
#: A document is rejected below this probability of being good.
THRESHOLD = 0.3

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values over each row's stretch; 0 for an empty one."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of transformed statistics for each text: logarithms of sizes, roots of shares.

    Shares are taken as if a hundred bytes or twenty words of usual prose came with the text,
    so that chance weighs little in short texts.
    """
    lower = LOWER[raw]
    start, end, rows = split_words(lower, offsets, NOT_SPACE)
    words = span_hash(prefix_hash(lower), start, end)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    n_bytes, n_words = np.diff(offsets), np.diff(rows)
    _, first = np.unique(mix(words + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                         return_index=True)
    new = np.zeros(len(words), bool)
    new[first] = True
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    mark = _MARK[raw]
    double = mark.copy()
    double[1:] &= mark[:-1]
    share = lambda values, usual: (_per_row(values, offsets) + usual * 100) / (n_bytes + 100)
    of_words = lambda values, usual: (_per_row(values, rows) + usual * 20) / (n_words + 20)
    return np.column_stack([
        np.log1p(n_words),
        np.log(of_words(end - start, 5.5)),
        np.log(of_words(new, 1.0)),
        *(np.sqrt(x) for x in (
            share(_UPPER[raw], 0.02), share(mark, 0.03), share(double, 0), share(_DIGIT[raw], 0.01),
            share(raw == 10, 0.003), share(raw >= 128, 0.03), of_words(again, 0),
            of_words(mark[end - 1], 0.15), of_words(end - start == 1, 0.02)))])


def document_statistics(text: Column) -> Column:
    """The statistics of a text column as an array; null counts as an empty text."""

    @F.arrow_udf("array<double>")
    def values(column: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(column)
        parts = [statistics(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in slices(offsets)]
        table = np.concatenate(parts)
        ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))

    return values(text)


@dataclass
class NormalClass:
    """One class: its share of the documents, mean, and inverse Cholesky factor."""

    log_share: float
    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def fit(cls, count: float, total: float, mean: np.ndarray, covariance: np.ndarray,
            shrinkage: float) -> NormalClass:
        spread = np.diag(np.diag(covariance)) + 1e-4 * np.eye(len(mean))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
        return cls(float(np.log(count / total)), mean, np.linalg.inv(factor))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = ((x - self.mean) @ self.whitener.T) ** 2
        return self.log_share + np.log(np.diag(self.whitener)).sum() - distance.sum(axis=1) / 2


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> list[NormalClass]:
    """The classes 0 and 1 from all rows of (label, statistics).

    Means and covariances come from sums that Spark adds up; no sample is taken. Other and
    null labels are left out. A class without rows takes the form of the other at the least
    share, so that every document goes to the class that was seen. Without rows there is no class.
    """

    def moments(batches):
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            x = np.array(batch.column("statistics").to_pylist(), float).reshape(len(label), -1)
            for value in (0, 1):
                own = np.column_stack([np.ones((label == value).sum()), x[label == value]])
                if len(own):
                    sums = (own.T @ own).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(sums), value, np.int32)),
                         pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
                        ["label", "place", "value"])

    rows = (labelled.where(F.col("label").isin(0, 1)).select(F.col("label").cast("int"), "statistics")
            .mapInArrow(moments, "label int, place int, value double")
            .groupBy("label", "place").agg(F.sum("value").alias("value")).toPandas())
    if rows.empty:
        return []
    found = {}
    for label, own in rows.groupby("label"):
        sums = own.sort_values("place")["value"].to_numpy()
        sums = sums.reshape(int(np.sqrt(len(sums))), -1)
        mean = sums[0, 1:] / sums[0, 0]
        found[label] = sums[0, 0], mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    total = sum(count for count, _, _ in found.values())
    other = next(iter(found.values()))
    return [NormalClass.fit(count, total + 1, mean, covariance, shrinkage)
            for count, mean, covariance in
            (found.get(label, (1.0, other[1], other[2])) for label in (0, 1))]


def score(statistics_: Column, classes: list[NormalClass]) -> Column:
    """Probability of class 1 from a column of statistics; one half if nothing was learned."""
    if not classes:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy().reshape(len(column), -1)
        gap = classes[0].log_density(x) - classes[1].log_density(x)
        return pa.array(1 / (1 + np.exp(np.clip(gap, -500, 500))))

    return probability(statistics_)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score ``docs`` (doc_id, text) after learning from those that ``labels`` marks.

    ``labels`` has doc_id and ``label``, 1 for good. Result: doc_id, score, predicted, one row
    for each document. The statistics are written once and read for learning and scoring.
    """
    known = written(docs.select("doc_id", document_statistics(F.col("text")).alias("statistics")),
                    "statistics")
    classes = fit(known.join(labels.select("doc_id", "label"), "doc_id"))
    value = score(F.col("statistics"), classes)
    return (known.select("doc_id", value.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """The fold that learning leaves out, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_documents(spark.read.parquet(f"{base}/documents.parquet"),
                             labels.withColumnRenamed("quality", "label"))
    return scored.withColumn("held_out", held_out(F.col("doc_id")))
