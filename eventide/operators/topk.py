"""Bounded top-k per group.

The k highest *distinct* scores per group, where an equal score is discarded
and the first arrival (smallest ``seq``) stays. Two steps, both bounded:

1. ``groupBy(group, score)`` keeps the first arrival per distinct score; the
   aggregate is combined map-side, so repeated scores never cross the network;
2. ``row_number() <= k`` over ``(group)`` by score descending; Spark inserts a
   per-task group limit before the shuffle, so a hot group sends at most k
   rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.BooleanType, T.DateType, T.TimestampType)


def top_k_distinct(df: DataFrame, group_cols: list[str], score_col: str, seq_col: str,
                   payload_cols: list[str], k: int = 3, rank_col: str = "rank",
                   keep_ties: bool = False) -> DataFrame:
    """Top ``k`` distinct scores per group, descending, with the first arrival's payload.

    ``keep_ties=True`` keeps every row whose score is among the top ``k``
    distinct scores (ranked with ``dense_rank``).
    """
    if keep_ties:
        w = Window.partitionBy(*group_cols).orderBy(F.col(score_col).desc())
        return (df.withColumn(rank_col, F.dense_rank().over(w))
                .filter(F.col(rank_col) <= k))
    fixed = all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in payload_cols)
    if fixed:
        # Fixed-width buffers keep the aggregate hash-based (no sort).
        firsts = [F.min(seq_col).alias(seq_col)] + [
            F.min_by(c, seq_col).alias(c) for c in payload_cols]
        distinct_scores = df.groupBy(*group_cols, score_col).agg(*firsts)
    else:
        first = F.min(F.struct(F.col(seq_col).alias(seq_col),
                               *[F.col(c).alias(c) for c in payload_cols]))
        distinct_scores = df.groupBy(*group_cols, score_col).agg(first.alias("_first")).select(
            *group_cols, score_col, F.col(f"_first.{seq_col}").alias(seq_col),
            *[F.col(f"_first.{c}").alias(c) for c in payload_cols])
    w = Window.partitionBy(*group_cols).orderBy(F.col(score_col).desc())
    ranked = (distinct_scores.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))
    return ranked.select(*group_cols, rank_col, score_col, seq_col, *payload_cols)
