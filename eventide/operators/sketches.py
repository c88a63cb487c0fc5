"""Approximate aggregates with stated error, all mergeable across data slices.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``); a sketch per
  slice can be stored and unioned later (``hll_union_agg``);
* percentiles: Spark's quantile summaries (``percentile_approx``), combined
  map-side like any aggregate;
* frequent items: exact counts combined map-side, then a threshold on the
  share of the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# lgConfigK 14: relative standard error about 0.8%, so 5% is over six sigmas.
HLL_LG_K = 14
# Rank accuracy of the percentile summaries: error <= 1/ACCURACY of the rows.
PERCENTILE_ACCURACY = 100_000


def distinct_sketch(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate to a mergeable HyperLogLog sketch (binary)."""
    return F.hll_sketch_agg(col, lg_k)


def approx_distinct(df: DataFrame, group_cols: list[str], col: str, out: str,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group."""
    return (df.filter(F.col(col).isNotNull())
            .groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(distinct_sketch(F.col(col), lg_k)).cast("double").alias(out)))


def merge_distinct_sketches(df: DataFrame, group_cols: list[str], sketch_col: str,
                            out: str) -> DataFrame:
    """Estimate from sketches built over separate slices of the data."""
    return (df.groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True)).cast("double").alias(out)))


def approx_percentiles(df: DataFrame, group_cols: list[str], col: str,
                       quantiles: dict[str, float],
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated percentiles of ``col`` per group, plus the exact row count."""
    probs = list(quantiles.values())
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx(F.col(col), probs, accuracy).alias("_q"))
    return agg.select(*group_cols, "windows",
                      *[F.col("_q")[i].cast("double").alias(name)
                        for i, name in enumerate(quantiles)])


def frequent_items(items: DataFrame, col: str, min_share: float, out: str) -> DataFrame:
    """Items making up at least ``min_share`` of all rows, with their counts.

    Counts are exact (combined map-side before the shuffle). The total is read
    back as one number from the per-item counts, then applied as a literal.
    """
    counts = items.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return (counts.filter(F.col("_n") >= F.lit(total * min_share))
            .select(col, F.col("_n").cast("double").alias(out)))
