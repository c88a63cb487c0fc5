"""Stateless record transforms: filter, map, re-key, flat-map, branch, route, merge.

Each takes and returns a DataFrame and stays inside whole-stage code
generation; none shuffles except ``co_locate``, which re-partitions by a new
key on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` is true (null counts as false)."""
    return df.filter(cond)


def drop_matching(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; a null condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def rekey(df: DataFrame, key: Column, key_col: str = "key") -> DataFrame:
    return df.withColumn(key_col, key)


def key_or_unknown(col: Column, unknown: str = "UNKNOWN") -> Column:
    """The value as a key; null or empty text gives ``unknown``."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(unknown))


def flat_map(df: DataFrame, items: Column, pos_col: str = "position",
             item_col: str = "item") -> DataFrame:
    """One row per element of an array column, with its 0-based position."""
    return df.select("*", F.posexplode(items).alias(pos_col, item_col))


def branch_label(branches: list[tuple[str, Column]], default: str | None) -> Column:
    """Name of the first branch whose predicate holds; ``default`` (or null) otherwise."""
    expr = None
    for name, cond in branches:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def merge(*streams: DataFrame) -> DataFrame:
    """Bag union of streams of the same record type."""
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out


def co_locate(df: DataFrame, key_col: str, split_skew: bool = True) -> DataFrame:
    """Partition by a new key so rows of one key sit together for later grouping.

    With ``split_skew`` (the default) this is a rebalance: adaptive execution may
    split a partition that one hot key made oversized, so no single task takes a
    third of the data. The other keys of such a partition may then be split too;
    with ``split_skew=False`` every key stays whole.
    """
    return df.hint("rebalance", key_col) if split_skew else df.repartition(key_col)
