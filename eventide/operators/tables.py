"""Changelog tables: latest value per key, neighbours in key order, point queries.

A table here is a changelog DataFrame (one row per upsert or delete). Its
*snapshot* keeps the latest change per key; its *history* turns changes into
validity intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import time_bucket
from eventide.operators.running import RunningAgg, running_aggregates


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str],
                   value_cols: list[str], count_as: str | None = None) -> DataFrame:
    """Keep, per key, the values of the row with the greatest ``order_cols``.

    ``max_by`` over a struct is a plain aggregate, so Spark combines it
    map-side before the shuffle; a hot key costs one partial row per task.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in order_cols + value_cols if c not in key_cols])
    aggs = [F.max_by(payload, order).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key_cols).agg(*aggs)
    keep = [c for c in order_cols + value_cols if c not in key_cols]
    return out.select(*key_cols, *[F.col(f"_latest.{c}").alias(c) for c in keep],
                      *([count_as] if count_as else []))


def with_neighbour(df: DataFrame, key_cols: list[str], ts_col: str, seq_col: str,
                   carry_cols: list[str], prefix: str, direction: str = "next",
                   bucket_seconds: int = 86_400) -> DataFrame:
    """Attach the next (or previous) row of the same key in ``(ts, seq)`` order.

    Adds ``<prefix><col>`` for ``ts_col``, ``seq_col`` and ``carry_cols``; null
    when there is no such row. Rows are cut into time buckets per key, so a key
    with very many changes is spread over many tasks: the neighbour inside a
    bucket comes from ``lead``/``lag``; at a bucket edge it comes from a small
    per-bucket summary shifted by one bucket.
    """
    b = "_nb_bucket"
    cols = [ts_col, seq_col] + carry_cols
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    data = df.withColumn(b, time_bucket(F.col(ts_col), bucket_seconds))
    part = key_cols + [b]
    w = Window.partitionBy(*part).orderBy(ts_col, seq_col)
    inner = F.lead(row).over(w) if direction == "next" else F.lag(row).over(w)
    data = data.withColumn("_nb_inner", inner)

    edge = F.min(row) if direction == "next" else F.max(row)
    summary = data.groupBy(*part).agg(edge.alias("_nb_edge"))
    ws = Window.partitionBy(*key_cols).orderBy(b)
    shifted = F.lead("_nb_edge").over(ws) if direction == "next" else F.lag("_nb_edge").over(ws)
    summary = summary.select(*part, shifted.alias("_nb_other"))

    # Null keys form a group of their own, as in grouping; match them null-safely.
    summary = summary.select(*[F.col(c).alias(f"_nbk_{c}") for c in part], "_nb_other")
    cond = F.col(b) == F.col(f"_nbk_{b}")
    for c in key_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_nbk_{c}"))
    out = data.join(summary, cond, "left").withColumn(
        "_nb", F.coalesce("_nb_inner", "_nb_other"))
    return out.select(*[c for c in df.columns],
                      *[F.col(f"_nb.{c}").alias(f"{prefix}{c}") for c in cols])


def signed_changes(changes: DataFrame, key_col: str, order_col: str, group_col: str,
                   value_cols: list[str], collapse_copies: bool = False) -> DataFrame:
    """What each change of a table adds to and takes from the groups of its rows.

    A row of the table belongs to the group that its latest change names; a null
    group is none, as after a delete. A change that moves a row gives two rows: the
    old group with ``members`` -1 and the old values negated, the new one with +1 and
    the new values. A change within a group gives one row with ``members`` 0 and the
    differences. Null values count as 0. Sums of these rows over any span of
    ``order_col`` are the exact change of the groups in it, so groups can be added
    up in parts and in any order.
    """
    state = F.struct(F.col(group_col).alias("group"), *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols])
    rows = running_aggregates(
        changes.filter(F.col(key_col).isNotNull()), [key_col], order_col,
        [RunningAgg("_old", "last", state, inclusive=False)], collapse_copies=collapse_copies)
    rows = rows.select(order_col, "_old", state.alias("_new"))
    old, new = F.col("_old.group"), F.col("_new.group")

    def signed(group: Column, members: int, value) -> Column:
        return F.struct(group.alias(group_col), F.lit(members).cast("long").alias("members"),
                        *[value(c).alias(c) for c in value_cols])

    stays = F.array(signed(new, 0, lambda c: F.col(f"_new.{c}") - F.col(f"_old.{c}")))
    moves = F.array(signed(old, -1, lambda c: -F.col(f"_old.{c}")), signed(new, 1, lambda c: F.col(f"_new.{c}")))
    steps = rows.select(order_col, F.inline(F.when(old == new, stays).otherwise(moves)))
    return steps.filter(F.col(group_col).isNotNull())


def point_lookup(df: DataFrame, key_col: str, key_value) -> DataFrame:
    """Rows of a result table whose key equals ``key_value`` (none when absent)."""
    return df.filter(F.col(key_col) == F.lit(key_value))
