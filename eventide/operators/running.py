"""Running (prefix) aggregates in arrival order, split so no group needs one task.

A plain ``Window.partitionBy(g).orderBy(seq)`` sends a whole group -- a log
partition, a hot customer -- to one task. Here each group is cut into
buckets of consecutive order values:

1. within ``(group, bucket)`` a window computes the local running value;
2. a per-bucket summary (one row per ``(group, bucket)``) is prefix-combined
   over buckets by a window over the *summary*, which is small;
3. the prefix of earlier buckets is joined back and combined with the local
   value.

Only aggregates that combine associatively are offered: ``max``, ``min``,
``sum``, ``count``, ``first`` (the value at the smallest order) and ``last``
(the latest value that is not null, which carries a source's state forward
along a merged stream; wrap it in a struct if a null must replace an older value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.topics import records

DEFAULT_BUCKET_ROWS = 1 << 18


@dataclass(frozen=True)
class RunningAgg:
    out: str
    kind: str  # max | min | sum | count | first | last
    expr: Column
    inclusive: bool = True  # False: only rows before the current one


def _local(kind: str, expr: Column, order: Column, w) -> Column:
    if kind == "max":
        return F.max(expr).over(w)
    if kind == "min":
        return F.min(expr).over(w)
    if kind == "sum":
        return F.sum(expr).over(w)
    if kind == "count":
        return F.count(expr).over(w)
    if kind == "first":
        return F.min(F.struct(order.alias("o"), expr.alias("v"))).over(w)
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(w)
    raise ValueError(kind)


def _summary(kind: str, expr: Column, order: Column) -> Column:
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "first":
        return F.min(F.struct(order.alias("o"), expr.alias("v")))
    if kind == "last":
        return F.max_by(expr, F.when(expr.isNotNull(), order))
    raise ValueError(kind)


def _prefix(kind: str, col: Column, w) -> Column:
    if kind == "max":
        return F.max(col).over(w)
    if kind == "min":
        return F.min(col).over(w)
    if kind in ("sum", "count"):
        return F.sum(col).over(w)
    if kind == "first":
        return F.min(col).over(w)
    if kind == "last":
        return F.last(col, ignorenulls=True).over(w)
    raise ValueError(kind)


def _combine(kind: str, local: Column, prefix: Column) -> Column:
    if kind == "max":
        return F.greatest(local, prefix)
    if kind == "min":
        return F.least(local, prefix)
    if kind == "sum":
        return F.when(local.isNull() & prefix.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(prefix, F.lit(0)))
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(prefix, F.lit(0))
    if kind == "first":
        return F.coalesce(prefix, local).getField("v")
    if kind == "last":
        return F.coalesce(local, prefix)
    raise ValueError(kind)


def running_aggregates(df: DataFrame, group_cols: list[str], order_col: str | list[str],
                       aggs: list[RunningAgg], bucket: Column | None = None,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS,
                       collapse_copies: bool = False) -> DataFrame:
    """Add running aggregates per group in ``order_col`` order.

    ``order_col`` may be several columns, the first one leading. ``bucket`` cuts
    each group into ordered pieces (default: a single ``order_col`` in ranges of
    ``bucket_rows``); it must be non-decreasing in ``order_col``.
    Group columns must be non-null. An aggregate with ``inclusive=False``
    excludes the current row (the value "before" it).

    ``collapse_copies=True`` removes delivery copies on the way: the rows are
    hash-partitioned by ``(group, bucket)`` once, and copies -- which share
    every column, hence the partition -- are dropped inside each partition, so
    the copy removal, the window and the per-bucket summary share one shuffle.
    """
    b = "_run_bucket"
    order_cols = [order_col] if isinstance(order_col, str) else order_col
    order = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    bucket_expr = bucket if bucket is not None else F.floor(
        F.col(order_cols[0]) / F.lit(bucket_rows)).cast("long")
    data = df.withColumn(b, bucket_expr)

    part = group_cols + [b]
    summary_source = data
    if collapse_copies:
        data = records(data.repartition(*part), key=order_cols)
        if any(a.kind in ("sum", "count") for a in aggs):
            summary_source = data
        # Otherwise copies cannot change a bucket's max, min or first value: the
        # summary is aggregated from the raw rows, combined map-side, and needs
        # no second pass over the full data.
    w_base = Window.partitionBy(*part).orderBy(*order_cols)
    w_incl = w_base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w_base.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {f"_loc_{a.out}": _local(a.kind, a.expr, order,
                                          w_incl if a.inclusive else w_excl) for a in aggs}
    data = data.withColumns(local_cols)

    summary = summary_source.groupBy(*part).agg(
        *[_summary(a.kind, a.expr, order).alias(f"_sum_{a.out}") for a in aggs])
    w_prev = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(
        *part, *[_prefix(a.kind, F.col(f"_sum_{a.out}"), w_prev).alias(f"_pre_{a.out}")
                 for a in aggs])

    joined = data.join(summary, on=part, how="left")
    out = joined.withColumns({
        a.out: _combine(a.kind, F.col(f"_loc_{a.out}"), F.col(f"_pre_{a.out}")) for a in aggs
    })
    drop = [b] + [f"_loc_{a.out}" for a in aggs] + [f"_pre_{a.out}" for a in aggs]
    return out.drop(*drop)


def with_stream_time(df: DataFrame, ts_col: str, out: str = "stream_time",
                     before_out: str | None = None, partition_col: str = "src_partition",
                     offset_col: str = "src_offset", order_col: str = "seq",
                     bucket_rows: int = DEFAULT_BUCKET_ROWS,
                     collapse_copies: bool = False) -> DataFrame:
    """Stream time of each record: the largest ``ts_col`` seen so far in its log partition.

    ``out`` includes the record itself; ``before_out`` (optional) covers only
    earlier records. Buckets follow the partition offset, which grows with
    ``seq`` inside a partition, so a busy partition is spread over many tasks.
    ``collapse_copies`` removes delivery copies in the same shuffle.
    """
    bucket = F.floor(F.col(offset_col) / F.lit(bucket_rows)).cast("long")
    aggs = [RunningAgg(out, "max", F.col(ts_col))]
    if before_out:
        aggs.append(RunningAgg(before_out, "max", F.col(ts_col), inclusive=False))
    return running_aggregates(df, [partition_col], order_col, aggs, bucket=bucket,
                              collapse_copies=collapse_copies)


def partition_final_time(df: DataFrame, ts_col: str, out: str = "final_stream_time",
                         partition_col: str = "src_partition") -> DataFrame:
    """Final stream time per log partition (one row per partition)."""
    return df.groupBy(partition_col).agg(F.max(ts_col).alias(out))
