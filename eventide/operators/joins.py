"""Temporal joins: interval (range) joins, as-of joins and checked lookups.

Spark plans ``key = key AND ts BETWEEN lo AND hi`` as an equi-join on the key
followed by a filter, which compares every pair of a hot key. ``range_join``
adds time buckets to the equi-join key: each range is copied into the
buckets it overlaps and each point falls into exactly one bucket, so every
(point, range) pair meets exactly once and a key's rows are split by time.
A skewed (key, bucket) left over is split at run time by adaptive execution.

An as-of join ("the table as it stood at the event's time") merges events and
table changes into one stream per key and carries the latest change forward, so
no change is copied, however long it stays in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import time_bucket
from eventide.operators.running import RunningAgg, running_aggregates
from eventide.operators.tables import with_neighbour
from eventide.sources.topics import records

# Largest lookup side that is replicated to every task without a shuffle.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    Above the bound the frame is returned unchanged, so the join falls back to
    a shuffle join (which adaptive execution may still turn into a broadcast).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def time_span(df: DataFrame, ts_col: str) -> tuple:
    """(min, max) of a time column in epoch microseconds -- one small aggregate."""
    row = df.agg(F.min(F.unix_micros(F.col(ts_col))).alias("lo"),
                 F.max(F.unix_micros(F.col(ts_col))).alias("hi")).first()
    return row["lo"], row["hi"]


def range_join(points: DataFrame, ranges: DataFrame, on: list[tuple[str, str]],
               point_ts: str, range_lo: str | None, range_hi: str | None,
               bucket_seconds: int, how: str = "inner", lo_inclusive: bool = True,
               hi_inclusive: bool = True, span: tuple | None = None,
               broadcast_rows: int | None = None, max_copies: int = 256,
               closed: bool = False, collapse_copies: bool = False) -> DataFrame:
    """Join points to the ranges of the same key that contain them.

    ``on`` pairs point key columns with range key columns. A null ``range_lo``
    or ``range_hi`` *value* is an open end; ``span`` (min, max of the point
    times in epoch microseconds, computed when not given) bounds how far open
    ranges are copied. ``closed=True`` promises that both ends are always
    set, which needs no span. ``how`` is ``inner`` or ``left`` (every point
    kept once). Column names must differ between the two sides. The bucket
    grows when the span would copy a range into more than ``max_copies``
    buckets. ``collapse_copies=True`` removes delivery copies from both sides
    inside the join's own shuffle (a copy lands in the same bucket as its
    original), so the sides are not shuffled once for copies and again for the
    join.
    """
    lo = F.col(range_lo) if range_lo else F.lit(None).cast("timestamp")
    hi = F.col(range_hi) if range_hi else F.lit(None).cast("timestamp")
    if closed:
        clamped_lo, clamped_hi = lo, hi
    else:
        if span is None:
            span = time_span(points, point_ts)
        span_lo, span_hi = span
        if span_lo is None:
            # No points: nothing can match; keep the schema.
            span_lo_col = span_hi_col = F.lit(0).cast("timestamp")
        else:
            if max_copies:
                # Open or long ranges are copied into at most ``max_copies`` buckets.
                span_seconds = (span_hi - span_lo) / 1_000_000
                bucket_seconds = max(bucket_seconds, int(span_seconds // max_copies) + 1)
            span_lo_col = F.timestamp_micros(F.lit(span_lo))
            span_hi_col = F.timestamp_micros(F.lit(span_hi))
        clamped_lo = F.greatest(F.coalesce(lo, span_lo_col), span_lo_col)
        clamped_hi = F.least(F.coalesce(hi, span_hi_col), span_hi_col)
    first_b = time_bucket(clamped_lo, bucket_seconds)
    last_b = time_bucket(clamped_hi, bucket_seconds)
    exploded = (ranges
                .filter(clamped_lo <= clamped_hi)
                .withColumn("_rj_r_bucket", F.explode(F.sequence(first_b, last_b))))
    p = points.withColumn("_rj_p_bucket", time_bucket(F.col(point_ts), bucket_seconds))
    if collapse_copies:
        p = records(p.repartition("_rj_p_bucket", *[pk for pk, _ in on]))
        exploded = records(exploded.repartition("_rj_r_bucket", *[rk for _, rk in on]))
    if broadcast_rows is not None:
        exploded = broadcast_if_small(exploded, broadcast_rows)
    ts = F.col(point_ts)
    cond = F.col("_rj_p_bucket") == F.col("_rj_r_bucket")
    for pk, rk in on:
        cond = cond & (F.col(pk) == F.col(rk))
    lo_ok = (ts >= lo) if lo_inclusive else (ts > lo)
    hi_ok = (ts <= hi) if hi_inclusive else (ts < hi)
    cond = cond & (lo.isNull() | lo_ok) & (hi.isNull() | hi_ok)
    return p.join(exploded, cond, how).drop("_rj_p_bucket", "_rj_r_bucket")


def validity_intervals(changes: DataFrame, key_cols: list[str], ts_col: str, seq_col: str,
                       from_col: str = "valid_from", to_col: str = "valid_to",
                       bucket_seconds: int = 86_400) -> DataFrame:
    """Turn a changelog into ``[valid_from, valid_to)`` per change.

    ``valid_to`` is the time of the next change of the same key in
    ``(ts, seq)`` order, null for the current one. Two changes at the same time
    give the earlier one an empty interval, so the later one wins.
    """
    nxt = with_neighbour(changes, key_cols, ts_col, seq_col, [], prefix="_next_",
                         direction="next", bucket_seconds=bucket_seconds)
    return (nxt.withColumnRenamed(ts_col, from_col)
            .withColumn(to_col, F.col(f"_next_{ts_col}"))
            .drop(f"_next_{ts_col}", f"_next_{seq_col}"))


def asof_join(events: DataFrame, changes: DataFrame, on: list[tuple[str, str]],
              event_ts: str, change_ts: str, change_seq: str, how: str = "inner",
              bucket_seconds: int = 3600, backward: bool = False,
              collapse_copies: bool = False) -> DataFrame:
    """Each event meets the change of its key in force at the event's time.

    The change in force is the one with the greatest ``(ts, seq)`` among those
    with ``ts <= event time``; on equal time the change counts first. Later
    changes never alter an earlier match. ``backward=True`` looks the other way:
    the change with the smallest ``(ts, seq)`` among those with ``ts > event
    time``. All columns of both sides are returned, so their names must differ;
    the caller decides what a delete means. ``how`` is ``inner`` or ``left``.

    Both sides are shuffled once, by key and time bucket, so a busy key is split
    by time; ``collapse_copies=True`` drops delivery copies in the same shuffle.
    """
    sign = -1 if backward else 1
    known = changes.dropna(subset=[ck for _, ck in on])

    def side(df: DataFrame, keys: list[str], ts: str, seq: Column, first: bool) -> DataFrame:
        # Null keys of events compare equal inside a struct, and no change has one.
        return df.select(
            F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]).alias("_key"),
            (sign * F.unix_micros(F.col(ts))).alias("_at"), F.lit(0 if first else 1).alias("_turn"),
            (sign * seq).cast("long").alias("_seq"), F.struct(*[F.col(c) for c in df.columns]).alias("_row"))

    merged = (side(events, [ek for ek, _ in on], event_ts, F.lit(0), backward)
              .withColumnRenamed("_row", "_event")
              .unionByName(side(known, [ck for _, ck in on], change_ts, F.col(change_seq), not backward)
                           .withColumnRenamed("_row", "_change"), allowMissingColumns=True))
    bucket = F.floor(F.col("_at") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    carried = running_aggregates(merged, ["_key"], ["_at", "_turn", "_seq"],
                                 [RunningAgg("_found", "last", F.col("_change"))],
                                 bucket=bucket, collapse_copies=collapse_copies)
    kept = F.col("_event").isNotNull()
    if how == "inner":
        kept = kept & F.col("_found").isNotNull()
    return carried.filter(kept).select("_event.*", "_found.*")


def lookup_join(df: DataFrame, table: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a stream to a replicated lookup table (broadcast when it is small)."""
    return df.join(broadcast_if_small(table, max_rows), on, how)
