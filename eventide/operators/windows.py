"""Event-time windows: tumbling with grace, hopping, session, sliding, unlimited.

Lateness follows the log's rule: a record is too late when the window it
falls in has closed, i.e. ``window_end + grace <= stream time`` at its
arrival, where stream time is the largest time seen so far in its log
partition (see ``running.with_stream_time``). A window is *final* once
``window_end + grace`` is at or below the final stream time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_SECOND, add_seconds, floor_time, time_bucket


def with_tumbling_window(df: DataFrame, ts_col: str, size_seconds: int,
                         start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Epoch-aligned ``[start, start + size)`` holding each row's time."""
    ws = floor_time(F.col(ts_col), size_seconds)
    return df.withColumn(start, ws).withColumn(end, add_seconds(ws, size_seconds))


def is_late(window_end: Column, stream_time: Column, grace_seconds: int) -> Column:
    """The window had closed when the record arrived."""
    return add_seconds(window_end, grace_seconds) <= stream_time


def is_closed(window_end: Column, final_time: Column, grace_seconds: int) -> Column:
    """The window has closed by ``final_time``."""
    return add_seconds(window_end, grace_seconds) <= final_time


def window_label(key: Column, window_start: Column) -> Column:
    """Flattened windowed key: ``key@startMillis``."""
    return F.concat(key, F.lit("@"), F.unix_millis(window_start).cast("string"))


def hopping_counts(df: DataFrame, key_cols: list[str], ts_col: str, size: str,
                   slide: str) -> DataFrame:
    """Rows per key in overlapping fixed windows (each row counts in size/slide windows)."""
    w = F.window(F.col(ts_col), size, slide)
    return (df.groupBy(*key_cols, w.alias("w")).agg(F.count(F.lit(1)).alias("beats"))
            .select(*key_cols, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "beats"))


def sessions(df: DataFrame, key_cols: list[str], ts_col: str, gap_seconds: int,
             sums: dict[str, Column], bucket_seconds: int = 3600) -> DataFrame:
    """Activity sessions per key: a gap of more than ``gap_seconds`` starts a new one.

    Two steps, so a busy key is never one task's work:

    1. per key and time bucket, Spark's session windows build local sessions
       (events exactly ``gap`` apart merge, as required; Spark ends a session
       at last event + gap, so the last event time is kept instead);
    2. local sessions of a key are merged across bucket edges where the gap
       between them is at most ``gap``. A key has at most span / gap + buckets
       local sessions, however many events it has.

    Output: key columns, ``session_start``, ``session_end`` (first and last
    event), ``events``, and every entry of ``sums`` (name -> expression) summed
    over the session's events (null when all are null).
    """
    b = time_bucket(F.col(ts_col), bucket_seconds)
    sw = F.session_window(F.col(ts_col), f"{gap_seconds} seconds")
    local = (df.groupBy(*key_cols, b.alias("_s_bucket"), sw.alias("_s"))
             .agg(F.min(ts_col).alias("_start"), F.max(ts_col).alias("_end"),
                  F.count(F.lit(1)).alias("_events"),
                  *[F.sum(expr).alias(f"_sum_{name}") for name, expr in sums.items()]))
    w = Window.partitionBy(*key_cols).orderBy("_start", "_end")
    prev_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.col("_start") > add_seconds(prev_end, gap_seconds)), 1)
    marked = local.withColumn("_new", F.coalesce(starts, F.lit(0)))
    marked = marked.withColumn("_sid", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (marked.groupBy(*key_cols, "_sid")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_events").alias("events"),
                 *[F.sum(f"_sum_{name}").alias(name) for name in sums])
            .drop("_sid"))


def forward_range_aggregates(df: DataFrame, key_cols: list[str], ts_col: str,
                             width_seconds: int, aggs: dict[str, tuple[str, Column]],
                             collapse_copies: bool = False) -> DataFrame:
    """For each row, aggregates over rows of its key with time in ``[t, t + width]``.

    Rows are grouped by key and time bucket of ``width``; each row is also
    copied, as a helper, into the previous bucket, which is all a frame
    starting in that bucket can reach. Running totals per ``(key, bucket)`` at the
    end and before the start of each range are subtracted, so the cost is linear
    in the rows and a busy key is split by time.
    ``aggs`` maps output name to (``sum``|``count``, expression).
    ``collapse_copies`` removes delivery copies inside the same shuffle (a copy
    shares key, time and bucket with its original).
    """
    b = time_bucket(F.col(ts_col), width_seconds)
    own = df.withColumn("_fr_bucket", b).withColumn("_fr_own", F.lit(True))
    helper = df.withColumn("_fr_bucket", b - 1).withColumn("_fr_own", F.lit(False))
    both = own.unionByName(helper)
    if collapse_copies:
        both = both.repartition(*key_cols, "_fr_bucket").dropDuplicates()
    both = both.withColumn("_fr_t", F.unix_micros(F.col(ts_col)))
    ordered = Window.partitionBy(*key_cols, "_fr_bucket").orderBy("_fr_t")
    until_end = ordered.rangeBetween(Window.unboundedPreceding, width_seconds * MICROS_PER_SECOND)
    before = ordered.rangeBetween(Window.unboundedPreceding, -1)
    cols = {}
    for name, (kind, expr) in aggs.items():
        count = F.count(expr).over(until_end) - F.count(expr).over(before)
        total = F.sum(expr).over(until_end) - F.coalesce(F.sum(expr).over(before), F.lit(0))
        cols[name] = F.when(count > 0, total) if kind == "sum" else count
    return both.withColumns(cols).filter("_fr_own").drop("_fr_bucket", "_fr_own", "_fr_t")
