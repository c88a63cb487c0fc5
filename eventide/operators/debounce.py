"""Holding a key's updates and emitting only the latest, without one task per key.

A buffer opens at an update that finds none open. Later updates join it while stream time at
their arrival is below ``open + hold``; the first other one closes it and opens the next. So each
buffer depends on the one before it, but only through the time at which that one ends.

A key's updates are cut into blocks. In a block, every update points to the one that would open
the next buffer had it opened one itself; doubling these jumps gives the buffer in which it would
leave the block. That makes a small table per block, from the end of the buffer that comes in to
the one that goes out. Passing through a key's tables in order gives each block its true start,
and then all blocks are replayed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import add_seconds

BLOCK_ROWS = 1 << 16
_NEVER, _ALWAYS = np.iinfo(np.int64).max, np.iinfo(np.int64).min


def next_openers(opened: np.ndarray, stream_time: np.ndarray, hold: int) -> np.ndarray:
    """For each update, the place of the first later one at which its buffer would be over.

    The number of updates stands for none. Runs of 1, 2, 4, ... updates are skipped, the longest
    first, while their greatest stream time is too small.
    """
    n = len(opened)
    most = [np.append(stream_time, _NEVER)]
    while 1 << len(most) <= n:
        step = 1 << (len(most) - 1)
        most.append(np.maximum(most[-1], np.append(most[-1][step:], np.full(step, _NEVER))))
    place = np.arange(1, n + 1)
    for level in range(len(most) - 1, -1, -1):
        place += (most[level][place] < opened + hold) * (1 << level)
    return place


def last_openers(following: np.ndarray) -> np.ndarray:
    """For each update, the last opener of the chain that starts at it."""
    n = len(following)
    jump = np.where(following == n, np.arange(n), following)
    while not np.array_equal(again := jump[jump], jump):
        jump = again
    return jump


def chain(first: int, following: np.ndarray) -> np.ndarray:
    """The places of all openers from ``first`` on, in order."""
    n = len(following)
    found, jump = np.array([first]), np.append(following, n)
    while jump[first] < n:
        found, jump = np.union1d(found, jump[found]), jump[jump]
    found = np.union1d(found, jump[found])
    return found[found < n]


def _times(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _passage(hold: int):
    """From the end of an incoming buffer to the last buffer of the block, as a table of steps."""

    def steps(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("seq")
        opened, stream_time = _times(rows, "opened"), _times(rows, "stream_time")
        last = last_openers(next_openers(opened, stream_time, hold))
        # An incoming buffer ends at the first update whose stream time reaches its end.
        reached = np.maximum.accumulate(stream_time)
        enters = np.flatnonzero(np.append(True, reached[1:] > reached[:-1]))
        leaves = last[enters]
        kept = np.append(leaves[1:] != leaves[:-1], True)
        step = lambda values, kind=pa.int64(): pa.array([values.tolist()], pa.list_(kind))
        return pa.table({"key": rows["key"][:1], "block": rows["block"][:1], "until": step(reached[enters][kept]),
                         "opened": step(opened[leaves][kept]), "first_seq": step(_times(rows, "seq")[leaves][kept])})

    return steps


def _starts(hold: int):
    """The buffer that is open when each block begins; a key's blocks come in order."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, opened, first_seq = None, None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["key"] != key:
                    key, opened, first_seq = row["key"], None, None
                out.append((opened, first_seq))
                end = _ALWAYS if opened is None else opened + hold
                place = int(np.searchsorted(row["until"], end))
                if place < len(row["until"]):
                    opened, first_seq = row["opened"][place], row["first_seq"][place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("block"), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.int64())], ["key", "block", "open_since", "open_seq"])

    return follow


def _replay(hold: int):
    """The buffers of a block, or what it has of them."""

    def buffers(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("seq")
        opened, stream_time, seq = (_times(rows, c) for c in ("opened", "stream_time", "seq"))
        since, since_seq = rows["open_since"][0].as_py(), rows["open_seq"][0].as_py()
        end = _ALWAYS if since is None else since + hold
        first = int(np.searchsorted(np.maximum.accumulate(stream_time), end))
        begins = chain(first, next_openers(opened, stream_time, hold)) if first < len(seq) else np.zeros(0, np.int64)
        starts, ids = opened[begins], seq[begins]
        if first > 0:
            begins, starts, ids = np.append(0, begins), np.append(since, starts), np.append(since_seq, ids)
        ends = np.append(begins[1:], len(seq))
        return pa.table({
            "key": pa.array([rows["key"][0].as_py()] * len(begins), rows["key"].type), "opened": starts,
            "first_seq": ids, "updates": ends - begins, "last_seq": seq[ends - 1],
            "total": _times(rows, "total")[ends - 1],
            "final_time": np.minimum.reduceat(_times(rows, "final_time"), begins)})

    return buffers


def debounce_buffers(df: DataFrame, key_col: str, seq_col: str, ts_col: str, stream_time_col: str,
                     total_col: str, final_time_col: str, position_col: str, hold_seconds: int,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All buffers of each key, with what they hold.

    ``total_col`` is the key's running total at each update and ``position_col`` counts its
    updates from 1, in ``seq_col`` order. One row per buffer: ``key, buffer_start, updates, total``
    (the running total after its last update), ``close_at``, ``final_time`` (the least final stream
    time of its updates) and ``first_seq``. A buffer has been emitted when its key has a later one,
    or when ``close_at`` is at or before the final times of its key.
    """
    hold = hold_seconds * 1_000_000
    kind = df.schema[key_col].dataType.simpleString()
    rows = df.select(
        F.col(key_col).alias("key"), F.floor((F.col(position_col) - 1) / block_rows).cast("long").alias("block"),
        F.col(seq_col).cast("long").alias("seq"), F.unix_micros(ts_col).alias("opened"),
        F.unix_micros(stream_time_col).alias("stream_time"), F.col(total_col).cast("long").alias("total"),
        F.unix_micros(final_time_col).alias("final_time"))
    passages = rows.select("key", "block", "seq", "opened", "stream_time").groupBy("key", "block").applyInArrow(
        _passage(hold), f"key {kind}, block long, until array<long>, opened array<long>, first_seq array<long>")
    starts = passages.repartition("key").sortWithinPartitions("key", "block").mapInArrow(
        _starts(hold), f"key {kind}, block long, open_since long, open_seq long")
    parts = rows.join(starts, ["key", "block"]).groupBy("key", "block").applyInArrow(
        _replay(hold), f"key {kind}, opened long, first_seq long, updates long, last_seq long, total long, "
                       "final_time long")
    whole = parts.groupBy("key", "first_seq").agg(
        F.timestamp_micros(F.min("opened")).alias("buffer_start"), F.sum("updates").alias("updates"),
        F.max_by("total", "last_seq").alias("total"), F.timestamp_micros(F.min("final_time")).alias("final_time"))
    return whole.select("key", "buffer_start", "updates", "total",
                        add_seconds(F.col("buffer_start"), hold_seconds).alias("close_at"), "final_time", "first_seq")
