"""Structured Streaming runners: checkpointed appends and idempotent per-batch merges.

Result tables without a transactional table format are kept log-structured:
every micro-batch writes a new folder ``<table>/batch=<id>/attempt=<uuid>``.
A batch that already has a committed attempt (a ``_SUCCESS`` marker) is skipped
when the stream replays it after a failure, so output is exactly once and
nothing is ever deleted. Readers combine the folders -- the latest row per key
for an upsert table, all rows for an insert-only table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.tables import latest_per_key

BATCH_COLUMN = "batch"


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = True, partition_by: list[str] | None = None):
    """Append a streaming result to a folder; the checkpoint gives exactly-once output."""
    writer = (df.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _exists(spark: SparkSession, pattern: str) -> bool:
    """True when a path glob matches anything (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def _committed(spark: SparkSession, target: str, batch_id: int) -> bool:
    return _exists(spark, f"{target}/{BATCH_COLUMN}={batch_id}/attempt=*/_SUCCESS")


def _committed_folders(spark: SparkSession, target: str) -> list[str]:
    """Attempt folders holding a commit marker; a failed attempt is never read."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target}/{BATCH_COLUMN}=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return [status.getPath().getParent().toString() for status in found]


def _read_committed(spark: SparkSession, target: str) -> DataFrame:
    folders = _committed_folders(spark, target)
    if not folders:
        raise FileNotFoundError(f"no committed batches under {target}")
    return spark.read.option("basePath", target).parquet(*folders)


def _attempt_path(target: str, batch_id: int) -> str:
    return f"{target}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}"


def upsert_batches(target: str, key_cols: list[str], order_cols: list[str]) -> Callable:
    """``foreachBatch`` function that keeps the latest row per key of each micro-batch.

    The batch's rows are reduced to one per key (greatest ``order_cols``; with
    none given the batch must already hold one row per key, as an update-mode
    aggregate does) and written to the batch's own folder;
    :func:`read_upsert_table` merges them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if _committed(batch.sparkSession, target, batch_id):
            return
        if order_cols:
            value_cols = [c for c in batch.columns if c not in key_cols and c not in order_cols]
            batch = latest_per_key(batch, key_cols, order_cols, value_cols)
        batch.write.mode("errorifexists").parquet(_attempt_path(target, batch_id))
    return write


def insert_batches(target: str) -> Callable:
    """``foreachBatch`` function that adds the rows of each micro-batch to a table once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not _committed(batch.sparkSession, target, batch_id):
            batch.write.mode("errorifexists").parquet(_attempt_path(target, batch_id))
    return write


def add_batches(target: str, key_cols: list[str], partial: Callable[[DataFrame], DataFrame]) -> Callable:
    """``foreachBatch`` function that adds what ``partial`` counts or sums in each micro-batch.

    ``partial`` turns rows into one row per key; its other columns are added to those that the
    table holds for the key. Read the table with ``read_upsert_table(spark, target, key_cols, [])``.
    """
    store = upsert_batches(target, key_cols, [])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = partial(batch)
        held = stored_rows(batch.sparkSession, target, key_cols, before=batch_id)
        if held is not None:
            held = held.join(new.select(*key_cols), key_cols, "left_semi").select(*new.columns)
            new = new.unionByName(held).groupBy(*key_cols).agg(
                *[F.sum(c).alias(c) for c in new.columns if c not in key_cols])
        store(new, batch_id)
    return write


def each_record_once(seen: str, fn: Callable, partition_cols: tuple[str, ...] = ("src_partition",)) -> Callable:
    """``foreachBatch`` function that gives ``fn`` each record once, however late it or a copy comes.

    A log partition's offsets that have been seen are kept as bitmaps in ``seen``, one bit for
    each record: every micro-batch adds those of the blocks of 32,768 offsets that it touched.
    A batch that is replayed after a failure sees what it saw at first.
    """
    block = [*partition_cols, "_block"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([*partition_cols, "src_offset"]).withColumns({
            "_block": F.bitmap_bucket_number("src_offset"), "_bit": F.bitmap_bit_position("src_offset")}).persist()
        touched = rows.groupBy(*block).agg(F.bitmap_construct_agg("_bit").alias("bits"))
        fresh = rows
        if _exists(spark, f"{seen}/{BATCH_COLUMN}=*/attempt=*/_SUCCESS"):
            older = (_read_committed(spark, seen).filter(F.col(BATCH_COLUMN) < batch_id)
                     .join(touched.select(*block), block, "left_semi")
                     .groupBy(*block).agg(F.bitmap_or_agg("bits").alias("_bits")))
            byte = "cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)"
            known = F.expr(f"(shiftright({byte}, cast(_bit % 8 as int)) & 1) = 1")
            fresh = rows.join(older, block, "left").filter(F.col("_bits").isNull() | ~known)
        fn(fresh.select(*batch.columns), batch_id)
        insert_batches(seen)(touched, batch_id)
        rows.unpersist()
    return write


def inserted_before(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    """The rows that batches before ``batch_id`` inserted; None if there are none."""
    if not _exists(spark, f"{target}/{BATCH_COLUMN}=*/attempt=*/_SUCCESS"):
        return None
    return _read_committed(spark, target).filter(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN, "attempt")


def held_before(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    """What the newest batch before ``batch_id`` wrote to a table that each batch writes anew."""
    folders = {int(folder.split(f"/{BATCH_COLUMN}=")[-1].split("/")[0]): folder
               for folder in _committed_folders(spark, target)}
    earlier = [number for number in folders if number < batch_id]
    return spark.read.parquet(folders[max(earlier)]) if earlier else None


def read_upsert_table(spark: SparkSession, target: str, key_cols: list[str],
                      order_cols: list[str], deleted_col: str | None = None) -> DataFrame:
    """Current snapshot of an upsert table: the row with the greatest ``order_cols`` per key.

    An old record that is delivered again in a later batch therefore changes nothing. With
    no ``order_cols`` the newest batch wins, which suits tables of aggregates.
    """
    rows = _read_committed(spark, target).drop("attempt")
    value_cols = [c for c in rows.columns if c not in (*key_cols, *order_cols, BATCH_COLUMN)]
    latest = latest_per_key(rows, key_cols, [*order_cols, BATCH_COLUMN], value_cols)
    if deleted_col:
        latest = latest.filter(~F.col(deleted_col))
    return latest.drop(BATCH_COLUMN)


def stored_rows(spark: SparkSession, target: str, key_cols: list[str], before: int,
                of: DataFrame | None = None) -> DataFrame | None:
    """The newest row per key from batches older than ``before``; None if there are none.

    ``of`` keeps the rows that agree with one of its rows in all its columns, which must
    never change for a key; the others are left out before anything is shuffled by key.
    """
    if not _exists(spark, f"{target}/{BATCH_COLUMN}=*/attempt=*/_SUCCESS"):
        return None
    rows = _read_committed(spark, target).drop("attempt").filter(F.col(BATCH_COLUMN) < before)
    if of is not None:
        rows = rows.join(of, of.columns, "left_semi")
    values = [c for c in rows.columns if c not in (*key_cols, BATCH_COLUMN)]
    return latest_per_key(rows, key_cols, [BATCH_COLUMN], values).drop(BATCH_COLUMN)


def read_insert_table(spark: SparkSession, target: str) -> DataFrame:
    return _read_committed(spark, target).drop(BATCH_COLUMN, "attempt")


def start_foreach_batch(df: DataFrame, fn: Callable, checkpoint: str, output_mode: str = "append",
                        available_now: bool = True):
    writer = (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
