"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places in the largest filter that ``likely_among`` broadcasts, one bit each.
FILTER_BITS = 1 << 27


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``.

    Only a session without that setting, such as a local test, gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, which cuts its lineage."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def likely_among(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is one of ``members``, and few others; a join may then be exact.

    The members' hashes set bits in a filter of 16 for each member, but of at most 16 MB, which is
    broadcast. So rows that a join would drop need not be moved for it.
    """
    bits = min(FILTER_BITS, 1 << max(15, (16 * members.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    known = (members.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    byte = "conv(hex(substring(_bits, cast(bitmap_bit_position(_place) div 8 as int) + 1, 1)), 16, 10)"
    held = F.expr(f"(shiftright(cast({byte} as int), cast(bitmap_bit_position(_place) % 8 as int)) & 1) = 1")
    placed = rows.withColumn("_place", place).withColumn("_bucket", F.bitmap_bucket_number("_place"))
    return placed.join(F.broadcast(known), "_bucket").where(held).select(*rows.columns)
