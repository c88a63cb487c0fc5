"""Reading landed topics.

A landing folder holds one Parquet dataset per topic. The sink that filled it
delivers at least once, so a record can appear several times; copies share
``seq`` and are equal in every column. ``records`` collapses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.schemas import TOPICS

_UNGROUPABLE = (T.MapType, T.VariantType)


def topic_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a topic with its declared schema (replay from the earliest offset)."""
    return spark.read.schema(TOPICS[name]).parquet(topic_path(base_dir, name))


def read_topic_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic folder with its declared schema."""
    reader = spark.readStream.schema(TOPICS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _groupable(dtype: T.DataType) -> bool:
    if isinstance(dtype, _UNGROUPABLE):
        return False
    if isinstance(dtype, T.ArrayType):
        return _groupable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_groupable(f.dataType) for f in dtype.fields)
    return True


def records(df: DataFrame, key: str | list[str] = "seq", by_key: bool = False) -> DataFrame:
    """One row per record: drop the copies an at-least-once delivery repeated.

    Copies are equal in every column, so when all columns can be grouped the
    copies are removed as duplicate rows: a hash aggregate that needs no sort
    and combines copies map-side, and filters on any column move below it to
    the scan. ``by_key=True`` (or ungroupable columns) keeps one row per
    ``key`` instead; use it for raw payloads that later steps decode, so a
    filter on a decoded field is not pushed below the copy removal, where it
    would decode the payload once per predicate. Either way the shuffle
    follows the record identity, which is never skewed.
    """
    if not by_key and all(_groupable(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates()
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def load_columns(spark: SparkSession, base_dir: str, name: str, columns: list[str],
                 where: Column | None = None) -> DataFrame:
    """Read a topic's ``columns`` (plus ``seq``) without collapsing copies yet.

    For jobs whose first shuffle can remove the copies on the way.
    """
    df = read_topic(spark, base_dir, name).select("seq", *[c for c in columns if c != "seq"])
    return df.filter(where) if where is not None else df


def load_records(spark: SparkSession, base_dir: str, name: str,
                 columns: list[str] | None = None, where: Column | None = None,
                 by_key: bool = False) -> DataFrame:
    """Read a topic, keep ``columns`` (plus ``seq``), filter, and collapse copies.

    ``where`` is applied before copies are collapsed -- exact, because copies
    are identical -- so it reaches the Parquet scan and shrinks the shuffle.
    """
    df = read_topic(spark, base_dir, name)
    if columns is not None:
        wanted = ["seq"] + [c for c in columns if c != "seq"]
        df = df.select(*wanted)
    if where is not None:
        df = df.filter(where)
    return records(df, by_key=by_key)
