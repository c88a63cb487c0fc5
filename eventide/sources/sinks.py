"""Sinks: output topic folders, per-record routing and dead letters.

An output topic is a folder of files; routing writes one sub-folder per
destination with a single partitioned write, so there is no loop over topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Append (or overwrite) rows into an output topic folder."""
    df.write.mode(mode).format(fmt).save(path)


def write_json_topic(df: DataFrame, path: str, key_col: str | None = None,
                     mode: str = "append") -> None:
    """Write records as ``key``/``value`` JSON text, nulls omitted from the value."""
    value_cols = [c for c in df.columns if c != key_col]
    out = df.select(
        (F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")).alias("key"),
        F.to_json(F.struct(*value_cols)).alias("value"),
    )
    out.write.mode(mode).json(path)


def write_routed(df: DataFrame, path: str, route_col: str, fmt: str = "parquet",
                 mode: str = "append") -> None:
    """One output folder per value of ``route_col`` (``<path>/<route_col>=<value>``)."""
    df.write.mode(mode).format(fmt).partitionBy(route_col).save(path)


def write_dead_letters(df: DataFrame, path: str, reason_col: str = "reason",
                       mode: str = "append") -> None:
    """Rejected records with their reason, one folder per reason."""
    write_routed(df.filter(F.col(reason_col).isNotNull()), path, reason_col, mode=mode)


def count_by(df: DataFrame, col: str) -> dict:
    """Small report: rows per value of ``col`` (one row per distinct value)."""
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}
