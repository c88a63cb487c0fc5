"""Landing-zone jobs: exactly-once landing, per-partition metrics, binary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.binary import key_bytes_to_long, long_to_key_bytes
from eventide.sources.topics import load_records, read_topic

SCORE_COLUMNS = ["seq", "src_partition", "src_offset", "record_ts", "player_id", "product_id",
                 "score"]


def score_ingest_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score events exactly once: one row per distinct ``seq``, columns unchanged."""
    return load_records(spark, base_dir, "score_events", SCORE_COLUMNS).select(*SCORE_COLUMNS)


def partition_metrics(df: DataFrame) -> DataFrame:
    """Per log partition: rows, distinct records, copies, offset range and gaps, time range.

    Copies are collapsed map-side by the first aggregate (on partition, seq and
    offset), so the second one sees about one row per record.
    """
    per_record = df.groupBy("src_partition", "seq", "src_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("record_ts").alias("_min_ts"), F.max("record_ts").alias("_max_ts"))
    agg = per_record.groupBy("src_partition").agg(
        F.sum("_rows").alias("rows"),
        F.count_distinct("seq").alias("records"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
        F.count_distinct("src_offset").alias("_offsets"),
        F.min("_min_ts").alias("min_record_ts"),
        F.max("_max_ts").alias("max_record_ts"))
    return agg.select(
        "src_partition", F.col("rows").cast("long").alias("rows"), "records",
        (F.col("rows") - F.col("records")).cast("long").alias("copies"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_offsets")).alias("missing_offsets"),
        "min_record_ts", "max_record_ts")


def ingest_partition_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery metrics of the landed score topic, per log partition."""
    df = read_topic(spark, base_dir, "score_events").select(
        "seq", "src_partition", "src_offset", "record_ts")
    return partition_metrics(df)


def observe_stream(df: DataFrame, name: str = "ingest"):
    """Attach running delivery counters to a stream without changing its rows.

    Returns ``(observed_df, observation)``; the counters are available after an
    action (batch) or per micro-batch in the query progress (streaming).
    """
    from pyspark.sql import Observation
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.min("src_offset").alias("min_offset"),
                          F.max("src_offset").alias("max_offset"))
    return observed, obs


def score_key_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player id as the log's fixed 8-byte big-endian key, and decoded back."""
    df = load_records(spark, base_dir, "score_events", ["player_id"])
    kb = long_to_key_bytes(F.col("player_id"))
    return df.select("seq", kb.alias("key_bytes"), key_bytes_to_long(kb).alias("player_id_back"))


def land_with_metrics(spark: SparkSession, base_dir: str, topic: str, out_dir: str,
                      metrics_dir: str) -> None:
    """Copy a topic unchanged to ``out_dir`` and publish its partition metrics beside it."""
    df = read_topic(spark, base_dir, topic)
    df.write.mode("append").parquet(out_dir)
    partition_metrics(df.select("seq", "src_partition", "src_offset", "record_ts")) \
        .write.mode("append").parquet(metrics_dir)
