"""The currency sentiment topic: binary records back to rows, and an hourly index of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_time
from eventide.schemas import SENTIMENT_RECORD_FIELDS
from eventide.sources.binary import read_avro_payload
from eventide.sources.sinks import write_dead_letters, write_topic
from eventide.sources.topics import load_records

DEFAULT_SCHEMA_ID = 1
BASELINE_HOURS = 24


def sentiment_topic_ingest(spark: SparkSession, base_dir: str, schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """Every record of the topic, typed, or ``rejected`` with the reason."""
    rows = load_records(spark, base_dir, "sentiment_records", ["value"], by_key=True)
    # Named once, so that the bytes are read once.
    read = rows.select("seq", read_avro_payload(F.col("value"), SENTIMENT_RECORD_FIELDS, schema_id).alias("_read"))
    return read.select("seq", F.when(F.col("_read.reason").isNull(), "ok").otherwise("rejected").alias("status"),
                       "_read.*")


def write_sentiment_table(spark: SparkSession, base_dir: str, table_dir: str, dead_letter_dir: str) -> None:
    """Write the good records to a typed table, the others to one dead-letter folder per reason."""
    rows = sentiment_topic_ingest(spark, base_dir)
    write_topic(rows.filter("status = 'ok'").drop("status", "reason"), table_dir)
    write_dead_letters(rows.filter("status = 'rejected'").select("seq", "reason"), dead_letter_dir)


def currency_sentiment_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions, posts and sentiment of each currency and UTC hour, and the day before as baseline.

    Records weigh by their salience. The baseline covers the 24 hours before the hour, from
    the hourly sums, of which a currency has few.
    """
    rows = sentiment_topic_ingest(spark, base_dir).filter("status = 'ok'")
    weighted = F.col("sentiment_score") * F.col("salience")
    hours = rows.groupBy("entity", floor_time(F.timestamp_millis("created_at"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("id").alias("posts"),
        F.sum(weighted).alias("_score"), F.sum("salience").alias("_weight"))
    before = (Window.partitionBy("entity").orderBy(F.unix_seconds("hour_start"))
              .rangeBetween(-BASELINE_HOURS * 3600, -1))
    share = lambda score, weight: F.when(weight != 0, score / weight)
    return hours.select("entity", "hour_start", "mentions", "posts",
                        share(F.col("_score"), F.col("_weight")).alias("sentiment"),
                        share(F.sum("_score").over(before), F.sum("_weight").over(before)).alias("baseline"))
