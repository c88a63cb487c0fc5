"""Health of the landed topics: how many records are unusable, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import hour_start
from eventide.operators.transforms import merge
from eventide.plans.leaderboard import decode_player_values
from eventide.plans.orders import PAYMENT_COLUMNS, payment_reason
from eventide.plans.sentiment import DEFAULT_SCHEMA_ID
from eventide.plans.tweets import decode_posts
from eventide.schemas import SENTIMENT_RECORD_FIELDS
from eventide.sources.binary import read_avro_payload
from eventide.sources.topics import load_records


def topic_error_rates_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic, UTC hour and reason, ``ok`` included, and their share of the hour.

    The reasons are those by which each topic's own job rejects a record.
    """
    payloads = lambda topic: load_records(spark, base_dir, topic, ["record_ts", "value"], by_key=True)
    players = decode_player_values(payloads("players"))
    payments = load_records(spark, base_dir, "payment_events", PAYMENT_COLUMNS)
    sentiment = read_avro_payload(F.col("value"), SENTIMENT_RECORD_FIELDS, DEFAULT_SCHEMA_ID)
    judged = {
        "tweets": decode_posts(payloads("tweets")),
        "players": players.withColumn("reason", F.when(F.col("decode_error"), "malformed")),
        "payment_events": payments.withColumn("reason", payment_reason(
            *[F.col(c) for c in ("payment_id", "order_id", "amount", "status", "method")])),
        "sentiment_records": payloads("sentiment_records").withColumn("reason", sentiment["reason"]),
    }
    rows = merge(*[df.select(F.lit(topic).alias("topic"), "record_ts", "reason") for topic, df in judged.items()])
    counts = rows.groupBy("topic", hour_start(F.col("record_ts")).alias("hour_start"),
                          F.coalesce("reason", F.lit("ok")).alias("reason")).agg(F.count(F.lit(1)).alias("records"))
    hour = Window.partitionBy("topic", "hour_start")
    return counts.withColumn("share", F.col("records") / F.sum("records").over(hour))
