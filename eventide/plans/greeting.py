"""Greeting job: ``Hello <name>!`` for every name on the user stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.topics import load_records, read_topic_stream
from eventide.streaming.runners import each_record_once, insert_batches, start_foreach_batch


def greeting(value: Column) -> Column:
    """``Hello <value>!``; the value is used exactly as stored, null prints as ``null``."""
    return F.concat(F.lit("Hello "), F.coalesce(value, F.lit("null")), F.lit("!"))


def greet(df: DataFrame) -> DataFrame:
    return df.select("seq", greeting(F.col("value")).alias("greeting"))


def greeting_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One greeting per user record."""
    return greet(load_records(spark, base_dir, "user_names", ["value"]))


def start_greeting_stream(spark: SparkSession, input_dir: str, output_dir: str,
                          checkpoint_dir: str, available_now: bool = True):
    """Streaming version: append a greeting to a table folder for each user record.

    The checkpoint makes a restart resume where it stopped without repeating output;
    delivery copies are dropped, however late they come.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        insert_batches(output_dir)(greet(batch), batch_id)

    return start_foreach_batch(read_topic_stream(spark, input_dir, "user_names"),
                               each_record_once(f"{checkpoint_dir}/seen", write), checkpoint_dir,
                               available_now=available_now)
