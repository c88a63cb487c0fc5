"""Jobs over the generic record topic (``model_records``).

Single-concept jobs: filtering, mapping, re-keying, word splitting, branching,
routing, counting, reducing and their update streams. Every job first
collapses delivery copies (rows sharing ``seq`` are one record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import (
    has_non_whitespace, split_words, starts_with_letter_line,
)
from eventide.operators.fold import Fold, fold_per_key
from eventide.operators.running import RunningAgg, running_aggregates
from eventide.operators.transforms import branch_label, co_locate, key_or_unknown
from eventide.sources.sinks import write_routed, write_topic
from eventide.sources.topics import load_columns, load_records

TOPIC = "model_records"
UNKNOWN = "UNKNOWN"
UNKNOWN_COUNTRY = "unknown-country"
# Keep a generic record when its int_field is above this value.
INT_FIELD_THRESHOLD = 10


def _records(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return load_records(spark, base_dir, TOPIC, columns)


def filter_int_field(spark: SparkSession, base_dir: str,
                     threshold: int = INT_FIELD_THRESHOLD) -> DataFrame:
    """Records whose int_field exceeds ``threshold``; a null int_field drops the record."""
    df = _records(spark, base_dir, ["record_key", "name", "int_field"])
    return df.filter(F.col("int_field") > threshold).select("seq", "record_key", "name", "int_field")


def map_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """New key ``<key>_enriched`` (a null key prints as ``null``) and an enriched value."""
    df = _records(spark, base_dir, ["record_key", "int_field", "double_field"])
    return df.select(
        "seq",
        F.concat(F.coalesce(F.col("record_key"), F.lit("null")), F.lit("_enriched")).alias("new_key"),
        F.lit("enriched-data").alias("name"),
        (F.col("int_field").cast("double") + F.col("double_field")).alias("some_enriched_data"),
    )


def map_values_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same key; value becomes the upper-cased name and the doubled int_field (64-bit)."""
    df = _records(spark, base_dir, ["record_key", "name", "int_field"])
    return df.select("seq", "record_key", F.upper("name").alias("name"),
                     (F.col("int_field").cast("long") * 2).alias("int_field_doubled"))


def select_key_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-key by name (``UNKNOWN`` for null or empty), co-located by the new key."""
    df = _records(spark, base_dir, ["record_key", "name"])
    out = df.select("seq", key_or_unknown(F.col("name"), UNKNOWN).alias("key"), "name",
                    F.col("record_key").alias("old_key"))
    return co_locate(out, "key")


def _words(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _records(spark, base_dir, ["record_key", "name"])
    return df.select("seq", "record_key",
                     F.posexplode(split_words(F.col("name"))).alias("position", "word"))


def flat_map_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of the name, keyed by the lower-cased word."""
    return _words(spark, base_dir).select("seq", "position", F.lower("word").alias("key"), "word")


def flat_map_values_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of the name under the record's original key."""
    return _words(spark, base_dir).select("seq", "position", "record_key", "word")


def branch_by_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route by the name's first letter: uppercase, lowercase, or default."""
    df = _records(spark, base_dir, ["name"])
    label = branch_label([
        ("uppercase", starts_with_letter_line(F.col("name"), "[A-Z]")),
        ("lowercase", starts_with_letter_line(F.col("name"), "[a-z]")),
    ], default="default")
    return df.select("seq", label.alias("branch"), "name")


def write_branches(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write each branch to its own folder under ``out_dir``."""
    write_routed(branch_by_case(spark, base_dir), out_dir, "branch")


def route_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination topic from the country key; missing or blank keys go to unknown-country."""
    df = _records(spark, base_dir, ["record_key"])
    topic = F.when(has_non_whitespace(F.col("record_key")), F.col("record_key")).otherwise(
        F.lit(UNKNOWN_COUNTRY))
    return df.select("seq", "record_key", topic.alias("topic"))


def write_routes(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write records into one folder per destination topic."""
    write_routed(route_by_country(spark, base_dir), out_dir, "topic")


def write_kept(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Append the records kept by :func:`filter_int_field` to an output topic folder."""
    write_topic(filter_int_field(spark, base_dir), out_dir)


def count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per existing record key (exact text); null keys are skipped."""
    df = _records(spark, base_dir, ["record_key"])
    return (df.filter(F.col("record_key").isNotNull())
            .groupBy("record_key").agg(F.count(F.lit(1)).alias("count")))


def _name_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _records(spark, base_dir, ["name", "double_field"])
    return df.withColumn("group_key", F.coalesce(F.col("name"), F.lit(UNKNOWN)))


def reduce_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name group: the first record's name and the sum of double_field.

    A group of one record keeps its double_field as stored (possibly null);
    larger groups count null as 0.
    """
    df = _name_groups(spark, base_dir)
    agg = df.groupBy("group_key").agg(
        F.min(F.struct("seq", "name", "double_field")).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(F.col("double_field"), F.lit(0.0))).alias("_sum"))
    return agg.select(
        "group_key", F.col("_first.name").alias("name"),
        F.when(F.col("_n") == 1, F.col("_first.double_field")).otherwise(F.col("_sum"))
        .alias("double_sum"))


def name_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name group's running state after every record: first name and sum so far."""
    df = load_columns(spark, base_dir, TOPIC, ["name", "double_field"]).withColumn(
        "group_key", F.coalesce(F.col("name"), F.lit(UNKNOWN)))
    running = running_aggregates(df, ["group_key"], "seq", [
        RunningAgg("_n", "count", F.lit(1)),
        RunningAgg("_sum", "sum", F.coalesce(F.col("double_field"), F.lit(0.0))),
        RunningAgg("_first_name", "first", F.col("name")),
    ], collapse_copies=True)
    return running.select(
        "seq", "group_key", F.col("_first_name").alias("name"),
        F.when(F.col("_n") == 1, F.col("double_field")).otherwise(F.col("_sum"))
        .alias("double_sum"))


def _summary_init() -> dict:
    return {"records": 0, "int_total": 0, "first_name": None, "last_name": None,
            "enum_counts": {}}


def _summary_add(key, rec: dict, acc: dict) -> dict:
    acc["records"] += 1
    acc["int_total"] += int(rec["int_field"] or 0)
    if acc["records"] == 1:
        acc["first_name"] = rec["name"]
    acc["last_name"] = rec["name"]
    enum = rec["my_enum_field"] or "NONE"
    acc["enum_counts"][enum] = acc["enum_counts"].get(enum, 0) + 1
    return acc


def _summary_merge(a: dict, b: dict) -> dict:
    if a["records"] == 0:
        return b
    if b["records"] == 0:
        return a
    counts = dict(a["enum_counts"])
    for k, v in b["enum_counts"].items():
        counts[k] = counts.get(k, 0) + v
    return {"records": a["records"] + b["records"], "int_total": a["int_total"] + b["int_total"],
            "first_name": a["first_name"], "last_name": b["last_name"], "enum_counts": counts}


# A record summary per key: count, int total, first and last name, enum histogram.
KEY_SUMMARY_FOLD = Fold(_summary_init, _summary_add, _summary_merge)


def ordered_fold_per_key(spark: SparkSession, base_dir: str, fold: Fold = KEY_SUMMARY_FOLD) -> DataFrame:
    """Fold each record key's records in arrival order with a user-supplied fold.

    The default fold builds a record summary of another type than the input:
    record count, int_field total, first and last name and a histogram of
    ``my_enum_field``. Null keys are skipped, as keyed aggregates skip them.
    """
    df = _records(spark, base_dir, ["record_key", "name", "int_field", "my_enum_field"])
    df = df.filter(F.col("record_key").isNotNull())
    folded = fold_per_key(df, "record_key", "seq", ["name", "int_field", "my_enum_field"], fold)
    return folded.select(F.col("key").alias("record_key"), F.col("acc").alias("result"))
