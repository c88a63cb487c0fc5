"""Game score windows: one-minute totals with a 20-second grace, and friends.

All jobs share one preparation: collapse delivery copies, compute each
record's stream time (largest record time so far in its log partition, every
record counting, null keys included), then drop null keys and place the
record in its epoch-aligned minute. A record is late when its window had
closed (``window_end + grace <= stream time``) on arrival.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import add_seconds, hour_start, utc_day
from eventide.operators.debounce import debounce_buffers
from eventide.operators.joins import lookup_join
from eventide.operators.running import (
    RunningAgg, partition_final_time, running_aggregates, with_stream_time,
)
from eventide.operators.transforms import merge
from eventide.operators.windows import (
    forward_range_aggregates, is_late, window_label, with_tumbling_window,
)
from eventide.plans.leaderboard import product_catalog
from eventide.sources.sinks import write_topic
from eventide.sources.topics import load_columns, load_records, read_topic
from eventide.streaming.runners import upsert_batches

TOPIC = "game_scores"
# Window size, grace period and hold time of the score jobs, in seconds.
WINDOW_SECONDS = 60
GRACE_SECONDS = 20
DEBOUNCE_SECONDS = 300
# Defaults of the window-store query and of the never-closing window.
FETCH_GAME = "Nebula Racers"
FETCH_FROM = datetime(2026, 3, 3, 12, 0, tzinfo=timezone.utc)
FETCH_TO = datetime(2026, 3, 3, 13, 0, tzinfo=timezone.utc)
LIFETIME_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
TOP_GAMES_PER_HOUR = 3

WINDOW_COLUMNS = ["window_key", "game_key", "window_start", "window_end", "total_score"]
MINUTE_KEY = ["game_key", "window_start"]

_COLUMNS = ["src_partition", "src_offset", "record_ts", "record_key", "score"]


def _points(df: DataFrame) -> DataFrame:
    return df.withColumn("points", F.coalesce(F.col("score"), F.lit(0)).cast("long"))


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score records, copies collapsed."""
    return _points(load_records(spark, base_dir, TOPIC, _COLUMNS))


def _timed_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score records with stream time; copies are collapsed in the same shuffle."""
    raw = _points(load_columns(spark, base_dir, TOPIC, _COLUMNS))
    return with_stream_time(raw, "record_ts", collapse_copies=True)


def scored_windows(spark: SparkSession, base_dir: str, grace_seconds: int = GRACE_SECONDS,
                   window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Keyed records with window, stream time at arrival and the ``late`` flag."""
    df = _timed_scores(spark, base_dir)
    df = df.filter(F.col("record_key").isNotNull()).withColumnRenamed("record_key", "game_key")
    df = with_tumbling_window(df, "record_ts", window_seconds)
    return df.withColumn("late", is_late(F.col("window_end"), F.col("stream_time"), grace_seconds))


def _totals(kept: DataFrame) -> DataFrame:
    agg = kept.groupBy("game_key", "window_start", "window_end").agg(
        F.sum("points").alias("total_score"))
    return agg.select(window_label(F.col("game_key"), F.col("window_start")).alias("window_key"),
                      "game_key", "window_start", "window_end", "total_score")


def game_minute_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per game and minute from the records that arrived in time (open windows too)."""
    return _totals(scored_windows(spark, base_dir).filter(~F.col("late")))


def _final_time_micros(spark: SparkSession, base_dir: str):
    """Largest record time of the whole topic, in epoch microseconds (one number)."""
    df = read_topic(spark, base_dir, TOPIC)
    return df.agg(F.max(F.unix_micros(F.col("record_ts")))).first()[0]


def game_minute_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only closed windows: ``window_end + grace`` at or before the last record time."""
    final_time = _final_time_micros(spark, base_dir)
    totals = game_minute_totals(spark, base_dir)
    if final_time is None:
        return totals.filter(F.lit(False))
    closed = add_seconds(F.col("window_end"), GRACE_SECONDS) <= F.timestamp_micros(F.lit(final_time))
    return totals.filter(closed)


def game_minute_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running window total after every accepted record (the window table's update stream)."""
    kept = scored_windows(spark, base_dir).filter(~F.col("late"))
    # A (game, minute) group is bounded by one minute of one game's records.
    w = Window.partitionBy("game_key", "window_start").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return kept.select("seq", window_label(F.col("game_key"), F.col("window_start")).alias("window_key"),
                       "game_key", "window_start", F.sum("points").over(w).alias("running_total"))


def late_game_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that the one-minute windows reject as too late."""
    late = scored_windows(spark, base_dir).filter(F.col("late"))
    return late.select("seq", "game_key", "record_ts", "window_start", "stream_time")


def game_minute_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes whose published total lacks late records, with the total that includes them.

    A record is late only when its minute had closed, so the records in time make up the
    published total; it is null when all records of the minute were late.
    """
    in_time = F.sum(F.when(~F.col("late"), F.col("points")))
    sums = scored_windows(spark, base_dir).groupBy("game_key", "window_start").agg(
        in_time.alias("published_total"), F.count(F.when(F.col("late"), 1)).alias("late_records"),
        F.sum("points").alias("corrected_total")).filter("late_records > 0")
    return sums.select(window_label(F.col("game_key"), F.col("window_start")).alias("window_key"), "game_key",
                       "window_start", "published_total", "late_records", "corrected_total")


def publish_minutes(spark: SparkSession, base_dir: str, table_dir: str, run: int) -> None:
    """Add the closed minutes to the stored totals as run number ``run``; a finished run isn't repeated.

    Read them with ``read_upsert_table(spark, table_dir, ["game_key", "window_start"], [])``.
    """
    upsert_batches(table_dir, MINUTE_KEY, [])(game_minute_final(spark, base_dir), run)


def merge_corrections(spark: SparkSession, base_dir: str, table_dir: str, run: int) -> None:
    """Put the corrected totals in the place of the published ones, as a later run of ``publish_minutes``."""
    corrected = game_minute_corrections(spark, base_dir).withColumn(
        "window_end", add_seconds(F.col("window_start"), WINDOW_SECONDS)).withColumnRenamed("corrected_total", "total_score")
    upsert_batches(table_dir, MINUTE_KEY, [])(corrected.select(*WINDOW_COLUMNS), run)


def game_window_fetch(spark: SparkSession, base_dir: str, game_key: str = FETCH_GAME,
                      time_from: datetime = FETCH_FROM, time_to: datetime = FETCH_TO) -> DataFrame:
    """Window-store range query: one game's minute totals with start in [from, to]."""
    totals = game_minute_totals(spark, base_dir)
    return totals.filter((F.col("game_key") == game_key)
                         & F.col("window_start").between(F.lit(time_from), F.lit(time_to)))


def hourly_top_games(spark: SparkSession, base_dir: str, k: int = TOP_GAMES_PER_HOUR) -> DataFrame:
    """Top games per hour by points, from the final minute totals (ties by game key)."""
    final = game_minute_final(spark, base_dir)
    hourly = final.groupBy(hour_start(F.col("window_start")).alias("hour_start"), "game_key").agg(
        F.sum("total_score").alias("hour_total"))
    w = Window.partitionBy("hour_start").orderBy(F.col("hour_total").desc(), F.col("game_key").asc())
    ranked = hourly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "game_key", "hour_total")


def lifetime_game_totals(spark: SparkSession, base_dir: str,
                         start: datetime = LIFETIME_START) -> DataFrame:
    """Totals per game from ``start`` on, in a window that never closes."""
    df = read_topic(spark, base_dir, TOPIC).select("seq", "record_ts", "record_key", "score")
    df = df.filter((F.col("record_ts") >= F.lit(start)) & F.col("record_key").isNotNull())
    df = df.dropDuplicates(["seq"])
    return df.groupBy(F.col("record_key").alias("game_key")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("score"), F.lit(0)).cast("long")).alias("total_score"))


def game_score_sliding(spark: SparkSession, base_dir: str,
                       width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per record: count, total and average of its game's scores in ``[t, t + 60 s]``."""
    df = _points(load_columns(spark, base_dir, TOPIC, ["record_ts", "record_key", "score"],
                              where=F.col("record_key").isNotNull()))
    df = df.withColumnRenamed("record_key", "game_key")
    out = forward_range_aggregates(df, ["game_key"], "record_ts", width_seconds, {
        "events": ("count", F.lit(1)),
        "total_score": ("sum", F.col("points")),
    }, collapse_copies=True)
    return out.select("seq", "game_key", F.col("record_ts").alias("window_start"),
                      add_seconds(F.col("record_ts"), width_seconds).alias("window_end"),
                      F.col("events").cast("long").alias("events"),
                      F.col("total_score").cast("long").alias("total_score"),
                      (F.col("total_score") / F.col("events")).alias("avg_score"))


def game_total_debounce(spark: SparkSession, base_dir: str,
                        hold_seconds: int = DEBOUNCE_SECONDS) -> DataFrame:
    """Each game's running total, emitted only ``hold`` after the first held update."""
    df = _timed_scores(spark, base_dir)
    # Copies do not change a maximum, so the final times come from the raw topic;
    # one row per log partition is small by construction.
    finals = partition_final_time(read_topic(spark, base_dir, TOPIC), "record_ts")
    df = df.filter(F.col("record_key").isNotNull()).join(F.broadcast(finals), "src_partition")
    df = running_aggregates(df, ["record_key"], "seq", [
        RunningAgg("running_total", "sum", F.col("points")), RunningAgg("position", "count", F.lit(1))])
    buffers = debounce_buffers(df, "record_key", "seq", "record_ts", "stream_time", "running_total",
                               "final_stream_time", "position", hold_seconds)
    # The next update closes a buffer, whichever log partition it comes from; a game's last
    # buffer closes when every partition with records of the game has passed its end.
    ends = buffers.groupBy("key").agg(F.max("first_seq").alias("_last"), F.min("final_time").alias("_final"))
    closed = (F.col("first_seq") < F.col("_last")) | (F.col("close_at") <= F.col("_final"))
    return (buffers.join(ends, "key").filter(closed)
            .select(F.col("key").alias("game_key"), "buffer_start", "updates",
                    F.col("total").alias("total_score")))


def game_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both score topics as one stream of (game, record_ts, points, from_product).

    Score events take the name of their product; events of unlisted or nameless products,
    and game scores without a key, are left out.
    """
    names = product_catalog(spark, base_dir).select("product_key", F.col("name").alias("game"))
    events = load_records(spark, base_dir, "score_events", ["record_ts", "product_id", "score"],
                          where=F.col("product_id").isNotNull())
    events = lookup_join(events, names, F.col("product_id").cast("string") == F.col("product_key"))
    scores = load_records(spark, base_dir, TOPIC, ["record_ts", "record_key", "score"])
    one_form = lambda df, game, product: df.select(
        F.col(game).alias("game"), "record_ts", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("points"),
        F.lit(product).alias("from_product")).filter(F.col("game").isNotNull())
    return merge(one_form(events, "game", True), one_form(scores, "record_key", False))


def game_points_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and events of each game name per UTC day, over both score topics."""
    return game_points(spark, base_dir).groupBy("game", utc_day(F.col("record_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("from_product"), 1)).alias("product_events"),
        F.sum("points").alias("points"))


def write_game_points(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the merged stream to one output topic folder."""
    write_topic(game_points(spark, base_dir), out_dir)


def write_window_table(spark: SparkSession, base_dir: str, table_dir: str) -> None:
    """Keep the minute totals as a window table, partitioned by UTC day for range fetches."""
    totals = game_minute_totals(spark, base_dir).withColumn("day", utc_day(F.col("window_start")))
    totals.write.mode("errorifexists").partitionBy("day").parquet(table_dir)


def fetch_windows(spark: SparkSession, table_dir: str, game_key: str, time_from: datetime,
                  time_to: datetime) -> DataFrame:
    """Window-store range query on a written window table (day partitions are pruned)."""
    table = spark.read.parquet(table_dir)
    days = F.col("day").between(F.to_date(F.lit(time_from)), F.to_date(F.lit(time_to)))
    return (table.filter(days & (F.col("game_key") == game_key)
                         & F.col("window_start").between(F.lit(time_from), F.lit(time_to)))
            .select(*WINDOW_COLUMNS))


def write_late_records(spark: SparkSession, base_dir: str, side_dir: str) -> None:
    """Write the records the minute windows reject as too late to a side folder."""
    late_game_scores(spark, base_dir).write.mode("append").parquet(side_dir)
