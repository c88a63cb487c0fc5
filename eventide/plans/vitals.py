"""Patient monitoring: heartbeat event time, per-minute heart rate, fever alerts.

Heartbeats carry their event time as ISO-8601 text. A missing or unreadable
time falls back to the partition's stream time (the largest parsed time of
earlier records in the same log partition). Minutes are epoch-aligned
one-minute windows with 15 seconds of grace; only closed windows are emitted.
An alert pairs a closed minute with at least 100 beats and a temperature above
100.4 taken within 60 seconds of that minute's last beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import add_seconds, hour_start, parse_iso_instant, utc_day
from eventide.operators.joins import range_join
from eventide.operators.running import partition_final_time, with_stream_time
from eventide.operators.sketches import approx_percentiles
from eventide.operators.tables import latest_per_key
from eventide.operators.windows import (
    hopping_counts, is_closed, is_late, sessions, with_tumbling_window,
)
from eventide.sources.topics import load_columns, load_records, read_topic

# Window, grace, alert thresholds and join reach of the vitals jobs.
WINDOW_SECONDS = 60
GRACE_SECONDS = 15
MIN_BEATS = 100
FEVER_ABOVE = 100.4
JOIN_REACH_SECONDS = 60
# Alerts at most this far apart belong to one episode.
EPISODE_GAP_SECONDS = 300
# Outlier rule: more than this many standard deviations from the patient's mean.
OUTLIER_SIGMAS = 3.0
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_event_time(df: DataFrame, collapse_copies: bool = False,
                    carried: DataFrame | None = None) -> DataFrame:
    """Event time from the ``timestamp`` text, falling back to the partition's stream time.

    Adds ``parsed_time``, ``event_time``, ``time_source`` and ``stream_time``
    (largest event time so far in the partition, the record included). Rows
    with neither a parsed nor a fallback time keep a null ``event_time``.
    ``collapse_copies`` removes delivery copies in the same shuffle. ``carried``
    (src_partition, carried_time) is the stream time that earlier records left behind,
    one row per log partition.
    """
    df = df.withColumn("parsed_time", parse_iso_instant(F.col("timestamp")))
    df = with_stream_time(df, "parsed_time", out="stream_time", before_out="_prior_time",
                          collapse_copies=collapse_copies)
    if carried is not None:
        df = df.join(F.broadcast(carried), "src_partition", "left").withColumns({
            "stream_time": F.greatest("stream_time", "carried_time"),
            "_prior_time": F.greatest("_prior_time", "carried_time")}).drop("carried_time")
    source = F.when(F.col("parsed_time").isNotNull(), F.lit("payload")).when(
        F.col("_prior_time").isNotNull(), F.lit("stream_time"))
    return (df.withColumn("event_time", F.coalesce("parsed_time", "_prior_time"))
            .withColumn("time_source", source).drop("_prior_time"))


def _pulses(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_columns(spark, base_dir, "pulse_events",
                      ["src_partition", "src_offset", "patient_id", "timestamp"])
    return with_event_time(df, collapse_copies=True)


def pulse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each heartbeat's event time and where it came from (payload or stream time)."""
    return _timed(_pulses(spark, base_dir))


def _timed(beats: DataFrame) -> DataFrame:
    return beats.filter(F.col("event_time").isNotNull()).select(
        "seq", "patient_id", "event_time", "time_source")


def write_event_times(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the heartbeats with their event time; return how many have one (``timed``) and
    how many were dropped for having none (``untimed``), counted while writing."""
    seen = Observation("event_times")
    beats = _pulses(spark, base_dir).observe(
        seen, F.count("event_time").alias("timed"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("untimed"))
    _timed(beats).write.mode("append").parquet(out_dir)
    return seen.get


def _windowed_beats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed heartbeats with minute window, lateness flag and partition final time."""
    df = _pulses(spark, base_dir).filter(F.col("event_time").isNotNull())
    # Fallback times never exceed earlier parsed ones, so the final stream time
    # is the largest parsed time; copies do not change a maximum.
    raw = read_topic(spark, base_dir, "pulse_events").select(
        "src_partition", parse_iso_instant(F.col("timestamp")).alias("parsed_time"))
    finals = partition_final_time(raw, "parsed_time")
    df = with_tumbling_window(df, "event_time", WINDOW_SECONDS)
    df = df.withColumn("late", is_late(F.col("window_end"), F.col("stream_time"), GRACE_SECONDS))
    # One row per log partition: small by construction.
    return df.join(F.broadcast(finals), "src_partition")


def heart_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats per patient and closed minute, with the minute's last beat time.

    A minute is closed once every log partition with a beat of the patient has passed
    its end and the grace, so late beats of another partition still count.
    """
    df = _windowed_beats(spark, base_dir).filter(F.col("patient_id").isNotNull())
    minutes = df.groupBy("patient_id", "window_start", "window_end").agg(
        F.count(F.when(~F.col("late"), 1)).alias("heart_rate"),
        F.max(F.when(~F.col("late"), F.col("event_time"))).alias("last_beat_time"),
        F.min("final_stream_time").alias("_final"))
    # At most one row per monitored minute is left of a patient.
    minutes = minutes.withColumn("_final", F.min("_final").over(Window.partitionBy("patient_id")))
    closed = is_closed(F.col("window_end"), F.col("_final"), GRACE_SECONDS)
    return minutes.filter((F.col("heart_rate") > 0) & closed).drop("_final")


def pulse_lateness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition and hour: timed heartbeats, fallback times, and late drops."""
    df = _windowed_beats(spark, base_dir)
    return df.groupBy("src_partition", hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("time_source") == "stream_time", 1)).alias("fallback_time"),
        F.count(F.when(F.col("patient_id").isNotNull() & F.col("late"), 1)).alias("late_dropped"))


def _temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_columns(spark, base_dir, "body_temps",
                      ["src_partition", "src_offset", "patient_id", "timestamp", "temperature",
                       "unit"])
    return with_event_time(df, collapse_copies=True).filter(F.col("patient_id").isNotNull())


def vitals_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed minutes with >= 100 beats paired with fevers within 60 s of the last beat."""
    return _alerts(spark, base_dir, heart_rate_per_minute(spark, base_dir))


def _alerts(spark: SparkSession, base_dir: str, minutes: DataFrame) -> DataFrame:
    windows = (minutes
               .filter(F.col("heart_rate") >= MIN_BEATS)
               .select(F.col("patient_id").alias("w_patient"), "window_start", "heart_rate",
                       add_seconds(F.col("last_beat_time"), -JOIN_REACH_SECONDS).alias("_lo"),
                       add_seconds(F.col("last_beat_time"), JOIN_REACH_SECONDS).alias("_hi")))
    fevers = (_temperatures(spark, base_dir)
              .filter(F.col("event_time").isNotNull() & (F.col("temperature") > FEVER_ABOVE))
              .select("patient_id", F.col("seq").alias("temp_seq"),
                      F.col("event_time").alias("body_temp_time"), "temperature", "unit"))
    pairs = range_join(fevers, windows, [("patient_id", "w_patient")], "body_temp_time",
                       "_lo", "_hi", bucket_seconds=300, how="inner", closed=True)
    return pairs.select("patient_id", "window_start", F.col("heart_rate").cast("int"),
                        "temp_seq", "body_temp_time", "temperature", "unit")


def vitals_alert_episodes(spark: SparkSession, base_dir: str, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Successive alerts of a patient as one episode; minutes more than ``gap`` apart start a new one.

    Alerts are first summed up per minute, so the window over a patient has a row per alarming minute.
    """
    minutes = vitals_alerts(spark, base_dir).groupBy("patient_id", "window_start").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("heart_rate").alias("heart_rate"),
        F.max("temperature").alias("temperature"))
    order = Window.partitionBy("patient_id").orderBy("window_start")
    before = F.lag("window_start").over(order)
    starts = before.isNull() | (F.col("window_start") > add_seconds(before, gap_seconds))
    numbered = minutes.withColumn("_starts", starts.cast("int")).withColumn("_episode", F.sum("_starts").over(order))
    return numbered.groupBy("patient_id", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        add_seconds(F.max("window_start"), WINDOW_SECONDS).alias("episode_end"),
        F.count(F.lit(1)).alias("alert_minutes"), F.sum("alerts").alias("alerts"),
        F.max("heart_rate").alias("max_heart_rate"), F.max("temperature").alias("max_temperature")).drop("_episode")


def heart_rate_outliers(spark: SparkSession, base_dir: str,
                        sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Minutes whose heart rate is more than ``sigmas`` deviations from the patient's mean."""
    minutes = heart_rate_per_minute(spark, base_dir)
    stats = minutes.groupBy("patient_id").agg(
        F.avg("heart_rate").alias("_mean"), F.stddev_pop("heart_rate").alias("_std"))
    z = F.when(F.col("_std") != 0, (F.col("heart_rate") - F.col("_mean")) / F.col("_std"))
    out = minutes.join(stats, "patient_id").withColumn("z", z)
    return out.select("patient_id", "window_start", "heart_rate", "z",
                      F.coalesce(F.abs(F.col("z")) > sigmas, F.lit(False)).alias("outlier"))


def approx_heart_rate_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient: number of closed minutes and estimated p50/p90/p99 heart rate."""
    minutes = heart_rate_per_minute(spark, base_dir)
    return approx_percentiles(minutes, ["patient_id"], "heart_rate", PERCENTILES)


def pulse_rate_hopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats in 5-minute windows advancing every minute, and the mean rate."""
    df = _pulses(spark, base_dir).filter(
        F.col("patient_id").isNotNull() & F.col("event_time").isNotNull())
    counts = hopping_counts(df, ["patient_id"], "event_time", "5 minutes", "1 minute")
    return counts.withColumn("avg_bpm", F.col("beats") / F.lit(5.0))


def patient_latest_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's most recently arrived temperature reading."""
    # The latest arrival by seq ignores copies, so none are removed first.
    df = load_columns(spark, base_dir, "body_temps",
                      ["patient_id", "timestamp", "temperature", "unit"],
                      where=F.col("patient_id").isNotNull())
    df = df.withColumn("reading_time", parse_iso_instant(F.col("timestamp")))
    return latest_per_key(df, ["patient_id"], ["seq"], ["reading_time", "temperature", "unit"])


def patient_daily_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient and UTC day: minutes, peak rate, readings, peak temperature, alerts."""
    # One minute table feeds both the minute counts and the alerts.
    per_minute = heart_rate_per_minute(spark, base_dir)
    minutes = per_minute.select(
        "patient_id", utc_day(F.col("window_start")).alias("day"),
        F.lit(1).alias("_m"), F.col("heart_rate").alias("_hr"),
        F.lit(0).alias("_r"), F.lit(None).cast("double").alias("_t"), F.lit(0).alias("_a"))
    readings = (load_records(spark, base_dir, "body_temps", ["patient_id", "timestamp", "temperature"])
                .withColumn("_time", parse_iso_instant(F.col("timestamp")))
                .filter(F.col("patient_id").isNotNull() & F.col("_time").isNotNull())
                .select("patient_id", utc_day(F.col("_time")).alias("day"), F.lit(0).alias("_m"),
                        F.lit(None).cast("long").alias("_hr"), F.lit(1).alias("_r"),
                        F.col("temperature").alias("_t"), F.lit(0).alias("_a")))
    alerts = _alerts(spark, base_dir, per_minute).select(
        "patient_id", utc_day(F.col("window_start")).alias("day"), F.lit(0).alias("_m"),
        F.lit(None).cast("long").alias("_hr"), F.lit(0).alias("_r"),
        F.lit(None).cast("double").alias("_t"), F.lit(1).alias("_a"))
    all_parts = minutes.unionByName(readings).unionByName(alerts)
    return all_parts.groupBy("patient_id", "day").agg(
        F.sum("_m").cast("long").alias("minutes"), F.max("_hr").alias("max_heart_rate"),
        F.sum("_r").cast("long").alias("readings"), F.max("_t").alias("max_temperature"),
        F.sum("_a").cast("long").alias("alerts"))


# A monitoring session ends after this long without a heartbeat.
SESSION_GAP_SECONDS = 300


def patient_monitoring_sessions(spark: SparkSession, base_dir: str,
                                gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Monitoring sessions per patient: beats separated by more than ``gap`` start a new one.

    Event time as in ``pulse_event_time``; beats without a patient are left
    out. One row per session: first and last beat, beats, and the mean rate in
    beats per minute over the session's span (null for a single beat).
    """
    beats = _pulses(spark, base_dir).filter(
        F.col("patient_id").isNotNull() & F.col("event_time").isNotNull())
    out = sessions(beats, ["patient_id"], "event_time", gap_seconds, {})
    span = F.unix_micros("session_end") - F.unix_micros("session_start")
    return out.select("patient_id", "session_start", "session_end", "events",
                      F.when(span > 0, F.col("events") * F.lit(60_000_000.0) / span)
                      .alias("beats_per_minute")).withColumnRenamed("events", "beats")
