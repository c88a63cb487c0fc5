"""Streaming versions of the stateful jobs.

Each function starts a checkpointed query over a topic folder and returns the
``StreamingQuery``. With the default ``available_now=True`` a query processes
what is there and stops, so a scheduler can run it repeatedly; a restart
resumes from the checkpoint without repeating output.

Where a job uses Spark's watermark, it is per query (the largest event time seen
minus the delay), not per log partition; with data fed in arrival order it closes
windows as the batch jobs do. Delivery copies are removed inside the state of their
window, or by the log offsets that were seen (``runners.each_record_once``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import add_seconds, parse_iso_instant
from eventide.operators.joins import asof_join
from eventide.operators.topk import top_k_distinct
from eventide.operators.windows import is_closed, is_late, window_label, with_tumbling_window
from eventide.plans import games, orders as order_plans, vitals
from eventide.sources.topics import read_topic_stream
from eventide.streaming.runners import (
    add_batches, each_record_once, held_before, insert_batches, inserted_before, read_insert_table,
    read_upsert_table, start_append, start_foreach_batch, stored_rows, upsert_batches,
)


def _records(df: DataFrame) -> DataFrame:
    """Each record once, however late it or its copy comes; the state keeps every ``seq``."""
    return df.dropDuplicates(["seq"])


def _keyed(df: DataFrame, key: str, time: str) -> DataFrame:
    """Rows with a key, after all rows have counted for the watermark.

    The condition names the time, which keeps Spark from moving it before the watermark.
    """
    return df.filter(F.when(F.col(time).isNotNull(), F.col(key).isNotNull()))


def game_minute_final_stream(spark: SparkSession, input_dir: str, output_dir: str,
                             checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """One-minute game totals, each window appended once after window end + 20 s."""
    scores = read_topic_stream(spark, input_dir, "game_scores", max_files_per_trigger)
    scores = _keyed(scores.withWatermark("record_ts", f"{games.GRACE_SECONDS} seconds"),
                    "record_key", "record_ts")
    w = F.window("record_ts", f"{games.WINDOW_SECONDS} seconds")
    totals = scores.groupBy(F.col("record_key").alias("game_key"), w.alias("w")).agg(
        F.collect_set(F.struct("seq", F.coalesce("score", F.lit(0)).cast("long").alias("score")))
        .alias("records"))
    totals = totals.withColumn("total_score", F.aggregate(
        "records", F.lit(0).cast("long"), lambda total, record: total + record["score"]))
    out = totals.select(window_label(F.col("game_key"), F.col("w.start")).alias("window_key"),
                        "game_key", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "total_score")
    return start_append(out, output_dir, checkpoint, available_now=available_now)


def heart_rate_per_minute_stream(spark: SparkSession, input_dir: str, output_dir: str,
                                 checkpoint: str, available_now: bool = True):
    """Heartbeats per patient and closed minute (15 s grace), appended once per window.

    As in the batch job, each log partition has a stream time of its own, which stands in for
    unreadable times and decides what is late, and a minute closes once every partition of the
    patient has passed it. Open minutes, the partitions' times and the patients' partitions are
    carried from batch to batch below ``checkpoint``. Files must come in arrival order.
    """
    beats = read_topic_stream(spark, input_dir, "pulse_events")
    return start_foreach_batch(
        beats, each_record_once(f"{checkpoint}/seen", _merge_minutes(output_dir, f"{checkpoint}/held")),
        checkpoint, available_now=available_now)


def _merge_minutes(output_dir: str, held: str):
    """``foreachBatch`` function that counts new beats and appends the minutes they close."""
    grace = vitals.GRACE_SECONDS
    minute = ["patient_id", "window_start", "window_end"]

    def joined(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else new.unionByName(old)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried, patients, open_ = (held_before(spark, f"{held}/{table}", batch_id)
                                    for table in ("times", "patients", "minutes"))
        beats = vitals.with_event_time(batch, carried=carried).filter(F.col("event_time").isNotNull())
        beats = with_tumbling_window(beats, "event_time", vitals.WINDOW_SECONDS).persist()
        times = joined(carried, beats.select("src_partition", F.col("stream_time").alias("carried_time")))
        times = times.groupBy("src_partition").agg(F.max("carried_time").alias("carried_time"))
        own = beats.filter(F.col("patient_id").isNotNull())
        # Up to ``passed`` a patient's minutes have been appended, and later beats of them are late.
        places = joined(patients, own.select("patient_id", "src_partition", F.lit(None).cast("timestamp").alias("passed")))
        places = (places.groupBy("patient_id", "src_partition").agg(F.max("passed").alias("passed"))
                  .join(F.broadcast(times), "src_partition"))
        ends = places.groupBy("patient_id").agg(F.max("passed").alias("before"), F.min("carried_time").alias("final"))
        ends = ends.withColumn("passed", F.greatest("before", "final")).drop("final")
        late = is_late(F.col("window_end"), F.col("stream_time"), grace)
        new = own.filter(~late).groupBy(*minute).agg(
            F.count(F.lit(1)).alias("heart_rate"), F.max("event_time").alias("last_beat_time"))
        gone = F.coalesce(is_closed(F.col("window_end"), F.col("before"), grace), F.lit(False))
        minutes = (joined(open_, new).groupBy(*minute).agg(
            F.sum("heart_rate").alias("heart_rate"), F.max("last_beat_time").alias("last_beat_time"))
            .join(ends, "patient_id").filter(~gone)
            .withColumn("closed", is_closed(F.col("window_end"), F.col("passed"), grace)).persist())
        columns = [*minute, "heart_rate", "last_beat_time"]
        insert_batches(output_dir)(minutes.filter("closed").select(*columns), batch_id)
        insert_batches(f"{held}/minutes")(minutes.filter(~F.col("closed")).select(*columns), batch_id)
        insert_batches(f"{held}/patients")(
            places.drop("passed", "carried_time").join(ends.drop("before"), "patient_id"), batch_id)
        insert_batches(f"{held}/times")(times, batch_id)
        minutes.unpersist()
        beats.unpersist()

    return merge


def vitals_alerts_stream(spark: SparkSession, pulses_dir: str, temps_dir: str, output_dir: str,
                         checkpoint: str, available_now: bool = True):
    """Fever alerts as one append-mode query, written as JSON to an alerts folder.

    Closed minutes (15 s grace) with at least 100 beats are joined to fevers
    whose time lies within 60 s of the minute's last beat. The window itself
    bounds the join (the last beat lies inside it), which lets Spark drop
    join state once the watermark passes; each window is emitted once, after
    it closed. Unreadable payload times are left out on the stream.
    """
    beats = (read_topic_stream(spark, pulses_dir, "pulse_events")
             .withColumn("event_time", parse_iso_instant(F.col("timestamp")))
             .withWatermark("event_time", f"{vitals.GRACE_SECONDS} seconds"))
    beats = _keyed(beats, "patient_id", "event_time")
    w = F.window("event_time", f"{vitals.WINDOW_SECONDS} seconds")
    minutes = (beats.groupBy("patient_id", w.alias("w"))
               .agg(F.size(F.collect_set("seq")).alias("heart_rate"), F.max("event_time").alias("last_beat"))
               .filter(F.col("heart_rate") >= vitals.MIN_BEATS)
               .select(F.col("patient_id").alias("w_patient"), "w", "heart_rate", "last_beat"))
    reach = vitals.JOIN_REACH_SECONDS
    # Every reading advances the watermark; only fevers are kept for the join.
    fevers = (read_topic_stream(spark, temps_dir, "body_temps")
              .withColumn("body_temp_time", parse_iso_instant(F.col("timestamp")))
              .filter(F.col("body_temp_time").isNotNull())
              .withWatermark("body_temp_time", f"{vitals.GRACE_SECONDS + 2 * reach} seconds")
              .dropDuplicatesWithinWatermark(["seq"])
              .filter(F.col("patient_id").isNotNull() & (F.col("temperature") > vitals.FEVER_ABOVE)))
    cond = ((F.col("patient_id") == F.col("w_patient"))
            & F.col("body_temp_time").between(add_seconds(F.col("w.start"), -reach),
                                              add_seconds(F.col("w.end"), reach))
            & F.col("body_temp_time").between(add_seconds(F.col("last_beat"), -reach),
                                              add_seconds(F.col("last_beat"), reach)))
    alerts = minutes.join(fevers, cond, "inner").select(
        "patient_id", F.col("w.start").alias("window_start"),
        F.col("heart_rate").cast("int").alias("heart_rate"), F.col("seq").alias("temp_seq"),
        "body_temp_time", "temperature", "unit")
    return start_append(alerts, output_dir, checkpoint, fmt="json", available_now=available_now)


def order_payment_status_stream(spark: SparkSession, orders_dir: str, payments_dir: str,
                                output_dir: str, checkpoint: str, available_now: bool = True):
    """Orders left-joined to valid payments 0 to 10 minutes later, appended as they settle.

    A pair is appended when its second record arrives, however late. An order without a match is
    appended with null payment columns once its ten minutes lie before the latest record of both
    topics; should a payment still come for it, ``read_order_payment_status`` leaves that row out.
    """
    envelope = ["src_partition", "src_offset", "record_ts"]
    o = read_topic_stream(spark, orders_dir, "order_events").select(
        F.lit("order").alias("topic"), *envelope, F.struct(
            F.col("seq").alias("order_seq"), F.col("record_key").alias("order_id"), F.col("record_ts").alias("order_ts"),
            "customer_id", F.col("amount").alias("order_amount"), F.col("status").alias("order_status")).alias("order"))
    p = read_topic_stream(spark, payments_dir, "payment_events").select(
        F.lit("payment").alias("topic"), *envelope, F.struct(
            F.col("seq").alias("payment_seq"), F.col("order_id").alias("payment_order_id"),
            F.col("record_ts").alias("payment_ts"), "payment_id", F.col("amount").alias("payment_amount"),
            F.col("status").alias("payment_status"), "method").alias("payment"))
    return start_foreach_batch(
        o.unionByName(p, allowMissingColumns=True),
        each_record_once(f"{checkpoint}/seen", _match_payments(output_dir, f"{checkpoint}/held"), ("topic", "src_partition")),
        checkpoint, available_now=available_now)


def _match_payments(output_dir: str, held: str):
    """``foreachBatch`` function that pairs new orders and payments with each other and the kept ones."""
    reach = order_plans.MATCH_WINDOW_SECONDS
    cond = ((F.col("order_id") == F.col("payment_order_id"))
            & F.col("payment_ts").between(F.col("order_ts"), add_seconds(F.col("order_ts"), reach)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        o = batch.filter("topic = 'order'").select("order.*").filter(F.col("order_id").isNotNull())
        p = batch.filter("topic = 'payment'").select("payment.*").filter(
            F.col("payment_id").isNotNull() & F.col("payment_order_id").isNotNull())
        times = o.select(F.unix_micros("order_ts").alias("t")).union(p.select(F.unix_micros("payment_ts")))
        first, last = times.agg(F.min("t"), F.max("t")).first()
        before = held_before(spark, f"{held}/end", batch_id)
        end = max(last or 0, before.first()["end"] if before is not None else 0)

        def kept(table: str, ts: str) -> DataFrame | None:
            """Earlier records that are near enough in time to match one of the batch."""
            rows = inserted_before(spark, f"{held}/{table}", batch_id)
            near = F.unix_micros(ts).between((first or 0) - reach * 1_000_000, (last or 0) + reach * 1_000_000)
            return None if rows is None else rows.filter(near)

        old_orders, old_payments = kept("orders", "order_ts"), kept("payments", "payment_ts")
        pairs = o.join(p if old_payments is None else p.unionByName(old_payments), cond)
        if old_orders is not None:
            pairs = pairs.unionByName(old_orders.join(p, cond))
        pairs = pairs.persist()
        state = held_before(spark, f"{held}/waiting", batch_id)
        waiting = (o if state is None else o.unionByName(state)).join(pairs.select("order_seq"), "order_seq", "left_anti")
        closed = F.unix_micros("order_ts") + reach * 1_000_000 < end
        waiting = waiting.persist()
        rows = pairs.unionByName(waiting.filter(closed), allowMissingColumns=True)
        insert_batches(output_dir)(rows.select(
            *[c for c in order_plans.STATUS_COLUMNS if c != "join_status"],
            order_plans.join_status(F.col("payment_status")).alias("join_status")), batch_id)
        insert_batches(f"{held}/waiting")(waiting.filter(~closed), batch_id)
        insert_batches(f"{held}/end")(spark.createDataFrame([(end,)], "end long"), batch_id)
        insert_batches(f"{held}/orders")(o, batch_id)
        insert_batches(f"{held}/payments")(p, batch_id)
        waiting.unpersist()
        pairs.unpersist()

    return merge


def read_order_payment_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pair, and the orders that have none so far and whose ten minutes are over."""
    rows = read_insert_table(spark, table_dir)
    pairs = rows.filter(F.col("payment_seq").isNotNull())
    alone = rows.filter(F.col("payment_seq").isNull())
    return pairs.unionByName(alone.join(pairs.select("order_seq"), "order_seq", "left_anti"))


def latest_table_stream(spark: SparkSession, input_dir: str, topic: str, table_dir: str,
                        checkpoint: str, key_col: str, columns: list[str],
                        available_now: bool = True):
    """Upsert the latest arrival per key of a topic into a result table, batch by batch.

    Used for the order table (key ``record_key``), the player table and the
    patient temperature table. Read it back with
    ``runners.read_upsert_table(spark, table_dir, [key_col], ["seq"])``.
    """
    rows = read_topic_stream(spark, input_dir, topic).filter(F.col(key_col).isNotNull())
    rows = rows.select(key_col, "seq", *[c for c in columns if c not in (key_col, "seq")])
    return start_foreach_batch(rows, upsert_batches(table_dir, [key_col], ["seq"]), checkpoint,
                               available_now=available_now)


def count_by_key_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Records per record key, kept as a table upserted with every changed count."""
    rows = read_topic_stream(spark, input_dir, "model_records").select("src_partition", "src_offset", "record_key")
    count = lambda batch: (batch.filter(F.col("record_key").isNotNull())
                           .groupBy("record_key").agg(F.count(F.lit(1)).alias("count")))
    return start_foreach_batch(
        rows, each_record_once(f"{checkpoint}/seen", add_batches(table_dir, ["record_key"], count)), checkpoint,
        available_now=available_now)


def customer_summary_stream(spark: SparkSession, input_dir: str, table_dir: str,
                            checkpoint: str, available_now: bool = True):
    """Customer summary kept as a table upserted per customer on every change.

    Read it back with ``read_customer_summary``.
    """
    rows = read_topic_stream(spark, input_dir, "order_events")
    completed = F.when(F.col("status") == "COMPLETED", F.coalesce(F.col("amount"), F.lit(0.0)))
    customer = F.coalesce(F.col("customer_id"), F.lit(order_plans.UNKNOWN_CUSTOMER))
    sums = lambda batch: batch.groupBy(customer.alias("customer_id")).agg(
        F.coalesce(F.sum(completed), F.lit(0.0)).alias("total_amount"), F.count(F.lit(1)).alias("order_count"))
    return start_foreach_batch(
        rows, each_record_once(f"{checkpoint}/seen", add_batches(table_dir, ["customer_id"], sums)), checkpoint,
        available_now=available_now)


def read_customer_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The customer summary as the batch job gives it, from the table of the stream."""
    table = read_upsert_table(spark, table_dir, ["customer_id"], [])
    return table.select("customer_id", "total_amount", F.col("order_count").cast("int").alias("order_count"),
                        (F.col("total_amount") / F.col("order_count")).alias("avg_order_value"))


def order_status_board_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint: str,
                              available_now: bool = True):
    """Current orders and their amount per status, kept as a table upserted per status.

    Each batch adds what its orders bring to and take from the statuses; the orders' last
    records are carried below ``checkpoint``. Files must come in arrival order. Read it with
    ``read_upsert_table(spark, table_dir, ["status"], [])``.
    """
    rows = read_topic_stream(spark, input_dir, "order_events")
    latest = f"{checkpoint}/held"

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("record_key", "seq", "amount", "status").filter(F.col("record_key").isNotNull())
        known = stored_rows(batch.sparkSession, latest, ["record_key"], before=batch_id)
        # An order's last record comes first again, and what it once added is taken off.
        last = None if known is None else known.join(new.select("record_key"), "record_key", "left_semi")
        moves = order_plans.order_moves(new if last is None else new.unionByName(last))
        if last is not None:
            again = order_plans.order_moves(last)
            moves = moves.unionByName(again.withColumns({"members": -F.col("members"), "amount": -F.col("amount")}))
        sums = lambda _: moves.groupBy("status").agg(F.sum("members").alias("orders"), F.sum("amount").alias("amount"))
        add_batches(table_dir, ["status"], sums)(batch, batch_id)
        upsert_batches(latest, ["record_key"], ["seq"])(new, batch_id)

    return start_foreach_batch(rows, each_record_once(f"{checkpoint}/seen", merge), checkpoint,
                               available_now=available_now)


def player_table_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Player snapshot table: decoded versions and deletes upserted by key.

    Undecodable values are skipped. Read the live rows back with
    ``read_upsert_table(spark, table_dir, ["record_key"], ["seq"], deleted_col="is_tombstone")``;
    the history of versions is ``validity_intervals`` over the same table's batches.
    """
    from eventide.plans.leaderboard import decode_player_values
    rows = decode_player_values(read_topic_stream(spark, input_dir, "players"))
    changes = (rows.filter(F.col("is_tombstone") | ~F.col("decode_error"))
               .select("record_key", "seq", "record_ts", "is_tombstone", "id", "name"))
    return start_foreach_batch(changes, upsert_batches(table_dir, ["record_key"], ["seq"]),
                               checkpoint, available_now=available_now)


def player_count_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Count per player key, 1 while the player is live and 0 after a delete, kept as a table.

    Read it back with ``read_upsert_table(spark, table_dir, ["record_key"], [])``.
    """
    from eventide.plans.leaderboard import count_players, decode_player_values
    rows = decode_player_values(read_topic_stream(spark, input_dir, "players"))
    counts = count_players(rows.filter(F.col("is_tombstone") | ~F.col("decode_error")))
    return start_foreach_batch(counts, upsert_batches(table_dir, ["record_key"], []), checkpoint,
                               output_mode="update", available_now=available_now)


def score_ingest_dedup_stream(spark: SparkSession, input_dir: str, table_dir: str,
                              checkpoint: str, available_now: bool = True):
    """Land score events exactly once, told apart by log partition and offset."""
    rows = read_topic_stream(spark, input_dir, "score_events")
    return start_foreach_batch(rows, each_record_once(f"{checkpoint}/seen", insert_batches(table_dir)),
                               checkpoint, available_now=available_now)


def sentiment_export_stream(spark: SparkSession, tweets_dir: str, output_dir: str,
                            checkpoint: str, schema_id: int = 1, available_now: bool = True):
    """Currency sentiment as framed Avro payloads, appended to an output topic folder.

    Posts are decoded with their wire field names; undecodable ones are
    skipped and counted in the query's observed metrics (``rejected`` in
    ``lastProgress["observedMetrics"]["posts"]``).
    """
    from eventide.plans import tweets
    from eventide.schemas import SENTIMENT_RECORD_FIELDS
    from eventide.sources.binary import avro_payload

    posts = tweets.decode_posts(_records(read_topic_stream(spark, tweets_dir, "tweets")))
    posts = posts.observe("posts", F.count(F.lit(1)).alias("records"),
                          F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"))
    originals = posts.filter((F.col("status") == "ok")
                             & ~F.coalesce(F.col("retweet"), F.lit(False))
                             & F.col("lang").isNotNull())
    translated = originals.withColumn(
        "translated_text", F.when(F.col("lang") == tweets.ENGLISH, F.col("text")).otherwise(
            tweets.prefix_translator(F.col("text"), F.col("lang"))))
    mentions = tweets.mentions(translated, tweets.WATCHED_ENTITIES)
    scored = mentions.select("id", "created_at", "entity", "text",
                             F.col("token_index").cast("int"),
                             *[c.alias(n) for n, c in tweets.placeholder_model(
                                 F.col("id"), F.col("token_index"), F.col("entity")).items()])
    complete = scored.dropna(subset=[name for name, _ in SENTIMENT_RECORD_FIELDS])
    out = complete.select("id", "token_index",
                          avro_payload(SENTIMENT_RECORD_FIELDS, schema_id).alias("payload"))
    return start_append(out, output_dir, checkpoint, available_now=available_now)


def player_history_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Every decoded player version and delete, inserted once into a change table.

    ``read_player_history`` turns the table into validity intervals, so each
    new change closes the version before it.
    """
    from eventide.plans.leaderboard import decode_player_values

    def insert(batch: DataFrame, batch_id: int) -> None:
        rows = decode_player_values(batch).filter(F.col("is_tombstone") | ~F.col("decode_error"))
        insert_batches(table_dir)(
            rows.select("seq", "record_ts", "record_key", "is_tombstone", "id", "name"), batch_id)

    return start_foreach_batch(read_topic_stream(spark, input_dir, "players"),
                               each_record_once(f"{checkpoint}/seen", insert), checkpoint, available_now=available_now)


def read_player_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validity intervals of the player versions held in a change table."""
    from eventide.operators.joins import validity_intervals
    intervals = validity_intervals(read_insert_table(spark, table_dir), ["record_key"],
                                   "record_ts", "seq")
    return intervals.filter(~F.col("is_tombstone")).select(
        "record_key", F.col("seq").alias("version_seq"), "name", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def valid_payment_table_stream(spark: SparkSession, input_dir: str, table_dir: str,
                               checkpoint: str, available_now: bool = True):
    """Upsert valid payments (payload and order id present) keyed by order id."""
    rows = (read_topic_stream(spark, input_dir, "payment_events")
            .filter(F.col("payment_id").isNotNull() & F.col("order_id").isNotNull())
            .select("order_id", "seq", "payment_id", "status"))
    return start_foreach_batch(rows, upsert_batches(table_dir, ["order_id"], ["seq"]), checkpoint,
                               available_now=available_now)


def read_order_payment_tables(spark: SparkSession, orders_table: str,
                              payments_table: str) -> DataFrame:
    """Join the current order table with the current payment-by-order table.

    Both are upsert tables: orders kept by ``latest_table_stream`` keyed by
    ``record_key``, payments by ``valid_payment_table_stream``; reading them joins
    the latest snapshots, so a change on either side shows in the next read.
    """
    o = read_upsert_table(spark, orders_table, ["record_key"], ["seq"])
    p = read_upsert_table(spark, payments_table, ["order_id"], ["seq"])
    joined = o.join(p.select("order_id", "payment_id", F.col("status").alias("payment_status")),
                    F.col("record_key") == F.col("order_id"), "left")
    return joined.select(F.col("record_key").alias("order_key"),
                         F.col("status").alias("order_status"),
                         F.col("amount").alias("order_amount"), "payment_id", "payment_status")


def score_player_asof_stream(spark: SparkSession, scores_dir: str, players_dir: str, table_dir: str,
                             checkpoint: str, available_now: bool = True):
    """Every score with the player's name as the player table stood at the score's time, as a table.

    A score is matched when it arrives, however late, with the changes known by then. A player
    change that arrives after scores of its time replaces the versions they were matched with.
    ``matched`` is false where no live version applies. Read the table with
    ``read_upsert_table(spark, table_dir, ["seq"], [])``.
    """
    return _start_asof(spark, scores_dir, players_dir, checkpoint, available_now, _match_players(table_dir, f"{checkpoint}/held"))


def leaderboard_stream(spark: SparkSession, scores_dir: str, players_dir: str, landing_dir: str, scores_table: str,
                       table_dir: str, checkpoint: str, k: int = 3, available_now: bool = True):
    """Top ``k`` per product, kept as a table beside that of ``score_player_asof_stream``.

    New scores are merged with the stored boards of their products. Where a late player change
    alters an earlier score, it may leave the board, so that product is ranked anew from
    ``scores_table``. The product catalogue in ``landing_dir`` is read when the query starts.
    Read the boards with ``read_leaderboard``.
    """
    match = _match_players(scores_table, f"{checkpoint}/held")
    rank = _rank_products(spark, landing_dir, scores_table, table_dir, k)

    def merge(batch: DataFrame, batch_id: int) -> None:
        match(batch, batch_id)
        rank(batch_id)

    return _start_asof(spark, scores_dir, players_dir, checkpoint, available_now, merge)


def read_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current boards, one row per product and rank."""
    return read_upsert_table(spark, table_dir, ["product_id"], []).select("product_id", F.inline("board"))


def _start_asof(spark: SparkSession, scores_dir: str, players_dir: str, checkpoint: str, available_now: bool, merge):
    """Feed scores and player changes to ``merge`` as one stream, each record once."""
    place = ["src_partition", "src_offset"]
    scores = read_topic_stream(spark, scores_dir, "score_events").select(
        F.lit("score").alias("topic"), *place, F.struct("seq", "record_ts", "player_id", "product_id", "score").alias("event"))
    changes = read_topic_stream(spark, players_dir, "players").select(
        F.lit("player").alias("topic"), *place, F.struct("seq", "record_ts", "record_key", "value").alias("change"))
    return start_foreach_batch(
        scores.unionByName(changes, allowMissingColumns=True),
        each_record_once(f"{checkpoint}/seen", merge, ("topic", "src_partition")), checkpoint, available_now=available_now)


def _match_players(table_dir: str, held: str):
    """``foreachBatch`` function that matches new scores, and earlier ones that new changes concern."""
    from eventide.plans.leaderboard import decode_player_values

    def matched(events: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        return asof_join(events, changes, [("player_key", "change_key")], "record_ts", "change_ts", "change_seq", how=how)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scores = batch.filter("topic = 'score'").select("event.*").withColumn("player_key", F.col("player_id").cast("string"))
        decoded = decode_player_values(batch.filter("topic = 'player'").select("change.*"))
        changes = decoded.filter(F.col("is_tombstone") | ~F.col("decode_error")).select(
            F.col("record_key").alias("change_key"), F.col("record_ts").alias("change_ts"),
            F.col("seq").alias("change_seq"), "is_tombstone", "name").persist()
        older = inserted_before(spark, f"{held}/changes", batch_id)
        known = changes if older is None else changes.unionByName(
            older.join(scores.select(F.col("player_key").alias("change_key")), "change_key", "left_semi"))
        rows = matched(scores, known, "left").withColumn("corrects", F.lit(False))
        earlier = stored_rows(spark, table_dir, ["seq"], before=batch_id,
                              of=changes.select(F.col("change_key").alias("player_key")))
        if earlier is not None:
            version = F.struct("change_ts", "change_seq")
            again = matched(earlier.select(*scores.columns, version.alias("_before")), changes, "inner")
            replaced = F.col("_before.change_seq").isNull() | (version > F.col("_before"))
            rows = rows.unionByName(again.filter(replaced).drop("_before").withColumn("corrects", F.lit(True)))
        live = F.coalesce(~F.col("is_tombstone"), F.lit(False))
        upsert_batches(table_dir, ["seq"], [])(rows.select(
            *scores.columns, "change_ts", "change_seq", live.alias("matched"),
            F.when(live, F.col("name")).alias("player_name"), "corrects"), batch_id)
        insert_batches(f"{held}/changes")(changes, batch_id)
        changes.unpersist()

    return merge


def _rank_products(spark: SparkSession, landing_dir: str, scores_table: str, table_dir: str, k: int):
    """Function that brings the boards up to date with what a batch wrote to ``scores_table``."""
    from eventide.plans.leaderboard import product_catalog
    catalog = product_catalog(spark, landing_dir).select("product_key", F.col("name").alias("game_name"))
    entry = ["player_id", "player_name", "score", "seq"]
    ranked = F.col("matched") & F.col("product_id").isNotNull() & F.col("score").isNotNull()

    def rank(batch_id: int) -> None:
        new = held_before(spark, scores_table, batch_id + 1).filter(F.col("product_id").isNotNull())
        touched = new.groupBy("product_id").agg(F.max("corrects").alias("anew")).persist()
        anew, added = (touched.filter(cond).select("product_id") for cond in ("anew", "NOT anew"))
        rows = new.join(added, "product_id", "left_semi").filter(ranked).select("product_id", *entry)
        whole = stored_rows(spark, scores_table, ["seq"], before=batch_id + 1, of=anew)
        rows = rows.unionByName(whole.filter(ranked).select("product_id", *entry))
        boards = stored_rows(spark, table_dir, ["product_id"], before=batch_id, of=added)
        if boards is not None:
            rows = rows.unionByName(boards.select("product_id", F.inline("board")).select("product_id", *entry))
        top = top_k_distinct(rows, ["product_id"], "score", "seq", ["player_id", "player_name"], k).join(
            catalog, F.col("product_id").cast("string") == F.col("product_key"))
        # At most k entries reach the list; a product whose entries are all gone keeps an empty one.
        lists = top.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
            "rank", "player_id", "player_name", "game_name", "score", "seq"))).alias("board"))
        upsert_batches(table_dir, ["product_id"], [])(
            touched.select("product_id").join(lists, "product_id", "left"), batch_id)
        touched.unpersist()

    return rank
