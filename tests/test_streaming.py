"""Streaming jobs fed step by step, restarted, and compared with the batch jobs."""

import json
import tempfile

from compare import data_dir, differences
from eventide.plans import leaderboard, orders, vitals
from eventide.plans.greeting import start_greeting_stream
from eventide.schemas import TOPICS
from eventide.streaming import jobs
from eventide.streaming.runners import read_insert_table, read_upsert_table
from topics import at, landing

_SEQ = {"n": 0}


def _append(spark, folder, topic, rows):
    """Append one file of rows to a topic folder (envelope filled in)."""
    out = []
    for row in rows:
        _SEQ["n"] += 1
        row = dict(row)
        row.setdefault("seq", _SEQ["n"])
        row.setdefault("src_partition", 0)
        row.setdefault("src_offset", row["seq"])
        row.setdefault("record_ts", at(0))
        out.append(tuple(row.get(f.name) for f in TOPICS[topic].fields))
    spark.createDataFrame(out, TOPICS[topic]).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()


def _dir():
    return tempfile.mkdtemp(prefix="eventide-stream-")


def test_game_minute_final_emits_each_window_once(spark):
    src, out, ckpt = _dir() + "/in", _dir() + "/out", _dir()
    _append(spark, src, "game_scores", [{"record_key": "Mario", "score": 100, "record_ts": at(30)}])
    _run(jobs.game_minute_final_stream(spark, src, out, ckpt))
    _append(spark, src, "game_scores", [{"record_key": "Other", "score": 1, "record_ts": at(85)}])
    _run(jobs.game_minute_final_stream(spark, src, out, ckpt))
    _run(jobs.game_minute_final_stream(spark, src, out, ckpt))
    rows = [(r["window_key"], r["total_score"]) for r in spark.read.parquet(out).collect()]
    assert rows == [("Mario@0", 100)]


def test_greeting_stream_resumes_without_duplicates(spark):
    src, out, ckpt = _dir() + "/in", _dir() + "/out", _dir()
    _append(spark, src, "user_names", [{"value": "Ada", "record_ts": at(1)}])
    _run(start_greeting_stream(spark, src, out, ckpt))
    _run(start_greeting_stream(spark, src, out, ckpt))
    _append(spark, src, "user_names", [{"value": None, "record_ts": at(2)}])
    _run(start_greeting_stream(spark, src, out, ckpt))
    assert sorted(r["greeting"] for r in spark.read.parquet(out).collect()) == ["Hello Ada!", "Hello null!"]


def test_latest_table_and_exactly_once_landing(spark):
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    _append(spark, src, "order_events", [{"record_key": "A", "status": "PENDING"},
                                         {"record_key": "B", "status": "PENDING"}])
    _run(jobs.latest_table_stream(spark, src, "order_events", table, ckpt, "record_key", ["status"]))
    _append(spark, src, "order_events", [{"record_key": "A", "status": "COMPLETED"}])
    _run(jobs.latest_table_stream(spark, src, "order_events", table, ckpt, "record_key", ["status"]))
    snap = {r["record_key"]: r["status"] for r in read_upsert_table(spark, table, ["record_key"], ["seq"]).collect()}
    assert snap == {"A": "COMPLETED", "B": "PENDING"}

    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    first = [{"seq": 1, "src_offset": 0, "player_id": 1}, {"seq": 2, "src_offset": 1, "player_id": 2}]
    _append(spark, src, "score_events", first)
    _run(jobs.score_ingest_dedup_stream(spark, src, table, ckpt))
    # A later file repeats a record (at-least-once delivery) and brings a new one.
    _append(spark, src, "score_events", [first[1], {"seq": 3, "src_offset": 2, "player_id": 3}])
    _run(jobs.score_ingest_dedup_stream(spark, src, table, ckpt))
    _run(jobs.score_ingest_dedup_stream(spark, src, table, ckpt))
    assert sorted(r["seq"] for r in read_insert_table(spark, table).collect()) == [1, 2, 3]


def test_count_by_key_stream(spark):
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    _append(spark, src, "model_records", [{"record_key": "k1", "record_ts": at(1)},
                                          {"record_key": "k2", "record_ts": at(2)}])
    _run(jobs.count_by_key_stream(spark, src, table, ckpt))
    _append(spark, src, "model_records", [{"record_key": "k2", "record_ts": at(3)},
                                          {"record_key": None, "record_ts": at(4)}])
    _run(jobs.count_by_key_stream(spark, src, table, ckpt))
    snap = {r["record_key"]: r["count"] for r in read_upsert_table(spark, table, ["record_key"], []).collect()}
    assert snap == {"k1": 1, "k2": 2}


def test_order_payment_stream_matches_and_settles(spark):
    o_dir, p_dir, out, ckpt = _dir() + "/o", _dir() + "/p", _dir() + "/out", _dir()
    t0 = 1_000_000
    _append(spark, o_dir, "order_events", [
        {"record_key": "A", "order_id": "A", "status": "PENDING", "record_ts": at(t0)},
        {"record_key": "B", "order_id": "B", "status": "PENDING", "record_ts": at(t0 + 30)}])
    _append(spark, p_dir, "payment_events", [
        {"payment_id": "p1", "order_id": "A", "status": "SUCCESS", "record_ts": at(t0 + 300)}])
    _run(jobs.order_payment_status_stream(spark, o_dir, p_dir, out, ckpt))
    # Later records show that B's window is over.
    _append(spark, o_dir, "order_events", [{"record_key": "Z", "order_id": "Z", "record_ts": at(t0 + 5000)}])
    _append(spark, p_dir, "payment_events", [{"payment_id": "pz", "order_id": "Z", "status": "FAILED",
                                              "record_ts": at(t0 + 5000)}])
    _run(jobs.order_payment_status_stream(spark, o_dir, p_dir, out, ckpt))
    rows = sorted((r["order_id"], r["join_status"]) for r in spark.read.parquet(out).collect())
    assert ("A", "PAYMENT_PAID") in rows and ("B", "PENDING_PAYMENT") in rows
    assert ("Z", "PAYMENT_FAILED") in rows


def test_late_record_in_open_window_counts_and_copies_do_not(spark):
    t0 = 1_000_020
    src, out, ckpt = _dir() + "/in", _dir() + "/out", _dir()
    rows = [{"seq": 1, "record_key": "Mario", "score": 100, "record_ts": at(t0 + 30)},
            {"seq": 2, "record_key": "Mario", "score": 7, "record_ts": at(t0 + 70)},
            {"seq": 3, "record_key": "Mario", "score": 50, "record_ts": at(t0 + 40)},
            {"seq": 1, "record_key": "Mario", "score": 100, "record_ts": at(t0 + 30)}]
    for row in rows:
        _append(spark, src, "game_scores", [row])
    _append(spark, src, "game_scores", [{"seq": 9, "record_key": None, "score": 1, "record_ts": at(t0 + 900)}])
    for _ in range(2):
        _run(jobs.game_minute_final_stream(spark, src, out, ckpt, max_files_per_trigger=1))
    totals = {r["window_start"]: r["total_score"] for r in spark.read.parquet(out).collect()}
    assert sorted(totals.values()) == [7, 150]


def test_old_record_delivered_again_changes_nothing(spark):
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    first = {"seq": 1, "record_key": "A", "status": "PENDING", "record_ts": at(100)}
    for row in (first, {"seq": 2, "record_key": "A", "status": "COMPLETED", "record_ts": at(200)}, first):
        _append(spark, src, "order_events", [row])
        _run(jobs.latest_table_stream(spark, src, "order_events", table, ckpt, "record_key", ["status"]))
    rows = read_upsert_table(spark, table, ["record_key"], ["seq"]).collect()
    assert [r["status"] for r in rows] == ["COMPLETED"]


def test_record_many_hours_late_is_counted(spark):
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    for seq, t in enumerate((100_000, 100_010, 80_000, 100_020)):
        _append(spark, src, "model_records", [{"seq": seq, "record_key": "PL", "record_ts": at(t)}])
        _run(jobs.count_by_key_stream(spark, src, table, ckpt))
    assert [r["count"] for r in read_upsert_table(spark, table, ["record_key"], []).collect()] == [4]


def test_vitals_alert_stream_emits_once_after_close(spark):
    import datetime as dt
    day = dt.datetime(2020, 11, 23, 9, 2, tzinfo=dt.timezone.utc)

    def iso(t):
        return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"

    pulses_dir, temps_dir, out, ckpt = _dir() + "/p", _dir() + "/t", _dir() + "/out", _dir()
    beats = [day + dt.timedelta(milliseconds=500 * i) for i in range(120)]
    _append(spark, pulses_dir, "pulse_events", [{"patient_id": "1", "timestamp": iso(t), "record_ts": t}
                                                for t in beats])
    fever = day + dt.timedelta(seconds=66.5)
    _append(spark, temps_dir, "body_temps", [{"patient_id": "1", "timestamp": iso(fever), "temperature": 101.2,
                                              "unit": "F", "record_ts": fever}])
    _run(jobs.vitals_alerts_stream(spark, pulses_dir, temps_dir, out, ckpt))
    later = [day + dt.timedelta(seconds=s) for s in (60, 60.5, 61.5, 62.5, 63.5, 64.5, 65.5, 76.5, 400)]
    _append(spark, pulses_dir, "pulse_events", [{"patient_id": "1", "timestamp": iso(t), "record_ts": t}
                                                for t in later])
    far = day + dt.timedelta(seconds=600)
    _append(spark, temps_dir, "body_temps", [{"patient_id": "2", "timestamp": iso(far), "temperature": 98.0,
                                              "unit": "F", "record_ts": far}])
    _run(jobs.vitals_alerts_stream(spark, pulses_dir, temps_dir, out, ckpt))
    _run(jobs.vitals_alerts_stream(spark, pulses_dir, temps_dir, out, ckpt))
    rows = [(r["patient_id"], r["heart_rate"], r["temperature"]) for r in spark.read.json(out).collect()]
    assert rows == [("1", 120, 101.2)]


def test_customer_summary_and_player_table_streams(spark):
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    _append(spark, src, "order_events", [
        {"customer_id": "c", "amount": 100.0, "status": "COMPLETED", "record_ts": at(1)},
        {"customer_id": "c", "amount": 50.0, "status": "PENDING", "record_ts": at(2)}])
    _run(jobs.customer_summary_stream(spark, src, table, ckpt))
    _append(spark, src, "order_events", [
        {"customer_id": "c", "amount": 75.0, "status": "COMPLETED", "record_ts": at(3)},
        {"customer_id": None, "amount": 150.0, "status": "COMPLETED", "record_ts": at(4)}])
    _run(jobs.customer_summary_stream(spark, src, table, ckpt))
    snap = {r["customer_id"]: (r["total_amount"], r["order_count"])
            for r in read_upsert_table(spark, table, ["customer_id"], []).collect()}
    assert snap == {"c": (175.0, 3), "UNKNOWN": (150.0, 1)}

    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    _append(spark, src, "players", [{"record_key": "1", "value": '{"id": 1, "name": "A"}'},
                                    {"record_key": "2", "value": '{"id": 2, "name": "B"}'}])
    _run(jobs.player_table_stream(spark, src, table, ckpt))
    _append(spark, src, "players", [{"record_key": "1", "value": None}, {"record_key": "2", "value": "bad"},
                                    {"record_key": "3", "value": '{"id": "3", "name": "C"}'}])
    _run(jobs.player_table_stream(spark, src, table, ckpt))
    live = {r["record_key"]: r["name"] for r in read_upsert_table(
        spark, table, ["record_key"], ["seq"], deleted_col="is_tombstone").collect()}
    assert live == {"2": "B", "3": "C"}
    counts = _dir() + "/t"
    _run(jobs.player_count_stream(spark, src, counts, _dir()))
    assert {r["record_key"]: r["player_count"] for r in read_upsert_table(
        spark, counts, ["record_key"], []).collect()} == {"1": 0, "2": 1, "3": 1}


def test_sentiment_stream_history_and_table_join(spark):
    from eventide.schemas import SENTIMENT_RECORD_FIELDS
    from eventide.sources.binary import decode_avro_record
    src, out, ckpt = _dir() + "/in", _dir() + "/out", _dir()
    # Made-up posts for the test.
    posts = [json.dumps({"CreatedAt": 1, "Id": 5, "Lang": "en", "Retweet": False, "Text": "bitcoin up"}),
             '{"Id": 6', json.dumps({"CreatedAt": 2, "Id": 7, "Lang": "en", "Retweet": True, "Text": "bitcoin"})]
    _append(spark, src, "tweets", [{"value": v, "record_ts": at(1)} for v in posts])
    query = jobs.sentiment_export_stream(spark, src, out, ckpt, schema_id=3)
    query.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert [(r["id"], r["token_index"]) for r in rows] == [(5, 0)]
    kinds = [k for _, k in SENTIMENT_RECORD_FIELDS]
    assert decode_avro_record(bytes(rows[0]["payload"])[5:], kinds)[:4] == [1, 5, "bitcoin", "bitcoin up"]

    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    _append(spark, src, "players", [{"record_key": "1", "value": '{"id": 1, "name": "A"}', "record_ts": at(1)},
                                    {"record_key": "1", "value": '{"id": 1, "name": "B"}', "record_ts": at(5)}])
    _run(jobs.player_history_stream(spark, src, table, ckpt))
    _append(spark, src, "players", [{"record_key": "1", "value": None, "record_ts": at(9)}])
    _run(jobs.player_history_stream(spark, src, table, ckpt))
    history = sorted((r["name"], r["valid_to"] is None) for r in jobs.read_player_history(spark, table).collect())
    assert history == [("A", False), ("B", False)]

    o_src, p_src = _dir() + "/o", _dir() + "/p"
    o_tab, p_tab, c1, c2 = _dir() + "/ot", _dir() + "/pt", _dir(), _dir()
    _append(spark, o_src, "order_events", [{"record_key": "A", "status": "PENDING", "amount": 5.0}])
    _append(spark, p_src, "payment_events", [{"payment_id": "p1", "order_id": "A", "status": "FAILED"}])
    _run(jobs.latest_table_stream(spark, o_src, "order_events", o_tab, c1, "record_key", ["status", "amount"]))
    _run(jobs.valid_payment_table_stream(spark, p_src, p_tab, c2))
    _append(spark, p_src, "payment_events", [{"payment_id": "p2", "order_id": "A", "status": "SUCCESS"}])
    _run(jobs.valid_payment_table_stream(spark, p_src, p_tab, c2))
    joined = [(r["order_key"], r["order_status"], r["payment_id"], r["payment_status"])
              for r in jobs.read_order_payment_tables(spark, o_tab, p_tab).collect()]
    assert joined == [("A", "PENDING", "p2", "SUCCESS")]


def test_heart_rate_stream_emits_closed_minutes(spark):
    import datetime as dt
    src, out, ckpt = _dir() + "/in", _dir() + "/out", _dir()
    t0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)

    def beat(sec, who="p"):
        t = t0 + dt.timedelta(seconds=sec)
        return {"patient_id": who, "timestamp": t.strftime("%Y-%m-%dT%H:%M:%SZ"), "record_ts": t}

    _append(spark, src, "pulse_events", [beat(1), beat(2), beat(30)])
    _run(jobs.heart_rate_per_minute_stream(spark, src, out, ckpt))
    _append(spark, src, "pulse_events", [beat(80, "q")])
    _run(jobs.heart_rate_per_minute_stream(spark, src, out, ckpt))
    _run(jobs.heart_rate_per_minute_stream(spark, src, out, ckpt))
    rows = [(r["patient_id"], r["heart_rate"]) for r in spark.read.parquet(out).collect()]
    assert rows == [("p", 3)]


def test_asof_stream_corrects_scores_after_late_changes(spark):
    t0 = 1_000_000
    scores_dir, players_dir, table, ckpt = _dir() + "/s", _dir() + "/p", _dir() + "/t", _dir()

    def step(players, scores):
        if players:
            _append(spark, players_dir, "players", players)
        if scores:
            _append(spark, scores_dir, "score_events", scores)
        _run(jobs.score_player_asof_stream(spark, scores_dir, players_dir, table, ckpt))
        return sorted((r["seq"], r["matched"], r["player_name"])
                      for r in read_upsert_table(spark, table, ["seq"], []).collect())

    assert step([{"seq": 1, "record_key": "1", "value": '{"id": 1, "name": "Old"}', "record_ts": at(t0)}],
                [{"seq": 10, "player_id": 1, "product_id": 7, "score": 5.0, "record_ts": at(t0 + 100)},
                 {"seq": 11, "player_id": 2, "product_id": 7, "score": 6.0, "record_ts": at(t0 + 100)}]
                ) == [(10, True, "Old"), (11, False, None)]
    # A rename stamped before the score arrives later, and a score hours late.
    assert step([{"seq": 2, "record_key": "1", "value": '{"id": 1, "name": "New"}', "record_ts": at(t0 + 90)}],
                [{"seq": 12, "player_id": 1, "product_id": 7, "score": 99.0, "record_ts": at(t0 + 10)}]
                ) == [(10, True, "New"), (11, False, None), (12, True, "Old")]
    # A delete between them, and a version older than the one in force.
    assert step([{"seq": 3, "record_key": "1", "value": None, "record_ts": at(t0 + 95)},
                 {"seq": 4, "record_key": "1", "value": '{"id": 1, "name": "Older"}', "record_ts": at(t0 + 5)}],
                []) == [(10, False, None), (11, False, None), (12, True, "Older")]


def test_leaderboard_stream_equals_the_batch_job(spark):
    """Scores and player changes in slices that don't fit together, over several restarts."""
    from pyspark.sql import functions as F
    base = data_dir("sf0.001")
    s_dir, p_dir, scores_table, table, ckpt = _dir() + "/s", _dir() + "/p", _dir() + "/m", _dir() + "/t", _dir()
    scores, players = (list(_slices(spark, t, "sf0.001", 3)) for t in ("score_events", "players"))
    for score, player in zip(scores, reversed(players)):  # player changes come in the wrong order
        score.write.mode("append").parquet(s_dir)
        player.write.mode("append").parquet(p_dir)
        _run(jobs.leaderboard_stream(spark, s_dir, p_dir, base, scores_table, table, ckpt))
    want = leaderboard.leaderboard_top3(spark, base).toPandas()
    got = jobs.read_leaderboard(spark, table).toPandas()
    assert len(want) > 100 and differences(got[list(want.columns)], want) == []
    names = leaderboard.score_player_asof(spark, base).toPandas()
    kept = read_upsert_table(spark, scores_table, ["seq"], []).filter(F.col("matched")).toPandas()
    assert differences(kept[list(names.columns)], names) == []


def test_a_deleted_player_leaves_the_board(spark):
    t0 = 1_000_000
    base = landing(spark, {"products": [{"line_no": 1, "line": '1|{"id": 1, "name": "One"}'}]})
    s_dir, p_dir, scores_table, table, ckpt = _dir() + "/s", _dir() + "/p", _dir() + "/m", _dir() + "/t", _dir()

    def board():
        _run(jobs.leaderboard_stream(spark, s_dir, p_dir, base, scores_table, table, ckpt, k=2))
        return sorted((r["rank"], r["player_name"], r["score"]) for r in jobs.read_leaderboard(spark, table).collect())

    _append(spark, p_dir, "players", [{"record_key": str(i), "value": json.dumps({"id": i, "name": f"P{i}"}),
                                       "record_ts": at(t0)} for i in (1, 2, 3)])
    _append(spark, s_dir, "score_events", [{"player_id": i, "product_id": 1, "score": 10.0 * i, "record_ts": at(t0 + 50)}
                                           for i in (1, 2, 3)])
    assert board() == [(1, "P3", 30.0), (2, "P2", 20.0)]
    _append(spark, p_dir, "players", [{"record_key": "3", "value": None, "record_ts": at(t0 + 9)}])
    assert board() == [(1, "P2", 20.0), (2, "P1", 10.0)]
    _append(spark, p_dir, "players", [{"record_key": i, "value": None, "record_ts": at(t0 + 9)} for i in "12"])
    assert board() == []


def test_records_count_once_whatever_their_age(spark):
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    rows = [{"seq": i, "src_offset": offset, "src_partition": part, "record_key": "k", "record_ts": at(1_000_000 - 900 * i)}
            for i, (part, offset) in enumerate([(0, 0), (0, 1), (0, 32768), (0, 32769), (1, 1), (0, 70000), (1, 0)])]
    for batch in (rows[:3], rows[1:5] + rows[:1], rows, rows[5:] * 2):
        _append(spark, src, "model_records", batch)
        _run(jobs.count_by_key_stream(spark, src, table, ckpt))
    assert [r["count"] for r in read_upsert_table(spark, table, ["record_key"], []).collect()] == [len(rows)]


def _slices(spark, topic, scale, n, partitions=None):
    """A topic's rows in ``n`` slices by arrival, each with copies of the slice before."""
    from pyspark.sql import functions as F
    rows = spark.read.parquet(f"{data_dir(scale)}/{topic}.parquet")
    size = rows.agg(F.max("seq")).first()[0] // n + 1
    for k in range(n):
        own = F.floor(F.col("seq") / size) == k
        yield rows.filter(own | ((F.floor(F.col("seq") / size) == k - 1) & (F.col("seq") % 50 == 0)))


def test_heart_rates_of_a_stream_equal_the_batch_job(spark):
    """Unreadable times, late beats and partitions that lag behind, over several restarts."""
    src, out, ckpt = _dir() + "/in", _dir() + "/out", _dir()
    for rows in _slices(spark, "pulse_events", "sf0.001", 3):
        rows.write.mode("append").parquet(src)
        _run(jobs.heart_rate_per_minute_stream(spark, src, out, ckpt))
    got = read_insert_table(spark, out).toPandas()
    want = vitals.heart_rate_per_minute(spark, data_dir("sf0.001")).toPandas()
    assert len(want) > 50 and differences(got[list(want.columns)], want) == []


def test_payments_hours_late_still_match(spark):
    """The stream gives the batch result with open windows, also for records far out of order."""
    o_dir, p_dir, out, ckpt = _dir() + "/o", _dir() + "/p", _dir() + "/out", _dir()
    orders_, payments_ = (list(_slices(spark, t, "sf0.001", 3)) for t in ("order_events", "payment_events"))
    for o, p in zip(orders_, reversed(payments_)):  # payments come in the wrong order
        o.write.mode("append").parquet(o_dir)
        p.write.mode("append").parquet(p_dir)
        _run(jobs.order_payment_status_stream(spark, o_dir, p_dir, out, ckpt))
    got = jobs.read_order_payment_status(spark, out).toPandas()
    want = orders.order_payment_status_open_windows(spark, data_dir("sf0.001")).toPandas()
    assert len(want) > 100 and differences(got[list(want.columns)], want) == []


def test_status_board_table_equals_a_recount(spark):
    from pyspark.sql import functions as F
    src, table, ckpt = _dir() + "/in", _dir() + "/t", _dir()
    for rows in _slices(spark, "order_events", "sf0.001", 3):
        rows.write.mode("append").parquet(src)
        _run(jobs.order_status_board_stream(spark, src, table, ckpt))
    got = {r["status"]: (r["orders"], float(r["amount"])) for r in read_upsert_table(spark, table, ["status"], []).collect()}
    current = orders.order_latest_status(spark, data_dir("sf0.001")).groupBy(F.coalesce("status", F.lit("UNKNOWN")).alias("s"))
    want = {r["s"]: (r["n"], r["a"]) for r in current.agg(
        F.count(F.lit(1)).alias("n"), F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 6).alias("a")).collect()}
    assert {k: v for k, v in got.items() if v[0]}.keys() == want.keys()
    assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-6 for k, v in want.items())
