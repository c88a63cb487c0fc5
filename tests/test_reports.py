"""Reports over several topics or days, on small made-up rows and by their laws on whole tables."""

import datetime as dt
import json
import tempfile

from compare import data_dir
from eventide.plans import games, leaderboard, monitoring, orders
from eventide.streaming.runners import read_insert_table, read_upsert_table
from topics import at, landing

T0 = 1_000_020  # a full minute, in epoch seconds


def _folder():
    return tempfile.mkdtemp(prefix="eventide-reports-") + "/t"


def test_money_received_is_held_against_current_orders(spark):
    def order(key, amount, customer="c", second=0):
        return {"record_key": key, "amount": amount, "customer_id": customer, "record_ts": at(T0 + second)}

    def payment(pid, key, amount, status="SUCCESS"):
        return {"payment_id": pid, "order_id": key, "amount": amount, "status": status}

    base = landing(spark, {
        "order_events": [order("even", 1.0), order("even", 30.0, second=9), order("less", 10.0), order("more", 5.0, None),
                         order("free", None, ""), order("open", 7.0), order(None, 99.0)],
        "payment_events": [payment("p1", "even", 10.0), payment("p2", "even", 20.0), payment("p3", "less", 9.99),
                           payment("p4", "more", 6.0), payment("p5", "free", None), payment("p6", "gone", 3.0),
                           # The last record of a payment counts: a success withdrawn, one moved to another order.
                           payment("p7", "open", 7.0), payment("p7", "open", 7.0, "FAILED"),
                           payment("p8", "less", 50.0), payment("p8", None, 50.0), payment(None, "open", 7.0)]})
    got = {r["order_key"]: (r["receipts"], r["received"], r["outcome"])
           for r in orders.order_settlement_report(spark, base).collect()}
    assert got == {"even": (2, 30.0, "SETTLED"), "less": (1, 9.99, "UNDERPAID"), "more": (1, 6.0, "OVERPAID"),
                   "free": (1, 0.0, "NO_AMOUNT"), "open": (0, 0.0, "UNPAID"), "gone": (1, 3.0, "NO_ORDER")}
    profiles = {r["customer_id"]: tuple(r)[1:5] for r in orders.customer_360(spark, base).collect()}
    assert profiles == {"c": (3, 47.0, 39.99, 1), "UNKNOWN": (1, 5.0, 6.0, 0), "": (1, 0.0, 0.0, 0)}


def test_late_scores_correct_the_stored_minutes(spark):
    scores = [("a", 5, 0), ("a", 7, 10), ("b", 1, 200), ("a", 100, 20), ("a", None, 30), ("c", 8, 40), ("b", 2, 201)]
    base = landing(spark, {"game_scores": [
        {"record_key": key, "score": score, "record_ts": at(T0 + second)} for key, score, second in scores]})
    got = {r["game_key"]: (r["published_total"], r["late_records"], r["corrected_total"])
           for r in games.game_minute_corrections(spark, base).collect()}
    assert got == {"a": (12, 2, 112), "c": (None, 1, 8)}
    table = _folder()
    totals = lambda: {r["game_key"]: r["total_score"] for r in read_upsert_table(spark, table, games.MINUTE_KEY, []).collect()}
    games.publish_minutes(spark, base, table, 0)
    assert totals() == {"a": 12}
    for _ in range(2):  # a repeated run changes nothing
        games.merge_corrections(spark, base, table, 1)
        assert totals() == {"a": 112, "c": 8}


def test_changes_of_a_board_and_their_laws(spark):
    scores = [10.0, 30.0, 10.0, 20.0, 5.0, 40.0, 10.0, 25.0]
    base = landing(spark, {
        "players": [{"record_key": "1", "value": json.dumps({"id": 1, "name": "P"})}],
        "products": [{"line_no": 1, "line": '1|{"id": 1, "name": "One"}'}],
        "score_events": [{"player_id": 1, "product_id": 1, "score": s, "record_ts": at(5)} for s in scores]})
    changes = sorted((r["seq"], r["rank"], r["out_score"]) for r in leaderboard.leaderboard_changes(spark, base).collect())
    assert changes == [(1, 1, None), (2, 1, None), (4, 2, None), (6, 1, 10.0), (8, 3, 20.0)]
    out = _folder()
    for run in (0, 1, 1):
        leaderboard.write_leaderboard_changes(spark, base, out, run)
    assert sorted(r["seq"] for r in read_insert_table(spark, out).collect()) == [1, 2, 4, 6, 8]

    whole = data_dir("sf0.001")
    rows = leaderboard.leaderboard_changes(spark, whole).collect()
    gone = {r["out_seq"] for r in rows}
    stays = {(r["product_id"], r["score"], r["player_id"]) for r in rows if r["seq"] not in gone}
    top = leaderboard.leaderboard_top3(spark, whole).collect()
    assert len(top) > 100 and stays == {(r["product_id"], r["score"], r["player_id"]) for r in top}


def test_cohorts_keep_days_without_anyone(spark):
    day = 86_400
    seen = [(1, 0), (1, 0), (1, 3), (2, 0), (3, 1), (None, 5)]
    base = landing(spark, {"score_events": [
        {"player_id": player, "record_ts": at(day * d + 5)} for player, d in seen]})
    rows = sorted(tuple(r) for r in leaderboard.player_retention_cohorts(spark, base).collect())
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert rows == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5),
                    (second, 0, 1, 1, 1.0), (second, 1, 1, 0, 0.0), (second, 2, 1, 0, 0.0)]


def test_error_rates_per_topic_and_hour(spark):
    # Made-up records, some of them broken on purpose.
    late = {"record_ts": at(3_600)}
    base = landing(spark, {
        "tweets": [{"value": '{"Id": 1}'}, {"value": "[]"}, {"value": None}, {"value": '{"Id": 2}'}, {"value": "{", **late}],
        "players": [{"record_key": "1", "value": None}, {"record_key": "2", "value": "bad"}],
        "payment_events": [{}, {"payment_id": "p"}, {"payment_id": "p", "order_id": "o"}],
        "sentiment_records": [{"value": None}, {"value": b"\x01"}]})
    got = {(r["topic"], r["hour_start"].minute, r["reason"], r["records"], round(r["share"], 3))
           for r in monitoring.topic_error_rates_hourly(spark, base).filter("hour_start < timestamp_seconds(3600)").collect()}
    assert got == {("tweets", 0, "ok", 2, 0.5), ("tweets", 0, "malformed", 1, 0.25), ("tweets", 0, "null_value", 1, 0.25),
                   ("players", 0, "ok", 1, 0.5), ("players", 0, "malformed", 1, 0.5),
                   ("payment_events", 0, "null_payload", 1, 0.333), ("payment_events", 0, "missing_order_id", 1, 0.333),
                   ("payment_events", 0, "ok", 1, 0.333),
                   ("sentiment_records", 0, "null_value", 1, 0.5), ("sentiment_records", 0, "no_prefix", 1, 0.5)}

    whole = data_dir("sf0.001")
    totals = {r["topic"]: r["n"] for r in monitoring.topic_error_rates_hourly(spark, whole)
              .groupBy("topic").agg({"records": "sum"}).toDF("topic", "n").collect()}
    assert totals == {t: spark.read.parquet(f"{whole}/{t}.parquet").select("seq").distinct().count() for t in totals}


def test_thinning_by_spans_keeps_every_entrant(spark):
    import random
    made = random.Random(4)
    scores = made.sample(range(10_000), 400)
    rows = spark.createDataFrame([(1, i // 50, i, float(s), 7) for i, s in enumerate(scores)],
                                 "product_id long, _span long, seq long, score double, player_id long")
    board, expected = [], []
    for i, score in enumerate(scores):
        board = sorted([*board, score], reverse=True)[:3]
        if score in board:
            expected.append(i)
    spans = leaderboard._entrants(rows, ["product_id", "_span"], 3)
    assert sorted(r["seq"] for r in leaderboard._entrants(spans, ["product_id"], 3).collect()) == expected
