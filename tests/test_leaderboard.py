"""Leaderboard: as-of player names, product lookup, top three distinct scores."""

import json

from eventide.plans import leaderboard
from topics import at, landing

PLAYERS = ["Elyse", "Mitch", "Isabelle", "Sammy"]


def _players(extra=()):
    rows = [{"record_key": str(i), "value": json.dumps({"id": i, "name": n}), "record_ts": at(0)}
            for i, n in enumerate(PLAYERS, start=1)]
    return rows + list(extra)


PRODUCTS = [{"line_no": 1, "line": '1|{"id": 1, "name": "Super Smash Bros"}'},
            {"line_no": 2, "line": '6|{"id": 6, "name": "Mario Kart"}'}]


def _scores(rows):
    return [{"player_id": p, "product_id": prod, "score": s, "record_ts": at(t)}
            for p, prod, s, t in rows]


def test_sample_leaderboard(spark):
    scores = _scores([(1, 1, 1000.0, 10), (2, 1, 2000.0, 11), (3, 1, 4000.0, 12), (4, 1, 500.0, 13),
                      (1, 6, 800.0, 14), (2, 6, 2500.0, 15), (3, 6, 9000.0, 16), (4, 6, 1200.0, 17)])
    base = landing(spark, {"players": _players(), "products": PRODUCTS, "score_events": scores})
    top = sorted((r["product_id"], r["rank"], r["player_name"], r["score"], r["game_name"])
                 for r in leaderboard.leaderboard_top3(spark, base).collect())
    assert top == [(1, 1, "Isabelle", 4000.0, "Super Smash Bros"), (1, 2, "Mitch", 2000.0, "Super Smash Bros"),
                   (1, 3, "Elyse", 1000.0, "Super Smash Bros"), (6, 1, "Isabelle", 9000.0, "Mario Kart"),
                   (6, 2, "Mitch", 2500.0, "Mario Kart"), (6, 3, "Sammy", 1200.0, "Mario Kart")]
    assert leaderboard.leaderboard_key_count(spark, base).collect()[0]["key_count"] == 2
    assert [r["rank"] for r in leaderboard.leaderboard_lookup(spark, base, 6).collect()] != []
    assert leaderboard.leaderboard_lookup(spark, base, 99999).collect() == []
    counts = {r["record_key"]: r["player_count"] for r in leaderboard.player_count_by_key(spark, base).collect()}
    assert counts == {"1": 1, "2": 1, "3": 1, "4": 1}


def test_tied_scores_keep_first_arrival_and_one_player_can_hold_two_places(spark):
    scores = _scores([(1, 1, 500.0, 10), (2, 1, 500.0, 11), (1, 1, 400.0, 12), (3, 1, 300.0, 13),
                      (4, 1, 200.0, 14)])
    base = landing(spark, {"players": _players(), "products": PRODUCTS, "score_events": scores})
    top = sorted((r["rank"], r["player_id"], r["score"])
                 for r in leaderboard.leaderboard_top3(spark, base).collect())
    assert top == [(1, 1, 500.0), (2, 1, 400.0), (3, 3, 300.0)]


def test_asof_join_sees_the_table_as_it_was(spark):
    rename = {"seq": 10, "record_key": "1", "value": json.dumps({"id": 1, "name": "Ely"}), "record_ts": at(100)}
    delete = {"seq": 11, "record_key": "2", "value": None, "record_ts": at(100)}
    scores = [{"seq": 20 + i, **s} for i, s in enumerate(_scores(
        [(1, 1, 10.0, 50), (1, 1, 20.0, 100), (2, 1, 30.0, 99), (2, 1, 40.0, 150), (9, 1, 50.0, 60)]))]
    base = landing(spark, {"players": _players([rename, delete]), "products": PRODUCTS,
                           "score_events": scores})
    inner = {r["seq"]: r["player_name"] for r in leaderboard.score_player_asof(spark, base).collect()}
    # At equal time the table change counts first; a delete or an unknown player drops the score.
    assert inner == {20: "Elyse", 21: "Ely", 22: "Mitch"}
    left = {r["seq"]: (r["matched"], r["player_name"])
            for r in leaderboard.score_player_asof_left(spark, base).collect()}
    assert left[23] == (False, None) and left[24] == (False, None) and left[21] == (True, "Ely")
    history = sorted((r["record_key"], r["name"], r["valid_to"] is None)
                     for r in leaderboard.player_profile_history(spark, base).collect())
    assert ("1", "Elyse", False) in history and ("1", "Ely", True) in history
    assert ("2", "Mitch", False) in history
    counts = {r["record_key"]: r["player_count"] for r in leaderboard.player_count_by_key(spark, base).collect()}
    assert counts["2"] == 0 and counts["1"] == 1
    latest = {r["record_key"]: r["name"] for r in leaderboard.player_latest(spark, base).collect()}
    assert "2" not in latest and latest["1"] == "Ely"


def test_player_decoding_marks_tombstones_and_errors(spark):
    # Made-up payloads covering the decoder's cases.
    values = ['{"id": 7, "name": "A"}', '{"name": " B ", "id": "8", "x": 1}', '{"id": 9',
              '[]', '"text"', None, '{"id": 1.5}', '{}']
    base = landing(spark, {"players": [{"record_key": str(i), "value": v} for i, v in enumerate(values)]})
    rows = {r["seq"]: (r["is_tombstone"], r["decode_error"], r["id"], r["name"])
            for r in leaderboard.players_decode(spark, base).collect()}
    assert rows == {1: (False, False, 7, "A"), 2: (False, False, 8, " B "), 3: (False, True, None, None),
                    4: (False, True, None, None), 5: (False, True, None, None),
                    6: (True, False, None, None), 7: (False, False, None, None),
                    8: (False, False, None, None)}


def test_product_catalog_rules(spark):
    lines = ['10|{"id": 10, "name": "A"}', '11|{"id": 11, "name": "B"}', '10|{"id": 10, "name": "A2"}',
             '11|', '12 |{"id": 12, "name": "C"}', '{"id": 13, "name": "no key"}', '',
             '14|{"id": 14', '15|not json', '11|{"id": 11, "name": "B"}']
    base = landing(spark, {"products": [{"line_no": i, "line": l} for i, l in enumerate(lines, 1)]})
    rows = {r["product_key"]: (r["product_id"], r["name"], r["line_no"])
            for r in leaderboard.product_catalog(spark, base).collect()}
    assert rows == {"10": (10, "A2", 3), "11": (11, "B", 10), "12 ": (12, "C", 5)}


def test_json_export_parses_back_to_the_leaderboard(spark):
    scores = _scores([(1, 1, 1000.0, 10), (2, 1, 2000.0, 11), (3, 6, 9000.0, 16)])
    players = _players([{"seq": 9, "record_key": "2", "value": json.dumps({"id": 2}), "record_ts": at(1)}])
    base = landing(spark, {"players": players, "products": PRODUCTS, "score_events": scores})
    top = leaderboard.leaderboard_top3(spark, base).collect()
    exported = {r["record_key"]: json.loads(r["value"])
                for r in leaderboard.leaderboard_json_export(spark, base).collect()}
    for product in {r["product_id"] for r in top}:
        rows = sorted((r for r in top if r["product_id"] == product), key=lambda r: r["rank"])
        expected = [{k: v for k, v in r.asDict().items() if k != "rank" and v is not None} for r in rows]
        assert exported[str(product)] == expected
    assert "player_name" not in exported["1"][0]


def test_sessions_split_above_the_gap(spark):
    minutes = [1, 3, 12, 14, 16, 21]
    scores = _scores([(1, 1, 1.0, 36000 + 60 * m) for m in minutes])
    base = landing(spark, {"score_events": scores})
    rows = sorted((r["session_start"].minute, r["session_end"].minute, r["events"])
                  for r in leaderboard.player_sessions(spark, base).collect())
    # 16 -> 21 is exactly five minutes, so it stays in the session.
    assert rows == [(1, 3, 2), (12, 21, 4)]
