"""Output folders: branches, routes, dead letters and decoded posts."""

import json
import os
import tempfile

from eventide.plans import generic
from topics import landing


def test_branches_and_routes_get_their_own_folders(spark):
    base = landing(spark, {"model_records": [
        {"record_key": "USA", "name": "Ann"}, {"record_key": None, "name": "bob"},
        {"record_key": " ", "name": "@x"}]})
    out = tempfile.mkdtemp(prefix="eventide-out-")
    generic.write_branches(spark, base, f"{out}/branches")
    assert sorted(d for d in os.listdir(f"{out}/branches") if d.startswith("branch=")) == [
        "branch=default", "branch=lowercase", "branch=uppercase"]
    generic.write_routes(spark, base, f"{out}/routes")
    assert sorted(d for d in os.listdir(f"{out}/routes") if d.startswith("topic=")) == [
        "topic=USA", "topic=unknown-country"]
    generic.write_kept(spark, base, f"{out}/kept")
    assert spark.read.parquet(f"{out}/kept").count() == 0


def test_quarantine_counts_and_window_table(spark):
    from eventide.plans import games, leaderboard, orders
    from topics import at
    base = landing(spark, {
        "payment_events": [{"payment_id": "p", "order_id": "A"}, {"payment_id": "q"}, {}],
        "game_scores": [{"record_key": "G", "score": 5, "record_ts": at(10)},
                        {"record_key": "G", "score": 7, "record_ts": at(70)},
                        {"record_key": "H", "score": 1, "record_ts": at(200)}],
        "players": [{"record_key": "1", "value": '{"id": 1}'}, {"record_key": "2", "value": None},
                    {"record_key": "3", "value": "oops"}],
    })
    out = tempfile.mkdtemp(prefix="eventide-out-")
    counts = orders.write_payment_quarantine(spark, base, f"{out}/valid", f"{out}/dead")
    assert counts == {None: 1, "missing_order_id": 1, "null_payload": 1}
    games.write_window_table(spark, base, f"{out}/windows")
    fetched = games.fetch_windows(spark, f"{out}/windows", "G", at(0), at(60)).collect()
    assert sorted(r["total_score"] for r in fetched) == [5, 7]
    metrics = leaderboard.decode_players_counted(spark, base, f"{out}/players")
    assert metrics == {"decode_errors": 1, "tombstones": 1, "records": 3}
