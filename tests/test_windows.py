"""One-minute score windows with 20 s grace, from the log's own test scenarios."""

import datetime as dt


from eventide.plans import games
from topics import at, landing


def _scores(spark, events):
    rows = [{"record_key": key, "game_name": key, "score": score, "record_ts": at(sec)}
            for key, sec, score in events]
    return landing(spark, {"game_scores": rows})


def _totals(spark, base):
    return {r["window_key"]: r["total_score"] for r in games.game_minute_totals(spark, base).collect()}


def test_two_windows(spark):
    base = _scores(spark, [("Mario", 0, 1250), ("Mario", 55, 500), ("Mario", 65, 100)])
    assert _totals(spark, base) == {"Mario@0": 1750, "Mario@60000": 100}


def test_empty_window_gives_no_row_and_fetch_finds_nothing(spark):
    base = _scores(spark, [("Mario", 0, 1250), ("Mario", 55, 500), ("Mario", 125, 100)])
    assert _totals(spark, base) == {"Mario@0": 1750, "Mario@120000": 100}
    fetched = games.game_window_fetch(spark, base, "Mario", at(60), at(119.999)).collect()
    assert fetched == []


def test_two_keys(spark):
    base = _scores(spark, [("Mario", 30, 1000), ("Carts-2", 45, 500)])
    assert _totals(spark, base) == {"Mario@0": 1000, "Carts-2@0": 500}


def test_out_of_order_within_window(spark):
    base = _scores(spark, [("Mario", 50, 100), ("Mario", 10, 200), ("Mario", 30, 300)])
    assert _totals(spark, base) == {"Mario@0": 600}


def test_late_record_within_grace_is_kept(spark):
    base = _scores(spark, [("Mario", 30, 100), ("Other", 70, 1), ("Mario", 40, 50)])
    assert _totals(spark, base)["Mario@0"] == 150


def test_late_record_after_grace_is_dropped_and_reported(spark):
    base = _scores(spark, [("Mario", 30, 100), ("Dummy", 85, 1), ("Mario", 40, 50)])
    assert _totals(spark, base)["Mario@0"] == 100
    late = games.late_game_scores(spark, base).collect()
    assert [(r["seq"], r["game_key"]) for r in late] == [(3, "Mario")]


def test_late_by_exactly_the_grace_is_dropped(spark):
    base = _scores(spark, [("Mario", 30, 100), ("Dummy", 80, 1), ("Mario", 40, 50)])
    assert _totals(spark, base)["Mario@0"] == 100


def test_final_results_only_after_window_closes(spark):
    before = _scores(spark, [("Mario", 30, 100)])
    assert games.game_minute_final(spark, before).collect() == []
    after = _scores(spark, [("Mario", 30, 100), ("Other", 85, 1)])
    final = games.game_minute_final(spark, after).collect()
    assert [(r["window_key"], r["total_score"]) for r in final] == [("Mario@0", 100)]


def test_updates_stream_ends_in_the_window_total(spark):
    base = _scores(spark, [("Mario", 0, 1250), ("Mario", 55, 500), ("Mario", 65, 100)])
    updates = sorted((r["seq"], r["running_total"])
                     for r in games.game_minute_updates(spark, base).collect())
    assert updates == [(1, 1250), (2, 1750), (3, 100)]


def test_null_score_counts_zero_and_null_key_is_dropped(spark):
    base = _scores(spark, [("Mario", 0, None), (None, 10, 5), ("Mario", 20, 7)])
    assert _totals(spark, base) == {"Mario@0": 7}


def test_sliding_window_includes_both_ends(spark):
    base = _scores(spark, [("G", 0, 1), ("G", 60, 2), ("G", 61, 4), ("H", 30, 8)])
    rows = {r["seq"]: (r["events"], r["total_score"])
            for r in games.game_score_sliding(spark, base).collect()}
    assert rows == {1: (2, 3), 2: (2, 6), 3: (1, 4), 4: (1, 8)}


def test_lifetime_totals_from_start(spark):
    base = _scores(spark, [("G", 0, 1), ("G", 100, 2), ("H", 200, None)])
    rows = {r["game_key"]: (r["events"], r["total_score"])
            for r in games.lifetime_game_totals(spark, base, at(50)).collect()}
    assert rows == {"G": (1, 2), "H": (1, 0)}


def test_debounce_emits_latest_total_after_hold(spark):
    # Hold of 300 s: updates at 0 and 100 are held together, the one at 400 opens a
    # new buffer that closes only when stream time reaches 700.
    base = _scores(spark, [("G", 0, 1), ("G", 100, 2), ("G", 400, 4), ("X", 800, 1)])
    rows = sorted((r["game_key"], r["buffer_start"], r["updates"], r["total_score"])
                  for r in games.game_total_debounce(spark, base).collect())
    assert rows == [("G", at(0).replace(tzinfo=None), 2, 3),
                    ("G", at(400).replace(tzinfo=None), 1, 7)]


def test_hopping_windows_count_each_beat_five_times(spark):
    from eventide.operators.windows import hopping_counts
    df = spark.createDataFrame([("p", at(125))], "patient_id string, t timestamp")
    rows = hopping_counts(df, ["patient_id"], "t", "5 minutes", "1 minute").collect()
    assert len(rows) == 5 and all(r["beats"] == 1 for r in rows)
    starts = sorted(r["window_start"] for r in rows)
    assert starts[0] == dt.datetime(1969, 12, 31, 23, 58)


def test_debounce_closes_buffers_across_log_partitions(spark):
    # The second update comes from another partition; it closes the first buffer, and its own
    # stays open because the first partition never gets past its end.
    base = landing(spark, {"game_scores": [
        {"record_key": "G", "record_ts": at(0), "score": 1, "src_partition": 0},
        {"record_key": "G", "record_ts": at(1000), "score": 2, "src_partition": 1}]})
    rows = [(r["updates"], r["total_score"]) for r in games.game_total_debounce(spark, base).collect()]
    assert rows == [(1, 1)]
