"""Whole-table checks of the jobs without reference SQL: laws, round trips, brute force."""

import json

import duckdb
import pandas as pd
import pytest

from compare import data_dir
from eventide.plans import games, generic, ingest, leaderboard


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_export_parses_back(spark, scale):
    base = data_dir(scale)
    top = leaderboard.leaderboard_top3(spark, base).collect()
    exported = {r["record_key"]: json.loads(r["value"])
                for r in leaderboard.leaderboard_json_export(spark, base).collect()}
    by_product = {}
    for r in sorted(top, key=lambda r: (r["product_id"], r["rank"])):
        entry = {k: v for k, v in r.asDict().items() if k != "rank" and v is not None}
        by_product.setdefault(str(r["product_id"]), []).append(entry)
    assert exported == by_product


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_bytes_law(spark, scale):
    rows = ingest.score_key_bytes(spark, data_dir(scale)).collect()
    for r in rows:
        if r["key_bytes"] is None:
            assert r["player_id_back"] is None
        else:
            assert len(r["key_bytes"]) == 8
            assert int.from_bytes(r["key_bytes"], "big", signed=True) == r["player_id_back"]


def _debounce_brute_force(base: str, hold_seconds: int = 300) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    df = con.execute(f"""
        SELECT DISTINCT ON (seq) seq, src_partition, record_key, coalesce(score, 0) AS score,
               epoch_us(record_ts) AS us
        FROM read_parquet('{base}/game_scores.parquet') ORDER BY seq""").df()
    stream_time, final = {}, {}
    rows = []
    for r in df.itertuples(index=False):
        st = max(stream_time.get(r.src_partition, r.us), r.us)
        stream_time[r.src_partition] = st
        rows.append((r.seq, r.src_partition, r.record_key, int(r.score), r.us, st))
    hold = hold_seconds * 1_000_000
    totals, open_, out, held = {}, {}, [], {}
    for seq, part, key, score, us, st in rows:
        if key is None or (isinstance(key, float) and pd.isna(key)):
            continue
        totals[key] = totals.get(key, 0) + score
        held.setdefault(key, set()).add(part)
        cur = open_.get(key)
        if cur and st < cur[0] + hold:
            cur[1] += 1
            cur[2] = totals[key]
            continue
        if cur:
            out.append((key, cur[0], cur[1], cur[2]))
        open_[key] = [us, 1, totals[key]]
    for key, cur in open_.items():
        if cur[0] + hold <= min(stream_time[part] for part in held[key]):
            out.append((key, cur[0], cur[1], cur[2]))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_debounce_matches_a_sequential_replay(spark, scale):
    base = data_dir(scale)
    got = sorted((r["game_key"], pd.Timestamp(r["buffer_start"]).value // 1000, r["updates"], r["total_score"])
                 for r in games.game_total_debounce(spark, base).collect())
    assert got == _debounce_brute_force(base)


def test_ordered_fold_matches_python(spark):
    base = data_dir("odd")
    got = {r["record_key"]: json.loads(r["result"]) for r in generic.ordered_fold_per_key(spark, base).collect()}
    df = duckdb.connect().execute(f"""
        SELECT DISTINCT ON (seq) seq, record_key, name, int_field, my_enum_field
        FROM read_parquet('{base}/model_records.parquet') WHERE record_key IS NOT NULL ORDER BY seq""").df()
    expected = {}
    for r in df.itertuples(index=False):
        acc = expected.setdefault(r.record_key, {"records": 0, "int_total": 0, "first_name": None,
                                                  "last_name": None, "enum_counts": {}})
        acc["records"] += 1
        acc["int_total"] += 0 if pd.isna(r.int_field) else int(r.int_field)
        name = None if r.name is None or (isinstance(r.name, float) and pd.isna(r.name)) else r.name
        if acc["records"] == 1:
            acc["first_name"] = name
        acc["last_name"] = name
        enum = r.my_enum_field if isinstance(r.my_enum_field, str) else "NONE"
        acc["enum_counts"][enum] = acc["enum_counts"].get(enum, 0) + 1
    assert got == expected
