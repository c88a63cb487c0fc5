"""Operators checked against brute-force Python on random inputs with ties and nulls.

Bucket sizes are tiny so that every split path (several buckets per group,
groups spanning buckets, empty buckets) is exercised.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.debounce import debounce_buffers
from eventide.operators.fold import Fold, fold_per_key
from eventide.operators.joins import asof_join, range_join
from eventide.operators.running import RunningAgg, running_aggregates, with_stream_time
from eventide.operators.tables import signed_changes, with_neighbour
from eventide.operators.topk import top_k_distinct
from eventide.operators.windows import forward_range_aggregates

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def ts(sec):
    return T0 + dt.timedelta(seconds=sec)


def naive(t):
    return t.replace(tzinfo=None) if t is not None else None


def test_running_aggregates_match_python(spark):
    rnd = random.Random(1)
    rows = [(seq, rnd.choice("abc"), rnd.choice([None, 1.0, 2.5, -3.0]), rnd.randint(0, 9))
            for seq in rnd.sample(range(1, 500), 120)]
    df = spark.createDataFrame(rows, "seq long, g string, x double, y int")
    out = running_aggregates(df, ["g"], "seq", [
        RunningAgg("s", "sum", F.col("x")), RunningAgg("n", "count", F.col("x")),
        RunningAgg("m", "max", F.col("y")), RunningAgg("f", "first", F.col("x")),
        RunningAgg("prev_max", "max", F.col("y"), inclusive=False)], bucket_rows=7)
    got = {r["seq"]: (r["s"], r["n"], r["m"], r["f"], r["prev_max"]) for r in out.collect()}
    for seq, g, _, _ in rows:
        before = sorted((r for r in rows if r[1] == g and r[0] <= seq), key=lambda r: r[0])
        xs = [r[2] for r in before if r[2] is not None]
        prior = [r[3] for r in before[:-1]]
        expected = (sum(xs) if xs else None, len(xs), max(r[3] for r in before), before[0][2],
                    max(prior) if prior else None)
        assert got[seq] == expected


def test_stream_time_per_partition(spark):
    rnd = random.Random(2)
    rows, offsets = [], {0: 0, 1: 0}
    for seq in range(1, 80):
        p = rnd.choice([0, 1])
        rows.append((seq, p, offsets[p], ts(rnd.randint(0, 300))))
        offsets[p] += 1
    df = spark.createDataFrame(rows, "seq long, src_partition int, src_offset long, t timestamp")
    out = with_stream_time(df, "t", before_out="before", bucket_rows=3)
    got = {r["seq"]: (r["stream_time"], r["before"]) for r in out.collect()}
    for seq, p, _, _ in rows:
        seen = [r[3] for r in rows if r[1] == p and r[0] <= seq]
        earlier = seen[:-1]
        assert got[seq] == (naive(max(seen)), naive(max(earlier)) if earlier else None)


def test_neighbour_lookup(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["k", "l", None]), ts(rnd.randint(0, 100))) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, k string, t timestamp")
    for direction in ("next", "prev"):
        out = with_neighbour(df, ["k"], "t", "seq", [], prefix="n_", direction=direction, bucket_seconds=7)
        got = {r["seq"]: r["n_seq"] for r in out.collect()}
        for seq, k, t in rows:
            same = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0]))
            i = same.index((seq, k, t))
            j = i + 1 if direction == "next" else i - 1
            assert got[seq] == (same[j][0] if 0 <= j < len(same) else None)


def test_range_join_inner_and_left(spark):
    rnd = random.Random(4)
    points = [(i, rnd.choice("ab"), ts(rnd.randint(0, 600))) for i in range(50)]
    ranges = []
    for j in range(30):
        lo = rnd.randint(-50, 600)
        hi = lo + rnd.randint(0, 90)
        ranges.append((j, rnd.choice("abc"), ts(lo) if rnd.random() > 0.1 else None, ts(hi)))
    pdf = spark.createDataFrame(points, "pid long, pk string, pt timestamp")
    rdf = spark.createDataFrame(ranges, "rid long, rk string, lo timestamp, hi timestamp")
    for how in ("inner", "left"):
        out = range_join(pdf, rdf, [("pk", "rk")], "pt", "lo", "hi", bucket_seconds=20, how=how,
                         hi_inclusive=False)
        got = sorted((r["pid"], r["rid"]) for r in out.collect())
        expected = []
        for pid, pk, pt in points:
            hits = [rid for rid, rk, lo, hi in ranges if rk == pk and (lo is None or lo <= pt) and pt < hi]
            expected += [(pid, rid) for rid in hits]
            if how == "left" and not hits:
                expected.append((pid, None))
        assert got == sorted(expected, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_asof_join_matches_latest_change(spark):
    rnd = random.Random(5)
    changes = [(100 + i, rnd.choice("xy"), ts(rnd.randint(0, 50) * 10), f"v{i}") for i in range(25)]
    events = [(i, rnd.choice("xyz"), ts(rnd.randint(0, 50) * 10)) for i in range(60)]
    cdf = spark.createDataFrame(changes, "cseq long, ck string, ct timestamp, v string")
    edf = spark.createDataFrame(events, "eseq long, ek string, et timestamp")
    out = asof_join(edf, cdf, [("ek", "ck")], "et", "ct", "cseq", how="left", bucket_seconds=60)
    got = {r["eseq"]: r["v"] for r in out.collect()}
    for eseq, ek, et in events:
        cands = [c for c in changes if c[1] == ek and c[2] <= et]
        best = max(cands, key=lambda c: (c[2], c[0]))[3] if cands else None
        assert got[eseq] == best


def test_asof_join_looks_back_and_ignores_copies_and_null_keys(spark):
    rnd = random.Random(6)
    changes = [(100 + i, rnd.choice(["x", "y", None]), ts(rnd.randint(0, 50) * 10), f"v{i}") for i in range(25)]
    events = [(i, rnd.choice(["x", "y", "z", None]), ts(rnd.randint(0, 50) * 10)) for i in range(60)]
    cdf = spark.createDataFrame(changes + changes[:5], "cseq long, ck string, ct timestamp, v string")
    edf = spark.createDataFrame(events + events[:9], "eseq long, ek string, et timestamp")
    out = asof_join(edf, cdf, [("ek", "ck")], "et", "ct", "cseq", how="left", bucket_seconds=60,
                    backward=True, collapse_copies=True).collect()
    assert len(out) == len(events)
    got = {r["eseq"]: r["v"] for r in out}
    for eseq, ek, et in events:
        later = [c for c in changes if c[1] is not None and c[1] == ek and c[2] > et]
        assert got[eseq] == (min(later, key=lambda c: (c[2], c[0]))[3] if later else None)


def test_signed_changes_move_rows_between_groups(spark):
    changes = [(1, "a", "open", 5), (2, "b", "open", None), (3, "a", "paid", 7), (4, "b", "open", 2),
               (5, "a", None, 9), (6, "a", "open", 1), (7, None, "open", 100)]
    df = spark.createDataFrame(changes + changes[2:4], "seq long, k string, g string, v long")
    out = signed_changes(df, "k", "seq", "g", ["v"], collapse_copies=True)
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "open", 1, 5), (2, "open", 1, 0), (3, "open", -1, -5), (3, "paid", 1, 7), (4, "open", 0, 2),
        (5, "paid", -1, -7), (6, "open", 1, 1)]


def test_top_k_distinct_keeps_first_arrival(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice("pq"), float(rnd.randint(0, 6) * 10), f"w{i}") for i in range(80)]
    df = spark.createDataFrame(rows, "seq long, g string, s double, who string")
    got = sorted((r["g"], r["rank"], r["s"], r["seq"])
                 for r in top_k_distinct(df, ["g"], "s", "seq", ["who"], k=3).collect())
    expected = []
    for g in "pq":
        firsts = {}
        for seq, gg, s, _ in sorted(rows):
            if gg == g and s not in firsts:
                firsts[s] = seq
        for rank, s in enumerate(sorted(firsts, reverse=True)[:3], start=1):
            expected.append((g, rank, s, firsts[s]))
    assert got == sorted(expected)


def test_forward_range_aggregates(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice("gh"), ts(rnd.randint(0, 400)), rnd.randint(1, 9)) for i in range(70)]
    df = spark.createDataFrame(rows, "seq long, k string, t timestamp, v long")
    out = forward_range_aggregates(df, ["k"], "t", 60, {"n": ("count", F.lit(1)), "s": ("sum", F.col("v"))})
    got = {r["seq"]: (r["n"], r["s"]) for r in out.collect()}
    for seq, k, t, _ in rows:
        inside = [r for r in rows if r[1] == k and t <= r[2] <= t + dt.timedelta(seconds=60)]
        assert got[seq] == (len(inside), sum(r[3] for r in inside))


def test_chunked_fold_equals_sequential_fold(spark):
    rows = [(i, "k" if i % 3 else "j", i * 2) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    fold = Fold(lambda: {"n": 0, "s": 0, "first": None, "last": None},
                lambda k, r, a: {"n": a["n"] + 1, "s": a["s"] + r["v"],
                                 "first": a["first"] if a["n"] else r["v"], "last": r["v"]},
                lambda a, b: {"n": a["n"] + b["n"], "s": a["s"] + b["s"],
                              "first": a["first"], "last": b["last"]})
    chunked = {r["key"]: r["acc"] for r in fold_per_key(df, "key", "seq", ["v"], fold, chunk_rows=4).collect()}
    plain = Fold(fold.initializer, fold.aggregator)
    whole = {r["key"]: r["acc"] for r in fold_per_key(df, "key", "seq", ["v"], plain).collect()}
    assert chunked == whole
    import json
    assert json.loads(whole["k"])["first"] == 2 and json.loads(whole["j"])["first"] == 6


def _debounced(rows, hold):
    """Buffers of (seq, key, time, stream time, total), replayed one after another."""
    done, open_ = [], {}
    for seq, k, t, st, total in rows:
        cur = open_.get(k)
        if cur and st < cur[1] + hold:
            cur[2:] = cur[2] + 1, total
            continue
        open_[k] = [k, t, 1, total]
        done.append(open_[k])
    return sorted(map(tuple, done))


@pytest.mark.parametrize("block_rows", [1, 7, 1 << 16])
def test_debounce_equals_a_sequential_replay_in_any_blocks(spark, block_rows):
    """Stream times of two log partitions that drift apart; the key "a" never pauses."""
    rnd = random.Random(8)
    rows, st, total, position = [], [0, 0], {}, {}
    for seq in range(1, 700):
        part, k = rnd.randrange(2), rnd.choice("aaab")
        t = 1_000_000 + seq * 20 + rnd.randint(-200, 60) - 400 * part
        st[part] = max(st[part], t)
        total[k], position[k] = total.get(k, 0) + seq, position.get(k, 0) + 1
        rows.append((seq, k, t, st[part], total[k], position[k]))
    df = spark.createDataFrame([(s, k, ts(t), ts(m), v, p, ts(st[0])) for s, k, t, m, v, p in rows],
                               "seq long, k string, t timestamp, st timestamp, v long, p long, ft timestamp")
    out = debounce_buffers(df, "k", "seq", "t", "st", "v", "ft", "p", 300, block_rows=block_rows)
    got = sorted((r["key"], r["start"], r["updates"], r["total"]) for r in out.withColumn(
        "start", F.unix_seconds("buffer_start")).collect())
    base = int(spark.createDataFrame([(ts(0),)], "t timestamp").select(F.unix_seconds("t")).first()[0])
    want = [(k, t + base, n, v) for k, t, n, v in _debounced([r[:5] for r in rows], 300)]
    assert got == want and len(want) > 40


def test_running_aggregates_collapse_copies(spark):
    rnd = random.Random(9)
    rows = [(seq, rnd.choice("ab"), float(rnd.randint(0, 5)), rnd.randint(0, 3)) for seq in range(1, 60)]
    with_copies = rows + [r for r in rows if r[0] % 7 == 0]
    df = spark.createDataFrame(with_copies, "seq long, g string, x double, src_partition int")
    out = running_aggregates(df, ["g"], "seq", [
        RunningAgg("s", "sum", F.col("x")), RunningAgg("m", "max", F.col("x"))],
        bucket_rows=5, collapse_copies=True)
    got = sorted((r["seq"], r["s"], r["m"]) for r in out.collect())
    assert len(got) == len(rows)
    for (seq, s, m), row in zip(got, sorted(rows)):
        before = [r[2] for r in rows if r[1] == row[1] and r[0] <= seq]
        assert (seq, s, m) == (row[0], sum(before), max(before))
    times = with_stream_time(
        spark.createDataFrame([(r[0], r[3], r[0], ts(r[2] * 10)) for r in with_copies],
                              "seq long, src_partition int, src_offset long, t timestamp"),
        "t", bucket_rows=4, collapse_copies=True)
    assert times.count() == len(rows)


def test_joins_across_buckets_of_other_widths(spark):
    rnd = random.Random(10)
    changes = [(100 + i, rnd.choice("xy"), ts(rnd.randint(0, 500) * 10), f"v{i}") for i in range(40)]
    events = [(i, rnd.choice("xyz"), ts(rnd.randint(0, 500) * 10)) for i in range(80)]
    cdf = spark.createDataFrame(changes, "cseq long, ck string, ct timestamp, v string")
    edf = spark.createDataFrame(events, "eseq long, ek string, et timestamp")
    out = asof_join(edf, cdf, [("ek", "ck")], "et", "ct", "cseq", how="left", bucket_seconds=900)
    got = {r["eseq"]: r["v"] for r in out.collect()}
    for eseq, ek, et in events:
        cands = [c for c in changes if c[1] == ek and c[2] <= et]
        assert got[eseq] == (max(cands, key=lambda c: (c[2], c[0]))[3] if cands else None)
    ranges = spark.createDataFrame([(1, "x", None, ts(10)), (2, "x", ts(3000), None)],
                                   "rid long, rk string, lo timestamp, hi timestamp")
    pts = spark.createDataFrame([(i, "x", ts(i * 100)) for i in range(60)], "pid long, pk string, pt timestamp")
    joined = range_join(pts, ranges, [("pk", "rk")], "pt", "lo", "hi", bucket_seconds=1, max_copies=3)
    assert sorted((r["pid"], r["rid"]) for r in joined.collect()) == (
        [(0, 1)] + [(i, 2) for i in range(30, 60)])
