"""Hard negatives against brute force over small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.hard_negatives import mine, scan

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_hand(rows, anchors, positives, negatives, percent):
    """All products of all pairs, in plain Python."""
    kept = {}
    for own, vector, label in rows:
        if None in (own, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        kept[own] = min(kept.get(own, (label, whole)), (label, whole))
    out = set()
    for anchor in anchors & set(kept):
        label, vector = kept[anchor]
        score = {k: sum(a * b for a, b in zip(v[1], vector)) for k, v in kept.items()}
        order = sorted(kept, key=lambda k: (-score[k], k))
        for p in [k for k in order if kept[k][0] == label and k != anchor][:positives]:
            fit = [k for k in order if kept[k][0] != label
                   and percent[0] * score[p] <= 100 * score[k] <= percent[1] * score[p]]
            out |= {(anchor, p, rank, k, score[p], score[k]) for rank, k in enumerate(fit[:negatives], 1)}
    return out


def found(df):
    return [tuple(r) for r in df.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                        "negative_score").collect()]


@pytest.mark.parametrize("scale", [1.0, 60_000.0])
def test_equals_all_products(spark, scale):
    made = np.random.default_rng(1)
    centres = made.normal(size=(4, 12))
    rows = [(i, (scale * (centres[i % 4] + made.normal(size=12)) / 8).tolist(), i % 4 if i % 5 else i % 3)
            for i in range(400)]
    rows += [(1000 + i, rows[7][1], 3) for i in range(60)]  # many ties
    got = found(mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0))
    want = by_hand(rows, set(range(0, 2000, 10)), 5, 10, (30, 90))
    assert len(got) == len(want) and set(got) == want and len(got) > 500


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.25], 1), (2, [0.5, 0.25], 2), (2, [0.5, 0.25], 2), (2, [0.9, 0.9], 3),
            (3, None, 2), (4, [None, 1.0], 2), (5, [math.nan, 1.0], 2), (6, [math.inf, 0.0], 2),
            (7, [0.4], 2), (8, [], 2), (9, [0.6, 0.1], None), (None, [0.5, 0.5], 2), (10, [1e9, 0.0], 2)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"vector": F.lit(1), "own": F.lit("x"), "rank": F.lit(2)})
    want = by_hand([r for r in rows if r[0] != 10], {0, 1}, 5, 10, (30, 90))
    got = found(mine(df, F.col("vec_id") < 2))
    assert set(got) == want and len(got) == len(want) and {r[3] for r in got} == {2, 7}


def test_empty_table_and_no_anchor(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], SCHEMA)
    assert mine(one, F.col("vec_id") == 0).count() == 0
    assert mine(one, F.col("vec_id") == 1).count() == 0


def test_scan_keeps_every_row_of_the_window_and_drops_others():
    made = np.random.default_rng(2)
    columns = made.integers(-90, 90, (64, 3000)).astype(float)
    anchor = made.integers(-90, 90, 64).astype(float) * np.linspace(0, 1, 64) ** 4
    product = anchor @ columns
    low, high = np.array([0.0]), np.array([np.percentile(product, 90)])
    rows, scores = scan(anchor, columns, (columns.min(axis=1), columns.max(axis=1)), np.arange(3000), low, high, 10)
    inside = np.flatnonzero((product >= low) & (product <= high))
    first = inside[np.argsort(-product[inside])][:10]
    assert set(first) <= set(rows) and np.allclose(scores, product[rows]) and len(rows) < 300
