"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from eventide.plans import leaderboard, vitals


def test_distinct_players_within_five_percent(spark):
    base = data_dir("sf0.01")
    est = {r["product_id"]: r["distinct_players"]
           for r in leaderboard.approx_distinct_players_per_product(spark, base).collect()}
    scores = spark.read.parquet(f"{base}/score_events.parquet")
    exact = {r["product_id"]: r["n"] for r in scores.filter("player_id IS NOT NULL AND product_id IS NOT NULL")
             .groupBy("product_id").agg(F.count_distinct("player_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for product, n in exact.items():
        assert abs(est[product] - n) <= 0.05 * n


def test_heart_rate_percentiles_within_two_percent(spark):
    base = data_dir("sf0.01")
    minutes = vitals.heart_rate_per_minute(spark, base).collect()
    est = {r["patient_id"]: r for r in vitals.approx_heart_rate_percentiles(spark, base).collect()}
    by_patient = {}
    for r in minutes:
        by_patient.setdefault(r["patient_id"], []).append(r["heart_rate"])
    for patient, rates in by_patient.items():
        rates.sort()
        assert est[patient]["windows"] == len(rates)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = rates[max(0, math.ceil(q * len(rates)) - 1)]
            assert abs(est[patient][name] - exact) <= 0.02 * exact
