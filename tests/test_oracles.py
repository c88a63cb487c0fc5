"""Every job with reference SQL matches it on the landing tables and on odd rows."""

import importlib

import pytest

from compare import data_dir, differences, duckdb_frame
from eventide.plans.oracles import oracle_queries

PLAN_MODULES = ["games", "generic", "greeting", "ingest", "leaderboard", "orders", "sentiment", "tweets",
                "vitals"]


def job(name):
    for module in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"eventide.plans.{module}"), name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    expected = duckdb_frame(oracle_queries()[name], base)
    got = job(name)(spark, base).toPandas()
    assert differences(got, expected) == []
