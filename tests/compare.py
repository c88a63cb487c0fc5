"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["pulse_events", "body_temps", "players", "products", "score_events", "game_scores",
          "order_events", "payment_events", "model_records", "tweets", "user_names"]


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    """Engine-neutral form of one value: ints for whole numbers, epoch micros for times."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, datetime.datetime)):
        return _cell(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(x) for x in rec)
            for rec in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(r1: tuple, r2: tuple) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                and not isinstance(x, bool) and not isinstance(y, bool):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def differences(spark_df: pd.DataFrame, ref_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences; floats compare with a relative tolerance of 1e-9."""
    if list(spark_df.columns) != list(ref_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}"]
    a, b = normalized(spark_df), normalized(ref_df)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb]
    only_b = [r for r in b if r not in sa]
    if only_a and len(only_a) == len(only_b) and len(only_a) < 5000:
        # Pair leftovers that differ only by float rounding.
        rest = list(only_b)
        unmatched = []
        for r in only_a:
            hit = next((i for i, q in enumerate(rest) if _close(r, q)), None)
            if hit is None:
                unmatched.append(r)
            else:
                rest.pop(hit)
        only_a, only_b = unmatched, rest
    if only_a:
        problems.append(f"only in spark: {only_a[:limit]}")
    if only_b:
        problems.append(f"only in reference: {only_b[:limit]}")
    return problems
