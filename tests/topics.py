"""Build small landing folders for tests: one Parquet dataset per topic."""

from __future__ import annotations

import datetime as dt
import tempfile

from eventide.schemas import TOPICS

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    """A UTC timestamp ``seconds`` after the epoch."""
    return EPOCH + dt.timedelta(seconds=seconds)


def landing(spark, tables: dict[str, list[dict]]) -> str:
    """Write ``tables`` (topic -> rows as dicts) into a fresh folder and return it.

    Envelope columns left out of a row are filled in: ``seq`` and
    ``src_offset`` by position, ``src_partition`` 0, ``record_ts`` the epoch.
    """
    base = tempfile.mkdtemp(prefix="eventide-test-")
    for name, rows in tables.items():
        schema = TOPICS[name]
        filled = []
        for i, row in enumerate(rows, start=1):
            row = dict(row)
            if name != "products":
                row.setdefault("seq", i)
                row.setdefault("src_partition", 0)
                row.setdefault("src_offset", row["seq"])
                row.setdefault("record_ts", EPOCH)
            filled.append(tuple(row.get(f.name) for f in schema.fields))
        spark.createDataFrame(filled, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base
