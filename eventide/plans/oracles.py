"""Reference SQL (DuckDB dialect) stating the expected result of each query.

Each ``sql/<query>.sql`` file computes, straightforwardly and on one machine,
what the Spark job of the same name computes at scale. The tests run both
over the same tables (registered as views under their topic names) and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
