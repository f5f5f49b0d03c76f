"""Reference SQL of the queries that have one.

Each ``<query>.sql`` file beside the plans states, in DuckDB SQL over views named
after the tables, what the query returns.  The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
