"""DuckDB statements that state what a query returns, used to test the Spark plans.

Each ``NAME.sql`` computes the result of query ``NAME`` directly, by brute force,
over the stored tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
