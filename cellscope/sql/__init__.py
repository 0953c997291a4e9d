"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file in this folder reads the lake tables as views named
after the tables and returns the query's rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
