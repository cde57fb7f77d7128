"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` computes the same rows as the query of that name,
written directly over the tables (registered as views under their names) in
the DuckDB dialect. Tests run both and compare; the SQL is never used by the
jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
