"""DuckDB statements that state, in plain SQL, what some queries return.

Each ``sql/<query>.sql`` reads views named like the landed tables. They are an
independent second implementation used to test the Spark plans, not a way to
run the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has a statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
