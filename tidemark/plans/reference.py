"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name over the input
tables registered as views under their table names. They serve as executable specifications
in the tests.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the input tables that returns the same rows as the job."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
