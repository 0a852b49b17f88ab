"""SQL statements (DuckDB dialect) that state what some jobs return.

Each ``<job>.sql`` file beside this module computes a job's result directly from the export
tables registered as views under their own names. The tests run them with
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
