"""Reference SQL statements that state what some jobs return, for cross-checking.

Each ``NAME.sql`` file beside the job modules is a DuckDB statement over the input tables
registered as views under their table names; its result must equal job ``NAME``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statements() -> dict[str, str]:
    """All reference statements, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
