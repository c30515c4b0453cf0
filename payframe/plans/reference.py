"""Reference SQL for DuckDB that states what each batch job returns.

Each ``sql/<job>.sql`` file runs over the raw tables registered as views under their
table names.  The tests compare every job with its SQL; jobs whose results DuckDB cannot
state the same way (approximate quantiles, Unicode text edits, amounts formatted to cents)
are tested against Python instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
