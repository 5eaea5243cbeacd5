"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the input tables registered as
views under their own names, what the job of the same name returns. Tests
run them with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
