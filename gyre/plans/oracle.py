"""Reference SQL (DuckDB dialect) of queries whose result SQL can state exactly.

Each statement reads the tables registered as views under their own names
and returns the same rows as the matching plan. Tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {
    p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))
} if _SQL_DIR.exists() else {}
