"""Plain SQL statements of what several jobs return, used to test the jobs.

Each ``sql/<job>.sql`` file states one job's result over the input tables
registered as views under their own names (``year_responses``, ...), in a
dialect that DuckDB runs.  A file may embed another as a sub-query with
``{{other}}``; shared fragments live in ``sql/parts``.  The statements are written independently of the Spark rule
tables, so a wrong rule cannot pass on both sides.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expected_sql(name: str) -> str:
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / "parts" / f"{name}.sql"
    text = path.read_text()
    return _INCLUDE.sub(lambda m: "(" + expected_sql(m.group(1)) + ")", text)


def all_expected_sql() -> dict[str, str]:
    return {p.stem: expected_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
