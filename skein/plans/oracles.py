"""DuckDB statements of what the queries return, one ``.sql`` file per query
in the ``sql`` folder beside this module.  The tables are expected as views
named after them (``follows``, ``users``, ...)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
