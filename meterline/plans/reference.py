"""Reference SQL stating what the jobs return, for checking them with an
independent engine (DuckDB) over the same tables, each registered as a view
under its table name. One ``.sql`` file per job output, in ``sql/``."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
