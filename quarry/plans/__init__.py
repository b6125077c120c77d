"""End-to-end jobs. Each job is ``job(spark, data_dir) -> DataFrame`` over the tables of ``data_dir``.

Jobs whose result SQL can state exactly ship that SQL beside their code as ``<job>.sql``
(DuckDB dialect, tables as views under their own names); ``check_sql`` returns it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def check_sql(name: str) -> str:
    """The SQL that states the result of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
