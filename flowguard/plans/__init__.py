"""Ready-made reports and jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; job functions run
their streams to completion first and return what they wrote.

``sql/`` holds, per report, plain SQL over the same tables that states what
the report returns; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement of report ``name`` from ``sql/<name>.sql``."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
