"""Named, ready-to-run queries. Each takes ``(spark, root)``, where ``root`` is the folder holding
the input tables (see :mod:`lakemirror.sources.tables`), and returns a DataFrame.

Queries are grouped by domain: :mod:`.copying` (job lists, listings, sync plans),
:mod:`.tables` (Delta log replay and snapshots), :mod:`.validation` (table copy checks),
:mod:`.transfers` (copy runs and tool logs) and :mod:`.streams` (incremental versions).
Where a query's result can be written as plain SQL over the same tables, that SQL sits in
``sql/<query>.sql`` and the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns (DuckDB dialect, tables as views)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
