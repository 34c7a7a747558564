"""DuckDB SQL stating the exact result of the queries whose output is fully
determined, one ``<query>.sql`` file each in ``sql/``. The SQL reads views
named after the source tables and serves as an independent check of the
Spark plans."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
