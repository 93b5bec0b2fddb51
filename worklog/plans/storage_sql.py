"""SQL (DuckDB dialect) for the storage jobs."""

from __future__ import annotations

from worklog import schema as S

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in S.TABLES
)

WRITE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, true AS same FROM {name}" for name in S.TABLES
)

STORAGE_SQL: dict[str, str] = {"load_tables": LOAD_TABLES_SQL, "write_tables": WRITE_TABLES_SQL}
