"""Readers and writers of the work-log tables and logs."""

from worklog.sources.tables import (
    Tables,
    conform_schema,
    load_tables,
    read_jdbc_table,
    read_table,
    read_tables,
    table_counts,
    write_and_verify,
    write_tables,
)

__all__ = [
    "Tables",
    "conform_schema",
    "load_tables",
    "read_jdbc_table",
    "read_table",
    "read_tables",
    "table_counts",
    "write_and_verify",
    "write_tables",
]
