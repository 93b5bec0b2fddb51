"""Loading, conforming and persisting the five work-log tables as jobs.

The readers and writers live in ``worklog.sources``; these runs wrap them
into reports: how many rows each table read, and whether a written copy
reads back with exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklog.plans.common import output_base, tables_at
from worklog.sources.tables import load_tables, new_folder, table_counts, write_and_verify


def run_load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name, row_count`` of the five tables read with their declared schemas."""
    return table_counts(spark, load_tables(spark, folder))


def run_write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five tables to a new folder, read them back and compare them as multisets."""
    return write_and_verify(tables_at(spark, folder), new_folder(output_base(spark), "tables"))
