"""Dropping repeated deliveries.

Exports and logs can deliver a row twice.  Where the data promises that rows
sharing a key are exact copies, keeping one row per key is enough.

Rows are shuffled once, by key, after copies on the same partition have been
collapsed; so a key that holds a third of all rows does not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; the rows sharing a key are copies of each other."""
    return df.dropDuplicates(keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once."""
    return df.dropDuplicates()


__all__ = ["distinct_rows", "one_per_key"]
