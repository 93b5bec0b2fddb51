"""Running values along an ordered key without one task per key.

A window ``PARTITION BY key ORDER BY n`` hands every row of a key to one
task.  Here the ordered rows of a key are cut into chunks of consecutive
``n``; the running value is computed inside each (key, chunk), a summary row
per chunk carries the chunk's final value, and a window over the summaries
(one row per chunk) supplies what earlier chunks left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from worklog.operators.ranking import ordered_rank

DEFAULT_CHUNK = 1 << 16


def running_last(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the key's rows up to and including each row.

    ``order`` is an integral column, unique within a key.
    """
    c = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    local = W.partitionBy(key, "_chunk").orderBy(order).rowsBetween(W.unboundedPreceding, W.currentRow)
    c = c.withColumn("_local_last", F.last(value, ignorenulls=True).over(local))
    summary = c.groupBy(key, "_chunk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_chunk_last")
    )
    earlier = W.partitionBy(key).orderBy("_chunk").rowsBetween(W.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        c.join(carry, [key, "_chunk"])
        .withColumn(out, F.coalesce("_local_last", "_carry"))
        .drop("_chunk", "_local_last", "_carry")
    )


def running_max_before(
    df: DataFrame,
    key: str,
    order: list,
    value: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out``: the maximum ``value`` over the rows of the same key that come earlier in ``order``.

    ``order`` must be a total order within a key.  Positions come from a
    parallel rank by key and order, so the chunks are bounded even when one key
    holds most rows; NULL for a key's first row.
    """
    ranked = ordered_rank(df, [F.col(key), *order], "_pos")
    c = ranked.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(chunk)).cast("long"))
    local = W.partitionBy(key, "_chunk").orderBy("_pos").rowsBetween(W.unboundedPreceding, -1)
    c = c.withColumn("_local_max", F.max(value).over(local))
    summary = c.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = W.partitionBy(key).orderBy("_chunk").rowsBetween(W.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    return (
        c.join(carry, [key, "_chunk"])
        .withColumn(out, F.greatest("_local_max", "_carry"))
        .drop("_chunk", "_local_max", "_carry", "_pos")
    )


__all__ = ["DEFAULT_CHUNK", "running_last", "running_max_before"]
