"""Global ranks and new ids without funnelling a table through one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single
partition.  Both helpers here rank in parallel and add per-partition offsets,
which come from a table with one row per partition (a proven small size).

* ``ordered_rank`` gives the position in a total order (1, 2, ...).  It
  range-partitions and sorts the rows, checkpoints them once into the
  session's shared checkpoint folder, and numbers each partition from the
  partition's offset.  The checkpoint makes the counting pass and the
  numbering pass see the very same partitions even if a task is re-run.
* ``dense_new_ids`` hands out ids above a base value in a requested order,
  as ``ordered_rank`` plus the base.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from worklog.session import checkpoint_dir

_PID = "_rank_pid"
_POS = "_rank_pos"
_OFF = "_rank_off"
# Ranks that share a task when a group's first rank is looked up.
_BLOCK = 1 << 16


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, n)


def _offsets(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Exclusive running sum of ``count_col`` over ``key``; one row per bucket."""
    w = W.orderBy(key).rowsBetween(W.unboundedPreceding, -1)
    return counts.select(key, F.coalesce(F.sum(count_col).over(w), F.lit(0)).cast("long").alias(_OFF))


def ordered_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1 + the number of rows before each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so the rank is
    well defined.
    """
    n = partitions or _partitions(df)
    checkpoint_dir(df.sparkSession)
    staged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = staged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, _PID, "_n")
    # offsets has one row per partition: a size bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_OFF) + F.col(_POS) + 1).cast("long"))
        .drop(_PID, _POS, _OFF)
    )


def ordered_rank_within(
    df: DataFrame, groups: list[str], order: list[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    A window partitioned by the group would put a hot group into one task.
    Instead the rows are ranked globally by (group, order) across range
    partitions, and each group's first global rank is subtracted.  The
    per-group minimum is a partial aggregate, and it is looked up by group and
    block of ranks, so a group of any size is split over many tasks.
    """
    block = lambda rank: F.floor(F.col(rank) / F.lit(_BLOCK)).cast("long")
    keyed = ordered_rank(df, [F.col(g) for g in groups] + list(order), "_global_rank", partitions)
    keyed = keyed.withColumn("_block", block("_global_rank"))
    renamed = {g: f"_grp{i}" for i, g in enumerate(groups)} | {"_block": "_of_block"}
    firsts = keyed.groupBy(*groups).agg(F.min("_global_rank").alias("_first_rank"), F.max("_global_rank").alias("_last_rank"))
    firsts = firsts.withColumn("_block", F.explode(F.sequence(block("_first_rank"), block("_last_rank"))))
    firsts = firsts.drop("_last_rank").withColumnsRenamed(renamed)
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    return (
        keyed.join(firsts, cond)
        .withColumn(name, (F.col("_global_rank") - F.col("_first_rank") + 1).cast("long"))
        .drop("_global_rank", "_first_rank", "_block", *renamed.values())
    )


def dense_new_ids(
    df: DataFrame,
    order: list[Column],
    base: Column,
    name: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ids base+1, base+2, ... in ``order`` (a total order over ``df``).

    ``base`` is usually the current maximum id as a scalar subquery, so new
    rows never reuse an id and follow the order in which they were asked for.
    """
    ranked = ordered_rank(df, list(order), "_new_rank", partitions)
    return ranked.withColumn(name, (F.coalesce(base, F.lit(0)).cast("long") + F.col("_new_rank")).cast("long")).drop(
        "_new_rank"
    )


def max_id(df: DataFrame, col: str = "id") -> Column:
    """The largest value of ``col`` as a scalar subquery (0 for an empty table)."""
    return F.coalesce(df.agg(F.max(col)).scalar(), F.lit(0).cast("long"))


__all__ = ["dense_new_ids", "max_id", "ordered_rank", "ordered_rank_within"]
