"""Joining tables when a few keys hold a large share of all rows.

A shuffle join sends all rows of a key to one task.  Here the rows of frequent
keys are dealt over ``SALTS`` tasks, and the few rows they meet are sent to
all of these.  Only keys with more than one row in ``SHARE`` count as
frequent, so there are fewer than ``SHARE`` of them however large the tables
are, and their list is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000
SALTS = 64


def join_frequent(big: DataFrame, small: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys``, with the rows of frequent keys spread out.

    ``small`` has in ``size`` how many rows ``big`` has for the key; ``total``
    is the number of rows of ``big``.  The result has the columns of both.
    """
    limit = total / SHARE
    frequent = small.filter(F.col(size) > limit).select(*keys).distinct().withColumn("_frequent", F.lit(True))
    salt = F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int")
    dealt = big.join(F.broadcast(frequent), keys, "left").withColumn("_salt", F.when(F.col("_frequent"), salt).otherwise(0))
    salts = F.when(F.col(size) > limit, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.drop("_frequent").join(small.withColumn("_salt", F.explode(salts)), [*keys, "_salt"]).drop("_salt")


def left_join_sparse(big: DataFrame, small: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join on ``key``, which many rows of ``big`` lack; these are dealt by ``spread``, a column of the same type.

    A plain join sends all rows without a key to the same task.
    """
    salt = lambda column: F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("int")
    dealt = big.withColumn("_spread", salt(F.coalesce(key, spread)))
    return dealt.join(small.withColumn("_spread", salt(F.col(key))), [key, "_spread"], "left").drop("_spread")


__all__ = ["join_frequent", "left_join_sparse"]
