"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.session import checkpoint_dir


def documents_at(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver's garbage collector finds their handles, which a
    driver with memory to spare may put off until the disks of the executors
    are full.
    """
    spark._jvm.System.gc()


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder once, and go on from there.

    Later steps then neither repeat the work nor depend on rows that a lost
    executor held.
    """
    checkpoint_dir(frame.sparkSession)
    _release_shuffles(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Like ``stored``, as a Parquet table: for large results that compress well.

    The table lies in the shared checkpoint folder until the session ends.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    _release_shuffles(spark)
    frame.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; with the row's id it tells rows apart whose ids repeat."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``kept`` (``doc_id``, ``text_key``), each once.

    Rows that repeat both id and text count as one document.  All columns of
    ``docs`` stay as they are, whatever their names: each row travels as one
    struct beside its key.
    """
    key = F.struct(F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text"))
    wanted = kept.select(F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("text")).alias("kept_key"))
    packed = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return (
        packed.join(wanted, F.col("key").eqNullSafe(F.col("kept_key")), "left_semi")
        .dropDuplicates(["key"])
        .select(*(F.col(f"doc.`{c}`").alias(c) for c in docs.columns))
    )
