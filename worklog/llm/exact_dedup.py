"""Exact de-duplication of texts by merging digest runs in a tree.

Every partition of the corpus starts with one run: its distinct text digests
in order, each with the document that stays and the number of rows.  In each
round, groups of ``fan_in`` runs merge into one.  A merged run is spread over
tasks by digest, so no task holds a whole run, and a text that makes up a
third of the corpus arrives as one row per run instead of one per document.
The merged results then travel back down the same tree to the documents, so
the frequent text never meets in one task on that way either.

Two rows merge only if SHA-256, length in bytes and a second, independent
hash of the text all agree; this check repeats in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.rows import documents_at, keep_documents, stored, text_key

DIGEST = ["text_sha256", "n_bytes", "text_key"]

# Reference statement for small tables: every document with its group of equal texts.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def _merge(entries: DataFrame, keys: list[str], keep: str) -> DataFrame:
    best = F.max("best") if keep == "largest" else F.min("best")
    merged = entries.groupBy(*keys, *DIGEST).agg(best.alias("best"), F.sum("n").alias("n"))
    return merged.sortWithinPartitions(*keys, *DIGEST)


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are identical; of each group one row stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``keep`` says whether the ``largest`` or ``smallest`` id stays.  Returns a
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``text_key``.

    A null text counts as empty.  A row without an id stays only if no row of
    its group has one.  Of rows that repeat both id and text exactly one is
    kept.  An empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.monotonically_increasing_id()
    missing_last = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    leaves = stored(
        docs.select(
            F.col("doc_id"),
            F.sha2(text, 256).alias("text_sha256"),
            F.octet_length(text).alias("n_bytes"),
            text_key(F.col("text")).alias("text_key"),
            F.spark_partition_id().alias("run"),
            F.struct(missing_last.alias("rank"), F.col("doc_id").alias("id"), row.alias("row")).alias("best"),
        )
    )
    runs = leaves.rdd.getNumPartitions()
    levels = [stored(_merge(leaves.withColumn("n", F.lit(1)), ["run"], keep))]
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = _merge(levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), ["run"], keep)
        levels.append(merged if runs == 1 else stored(merged))

    answers = levels.pop()
    while levels:
        below = levels.pop().select("run", *DIGEST)
        above = answers.withColumnRenamed("run", "parent")
        answers = (
            below.withColumn("parent", F.floor(F.col("run") / fan_in).cast("int"))
            .join(above, ["parent", *DIGEST])
            .select("run", *DIGEST, "best", "n")
        )
    answers = answers.withColumnRenamed("best", "stays")
    return leaves.join(answers, ["run", *DIGEST]).select(
        "doc_id",
        F.col("stays.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("best.row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The documents with one row per distinct text; all columns stay."""
    return keep_documents(docs, exact_duplicates(docs, keep).filter("kept"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over all documents; the largest id of each text stays."""
    return exact_duplicates(documents_at(spark, folder)).drop("text_key")
