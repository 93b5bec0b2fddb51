"""From raw documents to a training mix: the corpus jobs one after the other.

Each stage gets what the one before it kept.  All stages but the last return
documents with their columns as they came; the last returns the pieces of the
mixed corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from worklog.llm.decontamination import drop_contaminated
from worklog.llm.exact_dedup import drop_exact_duplicates
from worklog.llm.language_id import drop_unidentified, fit_on_documents
from worklog.llm.mixing import mix_documents, rotating_weights
from worklog.llm.near_dedup import drop_near_duplicates
from worklog.llm.rows import documents_at
from worklog.session import checkpoint_dir


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model recognises."""
    return drop_unidentified(docs, fit_on_documents(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents by output shard, sources mixed to their target weights."""
    return mix_documents(docs, rotating_weights(docs))


STAGES = [
    ("language identification", identified),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what lies between them is written to shared storage."""
    docs = documents_at(spark, folder)
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
