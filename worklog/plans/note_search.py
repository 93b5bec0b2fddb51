"""Ranked word search over notes.

Notes can otherwise only be browsed by customer or project.  A word index
holds, per word and note, how often the word occurs; a search looks its words
up there and ranks the notes with the BM25 formula: rare words count more,
repeats count less and less, and long notes need more of them.

Scale notes.  The index is written sorted by word, so a search reads only the
row groups that can hold its words.  Searches are a few typed texts and are
broadcast; ranks within a search that finds a third of all notes come from a
parallel rank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.text import words
from worklog.operators.dedupe import one_per_key
from worklog.operators.ranking import ordered_rank_within
from worklog.plans.common import output_base, tables_at
from worklog.sources.tables import new_folder

DEFAULT_SEARCHES = ("login bug", "Fehler beim Import", "release deadline", "API")


@dataclass(frozen=True)
class NoteIndex:
    """``postings``: word, note_id, count, note_words, updated_at; ``notes`` and ``mean_words`` describe all notes."""

    postings: DataFrame
    notes: int
    mean_words: float


def write_note_index(notes: DataFrame, folder: str) -> NoteIndex:
    """Index the words of all titles and bodies in a new folder."""
    spark = notes.sparkSession
    counted = one_per_key(notes, ["id"]).select(
        F.col("id").alias("note_id"), "updated_at", F.concat(words("title"), words("body")).alias("words")
    )
    sized = counted.withColumn("note_words", F.size("words"))
    sized.select("note_id", "note_words").write.parquet(f"{folder}/notes.parquet")
    postings = (
        sized.select("note_id", "updated_at", "note_words", F.explode("words").alias("word"))
        .groupBy("word", "note_id", "note_words", "updated_at")
        .agg(F.count("*").alias("count"))
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings.repartitionByRange(parts, "word", "note_id").sortWithinPartitions("word", "note_id").write.parquet(f"{folder}/postings.parquet")
    return read_note_index(spark, folder)


def read_note_index(spark: SparkSession, folder: str) -> NoteIndex:
    notes, total = spark.read.parquet(f"{folder}/notes.parquet").agg(F.count("*"), F.sum("note_words")).first()
    return NoteIndex(spark.read.parquet(f"{folder}/postings.parquet"), notes, (total or 0) / max(notes, 1))


def search_notes(index: NoteIndex, searches: list[str]) -> DataFrame:
    """All notes that share a word with a search, best first: ``search, rank, note_id, score``.

    Words are runs of letters and digits in any case; their order does not
    matter.  Equal scores are ranked by the latest update, then the highest id.
    """
    spark = index.postings.sparkSession
    typed = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = typed.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    looked_up = [r.word for r in wanted.select("word").distinct().collect()]
    found = index.postings.filter(F.col("word").isin(looked_up))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (index.notes - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    # One row per typed word.
    terms = wanted.join(holders, "word").select("search", "word", rarity.alias("rarity"))
    length = 0.3 + 0.9 * F.col("note_words") / max(index.mean_words, 1e-9)
    scored = (
        found.join(F.broadcast(terms), "word")
        .groupBy("search", "note_id", "updated_at")
        .agg(F.round(F.sum(F.col("rarity") * 2.2 * F.col("count") / (F.col("count") + length)), 6).alias("score"))
    )
    order = [F.desc("score"), F.desc("updated_at"), F.desc("note_id")]
    return ordered_rank_within(scored, ["search"], order).select("search", "rank", "note_id", "score")


def run_search_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Index the folder's notes and answer ``DEFAULT_SEARCHES``."""
    index = write_note_index(tables_at(spark, folder).notes, new_folder(output_base(spark), "note-index"))
    return search_notes(index, list(DEFAULT_SEARCHES))
