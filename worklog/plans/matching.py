"""Connecting records that belong together but were never linked.

* ``find_existing_issues``: the most similar issue a repository already has
  for each draft, so that nothing is filed twice.
* ``link_mentioned_issues``: time entries linked to the issue their
  description names.

Scale notes.  Drafts and issues meet through an index on title words instead
of in pairs.  Each draft first looks up its rarest word; the similarity found
there says which of its other words an even better issue could share, and only
those are looked up.  A word that many issues of one repository have is dealt
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.functions.text import words
from worklog.operators.dedupe import distinct_rows, one_per_key
from worklog.operators.skew import join_frequent
from worklog.plans.changes import Applied, save_applied
from worklog.plans.common import log_at, tables_at
from worklog.plans.drafting import validate_submissions
from worklog.session import checkpoint_dir

# '#' and a whole run of digits, not part of a longer word, path or reference.
MENTION = r"(?<![\p{L}\p{Nd}_\-./#])#([0-9]++)(?![\p{L}\p{Nd}_])"


def _similarity(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _best(probes: DataFrame, index: DataFrame, total: int) -> DataFrame:
    """Per draft the best of the issues that hold one of the looked-up words."""
    met = join_frequent(index, probes, ["repo", "word"], "holders", total)
    match = F.struct(_similarity(F.col("draft_words"), F.col("issue_words")).alias("similarity"), "number", "issue_id")
    return met.groupBy("conv_id").agg(F.max(match).alias("match"))


def find_existing_issues(drafts: DataFrame, issues: DataFrame) -> DataFrame:
    """The most similar issue of the same repository for each draft, whatever its state.

    ``drafts``: ``conv_id, repo, title``, as checked before submission.  Titles
    are compared by their sets of words: the words in both, divided by the
    words in at least one.  Ties go to the highest number, then the highest
    id.  A draft that shares no word with an issue of its repository has no
    issue and similarity 0.  Result: ``conv_id, issue_id, number, similarity``.
    """
    checkpoint_dir(drafts.sparkSession)
    titles = drafts.select("conv_id", "repo", F.array_distinct(words("title")).alias("draft_words"))
    known = distinct_rows(issues).select(
        "repo", "number", F.col("id").alias("issue_id"), F.array_distinct(words("title")).alias("issue_words")
    )
    index = known.join(titles.select("repo").distinct(), "repo", "left_semi").select("*", F.explode("issue_words").alias("word"))
    holders = index.groupBy("repo", "word").agg(F.count("*").alias("holders"))
    rarest_first = Window.partitionBy("conv_id").orderBy("holders", "word")
    # A draft's words are few, so its window is small; `left` counts the words from here on, the most common last.
    probes = (
        titles.select("*", F.explode("draft_words").alias("word"))
        .join(holders, ["repo", "word"])
        .withColumn("place", F.row_number().over(rarest_first))
        .withColumn("left", F.count("*").over(Window.partitionBy("conv_id")) - F.col("place") + 1)
        .checkpoint()
    )
    total = index.count()
    first = _best(probes.filter("place = 1"), index, total).checkpoint()
    # An issue without the rarer words shares `left` words at most.
    hopeful = F.col("left") / F.size("draft_words") >= F.col("match.similarity")
    others = probes.filter("place > 1").join(first, "conv_id").filter(hopeful).drop("match")
    best = first.union(_best(others, index, total)).groupBy("conv_id").agg(F.max("match").alias("match"))
    return drafts.select("conv_id").join(best, "conv_id", "left").select(
        "conv_id", "match.issue_id", "match.number", F.coalesce("match.similarity", F.lit(0.0)).alias("similarity")
    )


def mentioned_numbers(text: Column | str) -> Column:
    """The distinct issue numbers that a text mentions as '#n'."""
    digits = F.regexp_extract_all(text, F.lit(MENTION), F.lit(1))
    numbers = F.transform(digits, lambda d: F.regexp_replace(d, "^0+(?=.)", "").try_cast("int"))
    return F.array_distinct(F.array_compact(numbers))


def link_mentioned_issues(time_entries: DataFrame, issues: DataFrame) -> Applied:
    """Link entries without an issue to the issue of their project that the description names.

    Result: ``id, candidates, issue_id`` for every entry that names an issue;
    ``issue_id`` only where there is exactly one candidate.  The new
    ``time_entries`` have these links set and are otherwise unchanged.
    """
    entries = one_per_key(time_entries, ["id"])
    named = entries.filter("issue_id IS NULL AND contains(description, '#')").select(
        "id", "project_id", F.explode(mentioned_numbers("description")).alias("number")
    )
    known = distinct_rows(issues).select("project_id", "number", F.col("id").alias("issue"))
    found = (
        named.join(known, ["project_id", "number"])
        .groupBy("id")
        .agg(F.count("*").alias("candidates"), F.max("issue").alias("issue"))
        .select("id", "candidates", F.when(F.col("candidates") == 1, F.col("issue")).alias("issue_id"))
    )
    links = found.filter("issue_id IS NOT NULL").select("id", F.col("issue_id").alias("linked"))
    linked = entries.join(links, "id", "left").withColumn("issue_id", F.coalesce("issue_id", "linked"))
    return Applied(found, {"time_entries": linked.select(*time_entries.columns)})


# --------------------------------------------------------------------------
# Runs over a folder of exported tables
# --------------------------------------------------------------------------


def run_find_existing_issues(spark: SparkSession, folder: str) -> DataFrame:
    _, outbox, _ = validate_submissions(log_at(spark, folder, "issue_drafts"))
    return find_existing_issues(outbox, tables_at(spark, folder).issues)


def run_link_mentioned_issues(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return save_applied(spark, link_mentioned_issues(t.time_entries, t.issues), "linked-issues")
