"""What became of each note: drafts, issues and the time booked on them.

Scale notes.  Every table is summed by its own key first, time entries by
issue and issues by note, so that the joins meet one row per issue and note.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.timing import duration_us, exact_sum_us, us_to_secs
from worklog.operators.dedupe import distinct_rows, one_per_key
from worklog.plans.common import log_at, run_clock, tables_at
from worklog.plans.drafting import DEFAULT_FORGE, register_issues
from worklog.sources.tables import Tables


def note_outcomes(t: Tables, drafts: DataFrame, receipts: DataFrame, clock: Clock, forge: str = DEFAULT_FORGE) -> DataFrame:
    """Per note the number of drafts, failed receipts, issues, open issues and time entries, and the seconds booked.

    Issues that the receipts create count as well; no time can be booked on
    them yet.  Rows that name no existing note count nowhere.
    """
    registered = register_issues(t, receipts, forge)
    failed = registered.result.filter("status <> 'created'").select("seq")
    failures = one_per_key(receipts, ["seq"]).join(failed, "seq").groupBy("note_id").agg(F.count("*").alias("failures"))
    booked = one_per_key(t.time_entries, ["id"]).filter("issue_id IS NOT NULL").groupBy(F.col("issue_id").alias("id")).agg(
        F.count("*").alias("entries"), exact_sum_us(duration_us(clock)).alias("us")
    )
    # New issues get ids that old entries may name by mistake, so time joins the old issues only.
    known = distinct_rows(t.issues).select("id", "note_id", "state").join(booked, "id", "left")
    created = registered.tables["created"].select("note_id", F.lit("open").alias("state"))
    issues = known.unionByName(created, allowMissingColumns=True).groupBy("note_id").agg(
        F.count("*").alias("issues"),
        F.count_if(F.col("state") == "open").alias("open_issues"),
        F.sum("entries").alias("entries"),
        F.sum("us").alias("us"),
    )
    outcomes = one_per_key(t.notes, ["id"]).select(F.col("id").alias("note_id"))
    for counts in (drafts.groupBy("note_id").agg(F.count("*").alias("drafts")), failures, issues):
        outcomes = outcomes.join(counts, "note_id", "left")
    numbers = ["drafts", "failures", "issues", "open_issues", "entries"]
    return outcomes.na.fill(0, numbers).select("note_id", *numbers, F.coalesce(us_to_secs("us"), F.lit(0.0)).alias("secs"))


def run_note_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    drafts, receipts = log_at(spark, folder, "issue_drafts"), log_at(spark, folder, "issue_receipts")
    return note_outcomes(tables_at(spark, folder), drafts, receipts, run_clock(spark))
