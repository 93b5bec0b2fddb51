"""Time reports: the reporting view, period lists and totals, and the monthly report.

Every report runs under one ``Clock``: a running entry counts up to
``as_of`` and the period bounds come from the local calendar of ``tz``.
Durations are exact microsecond differences; totals are exact decimal sums.

Scale notes.  Entries are filtered by period before anything else so the
predicate reaches the Parquet scan; repeated deliveries are then dropped
with a shuffle keyed on the entry id (no hot key).  Totals aggregate by
project or issue id first, with map-side partial aggregation, and only the
small per-group results are joined to names, so a project holding a third of
all entries never lands in one task.  Per-entry lists join the projects
dimension; Spark broadcasts it when its estimated size is under the
configured threshold and otherwise uses a sort-merge join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.labels import label
from worklog.functions.timing import (
    duration_us,
    exact_sum_us,
    fmt_hms,
    fmt_hours,
    hours_2dp,
    local_wall,
    truncate_secs,
    ts_literal,
    us_to_secs,
)
from worklog.operators.scan import running_max_before
from worklog.plans.common import entries_from, filter_period, issue_dim, output_base, project_dim, run_clock, tables_at
from worklog.sources.tables import Tables, declared, new_folder, table_path

# --------------------------------------------------------------------------
# The reporting view
# --------------------------------------------------------------------------


def time_report(t: Tables, clock: Clock, period: str = "all", view_name: str | None = "time_report") -> DataFrame:
    """Each entry with its project (inner), current customer and issue (left), and its duration.

    ``duration_us`` runs to ``ended_at`` or, for a running entry, to ``as_of``;
    it is negative for an end before the start.  The frame is also registered
    as a temporary view (``view_name``) for ad-hoc SQL.
    """
    e = entries_from(t.time_entries, clock, period)
    out = (
        e.join(project_dim(t.projects, t.customers), "project_id", "inner")
        .join(issue_dim(t.issues), "issue_id", "left")
        .select(
            "id",
            "started_at",
            "ended_at",
            duration_us(clock).alias("duration_us"),
            "project",
            "customer",
            "description",
            "issue_repo",
            "issue_number",
            "issue_title",
            "issue_url",
        )
    )
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def entries_since(t: Tables, clock: Clock, period: str) -> DataFrame:
    """The period's entries with exact seconds, project, customer and issue; newest start first."""
    r = time_report(t, clock, period, view_name=None)
    return r.select(
        "id",
        "started_at",
        "ended_at",
        us_to_secs("duration_us").alias("secs"),
        "project",
        "customer",
        "description",
        "issue_repo",
        "issue_number",
        "issue_title",
    ).orderBy(F.col("started_at").desc(), F.col("id").desc())


def timesheet(t: Tables, clock: Clock, period: str, lang: str = "en") -> DataFrame:
    """Export form of the period's entries: local date, time span, 'H:MM h', names and issue label."""
    return _timesheet_rows(entries_since(t, clock, period), clock, lang)


def _timesheet_rows(r: DataFrame, clock: Clock, lang: str) -> DataFrame:
    start = local_wall("started_at", clock.tz)
    end = local_wall("ended_at", clock.tz)
    return r.select(
        "id",
        F.date_format(start, "EEE dd.MM.yyyy").alias("date"),
        F.concat(
            F.date_format(start, "HH:mm"),
            F.lit(" – "),
            F.coalesce(F.date_format(end, "HH:mm"), F.lit(label("running", lang))),
        ).alias("time"),
        fmt_hours("secs").alias("duration"),
        "project",
        F.coalesce("customer", F.lit("")).alias("customer"),
        F.when(
            F.col("issue_number").isNotNull(),
            F.format_string("#%d %s", F.col("issue_number"), F.col("issue_title")),
        )
        .otherwise(F.lit(""))
        .alias("issue"),
        "description",
    )


# --------------------------------------------------------------------------
# Totals
# --------------------------------------------------------------------------


def _period_sums_by_project(t: Tables, clock: Clock, period: str) -> DataFrame:
    """``project_id, us``: exact sums per project id over the period's entries."""
    e = entries_from(t.time_entries, clock, period)
    return e.groupBy("project_id").agg(exact_sum_us(duration_us(clock)).alias("us"))


def project_totals(t: Tables, clock: Clock, period: str) -> DataFrame:
    """``project, secs, label`` per project with an entry in the period; largest first."""
    sums = _period_sums_by_project(t, clock, period)
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return (
        sums.join(names, "project_id")
        .select("project", us_to_secs("us").alias("secs"))
        .withColumn("label", fmt_hours("secs"))
        .orderBy(F.col("secs").desc(), F.col("project").asc())
    )


def issue_totals(t: Tables, clock: Clock, period: str) -> DataFrame:
    """Seconds per (issue, booking project) over the period; entries without an issue are skipped."""
    e = entries_from(t.time_entries.where(F.col("issue_id").isNotNull()), clock, period)
    sums = e.groupBy("issue_id", "project_id").agg(exact_sum_us(duration_us(clock)).alias("us"))
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return (
        sums.join(issue_dim(t.issues), "issue_id")
        .join(names, "project_id")
        .select(
            "issue_repo",
            "issue_number",
            "issue_title",
            "project",
            us_to_secs("us").alias("secs"),
        )
        .withColumn("label", fmt_hours("secs"))
        .withColumn(
            "issue_label",
            F.format_string("%s#%d  %s", F.col("issue_repo"), F.col("issue_number"), F.col("issue_title")),
        )
        .orderBy(F.col("secs").desc(), "issue_repo", "issue_number", "project")
    )


def today_seconds(te: DataFrame, clock: Clock) -> DataFrame:
    """One row: whole seconds of today's entries (all projects), truncated after summing."""
    e = entries_from(te, clock, "today")
    return (
        e.agg(exact_sum_us(duration_us(clock)).alias("us"))
        .select(F.coalesce(truncate_secs("us"), F.lit(0).cast("long")).alias("secs"))
        .withColumn("label", fmt_hms("secs"))
    )


def period_total(t: Tables, clock: Clock, period: str) -> DataFrame:
    """One row: the exact sum of the period list's seconds, 0 if empty, with an 'H:MM h' label."""
    sums = _period_sums_by_project(t, clock, period)
    known = t.projects.select(F.col("id").alias("project_id"))
    return (
        sums.join(known, "project_id", "left_semi")
        .agg(F.sum("us").alias("us"))
        .select(F.coalesce(us_to_secs("us"), F.lit(0.0)).alias("secs"))
        .withColumn("label", fmt_hours("secs"))
    )


def monthly_hours(t: Tables, clock: Clock) -> DataFrame:
    """Hours per project and customer this month, rounded to two places, largest first."""
    sums = _period_sums_by_project(t, clock, "month")
    return (
        sums.join(project_dim(t.projects, t.customers), "project_id")
        .select("project", "customer", hours_2dp("us").alias("hours"))
        .orderBy(F.col("hours").desc(), F.col("project").asc())
    )


def open_entry(t: Tables) -> DataFrame:
    """The latest-started entry without an end (ties by highest id), or no row."""
    e = entries_from(t.time_entries.where(F.col("ended_at").isNull()))
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return (
        e.join(names, "project_id")
        .select("id", "description", "started_at", "issue_id", "project")
        .orderBy(F.col("started_at").desc(), F.col("id").desc())
        .limit(1)
    )


@dataclass(frozen=True)
class HistoryReport:
    """All outputs of one period report, computed under one clock from one shared base."""

    timesheet: DataFrame
    project_totals: DataFrame
    issue_totals: DataFrame
    period_total: DataFrame
    base: DataFrame

    def release(self) -> None:
        """Drop the cached base once every output has been consumed."""
        self.base.unpersist()


def history_report(t: Tables, clock: Clock, period: str, lang: str = "en") -> HistoryReport:
    """The period report: timesheet rows plus project, issue and period totals.

    The period's entries are read, de-duplicated and joined to their names
    once; that base is kept (memory, spilling to disk) and all four outputs
    derive from it, so they agree on every entry and on the clock.  Totals
    group by names, which identify projects and issues uniquely.
    """
    base = time_report(t, clock, period, view_name=None).persist(StorageLevel.MEMORY_AND_DISK)
    listed = base.select(
        "id", "started_at", "ended_at", us_to_secs("duration_us").alias("secs"), "project", "customer",
        "description", "issue_repo", "issue_number", "issue_title",
    ).orderBy(F.col("started_at").desc(), F.col("id").desc())
    totals = (
        base.groupBy("project")
        .agg(exact_sum_us("duration_us").alias("us"))
        .select("project", us_to_secs("us").alias("secs"))
        .withColumn("label", fmt_hours("secs"))
        .orderBy(F.col("secs").desc(), F.col("project").asc())
    )
    issues = (
        base.where(F.col("issue_number").isNotNull())
        .groupBy("issue_repo", "issue_number", "issue_title", "project")
        .agg(exact_sum_us("duration_us").alias("us"))
        .select("issue_repo", "issue_number", "issue_title", "project", us_to_secs("us").alias("secs"))
        .withColumn("label", fmt_hours("secs"))
        .withColumn(
            "issue_label",
            F.format_string("%s#%d  %s", F.col("issue_repo"), F.col("issue_number"), F.col("issue_title")),
        )
        .orderBy(F.col("secs").desc(), "issue_repo", "issue_number", "project")
    )
    total = (
        base.agg(exact_sum_us("duration_us").alias("us"))
        .select(F.coalesce(us_to_secs("us"), F.lit(0.0)).alias("secs"))
        .withColumn("label", fmt_hours("secs"))
    )
    return HistoryReport(
        timesheet=_timesheet_rows(listed, clock, lang),
        project_totals=totals,
        issue_totals=issues,
        period_total=total,
        base=base,
    )


# --------------------------------------------------------------------------
# Trend and audit reports over the whole history
# --------------------------------------------------------------------------


def daily_project_hours(t: Tables, clock: Clock) -> DataFrame:
    """Entries and exact seconds per (local start day, project)."""
    e = entries_from(t.time_entries)
    day = F.to_date(local_wall("started_at", clock.tz)).alias("day")
    sums = e.groupBy(day, "project_id").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum_us(duration_us(clock)).alias("us")
    )
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return sums.join(names, "project_id").select("day", "project", "entries", us_to_secs("us").alias("secs"))


def customer_monthly_hours(t: Tables, clock: Clock) -> DataFrame:
    """Hours per (local month, current customer), rounded to two places; projects counted."""
    e = entries_from(t.time_entries)
    month = F.date_format(local_wall("started_at", clock.tz), "yyyy-MM").alias("month")
    per_project = e.groupBy(month, "project_id").agg(exact_sum_us(duration_us(clock)).alias("us"))
    return (
        per_project.join(project_dim(t.projects, t.customers), "project_id")
        .groupBy("month", "customer")
        .agg(F.count(F.lit(1)).alias("projects"), F.sum("us").alias("us"))
        .select("month", "customer", "projects", hours_2dp("us").alias("hours"))
    )


def repo_hours(t: Tables, clock: Clock, period: str) -> DataFrame:
    """Seconds per issue repository over the period, with distinct issues and entries."""
    e = entries_from(t.time_entries.where(F.col("issue_id").isNotNull()), clock, period)
    known = t.projects.select(F.col("id").alias("project_id"))
    per_issue = (
        e.join(known, "project_id", "left_semi")
        .groupBy("issue_id")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum_us(duration_us(clock)).alias("us"))
    )
    return (
        per_issue.join(t.issues.select(F.col("id").alias("issue_id"), "repo"), "issue_id")
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.sum("n").cast("long").alias("entries"),
            F.sum("us").alias("us"),
        )
        .select("repo", "issues", "entries", us_to_secs("us").alias("secs"))
    )


def entry_duration_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per project: count and approximate 50th, 90th and 99th percentile of closed durations.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partially aggregated on every partition before the shuffle, and each
    result is one of the group's actual values with rank error at most
    1/accuracy of the count.
    """
    e = entries_from(t.time_entries.where(F.col("ended_at").isNotNull()))
    secs = us_to_secs(F.unix_micros("ended_at") - F.unix_micros("started_at"))
    q = (
        e.groupBy("project_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return q.join(names, "project_id").select(
        "project",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def distinct_projects_per_day(te: DataFrame, clock: Clock) -> DataFrame:
    """Per local start day: the number of entries and of distinct projects.

    The distinct count is exact, computed in two aggregation levels: entries
    are first reduced to one row per (day, project) with counts, partially on
    every partition, and only those rows are counted per day.  That shuffles
    no more than a sketch would at daily granularity, and a busy day is
    spread over its projects.  (A HyperLogLog sketch misses small daily
    counts by a project or two.)
    """
    e = entries_from(te)
    day = F.to_date(local_wall("started_at", clock.tz)).alias("day")
    per_project = e.groupBy(day, "project_id").agg(F.count(F.lit(1)).alias("n"))
    return per_project.groupBy("day").agg(
        F.sum("n").cast("long").alias("entries"),
        F.count("project_id").cast("long").alias("projects"),
    )


def stale_open_entries(t: Tables, clock: Clock, min_hours: float = 10) -> DataFrame:
    """Every running entry open for at least ``min_hours``, with elapsed whole seconds."""
    e = entries_from(t.time_entries.where(F.col("ended_at").isNull()))
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    elapsed = truncate_secs(duration_us(clock))
    return (
        e.select("id", "project_id", "started_at", elapsed.alias("elapsed_secs"))
        .where(F.col("elapsed_secs") >= F.lit(min_hours * 3600))
        .join(names, "project_id", "left")
        .select("id", "project", "started_at", "elapsed_secs", fmt_hms("elapsed_secs").alias("label"))
        .orderBy(F.col("elapsed_secs").desc(), "id")
    )


def cross_project_bookings(t: Tables, clock: Clock) -> DataFrame:
    """Entries booked on an issue of another project, with both project names and seconds."""
    e = entries_from(t.time_entries.where(F.col("issue_id").isNotNull()))
    iss = t.issues.select(F.col("id").alias("issue_id"), F.col("project_id").alias("issue_project_id"))
    names = t.projects.select(F.col("id").alias("pid"), F.col("name").alias("pname"))
    booked = e.join(iss, "issue_id").where(F.col("issue_project_id") != F.col("project_id"))
    return (
        booked.join(names.withColumnsRenamed({"pid": "project_id", "pname": "entry_project"}), "project_id", "left")
        .join(
            names.withColumnsRenamed({"pid": "issue_project_id", "pname": "issue_project"}),
            "issue_project_id",
            "left",
        )
        .select(
            "id",
            "project_id",
            "issue_id",
            "issue_project_id",
            "entry_project",
            "issue_project",
            us_to_secs(duration_us(clock)).alias("secs"),
        )
    )


def overlapping_entries(t: Tables, clock: Clock, chunk: int = 1 << 16) -> DataFrame:
    """Entries that start while an earlier entry of the same project is still running.

    Entries of a project are ordered by start (ties by id); an entry overlaps
    when the latest end among the earlier ones (a running entry ends at
    ``as_of``) lies after its start.  ``covered_until`` is that end and
    ``overlap_secs`` the overlapping time.  No pairs are formed: a running
    maximum, computed in bounded chunks per project, finds every overlap.
    An entry that ends before it starts covers no time and is left out.
    """
    e = entries_from(t.time_entries).select(
        "id",
        "project_id",
        "started_at",
        "ended_at",
        F.coalesce("ended_at", ts_literal(clock.as_of)).alias("_end"),
    ).where(F.col("_end") >= F.col("started_at"))
    swept = running_max_before(e, "project_id", [F.col("started_at"), F.col("id")], "_end", "covered_until", chunk)
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    overlap_us = F.unix_micros(F.least("_end", "covered_until")) - F.unix_micros("started_at")
    return (
        swept.where(F.col("covered_until") > F.col("started_at"))
        .join(names, "project_id", "left")
        .select(
            "id",
            "project_id",
            "project",
            "started_at",
            "ended_at",
            "covered_until",
            us_to_secs(overlap_us).alias("overlap_secs"),
        )
    )


def idle_gaps(te: DataFrame, clock: Clock, min_minutes: float = 30, chunk: int = 1 << 16) -> DataFrame:
    """Per local start day, the idle stretches between entries longer than ``min_minutes``.

    Entries (all projects) are ordered by start, ties by id; a gap opens where
    an entry starts after the latest end of every earlier entry, also one of
    an earlier day that ran past midnight.  ``gap_start`` is that latest end and
    ``gap_end`` the next start; both lie on the same day, so nights between
    working days are no gaps.  An entry without an end counts
    only at its start: a forgotten timer says nothing about when work stopped,
    and would hide all later gaps.
    """
    e = entries_from(te).select(
        "id",
        F.to_date(local_wall("started_at", clock.tz)).alias("day"),
        "started_at",
        F.greatest("started_at", "ended_at").alias("_end"),
        F.lit(0).alias("_all"),
    )
    swept = running_max_before(e, "_all", [F.col("started_at"), F.col("id")], "_end", "gap_start", chunk)
    gap_us = F.unix_micros("started_at") - F.unix_micros("gap_start")
    same_day = F.to_date(local_wall("gap_start", clock.tz)) == F.col("day")
    return swept.where(same_day).where(gap_us > F.lit(int(min_minutes * 60 * 1_000_000))).select(
        "day",
        "gap_start",
        F.col("started_at").alias("gap_end"),
        F.col("id").alias("next_entry_id"),
        us_to_secs(gap_us).alias("gap_secs"),
    )


def weekly_project_hours(t: Tables, clock: Clock) -> DataFrame:
    """Entries and exact seconds per (local Monday-based week of the start, project)."""
    e = entries_from(t.time_entries)
    week = F.to_date(F.date_trunc("week", local_wall("started_at", clock.tz))).alias("week_start")
    sums = e.groupBy(week, "project_id").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum_us(duration_us(clock)).alias("us")
    )
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return sums.join(names, "project_id").select(
        "week_start", "project", "entries", us_to_secs("us").alias("secs"), hours_2dp("us").alias("hours")
    )


def unbooked_open_issues(t: Tables) -> DataFrame:
    """Issues in state exactly 'open' that no entry is booked on."""
    booked = t.time_entries.where(F.col("issue_id").isNotNull()).select(F.col("issue_id").alias("id"))
    return (
        t.issues.where(F.col("state") == "open")
        .join(booked, "id", "left_anti")
        .select("id", "project_id", "repo", "number", "title")
    )


# --------------------------------------------------------------------------
# Runs over a folder of exported tables
# --------------------------------------------------------------------------

REPORT_PERIOD = "month"
REPORT_LANG = "en"


def run_time_report(spark: SparkSession, folder: str) -> DataFrame:
    return time_report(tables_at(spark, folder), run_clock(spark))


def run_filter_period(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return declared(filter_period(t.time_entries, run_clock(spark), REPORT_PERIOD), "time_entries")


def run_entries_since(spark: SparkSession, folder: str) -> DataFrame:
    return entries_since(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD)


def run_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    return timesheet(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD, REPORT_LANG)


def run_project_totals(spark: SparkSession, folder: str) -> DataFrame:
    return project_totals(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD)


def run_issue_totals(spark: SparkSession, folder: str) -> DataFrame:
    return issue_totals(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD)


def run_today_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return today_seconds(tables_at(spark, folder).time_entries, run_clock(spark))


def run_period_total(spark: SparkSession, folder: str) -> DataFrame:
    return period_total(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD)


def run_monthly_hours(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_hours(tables_at(spark, folder), run_clock(spark))


def run_open_entry(spark: SparkSession, folder: str) -> DataFrame:
    return open_entry(tables_at(spark, folder))


def run_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """The timesheet of the period report; the three totals under the same clock go to a new folder."""
    report = history_report(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD, REPORT_LANG)
    target = new_folder(output_base(spark), "history-report")
    report.project_totals.write.parquet(table_path(target, "project_totals"))
    report.issue_totals.write.parquet(table_path(target, "issue_totals"))
    report.period_total.write.parquet(table_path(target, "period_total"))
    # The rows are in order when they are written; their numbers bring the order back.
    timesheet = report.timesheet.withColumn("row", F.monotonically_increasing_id())
    timesheet.write.parquet(table_path(target, "timesheet"))
    report.release()
    return spark.read.schema(timesheet.schema).parquet(table_path(target, "timesheet")).orderBy("row").drop("row")


def run_daily_project_hours(spark: SparkSession, folder: str) -> DataFrame:
    return daily_project_hours(tables_at(spark, folder), run_clock(spark))


def run_customer_monthly_hours(spark: SparkSession, folder: str) -> DataFrame:
    return customer_monthly_hours(tables_at(spark, folder), run_clock(spark))


def run_repo_hours(spark: SparkSession, folder: str) -> DataFrame:
    return repo_hours(tables_at(spark, folder), run_clock(spark), REPORT_PERIOD)


def run_entry_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return entry_duration_quantiles(tables_at(spark, folder))


def run_distinct_projects_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_projects_per_day(tables_at(spark, folder).time_entries, run_clock(spark))


def run_stale_open_entries(spark: SparkSession, folder: str) -> DataFrame:
    return stale_open_entries(tables_at(spark, folder), run_clock(spark))


def run_cross_project_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return cross_project_bookings(tables_at(spark, folder), run_clock(spark))


def run_unbooked_open_issues(spark: SparkSession, folder: str) -> DataFrame:
    return unbooked_open_issues(tables_at(spark, folder))


def run_overlapping_entries(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_entries(tables_at(spark, folder), run_clock(spark))


def run_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return idle_gaps(tables_at(spark, folder).time_entries, run_clock(spark))


def run_weekly_project_hours(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_project_hours(tables_at(spark, folder), run_clock(spark))
