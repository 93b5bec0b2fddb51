"""Pieces shared by the report, catalog and change jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.timing import ts_literal
from worklog.operators.dedupe import one_per_key
from worklog.session import checkpoint_dir, use_utc
from worklog.sources.tables import START_DATE, Tables, read_table, read_tables

# The clock used when a run names none: the end of the last exported day in
# the timer's home zone.  Live reports pass their own clock.
DEFAULT_AS_OF = "2025-12-31T18:00:00+00:00"
DEFAULT_TZ = "Europe/Berlin"


def run_clock(spark: SparkSession, clock: Clock | None = None) -> Clock:
    """The clock of a run: the given one, else ``worklog.as_of``/``worklog.tz`` settings, else the default."""
    if clock is not None:
        return clock
    as_of = spark.conf.get("worklog.as_of", None) or DEFAULT_AS_OF
    tz = spark.conf.get("worklog.tz", None) or DEFAULT_TZ
    return Clock(as_of, tz)


def output_base(spark: SparkSession) -> str:
    """Where runs write their tables: ``worklog.output_dir``, else below the shared checkpoint folder."""
    configured = spark.conf.get("worklog.output_dir", None)
    return configured or checkpoint_dir(spark).rstrip("/") + "/worklog-output"


def tables_at(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return read_tables(spark, folder)


def log_at(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def entries_from(te: DataFrame, clock: Clock | None = None, period: str = "all") -> DataFrame:
    """Time entries started in the period, one row per id.

    The period filter runs before the de-duplication so that it reaches the
    scan (a filter on a non-key column cannot pass an aggregate).  Copies are
    exact, so filtering first gives the same rows.
    """
    if clock is not None:
        te = filter_period(te, clock, period)
    return one_per_key(te, ["id"])


def start_bound(clock: Clock, period: str) -> dt.datetime | None:
    return clock.period_start(period)


def filter_period(te: DataFrame, clock: Clock, period: str) -> DataFrame:
    """Rows whose ``started_at`` is at or after the start of the local day, week or month.

    ``all`` keeps every row.  Nothing is clipped and there is no upper bound.
    When the frame still carries the ``start_date`` partition column, a
    matching predicate lets Spark skip whole date partitions.
    """
    bound = clock.period_start(period)
    if bound is None:
        return te
    cond = F.col("started_at") >= ts_literal(bound)
    if START_DATE in te.columns:
        cond = cond & (F.col(START_DATE) >= F.lit(bound.date()))
    return te.where(cond)


def project_dim(projects: DataFrame, customers: DataFrame) -> DataFrame:
    """``project_id, project, customer_id, customer``: each project with its current customer."""
    p = projects.select(
        F.col("id").alias("project_id"), F.col("name").alias("project"), "customer_id"
    )
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    return p.join(c, "customer_id", "left")


def issue_dim(issues: DataFrame) -> DataFrame:
    return issues.select(
        F.col("id").alias("issue_id"),
        F.col("repo").alias("issue_repo"),
        F.col("number").alias("issue_number"),
        F.col("title").alias("issue_title"),
        F.col("url").alias("issue_url"),
    )


__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_TZ",
    "entries_from",
    "filter_period",
    "issue_dim",
    "log_at",
    "output_base",
    "project_dim",
    "run_clock",
    "start_bound",
    "tables_at",
]
