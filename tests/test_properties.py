"""Relations between reports that must hold on any data."""

import os

import pytest
from pyspark.sql import functions as F

from worklog.plans import reports as R
from worklog.plans.common import run_clock
from worklog.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("period", ["today", "week", "month", "all"])
def test_totals_add_up(spark, t, period):
    clock = run_clock(spark)
    total = R.period_total(t, clock, period).collect()[0].secs
    projects = R.project_totals(t, clock, period).agg(F.sum("secs")).collect()[0][0] or 0.0
    issues = R.issue_totals(t, clock, period).agg(F.sum("secs")).collect()[0][0] or 0.0
    repos = R.repo_hours(t, clock, period).agg(F.sum("secs")).collect()[0][0] or 0.0
    assert projects == pytest.approx(total, abs=1e-3)
    assert issues <= total + 1e-3 or total < 0
    assert repos == pytest.approx(issues, abs=1e-3)
    listed = R.entries_since(t, clock, period).agg(F.sum("secs")).collect()[0][0] or 0.0
    assert listed == pytest.approx(total, abs=1e-3)


def test_daily_hours_add_up_to_project_totals(spark, t):
    clock = run_clock(spark)
    daily = {r.project: r.s for r in R.daily_project_hours(t, clock).groupBy("project").agg(F.sum("secs").alias("s")).collect()}
    totals = {r.project: r.secs for r in R.project_totals(t, clock, "all").collect()}
    assert daily.keys() == totals.keys()
    for name, secs in totals.items():
        assert daily[name] == pytest.approx(secs, abs=1e-3)


def test_distinct_projects_estimate_is_close(spark, t):
    clock = run_clock(spark)
    got = R.distinct_projects_per_day(t.time_entries, clock)
    from worklog.functions.timing import local_date

    exact = (
        t.time_entries.dropDuplicates(["id"])
        .groupBy(local_date("started_at", clock.tz).alias("day"))
        .agg(F.countDistinct("project_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = got.join(exact, "day").collect()
    assert rows
    for r in rows:
        assert r.entries == r.n
        assert abs(r.projects - r.exact) <= max(1, 0.05 * r.exact)


def test_quantiles_are_actual_durations_within_rank_error(spark, t):
    q = R.entry_duration_quantiles(t).collect()
    closed = (
        t.time_entries.dropDuplicates(["id"]).where("ended_at IS NOT NULL")
        .join(t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project")), "project_id")
        .select("project", ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("d"))
    )
    by_project = {}
    for r in closed.collect():
        by_project.setdefault(r.project, []).append(r.d)
    import math

    for row in q:
        values = sorted(by_project[row.project])
        n = len(values)
        assert row.n == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
