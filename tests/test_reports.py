import os

import pytest

from worklog.plans import reports as R
from worklog.plans.common import run_clock
from worklog.plans.reports_sql import REPORT_SQL, render

from oracle import assert_same, duck

RUNS = {
    "time_report": R.run_time_report,
    "filter_period": R.run_filter_period,
    "entries_since": R.run_entries_since,
    "timesheet": R.run_timesheet,
    "project_totals": R.run_project_totals,
    "issue_totals": R.run_issue_totals,
    "today_seconds": R.run_today_seconds,
    "period_total": R.run_period_total,
    "monthly_hours": R.run_monthly_hours,
    "open_entry": R.run_open_entry,
    "history_report": R.run_history_report,
    "daily_project_hours": R.run_daily_project_hours,
    "customer_monthly_hours": R.run_customer_monthly_hours,
    "repo_hours": R.run_repo_hours,
    "distinct_projects_per_day": R.run_distinct_projects_per_day,
    "overlapping_entries": R.run_overlapping_entries,
    "weekly_project_hours": R.run_weekly_project_hours,
    "idle_gaps": R.run_idle_gaps,
    "stale_open_entries": R.run_stale_open_entries,
    "cross_project_bookings": R.run_cross_project_bookings,
    "unbooked_open_issues": R.run_unbooked_open_issues,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RUNS))
def test_report_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = RUNS[name](spark, folder)
    assert_same(df, duck(folder), render(REPORT_SQL[name], run_clock(spark)))


@pytest.mark.parametrize("chunk", [2, 1 << 16])
def test_overlaps_across_small_chunks(spark, data_root, chunk):
    from worklog.sources.tables import read_tables

    folder = os.path.join(data_root, "odd")
    df = R.overlapping_entries(read_tables(spark, folder), run_clock(spark), chunk)
    assert_same(df, duck(folder), render(REPORT_SQL["overlapping_entries"], run_clock(spark)))


@pytest.mark.parametrize("period", ["today", "month"])
def test_history_report_parts_equal_the_single_reports(spark, data_root, period):
    from worklog.sources.tables import read_tables

    from oracle import norm_rows

    t = read_tables(spark, os.path.join(data_root, "odd"))
    clock = run_clock(spark)
    report = R.history_report(t, clock, period, "en")
    pairs = [
        (report.timesheet, R.timesheet(t, clock, period, "en")),
        (report.project_totals, R.project_totals(t, clock, period)),
        (report.issue_totals, R.issue_totals(t, clock, period)),
        (report.period_total, R.period_total(t, clock, period)),
    ]
    for got, want in pairs:
        assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows([tuple(r) for r in want.collect()])
    report.release()


@pytest.mark.parametrize(
    "name, column",
    [
        ("issue_totals", "issue_id"),
        ("repo_hours", "issue_id"),
        ("cross_project_bookings", "issue_id"),
        ("entry_duration_quantiles", "ended_at"),
    ],
)
def test_filters_reach_the_scan(spark, data_root, name, column):
    df = getattr(R, f"run_{name}")(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "started_at" in line]
    assert scans and all(f"isnotnull({column}#" in line for line in scans)
