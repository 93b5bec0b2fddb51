"""Checks on physical plans: pushdown, partition pruning, no Python in batch jobs."""

import contextlib
import io
import os

import pytest

from worklog.plans import catalog, changes, drafting, integrity, reports, sessions
from worklog.plans.common import run_clock
from worklog.sources.tables import read_tables, write_tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_period_filter_reaches_the_scan(spark, data_root):
    df = reports.run_entries_since(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "GreaterThanOrEqual(started_at," in text
    assert "description" in text and "ReadSchema" in text


def test_monthly_report_reads_only_needed_columns(spark, data_root):
    text = plan_text(reports.run_monthly_hours(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "started_at" in line][0]
    assert "description" not in scan and "issue_id" not in scan


def test_period_filter_prunes_date_partitions(spark, data_root, scratch):
    target = os.path.join(scratch, "partitioned")
    write_tables(read_tables(spark, os.path.join(data_root, "sf0.001")), target)
    t = read_tables(spark, target)
    text = plan_text(reports.filter_period(t.time_entries, run_clock(spark), "month"))
    assert "PartitionFilters: [isnotnull(start_date" in text
    assert "start_date" in text and ">= 2025-11-30" in text


BATCH_RUNS = [
    reports.run_time_report, reports.run_timesheet, reports.run_monthly_hours, reports.run_issue_totals,
    catalog.run_customer_tree, catalog.run_booking_targets, catalog.run_projects_by_recency,
    changes.run_entry_change_merge, changes.run_ensure_projects,
    integrity.run_integrity_violations, integrity.run_note_backlinks,
    drafting.run_extract_results, drafting.run_register_issues, drafting.run_chat_transcripts,
    sessions.run_sessionize, sessions.run_timer_status,
]


@pytest.mark.parametrize("run", BATCH_RUNS, ids=lambda r: r.__name__)
def test_batch_plans_run_no_python(spark, data_root, run):
    text = plan_text(run(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_replay_shuffles_the_log_only_once(spark, data_root):
    import re

    text = plan_text(sessions.run_sessionize(spark, os.path.join(data_root, "sf0.001")))
    assert "Bucketed: true" in text
    assert not re.search(r"hashpartitioning\(timer_id#\d+L?, _chunk#\d+L?", text)


@pytest.mark.parametrize("run", [sessions.run_sessionize, sessions.run_timer_status], ids=lambda r: r.__name__)
def test_replay_reads_the_log_four_times_at_most(spark, data_root, run):
    text = plan_text(run(spark, os.path.join(data_root, "sf0.001")))
    assert text.split("===")[0].count("Scan parquet") <= 2 * 4  # each scan is named in the tree and in its details
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("worklog_staged")]
