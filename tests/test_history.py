"""Comparing exports and restating months; small tables are made up and their results worked out by hand."""

import collections
import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from test_merging import log, rows
from worklog.clock import Clock
from worklog.plans.changes import merge_entry_changes
from worklog.plans.common import run_clock
from worklog.plans.history import compare_exports, keep_history, monthly_totals, restated_months
from worklog.sources.tables import read_table, read_tables

AS_OF = dt.datetime(2025, 3, 1, 12, 30, tzinfo=dt.timezone.utc)


def test_compare_exports(spark, scratch):
    earlier = log(
        spark,
        customers=[(1, "Acme"), (2, "Beta")],
        projects=[(1, "Web", 1), (2, "App", None), (3, "Same", None)],
        entries=[(1, 1, "text", None), (1, 1, "text", None), (2, 1, "gone", 5), (3, 1, "same", None)],
    )
    later = log(
        spark,
        customers=[(1, "Acme "), (3, "New")],
        projects=[(1, "web", None), (2, "App", 1), (3, "Same", None)],
        entries=[(1, 2, "Text", 7), (3, 1, "same", None)],
    )
    target = f"{scratch}/history"
    for _ in range(2):  # writing the same export again changes nothing
        found = rows(keep_history(compare_exports(earlier, later), AS_OF, target), "*")
    assert found == sorted(
        [
            ("customers", 1, "changed", ["name"]),
            ("customers", 2, "deleted", []),
            ("customers", 3, "added", []),
            ("projects", 1, "changed", ["name", "customer_id"]),
            ("projects", 2, "changed", ["customer_id"]),
            ("time_entries", 1, "changed", ["project_id", "description", "issue_id"]),
            ("time_entries", 2, "deleted", []),
        ],
        key=repr,
    )
    kept = spark.read.parquet(f"{target}/time_entries_history.parquet")
    assert rows(kept, "id", "change", "old_description", "old_issue_id") == [(1, "changed", "text", None), (2, "deleted", "gone", 5)]
    assert all(df.count() == 0 for df in compare_exports(later, later).values())


def month_sums(entries, names, clock):
    """Add up the entries of known projects one by one."""
    sums = collections.defaultdict(lambda: [0, dt.timedelta()])
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    for e in entries:
        if e.project_id in names:
            total = sums[f"{utc(e.started_at).astimezone(ZoneInfo(clock.tz)):%Y-%m}", e.project_id]
            total[0] += 1
            total[1] += (utc(e.ended_at) if e.ended_at else clock.as_of) - utc(e.started_at)
    return sums


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restated_months_equal_two_full_sums(spark, data_root, scale):
    folder, clock = os.path.join(data_root, scale), run_clock(spark)
    t, changes = read_tables(spark, folder), read_table(spark, folder, "entry_changes")
    names = {r.id: r.name for r in t.projects.collect()}
    before = month_sums(t.time_entries.distinct().collect(), names, clock)
    after = month_sums(merge_entry_changes(t.time_entries, changes).result.collect(), names, clock)
    expected = set()
    for key in before:
        (n, secs), (m, new) = before[key], after[key]
        if (n, secs) != (m, new):
            expected.add((*key, names[key[1]], n, m, secs.total_seconds(), new.total_seconds()))
    assert expected and {tuple(r) for r in restated_months(t, changes, clock).collect()} == expected
    reported = monthly_totals(t.time_entries.dropDuplicates(["id"]), clock)
    assert {tuple(r) for r in restated_months(t, changes, clock, reported).collect()} == expected


def test_description_edits_restate_nothing(spark):
    t = log(spark, projects=[(1, "P", None)], entries=[(1, 1, "a", None), (2, 1, "b", None)])
    changes = spark.createDataFrame(
        [(1, AS_OF, "edit", 1, "new"), (2, dt.datetime(2024, 1, 1), "stop", 2, "too early"), (3, AS_OF, "discard", 9, None)],
        "seq long, ts timestamp, op string, entry_id long, description string",
    )
    assert restated_months(t, changes, Clock("2025-03-01T12:00:00Z", "Europe/Berlin")).count() == 0
    discarded = restated_months(t, changes.withColumn("entry_id", F.lit(1)), Clock("2025-01-01T01:00:00Z", "UTC")).collect()
    assert [tuple(r) for r in discarded] == [("2025-01", 1, "P", 2, 1, 7200.0, 3600.0)]
