"""A small hand-built work log with results worked out by hand.

Every row below is made up for the test.  The clock is Wednesday
2024-01-24 12:00 UTC.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from worklog import schema as S
from worklog.clock import Clock
from worklog.plans import catalog as C
from worklog.plans import changes as M
from worklog.plans import integrity as I
from worklog.plans import reports as R
from worklog.sources.tables import Tables


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


T0 = ts("2023-12-01 00:00:00")
CLOCK = Clock("2024-01-24T12:00:00Z", "UTC")


def url(repo, n):
    return f"https://git.example.org/{repo}/issues/{n}"


@pytest.fixture(scope="module")
def t(spark):
    customers = [(1, "Acme", T0), (2, "Birch", T0), (3, "Cedar", T0)]
    projects = [(1, "api", 1, T0, "acme/api"), (2, "Web", 1, T0, None), (3, "ops", None, T0, None),
                (4, "API", 2, T0, None), (5, "docs", None, T0, None)]
    notes = [(1, 1, None, "Login bug", "Fails on retry", T0, ts("2024-01-20 09:00:00")),
             (2, None, 1, "Contract", "Net 30", T0, ts("2024-01-21 09:00:00")),
             (3, 1, 2, "", "", T0, ts("2024-01-22 09:00:00"))]
    issues = [(1, 1, 1, "acme/api", 7, "Fix login", url("acme/api", 7), "open", T0),
              (2, 1, 3, "acme/api", 9, "Old crash", url("acme/api", 9), "closed", T0),
              (3, 2, None, "acme/web", 7, "New header", url("acme/web", 7), "open", T0)]
    entries = [
        (1, 1, "work", ts("2023-12-31 23:00:00"), ts("2024-01-01 01:00:00"), None),
        (2, 1, "work", ts("2024-01-01 00:00:00"), ts("2024-01-01 01:30:00"), 2),
        (3, 2, "work", ts("2024-01-21 23:30:00"), ts("2024-01-22 00:30:00"), 3),
        (4, 2, "work", ts("2024-01-22 00:00:00"), ts("2024-01-22 00:45:00"), 1),
        (5, 3, "work", ts("2024-01-23 22:00:00"), None, None),
        (6, 1, "work", ts("2024-01-24 08:00:00"), ts("2024-01-24 08:59:59.600000"), 1),
        (7, 3, "work", ts("2024-01-24 09:00:00"), ts("2024-01-24 09:00:00"), None),
        (8, 1, "work", ts("2024-01-24 11:29:59.300000"), None, 1),
    ]
    return Tables(
        customers=spark.createDataFrame(customers, S.CUSTOMERS),
        projects=spark.createDataFrame(projects, S.PROJECTS),
        time_entries=spark.createDataFrame(entries, S.TIME_ENTRIES),
        notes=spark.createDataFrame(notes, S.NOTES),
        issues=spark.createDataFrame(issues, S.ISSUES),
    )


def ids(df):
    return [r.id for r in df.collect()]


def test_entries_since_periods(t):
    assert ids(R.entries_since(t, CLOCK, "today")) == [8, 7, 6]
    assert ids(R.entries_since(t, CLOCK, "week")) == [8, 7, 6, 5, 4]
    assert ids(R.entries_since(t, CLOCK, "month")) == [8, 7, 6, 5, 4, 3, 2]
    assert ids(R.entries_since(t, CLOCK, "all")) == [8, 7, 6, 5, 4, 3, 2, 1]


def test_timesheet_open_entry(t):
    row = [r for r in R.timesheet(t, CLOCK, "today", "en").collect() if r.id == 8][0]
    assert (row.date, row.time, row.duration, row.project, row.customer, row.issue, row.description) == (
        "Wed 24.01.2024", "11:29 – running", "0:30 h", "api", "Acme", "#7 Fix login", "work")
    row = [r for r in R.timesheet(t, CLOCK, "today", "de").collect() if r.id == 8][0]
    assert row.time == "11:29 – läuft"


def test_totals(t):
    got = [(r.project, round(r.secs, 1)) for r in R.project_totals(t, CLOCK, "month").collect()]
    assert got == [("ops", 50400.0), ("api", 10800.3), ("Web", 6300.0)]
    got = [(r.issue_repo, r.issue_number, r.project, round(r.secs, 1)) for r in R.issue_totals(t, CLOCK, "month").collect()]
    assert got == [("acme/api", 7, "api", 5400.3), ("acme/api", 9, "api", 5400.0),
                   ("acme/web", 7, "Web", 3600.0), ("acme/api", 7, "Web", 2700.0)]
    row = R.today_seconds(t.time_entries, CLOCK).collect()[0]
    assert (row.secs, row.label) == (5400, "01:30:00")
    totals = {p: round(R.period_total(t, CLOCK, p).collect()[0].secs, 1) for p in ("today", "week", "month", "all")}
    assert totals == {"today": 5400.3, "week": 58500.3, "month": 67500.3, "all": 74700.3}
    assert R.period_total(t, CLOCK, "all").collect()[0].label == "20:45 h"


def test_monthly_hours_and_rounding(t, spark):
    got = [tuple(r) for r in R.monthly_hours(t, CLOCK).collect()]
    assert got == [("ops", None, 14.0), ("api", "Acme", 3.0), ("Web", "Acme", 1.75)]
    # 18 s rounds to 0.01 h, 17.999999 s to 0.00 h.
    start = ts("2024-01-10 00:00:00")
    entries = spark.createDataFrame(
        [(1, 1, "", start, start + dt.timedelta(seconds=18), None),
         (2, 2, "", start, start + dt.timedelta(seconds=17, microseconds=999999), None)],
        S.TIME_ENTRIES,
    )
    hours = {r.project: r.hours for r in R.monthly_hours(t.replace(time_entries=entries), CLOCK).collect()}
    assert hours == {"api": 0.01, "Web": 0.0}


def test_open_entry_and_recency(t):
    assert ids(R.open_entry(t)) == [8]
    assert [r.name for r in C.projects_by_recency(t).orderBy("rank").collect()] == ["api", "ops", "Web", "API", "docs"]


def test_catalog_cases(t, spark):
    issues = C.open_issues(t.issues, spark.createDataFrame([(1,)], "project_id long")).collect()
    assert [r.id for r in issues] == [1]
    owners = spark.createDataFrame([(1, None), (None, 1), (None, 2)], "project_id long, customer_id long")
    got = [(r.owner_kind, r.owner_id, r.id) for r in C.notes_for(t.notes, owners, "UTC", "en").collect()]
    assert got == [("customer", 1, 2), ("customer", 2, 3), ("project", 1, 3), ("project", 1, 1)]
    tree = [(r.customer, [p.name for p in r.projects]) for r in C.customer_tree(t, "en").collect()]
    assert tree == [("Acme", ["Web", "api"]), ("Birch", ["API"]), ("Cedar", []), ("— without customer —", ["docs", "ops"])]
    names = spark.createDataFrame([(" api ",), ("API",), ("Api",)], "name string")
    resolved = {r.name: r.project_id for r in C.resolve_project_ids(t.projects, names).collect()}
    assert resolved == {" api ": 1, "API": 4, "Api": None}


def test_changes_cases(t, spark):
    deleted = M.delete_notes(t.notes, t.issues, spark.createDataFrame([(1,)], "id long"))
    assert {r.id: r.note_id for r in deleted.result.collect()} == {1: None, 2: 3, 3: None}
    rows = spark.createDataFrame(
        [(1, CLOCK.as_of, 1, None, "acme/api", 7, "dup", "u")],
        "seq long, ts timestamp, project_id long, note_id long, repo string, number int, title string, url string",
    )
    assert [r.status for r in M.create_issues(t, rows).result.collect()] == ["rejected"]


def test_cascade_cases(t, spark):
    changes, after = I.cascade_delete(t, projects=spark.createDataFrame([(1,)], "id long"))
    got = sorted((r.table_name, r.id, r.action) for r in changes.collect())
    assert got == sorted([
        ("projects", 1, "deleted"),
        ("time_entries", 1, "deleted"), ("time_entries", 2, "deleted"), ("time_entries", 6, "deleted"),
        ("time_entries", 8, "deleted"), ("time_entries", 4, "cleared issue_id"),
        ("notes", 1, "deleted"), ("notes", 3, "deleted"),
        ("issues", 1, "deleted"), ("issues", 2, "deleted"),
    ])
    changes, after = I.cascade_delete(t, customers=spark.createDataFrame([(2,)], "id long"))
    got = sorted((r.table_name, r.id, r.action) for r in changes.collect())
    assert got == sorted([("customers", 2, "deleted"), ("notes", 3, "deleted"),
                          ("projects", 4, "cleared customer_id"), ("issues", 2, "cleared note_id")])
    assert I.integrity_violations(t).count() == 0
    assert I.integrity_violations(after).count() == 0


def test_empty_tables(t, spark):
    empty = t.replace(time_entries=spark.createDataFrame([], S.TIME_ENTRIES))
    assert [tuple(r) for r in R.today_seconds(empty.time_entries, CLOCK).collect()] == [(0, "00:00:00")]
    assert [tuple(r) for r in R.period_total(empty, CLOCK, "all").collect()] == [(0.0, "0:00 h")]
    for df in (R.project_totals(empty, CLOCK, "month"), R.issue_totals(empty, CLOCK, "month"),
               R.monthly_hours(empty, CLOCK), R.open_entry(empty)):
        assert df.count() == 0


def test_berlin_daylight_saving(spark):
    clock = Clock("2024-01-24T23:30:00Z", "Europe/Berlin")
    assert clock.period_start("today") == ts("2024-01-24 23:00:00")
    entries = spark.createDataFrame([(1, 1, "", ts("2024-03-31 00:30:00"), ts("2024-03-31 01:30:00"), None)], S.TIME_ENTRIES)
    secs = entries.select(F.unix_micros("ended_at") - F.unix_micros("started_at")).collect()[0][0]
    from worklog.functions.timing import duration_us

    got = entries.select(duration_us(Clock("2024-04-01T00:00:00Z", "Europe/Berlin")).alias("us")).collect()[0].us
    assert got == secs == 3_600_000_000
