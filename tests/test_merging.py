"""Merging work logs and projects; the small logs are made up and their results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from worklog import schema as S
from worklog.plans.merging import entries_by_origin, merge_duplicate_projects, merge_worklogs
from worklog.sources.tables import Tables

from test_plans import plan_text

AT = dt.datetime(2025, 1, 1)


def log(spark, customers=(), projects=(), notes=(), issues=(), entries=()):
    """A work log from ids, references and names."""
    rows = {
        "customers": [(i, name, AT) for i, name in customers],
        "projects": [(i, name, customer, AT, None) for i, name, customer in projects],
        "notes": [(i, project, customer, f"note {i}", "", AT, AT) for i, project, customer in notes],
        "issues": [(i, project, note, repo, number, "", "", "open", AT) for i, project, note, repo, number in issues],
        "time_entries": [(i, project, text, AT, None, issue) for i, project, text, issue in entries],
    }
    return Tables(**{name: spark.createDataFrame(rows[name], S.TABLES[name]) for name in S.TABLES})


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_merge_worklogs(spark):
    a = log(
        spark,
        customers=[(1, "Acme"), (2, "Beta")],
        projects=[(1, "Web", 1), (2, "App", None)],
        notes=[(1, 1, None)],
        issues=[(1, 1, 1, "a/web", 5)],
        entries=[(1, 1, "a1", 1), (2, 9, "lost project", None), (2, 9, "lost project", None), (3, 2, "lost issue", 3)],
    )
    b = log(
        spark,
        customers=[(1, "Beta"), (7, "Gamma"), (8, "Gamma")],
        projects=[(1, "App", 1), (4, "New", 8), (5, "Odd", 99)],
        notes=[(1, 4, 7), (2, None, 55)],
        issues=[(1, 4, 2, "a/web", 5), (2, 1, 1, "a/web", 6), (3, 1, 77, "a/web", 7)],
        entries=[(1, 1, "b1", 1), (-4, 4, "b2", 2), (6, 5, "b3", 88), (9, 66, "b4", None), (6, 5, "b3", 88)],
    )
    merged = merge_worklogs(a, b)
    t = merged.tables
    assert rows(t.customers, "id", "name") == [(1, "Acme"), (2, "Beta"), (3, "Gamma")]
    projects = rows(t.projects, "id", "name", "customer_id")
    # Entry 2 of the first log names project 9: no new project may take that id.
    assert projects[:2] == [(1, "Web", 1), (10, "New", 3)] and projects[3] == (2, "App", None)
    assert projects[2][:2] == (11, "Odd") and projects[2][2] < 0
    notes = rows(t.notes, "id", "project_id", "customer_id")
    assert notes[:2] == [(1, 1, None), (2, 10, 3)] and notes[2][:2] == (3, None) and notes[2][2] < 0
    issues = rows(t.issues, "id", "project_id", "note_id", "number")
    assert issues[:2] == [(1, 1, 1, 5), (4, 2, 2, 6)] and issues[2][:2] == (5, 2) and issues[2][2] < 0
    assert t.time_entries.count() == 3 + 4
    found = rows(entries_by_origin(t, merged.ids["time_entries"]), "*")
    assert found == [
        ("a", 1, 1, "Web", "Acme", "a/web", 5),
        ("a", 3, 3, "App", None, None, None),
        ("b", -4, 4, "New", "Gamma", "a/web", 6),
        ("b", 1, 5, "App", None, "a/web", 5),
        ("b", 6, 6, "Odd", None, None, None),
    ]


def test_merge_with_an_empty_log(spark):
    some = log(spark, customers=[(3, "A")], projects=[(4, "P", 3)], entries=[(5, 4, "x", None)])
    for a, b, expected in ((some, log(spark), ("a", 5, 5, "P", "A")), (log(spark), some, ("b", 5, 1, "P", "A"))):
        merged = merge_worklogs(a, b)
        assert rows(entries_by_origin(merged.tables, merged.ids["time_entries"]), "*") == [(*expected, None, None)]


def with_nulls(t):
    """The log with NULL for empty project names and for project -1."""
    named = t.projects.withColumn("name", F.nullif("name", F.lit("")))
    return t.replace(projects=named, time_entries=t.time_entries.withColumn("project_id", F.nullif("project_id", F.lit(-1))))


def test_merge_keeps_odd_rows(spark):
    """Repeated rows, an issue with id 0 beside entries without one, and NULL in names and references."""
    a = log(
        spark,
        projects=[(1, "Web", None), (1, "Web", None), (2, "", None)],
        issues=[(0, 1, None, "a/web", 5)],
        entries=[(1, 1, "", 0), (2, 1, "", None), (2, 1, "", None), (3, 2, "", None), (4, -1, "", 0)],
    )
    b = log(
        spark,
        projects=[(0, "Web", None), (0, "Web", None), (5, "", None)],
        issues=[(0, 0, None, "a/web", 6), (0, 0, None, "a/web", 6)],
        entries=[(1, 0, "", 0), (1, 0, "", 0), (2, 0, "", None), (3, 5, "", None), (4, -1, "", None)],
    )
    merged = merge_worklogs(with_nulls(a), with_nulls(b))
    assert merged.tables.time_entries.count() == 4 + 4
    assert rows(entries_by_origin(merged.tables, merged.ids["time_entries"]), "log", "source_id", "id", "project", "issue_number") == [
        ("a", 1, 1, "Web", 5),
        ("a", 2, 2, "Web", None),
        ("a", 3, 3, None, None),
        ("b", 1, 5, "Web", 6),
        ("b", 2, 6, "Web", None),
    ]


def test_merge_works_out_new_ids_once(spark):
    some = log(spark, customers=[(3, "A")], projects=[(4, "P", 3)], issues=[(1, 4, None, "a/b", 1)], entries=[(5, 4, "x", 1)])
    ids = merge_worklogs(some, some).ids
    assert not [name for name in ("customers", "projects", "issues") if "Join" in plan_text(ids[name])]


def test_merge_duplicate_projects(spark):
    names = ["API 12", "api  12", " Api 12 ", "Cafe", "Café", "CAFÉ", "new b", "New  b", "NEW B"]
    t = log(
        spark,
        projects=[(k, name, None) for k, name in enumerate(names, 1)],
        notes=[(1, 2, None), (2, None, None)],
        issues=[(1, 3, None, "a/b", 1)],
        entries=[(1, 2, "", None), (1, 2, "", None), (2, 2, "", None), (3, 1, "", None), (4, 8, "", None), (5, 77, "", None)],
    )
    established = t.projects.filter("id IN (2, 3, 4, 5, 6)").select("id")
    applied = merge_duplicate_projects(t, established)
    assert rows(applied.result, "*") == sorted(
        [
            ("API 12", "api  12", 1),
            (" Api 12 ", "api  12", 0),
            ("CAFÉ", "Café", 0),
            ("new b", "NEW B", 0),
            ("New  b", "NEW B", 1),
        ],
        key=repr,
    )
    assert rows(applied.tables["projects"], "id") == [(2,), (4,), (5,), (9,)]
    assert rows(applied.tables["time_entries"], "id", "project_id") == [(1, 2), (2, 2), (3, 2), (4, 9), (5, 77)]
    assert rows(applied.tables["notes"], "id", "project_id") == [(1, 2), (2, None)]
    assert rows(applied.tables["issues"], "id", "project_id") == [(1, 2)]
    assert merge_duplicate_projects(t.replace(**applied.tables), established).result.count() == 0
