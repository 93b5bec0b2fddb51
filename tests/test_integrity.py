import os

import pytest
from pyspark.sql import functions as F

from worklog.plans import integrity as I
from worklog.plans.common import run_clock
from worklog.plans.integrity_sql import INTEGRITY_SQL
from worklog.plans.reports_sql import render
from worklog.sources.tables import read_table, read_tables

from oracle import assert_same, duck

RUNS = {
    "integrity_violations": I.run_integrity_violations,
    "note_backlinks": I.run_note_backlinks,
    "ingest_worklog": I.run_ingest_worklog,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RUNS))
def test_integrity_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same(RUNS[name](spark, folder), duck(folder), render(INTEGRITY_SQL[name], run_clock(spark)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_balances_and_is_clean(spark, data_root, scale, scratch):
    folder = os.path.join(data_root, scale)
    target = os.path.join(scratch, "clean")
    summary = {r.table_name: r for r in I.ingest_worklog(spark, folder, target).collect()}
    assert set(summary) == {"customers", "projects", "time_entries", "notes", "issues"}
    for name, row in summary.items():
        distinct_in = read_table(spark, folder, name).distinct().count()
        assert row.rows_in >= distinct_in
        assert distinct_in == row.rows_out + row.rows_quarantined, name
    clean = read_tables(spark, target)
    assert I.integrity_violations(clean).count() == 0
    assert clean.time_entries.count() == summary["time_entries"].rows_out


def test_cascade_leaves_no_broken_rule(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = read_tables(spark, folder)
    before = I.integrity_violations(t).select("table_name", "rule", "id")
    _, after = I.cascade_delete(t, projects=t.projects.where(F.col("id") % 5 == 0).select("id"))
    new_breaks = I.integrity_violations(after).join(before, ["table_name", "rule", "id"], "left_anti")
    assert new_breaks.count() == 0
