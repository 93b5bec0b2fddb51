import os

import pytest

from worklog.plans import changes as M
from worklog.plans.changes_sql import CHANGES_SQL
from worklog.plans.common import run_clock
from worklog.plans.reports_sql import render
from worklog.sources.tables import read_table, read_tables

from oracle import assert_same, duck, norm_rows
from replay import py_strip

RUNS = {
    "ensure_projects": M.run_ensure_projects,
    "stop_entries": M.run_stop_entries,
    "edit_descriptions": M.run_edit_descriptions,
    "discard_entries": M.run_discard_entries,
    "entry_change_merge": M.run_entry_change_merge,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RUNS))
def test_change_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same(RUNS[name](spark, folder), duck(folder), render(CHANGES_SQL[name], run_clock(spark)))


def one_by_one(entries, changes):
    """Apply the edit log row by row, in seq order, as the history window does."""
    table = {}
    for e in entries:
        table[e.id] = list(e)
    seen = set()
    for c in sorted(changes, key=lambda c: c.seq):
        if c.seq in seen:
            continue
        seen.add(c.seq)
        row = table.get(c.entry_id)
        if row is None:
            continue
        if c.op == "discard":
            del table[c.entry_id]
        elif c.op == "edit":
            row[2] = py_strip(c.description or "")
        elif c.op == "stop" and c.ts >= row[3]:
            row[2] = py_strip(c.description or "")
            row[4] = c.ts
    return [tuple(r) for r in table.values()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_one_by_one(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    entries = read_table(spark, folder, "time_entries")
    changes = read_table(spark, folder, "entry_changes")
    got = M.merge_entry_changes(entries, changes).result.collect()
    assert norm_rows([tuple(r) for r in got]) == norm_rows(one_by_one(entries.collect(), changes.collect()))


def test_ensure_projects_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = read_tables(spark, folder)
    commands = read_table(spark, folder, "timer_commands")
    first = M.ensure_projects_from_commands(t.projects, commands)
    again = M.ensure_projects_from_commands(first.tables["projects"], commands)
    assert again.result.where("is_new").count() == 0
    assert first.rejects.count() > 0
