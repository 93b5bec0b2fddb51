"""Note outcomes against counting row by row."""

import datetime as dt
import os

import pytest

from worklog.plans.common import run_clock
from worklog.plans.drafting import register_issues
from worklog.plans.outcomes import run_note_outcomes
from worklog.sources.tables import read_table, read_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, data_root, scale):
    folder, as_of = os.path.join(data_root, scale), run_clock(spark).as_of.replace(tzinfo=None)
    t, receipts = read_tables(spark, folder), read_table(spark, folder, "issue_receipts")
    outcome = {n.id: [0, 0, 0, 0, 0, dt.timedelta()] for n in t.notes.collect()}
    nowhere = [0, 0, 0, 0, 0, dt.timedelta()]
    of = lambda note: outcome.get(note, nowhere)
    for draft in read_table(spark, folder, "issue_drafts").collect():
        of(draft.note_id)[0] += 1
    notes = {r.seq: r.note_id for r in receipts.collect()}
    for receipt in register_issues(t, receipts).result.collect():
        place = of(notes[receipt.seq])
        if receipt.status == "created":
            place[2] += 1
            place[3] += 1
        else:
            place[1] += 1
    issues = {i.id: i for i in t.issues.collect()}
    for issue in issues.values():
        of(issue.note_id)[2] += 1
        of(issue.note_id)[3] += issue.state == "open"
    for entry in t.time_entries.distinct().collect():
        if entry.issue_id in issues:
            place = of(issues[entry.issue_id].note_id)
            place[4] += 1
            place[5] += (entry.ended_at or as_of) - entry.started_at
    expected = {(note, *counts, total.total_seconds()) for note, (*counts, total) in outcome.items()}
    assert {tuple(r) for r in run_note_outcomes(spark, folder).collect()} == expected
    if scale != "odd":  # failures and bookings both occur
        assert any(r[2] for r in expected) and any(r[5] for r in expected)
