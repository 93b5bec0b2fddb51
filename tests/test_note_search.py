"""Note search against scoring every note for every search; notes written out here are made up."""

import collections
import datetime as dt
import math
import os
import re

import pytest

from worklog import schema as S
from worklog.plans.note_search import DEFAULT_SEARCHES, run_search_notes, search_notes, write_note_index
from worklog.sources.tables import read_table


def word_counts(text):
    return collections.Counter(w.lower() for w in re.findall(r"[^\W_]+", text))


def ranked(notes, searches):
    counts = {n.id: word_counts(f"{n.title}\n{n.body}") for n in notes}
    total, mean = len(notes), sum(sum(c.values()) for c in counts.values()) / len(notes)
    result = set()
    for search in searches:
        found = []
        for note in notes:
            own, score = counts[note.id], 0.0
            for word in word_counts(search):
                if own[word]:
                    n = sum(word in c for c in counts.values())
                    score += math.log(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * own[word] / (own[word] + 0.3 + 0.9 * sum(own.values()) / mean)
            if word_counts(search) & own:
                found.append((round(score, 6), note.updated_at, note.id))
        result |= {(search, rank, i, score) for rank, (score, _, i) in enumerate(sorted(found, reverse=True), 1)}
    return result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    notes = read_table(spark, folder, "notes").distinct().collect()
    found = {tuple(r) for r in run_search_notes(spark, folder).collect()}
    expected = ranked(notes, DEFAULT_SEARCHES)
    assert {r[:3] for r in found} == {r[:3] for r in expected} and len(found) == len(expected)
    scores = {r[:3]: r[3] for r in expected}
    assert all(abs(r[3] - scores[r[:3]]) < 2e-6 for r in found)


def test_ties_and_odd_searches(spark, scratch):
    at = [dt.datetime(2025, 1, day) for day in (1, 2, 2)]
    rows = [(k, None, 1, "Straße", "bug BUG", at[0], at[k]) for k in range(3)] + [(3, None, 1, "", "", at[0], at[0])]
    index = write_note_index(spark.createDataFrame(rows, S.NOTES), f"{scratch}/index")
    found = search_notes(index, ["STRASSE, straße!", "?", "bug", "bug"]).collect()
    assert {(r.search, r.rank, r.note_id) for r in found} == {
        (s, rank, note) for s in ("STRASSE, straße!", "bug") for rank, note in ((1, 2), (2, 1), (3, 0))
    }
    nothing = write_note_index(spark.createDataFrame([], S.NOTES), f"{scratch}/nothing")
    assert search_notes(nothing, ["bug"]).count() == 0
