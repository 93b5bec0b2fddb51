"""Similar and mentioned issues against row-by-row searches; all rows written out here are made up."""

import os
import random
import re

import pytest

from worklog.plans.drafting import validate_submissions
from worklog.plans.matching import find_existing_issues, link_mentioned_issues, run_find_existing_issues
from worklog.sources.tables import read_table

ISSUES = "id long, project_id long, note_id long, repo string, number int, title string, url string, state string, created_at timestamp"
ENTRIES = "id long, project_id long, description string, started_at timestamp, ended_at timestamp, issue_id long"


def title_words(title):
    return {w.lower() for w in re.findall(r"[^\W_]+", title)}


def most_similar(drafts, issues):
    """Compare every draft with every issue of its repository."""
    result = set()
    for conv_id, repo, title in drafts:
        best, own = (0.0, None, None), title_words(title)
        for i in issues:
            other = title_words(i.title)
            if i.repo == repo and own & other:
                best = max(best, (len(own & other) / len(own | other), i.number, i.id), key=lambda b: (b[0], b[1] or 0, b[2] or 0))
        result.add((conv_id, best[2], best[1], best[0]))
    return result


def issue_frame(spark, rows):
    return spark.createDataFrame([(i, p, None, repo, n, title, "", "open", None) for i, p, repo, n, title in rows], ISSUES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_existing_issues_of_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    outbox = validate_submissions(read_table(spark, folder, "issue_drafts"))[1]
    drafts = [(r.conv_id, r.repo, r.title) for r in outbox.collect()]
    expected = most_similar(drafts, read_table(spark, folder, "issues").collect())
    assert {tuple(r) for r in run_find_existing_issues(spark, folder).collect()} == expected


def test_existing_issues_in_one_large_repository(spark):
    random.seed(2)
    vocabulary = ["fix"] * 30 + ["login", "Login", "import!", "größe", "API"] * 4 + [f"w{k}" for k in range(60)]
    title = lambda: " ".join(random.choices(vocabulary, k=random.randint(1, 7)))
    rows = [(k, 1, "a/hot" if k % 3 else f"a/r{k % 9}", k // 2, title()) for k in range(900)]
    issues = issue_frame(spark, rows)
    drafts = [(k, random.choice(["a/hot", "a/r0", "A/hot", "a/none"]), title()) for k in range(150)]
    drafts += [(900, "a/hot", "?!"), (901, "a/x", "Fix login flow")]
    issues = issues.union(issue_frame(spark, [(5000, 1, "a/x", 7, "login flow: fix CI")]))
    found = {tuple(r) for r in find_existing_issues(spark.createDataFrame(drafts, "conv_id long, repo string, title string"), issues).collect()}
    assert found == most_similar(drafts, issues.collect())
    assert (901, 5000, 7, 0.75) in found and (900, None, None, 0.0) in found


def test_mentions(spark):
    issues = issue_frame(spark, [(1, 1, "a/b", 12, ""), (2, 1, "a/b", 7, ""), (3, 1, "a/c", 7, ""), (4, 2, "a/b", 9, "")])
    texts = {
        "fix #12": (1, 1),
        "fix #12, see (#7)": (3, None),
        "#012 and #12 again": (1, 1),
        "#7": (2, None),
        "acme/api#12": None,
        "#12b": None,
        "# 12": None,
        "#12_": None,
        "##12": None,
        "ü#12": None,
        "-#12": None,
        "#9": None,
        "#99999999999999999999": None,
        "#12.": (1, 1),
        "": None,
    }
    rows = [(k, 1, text, None, None, None) for k, text in enumerate(texts)] + [(100, 1, "#12", None, None, 4)]
    applied = link_mentioned_issues(spark.createDataFrame(rows + rows[:1], ENTRIES), issues)
    assert {r.id: (r.candidates, r.issue_id) for r in applied.result.collect()} == {
        k: found for k, found in enumerate(texts.values()) if found
    }
    linked = {r.id: r.issue_id for r in applied.tables["time_entries"].collect()}
    assert linked == {**{k: found and found[1] for k, found in enumerate(texts.values())}, 100: 4}
