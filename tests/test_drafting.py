import datetime as dt
import os

import pytest

from worklog import schema as S
from worklog.plans import drafting as D
from worklog.plans.common import run_clock
from worklog.plans.drafting_sql import DRAFTING_SQL
from worklog.plans.reports_sql import render

from oracle import assert_same, duck

RUNS = {
    "draft_requests": D.run_draft_requests,
    "chat_transcripts": D.run_chat_transcripts,
    "extract_results": D.run_extract_results,
    "extract_drafts": D.run_extract_drafts,
    "assistant_reply_parsing": D.run_assistant_reply_parsing,
    "validate_submissions": D.run_validate_submissions,
    "register_issues": D.run_register_issues,
    "issue_recording": D.run_issue_recording,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(RUNS))
def test_drafting_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same(RUNS[name](spark, folder), duck(folder), render(DRAFTING_SQL[name], run_clock(spark)))


# Made-up assistant outputs covering each JSON shape.
REPLIES = [
    (1, 1, 0, '[{"type":"result","result":"a"},1,"x",{"type":"result","result":"b"}]', ""),
    (2, 1, 1, '[{"type":"result","session_id":"s1"}]', ""),
    (2, 2, 0, '[{"type":"result","is_error":true,"result":"no","session_id":"s2"}]', ""),
    (3, 1, 0, '{"type":"result","result":"a"}', ""),
    (3, 2, 0, "[]", ""),
    (3, 3, 0, "nope", " boom "),
    (3, 4, 2, "", ""),
]


def test_extract_results_cases(spark):
    df = spark.createDataFrame(REPLIES, S.ASSISTANT_REPLIES)
    got = {(r.conv_id, r.turn): r for r in D.extract_results(df, chunk=2).collect()}
    assert (got[1, 1].status, got[1, 1].text) == ("ok", "b")
    assert (got[2, 1].status, got[2, 1].text, got[2, 1].session_id) == ("ok", "", "s1")
    assert (got[2, 2].status, got[2, 2].text, got[2, 2].session_id) == ("error", "no", "s1")
    assert [got[3, t].status for t in (1, 2, 3, 4)] == ["failed"] * 4
    assert got[3, 3].detail == "boom"
    assert got[3, 4].detail == "Exit-Code 2"


# Made-up final replies of the drafting assistant.
@pytest.mark.parametrize(
    "text, status, title, body",
    [
        ("x\nTITLE: a\r\n\r\nb", "parsed", "a", "b"),
        ("TITEL:\n\nnext\nbody", "parsed", "next", "body"),
        ("TITLE: a\nTITLE: b", "parsed", "a", "TITLE: b"),
        ("title: a", "unparsed", "", ""),
        (" TITLE: a", "unparsed", "", ""),
        ("TITLE: ", "unparsed", "", ""),
        ("x\rTITLE: a", "unparsed", "", ""),
    ],
)
def test_extract_drafts_cases(spark, text, status, title, body):
    df = spark.createDataFrame([(1, 1, text)], "conv_id long, turn long, text string")
    row = D.extract_drafts(df).collect()[0]
    assert (row.status, row.title, row.body) == (status, title, body)


# Made-up submissions: repository texts in valid and malformed shapes.
@pytest.mark.parametrize(
    "repo, title, status",
    [(" acme/api.v2 ", "t", "valid"), ("büro/app", "t", "valid"), ("acme", "t", "bad_repo"),
     ("a/b/c", "", "bad_repo"), ("a b/c", "t", "bad_repo"), ("acme/api", "  ", "no_title")],
)
def test_validate_submissions_cases(spark, repo, title, status):
    df = spark.createDataFrame([(1, 1, None, repo, title, "")], S.ISSUE_DRAFTS)
    row = D.validate_submissions(df, "en")[0].collect()[0]
    assert row.status == status
    assert row.body == "(no body)"


def test_backlink_on_empty_and_filled_bodies(spark):
    # Made-up notes and created issues.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    notes = spark.createDataFrame(
        [(1, 1, None, "Login bug", "Fails on retry", t0, t0), (2, 1, None, "x", "", t0, t0)], S.NOTES
    )
    created = spark.createDataFrame(
        [(5, t0, 1, "acme/api", 12, "https://git.example.org/acme/api/issues/12"),
         (6, t0, 2, "acme/api", 13, "u13"), (7, t0, 2, "acme/api", 14, "u14")],
        "seq long, ts timestamp, note_id long, repo string, number int, url string",
    )
    got = {r.id: r.body for r in D.append_backlinks(notes, created).result.collect()}
    assert got[1] == "Fails on retry\n\n→ Issue #12 (acme/api): https://git.example.org/acme/api/issues/12"
    assert got[2] == "\n→ Issue #13 (acme/api): u13\n\n→ Issue #14 (acme/api): u14"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_session_carry_across_small_chunks(spark, data_root, scale):
    from worklog.sources.tables import read_table

    folder = os.path.join(data_root, scale)
    df = D.extract_results(read_table(spark, folder, "assistant_replies"), chunk=2)
    assert_same(df, duck(folder), render(DRAFTING_SQL["extract_results"], run_clock(spark)))
