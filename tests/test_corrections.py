"""Worked cases for gaps past midnight, entries that end before they start, and replies that are almost JSON."""

import datetime as dt
import json

from pyspark.sql import functions as F

from worklog import schema as S
from worklog.clock import Clock
from worklog.plans import drafting, reports
from worklog.plans.integrity import EXACT_JSON

CLOCK = Clock("2025-12-31T18:00:00Z", "UTC")


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def entries(spark, *spans):
    rows = [(i, 1, "", start, end, None) for i, (start, end) in enumerate(spans, 1)]
    return spark.createDataFrame(rows, S.TABLES["time_entries"])


def test_work_past_midnight_closes_a_gap(spark):
    log = entries(
        spark,
        (at(3, 22), at(4, 9)),
        (at(4, 1), at(4, 2)),
        (at(4, 8), at(4, 8, 30)),
        (at(4, 10), None),
        (at(4, 12), at(4, 13)),
        (at(5, 8), at(5, 9)),
    )
    found = sorted((r.next_entry_id, r.gap_secs) for r in reports.idle_gaps(log, CLOCK, chunk=2).collect())
    assert found == [(4, 3600.0), (5, 7200.0)]


def test_reply_must_be_json_throughout(spark):
    # Made-up assistant output.
    result = '{"type":"result","result":"a","session_id":"s"}'
    outputs = [f"[{result}] trailing", f"[{result}], [{result}]", f"[{result}]", f'[{result[:-1]},"result":"b"}}]']
    rows = [(1, i, 0, text, "") for i, text in enumerate(outputs)]
    replies = spark.createDataFrame(rows, "conv_id long, turn long, exit_code int, stdout string, stderr string")
    found = [(r.status, r.text) for r in drafting.extract_results(replies).orderBy("turn").collect()]
    assert found == [("failed", None), ("failed", None), ("ok", "a"), ("ok", "b")]


def test_rejected_rows_restore_exactly(spark):
    row = spark.createDataFrame([(1, None, at(3, 4).replace(microsecond=123456))], "id long, name string, ts timestamp")
    text = row.select(F.to_json(F.struct("*"), EXACT_JSON)).first()[0]
    assert json.loads(text) == {"id": 1, "name": None, "ts": "2025-03-03T04:00:00.123456Z"}
