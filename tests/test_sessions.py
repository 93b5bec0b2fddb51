import datetime as dt
import os

import pytest

from worklog import schema as S
from worklog.clock import Clock
from worklog.plans import sessions as R
from worklog.sources.tables import read_table

from oracle import norm_rows
from replay import replay_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_sessionize_equals_row_by_row_replay(spark, data_root, scale, chunk):
    commands = read_table(spark, os.path.join(data_root, scale), "timer_commands")
    sessions, rejected = R.replay(commands, chunk)
    want_sessions, want_rejected = replay_rows(commands.collect())
    assert norm_rows([tuple(r) for r in sessions.collect()]) == norm_rows(want_sessions)
    assert sorted((r.timer_id, r.seq) for r in rejected.collect()) == sorted(want_rejected)


def _ts(h, m):
    return dt.datetime(2024, 1, 24, h, m, tzinfo=dt.timezone.utc)


# One made-up timer: idle stop, blank toggle, three sessions, the last one open.
TIMER = [
    (1, 1, _ts(8, 0), "stop", None, None, None),
    (1, 2, _ts(8, 5), "toggle", " ", None, None),
    (1, 3, _ts(9, 0), "toggle", "api", "draft", None),
    (1, 4, _ts(9, 30), "toggle", "Web", "final", None),
    (1, 5, _ts(10, 0), "toggle", "ops", "deploy", None),
    (1, 6, _ts(10, 15), "stop", None, None, None),
    (1, 7, _ts(11, 0), "toggle", "api", "review", None),
]


@pytest.mark.parametrize("chunk", [2, 3, 100])
def test_sessionize_example(spark, chunk):
    commands = spark.createDataFrame(TIMER, S.TIMER_COMMANDS)
    got = R.sessionize(commands, chunk).orderBy("start_seq").collect()
    assert [(r.start_seq, r.project, r.description, r.started_at.hour, r.ended_at and r.ended_at.minute) for r in got] == [
        (3, "api", "final", 9, 30),
        (5, "ops", "deploy", 10, 15),
        (7, "api", "review", 11, None),
    ]


def test_timer_status_example(spark):
    commands = spark.createDataFrame(TIMER, S.TIMER_COMMANDS)
    clock = Clock("2024-01-24T12:00:00Z", "UTC")
    row = R.timer_status(commands, clock, "en", 3).collect()[0]
    assert (row.running, row.project, row.elapsed_secs, row.label) == (True, "api", 3600, "api – 01:00:00")
    idle = spark.createDataFrame(TIMER[:6], S.TIMER_COMMANDS)
    row = R.timer_status(idle, clock, "de").collect()[0]
    assert (row.running, row.project, row.label) == (False, None, "Kein Timer aktiv")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_timer_replay_assigns_projects(spark, data_root, scale):
    from worklog.sources.tables import read_tables

    folder = os.path.join(data_root, scale)
    t = read_tables(spark, folder)
    commands = read_table(spark, folder, "timer_commands")
    applied = R.timer_replay(t, commands, 3)
    rows = applied.result.collect()
    names = {r.name: r.id for r in t.projects.collect()}
    top = max(names.values())
    new_ids = {}
    for r in rows:
        if r.project in names:
            assert r.project_id == names[r.project]
        else:
            assert r.project_id > top
            assert new_ids.setdefault(r.project, r.project_id) == r.project_id
    assert len(set(new_ids.values())) == len(new_ids)
    want, _ = replay_rows(commands.collect())
    assert len(rows) == len(want)
    entries = applied.tables["time_entries"]
    assert entries.count() == t.time_entries.count() + len(rows)
    assert entries.select("id").distinct().count() == t.time_entries.select("id").distinct().count() + len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", ["sessionize", "timer_status"])
def test_replay_matches_sql(spark, data_root, scale, name):
    from worklog.plans.common import run_clock
    from worklog.plans.reports_sql import render
    from worklog.plans.sessions_sql import SESSIONS_SQL

    from oracle import assert_same, duck

    folder = os.path.join(data_root, scale)
    run = {"sessionize": R.run_sessionize, "timer_status": R.run_timer_status}[name]
    assert_same(run(spark, folder), duck(folder), render(SESSIONS_SQL[name], run_clock(spark)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name", ["timer_replay", "stream_sessions", "stream_daily_totals", "stream_timer_status", "timer_stream_entries"]
)
def test_replay_jobs_match_sql(spark, data_root, scale, name):
    from worklog.plans.common import run_clock
    from worklog.plans.reports_sql import render
    from worklog.plans.sessions_sql import SESSIONS_SQL
    from worklog.streaming import sessions as ST

    from oracle import assert_same, duck

    runs = {
        "timer_replay": R.run_timer_replay,
        "stream_sessions": ST.run_stream_sessions,
        "stream_daily_totals": ST.run_stream_daily_totals,
        "stream_timer_status": ST.run_stream_timer_status,
        "timer_stream_entries": ST.run_timer_stream_entries,
    }
    folder = os.path.join(data_root, scale)
    assert_same(runs[name](spark, folder), duck(folder), render(SESSIONS_SQL[name], run_clock(spark)))


def test_hot_timer_replays_exactly(spark):
    import random

    # Made-up log: timer 1 holds most commands, with stops, blank toggles, repeats and time going back.
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for timer, count in ((1, 600), (2, 40), (3, 15)):
        t = base
        for seq in range(1, count + 1):
            t = t + dt.timedelta(minutes=rng.randint(0, 50))
            ts = t - dt.timedelta(minutes=90) if rng.random() < 0.05 else t
            action = "stop" if rng.random() < 0.2 else "toggle"
            project = rng.choice(["api", " Web ", "", None, "ops"]) if action == "toggle" else None
            desc = rng.choice([None, "work", "  fix  "])
            rows.append((timer, seq, ts, action, project, desc, rng.choice([None, 5])))
    rows += rows[:20]
    commands = spark.createDataFrame(rows, S.TIMER_COMMANDS)
    want_sessions, want_rejected = replay_rows(commands.collect())
    for chunk in (7, 64):
        sessions, rejected = R.replay(commands, chunk)
        assert norm_rows([tuple(r) for r in sessions.collect()]) == norm_rows(want_sessions)
        assert sorted((r.timer_id, r.seq) for r in rejected.collect()) == sorted(want_rejected)
