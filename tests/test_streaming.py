import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from worklog import schema as S
from worklog.clock import Clock
from worklog.functions.timing import duration_us, local_date, truncate_secs
from worklog.plans import sessions as R
from worklog.sources.tables import read_table
from worklog.streaming import sessions as ST

from oracle import norm_rows


def split_commands(rows, parts):
    """Each timer's first deliveries in seq order spread over ``parts`` files; repeats go last."""
    seen, firsts, repeats = set(), [], []
    for r in rows:
        (repeats if (r.timer_id, r.seq) in seen else firsts).append(r)
        seen.add((r.timer_id, r.seq))
    by_timer = {}
    for r in sorted(firsts, key=lambda r: (r.timer_id, r.seq)):
        by_timer.setdefault(r.timer_id, []).append(r)
    batches = [[] for _ in range(parts)]
    for cmds in by_timer.values():
        for i, r in enumerate(cmds):
            batches[i * parts // len(cmds)].append(r)
    batches[-1].extend(repeats)
    return batches


def write_batch(rows, path):
    cols = [f.name for f in S.TIMER_COMMANDS.fields]
    data = {c: [getattr(r, c) for r in rows] for c in cols}
    schema = pa.schema(
        [("timer_id", pa.int64()), ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("action", pa.string()),
         ("project", pa.string()), ("description", pa.string()), ("issue_id", pa.int64())]
    )
    pq.write_table(pa.table(data, schema=schema), path)


def run_events(spark, source, work, files_per_batch=1):
    stream = spark.readStream.schema(S.TIMER_COMMANDS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    ST.start_session_events(stream, work + "/events", work + "/checkpoint").awaitTermination()
    return spark.read.schema(S.SESSION_EVENTS).parquet(work + "/events")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_equals_batch_across_restart(spark, data_root, scale, scratch):
    commands = read_table(spark, os.path.join(data_root, scale), "timer_commands")
    rows = commands.collect()
    batches = split_commands(rows, 3)
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(source)
    for i, b in enumerate(batches[:2]):
        write_batch(b, os.path.join(source, f"batch-{i}.parquet"))
    run_events(spark, source, work)
    write_batch(batches[2], os.path.join(source, "batch-2.parquet"))
    events = run_events(spark, source, work)

    want_sessions, want_rejected = R.replay(commands, 3)
    got = ST.sessions_from_events(events)
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows([tuple(r) for r in want_sessions.collect()])
    repeats = len(rows) - commands.select("timer_id", "seq").distinct().count()
    rejected = events.where(F.col("kind") == "rejected").count()
    assert rejected == want_rejected.count() + repeats
    keys = events.groupBy("timer_id", "seq", "kind").count().where("count > 1").count()
    assert keys == 0 or repeats > 0


def test_daily_totals_and_status_match_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    clock = Clock("2025-12-31T18:00:00Z", "Europe/Berlin")
    commands = read_table(spark, folder, "timer_commands")
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(source)
    for i, b in enumerate(split_commands(commands.collect(), 2)):
        write_batch(b, os.path.join(source, f"batch-{i}.parquet"))
    run_events(spark, source, work)
    snap = work + "/daily"
    ST.run_complete(ST.daily_totals_stream(ST.event_stream(spark, work + "/events"), clock.tz), snap, work + "/cp-daily")
    got = ST.daily_totals(spark.read.parquet(snap), clock).select("day", "open_count", "secs", "label")
    sessions = R.sessionize(commands)
    want = (
        sessions.groupBy(local_date("started_at", clock.tz).alias("day"))
        .agg(
            F.sum(F.col("ended_at").isNull().cast("long")).alias("open_count"),
            F.sum(duration_us(clock).cast("decimal(38,0)")).alias("us"),
        )
        .select("day", "open_count", truncate_secs("us").alias("secs"))
    )
    assert norm_rows([tuple(r)[:3] for r in got.collect()]) == norm_rows([tuple(r) for r in want.collect()])

    snap = work + "/status"
    stream = ST.timer_status_stream(
        ST.event_stream(spark, work + "/events"),
        spark.readStream.schema(S.TIMER_COMMANDS).parquet(source),
    )
    ST.run_complete(stream, snap, work + "/cp-status")
    got = ST.timer_status(spark.read.parquet(snap), clock, "en")
    want = R.timer_status(commands, clock, "en")
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows([tuple(r) for r in want.collect()])


def test_example_timer_restart_and_late_repeat(spark, scratch):
    import datetime as dt

    def ts(h, m):
        return dt.datetime(2024, 1, 24, h, m, tzinfo=dt.timezone.utc)

    # A made-up timer log, split before its sixth command.
    rows = [
        (1, 1, ts(8, 0), "stop", None, None, None), (1, 2, ts(8, 5), "toggle", " ", None, None),
        (1, 3, ts(9, 0), "toggle", "api", "draft", None), (1, 4, ts(9, 30), "toggle", "Web", "final", None),
        (1, 5, ts(10, 0), "toggle", "ops", "deploy", None),
    ]
    later = [(1, 6, ts(10, 15), "stop", None, None, None), (1, 7, ts(11, 0), "toggle", "api", "review", None),
             (1, 4, ts(9, 30), "toggle", "Web", "final", None)]
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(source)
    cols = [f.name for f in S.TIMER_COMMANDS.fields]
    def as_rows(rs):
        return [type("Command", (), dict(zip(cols, r)))() for r in rs]
    write_batch(as_rows(rows), os.path.join(source, "a.parquet"))
    run_events(spark, source, work)
    write_batch(as_rows(later), os.path.join(source, "b.parquet"))
    events = run_events(spark, source, work)
    kinds = sorted((r.seq, r.kind) for r in events.collect())
    assert kinds == [(3, "opened"), (4, "closed"), (4, "rejected"), (5, "opened"), (6, "closed"), (7, "opened")]
    sessions = sorted((r.start_seq, r.project, r.description) for r in ST.sessions_from_events(events).collect())
    assert sessions == [(3, "api", "final"), (5, "ops", "deploy"), (7, "api", "review")]


def test_stream_entries_equal_batch_replay_across_restart(spark, data_root, scratch):
    from worklog.sources.tables import read_tables

    folder = os.path.join(data_root, "odd")
    t = read_tables(spark, folder)
    commands = read_table(spark, folder, "timer_commands")
    batches = split_commands(commands.collect(), 3)
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(source)

    def upsert():
        q = (
            ST.event_stream(spark, work + "/events")
            .writeStream.foreachBatch(ST.entries_upsert_batch(t.projects, work + "/entries"))
            .option("checkpointLocation", work + "/cp-entries")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    for i, b in enumerate(batches[:2]):
        write_batch(b, os.path.join(source, f"batch-{i}.parquet"))
    run_events(spark, source, work)
    upsert()
    write_batch(batches[2], os.path.join(source, "batch-2.parquet"))
    run_events(spark, source, work)
    upsert()

    got = ST.current_entries(work + "/entries", spark)
    want = R.timer_replay(t, commands, 3).result
    cols = ["timer_id", "start_seq", "project", "issue_id", "description", "started_at", "ended_at"]
    assert norm_rows([tuple(r) for r in got.select(*cols).collect()]) == norm_rows(
        [tuple(r) for r in want.select(*cols).collect()]
    )
    assert got.count() == got.select("timer_id", "start_seq").distinct().count()
    known = {r.name: r.id for r in t.projects.collect()}
    top = max(known.values())
    fresh = {}
    for r in got.collect():
        if r.project in known:
            assert r.project_id == known[r.project]
        else:
            assert r.project_id > top and fresh.setdefault(r.project, r.project_id) == r.project_id
    assert len(set(fresh.values())) == len(fresh)


def test_large_issue_ids_survive_beside_nulls(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    large = 2**53 + 1  # made-up ids that a float cannot hold
    at = [datetime(2025, 3, 3, 9, m, tzinfo=timezone.utc) for m in range(5)]
    rows = [
        Row(timer_id=1, seq=1, ts=at[0], action="toggle", project="A", description=None, issue_id=large),
        Row(timer_id=1, seq=2, ts=at[1], action="stop", project=None, description=None, issue_id=None),
        Row(timer_id=1, seq=3, ts=at[2], action="toggle", project="B", description=None, issue_id=large + 2),
        Row(timer_id=1, seq=4, ts=at[3], action="stop", project=None, description=None, issue_id=None),
        Row(timer_id=1, seq=5, ts=at[4], action="toggle", project="C", description=None, issue_id=None),
    ]
    write_batch(rows[:1], os.path.join(source, "batch-0.parquet"))
    write_batch(rows[1:], os.path.join(source, "batch-1.parquet"))
    events = run_events(spark, source, os.path.join(scratch, "work")).orderBy("seq").collect()
    assert [e.issue_id for e in events] == [large, large, large + 2, large + 2, None]
