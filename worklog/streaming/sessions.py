"""Timer sessions as Structured Streaming queries.

``session_events`` keeps one state row per timer (``applyInPandasWithState``,
no timeout: a timer may run for days) and turns the command stream into an
append-only event log: ``opened`` when a session starts, ``closed`` with the
full session when it ends, ``rejected`` for a command whose ``seq`` is not
above the timer's last accepted one (a late copy) or whose ``ts`` goes back.
The checkpoint holds the state, so a restarted query resumes open sessions.

Second-stage queries read that event log as a stream:

* ``daily_totals_stream``: per local start day, the closed time, the number
  of open sessions and the sum of their start instants (one state row per
  day; no watermark, because a session may close days after it started).
  The running time of open sessions is added when the totals are read.
* ``timer_status_stream``: per timer, its latest opened or closed event.
* ``entries_upsert_batch``: a ``foreachBatch`` step that gives new project
  names ids and records each opened or closed session as the current
  version of its time entry, idempotently per batch id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from worklog import schema as S
from worklog.clock import Clock
from worklog.functions.labels import label
from worklog.functions.text import WHITESPACE
from worklog.functions.timing import elapsed_us, fmt_hms, local_date, truncate_secs, ts_literal
from worklog.operators.ranking import dense_new_ids, max_id
from worklog.plans.common import output_base, run_clock
from worklog.session import use_utc
from worklog.sources.tables import new_folder, read_table, table_path

EVENT_COLUMNS = [f.name for f in S.SESSION_EVENTS.fields]

TIMER_STATE = StructType(
    [
        StructField("last_seq", LongType()),
        StructField("last_ts", TimestampType()),
        StructField("start_seq", LongType()),
        StructField("project", StringType()),
        StructField("issue_id", LongType()),
        StructField("description", StringType()),
        StructField("started_at", TimestampType()),
    ]
)


def _clean(text) -> str:
    return "" if text is None or (isinstance(text, float) and pd.isna(text)) else str(text).strip(WHITESPACE)


def _value(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def advance_timer(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one micro-batch of a timer's commands to its state and emit events."""
    (timer_id,) = key
    frames = list(batches)
    batch = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=[f.name for f in S.TIMER_COMMANDS.fields])
    batch = batch.sort_values("seq", kind="stable")
    if state.exists:
        last_seq, last_ts, start_seq, project, issue_id, description, started_at = state.get
    else:
        last_seq = last_ts = start_seq = project = issue_id = description = started_at = None
    out = []
    for cmd in batch.itertuples(index=False):
        seq, ts = int(cmd.seq), pd.Timestamp(cmd.ts).to_pydatetime()
        if (last_seq is not None and seq <= last_seq) or (last_ts is not None and ts < last_ts):
            out.append((timer_id, seq, "rejected", None, None, None, None, None, None))
            continue
        last_seq, last_ts = seq, ts
        if start_seq is None:
            name = _clean(_value(cmd.project))
            if cmd.action == "toggle" and name:
                start_seq, project, started_at = seq, name, ts
                issue = _value(cmd.issue_id)
                issue_id = None if issue is None else int(issue)
                description = _clean(_value(cmd.description))
                out.append((timer_id, seq, "opened", start_seq, project, issue_id, description, started_at, None))
        else:
            closing = _value(cmd.description)
            if closing is not None:
                description = _clean(closing)
            out.append((timer_id, seq, "closed", start_seq, project, issue_id, description, started_at, ts))
            start_seq = project = issue_id = description = started_at = None
    state.update((last_seq, last_ts, start_seq, project, issue_id, description, started_at))
    events = pd.DataFrame(out, columns=EVENT_COLUMNS)
    for col in ("start_seq", "issue_id"):
        place = EVENT_COLUMNS.index(col)
        events[col] = pd.array([event[place] for event in out], dtype="Int64")
    yield events


def session_events(commands: DataFrame) -> DataFrame:
    """Session events of a (streaming) command frame, keyed and checkpointed per timer.

    Issue ids travel as text: beside nulls, pandas would turn them into floats
    and round those above 2**53.
    """
    return commands.withColumn("issue_id", F.col("issue_id").cast("string")).groupBy("timer_id").applyInPandasWithState(
        advance_timer,
        outputStructType=S.SESSION_EVENTS,
        stateStructType=TIMER_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def command_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``timer_commands`` of a folder read as a stream with its declared schema.

    A file stream watches a folder: a table stored as a folder of parts is
    read as such; a table exported as one file is read from its folder with
    a filter on its file name, so files added later with that name pattern
    are picked up too.
    """
    reader = spark.readStream.schema(S.TIMER_COMMANDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, "timer_commands")
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", "timer_commands*.parquet").parquet(folder)
    return reader.parquet(path)


def event_stream(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.readStream.schema(S.SESSION_EVENTS).parquet(events_path)


def start_session_events(commands: DataFrame, events_path: str, checkpoint: str, available_now: bool = True):
    """Start the event-log query: append-mode Parquet sink with its checkpoint."""
    writer = (
        session_events(commands)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", events_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sessions_from_events(events: DataFrame) -> DataFrame:
    """The sessions an event log describes: each closed session, plus the opened ones not yet closed."""
    cols = [f.name for f in S.SESSIONS.fields]
    closed = events.where(F.col("kind") == "closed").select(*cols)
    still_open = (
        events.where(F.col("kind") == "opened")
        .join(closed.select("timer_id", "start_seq"), ["timer_id", "start_seq"], "left_anti")
        .select(*cols)
    )
    return closed.unionByName(still_open)


# --------------------------------------------------------------------------
# Second stage: daily totals and timer status
# --------------------------------------------------------------------------


def daily_totals_stream(events: DataFrame, tz: str) -> DataFrame:
    """Per local start day: closed microseconds, open sessions and the sum of their starts."""
    start_us = F.unix_micros("started_at").cast("decimal(38,0)")
    opened = F.col("kind") == "opened"
    closed = F.col("kind") == "closed"
    deltas = events.where(opened | closed).select(
        local_date("started_at", tz).alias("day"),
        F.when(opened, F.lit(1)).otherwise(F.lit(-1)).cast("long").alias("d_open"),
        F.when(opened, start_us).otherwise(-start_us).alias("d_start"),
        F.when(closed, F.unix_micros("ended_at").cast("decimal(38,0)") - start_us)
        .otherwise(F.lit(0).cast("decimal(38,0)"))
        .alias("d_closed"),
    )
    return deltas.groupBy("day").agg(
        F.sum("d_open").alias("open_count"), F.sum("d_start").alias("open_start_us"), F.sum("d_closed").alias("closed_us")
    )


def daily_totals(snapshot: DataFrame, clock: Clock) -> DataFrame:
    """Final per-day totals from a snapshot of ``daily_totals_stream``, open sessions run to ``as_of``."""
    as_of_us = F.unix_micros(ts_literal(clock.as_of)).cast("decimal(38,0)")
    us = F.col("closed_us") + F.col("open_count").cast("decimal(38,0)") * as_of_us - F.col("open_start_us")
    return snapshot.select(
        "day", F.col("open_count").cast("long").alias("open_count"), truncate_secs(us).alias("secs")
    ).withColumn("label", fmt_hms("secs"))


def timer_status_stream(events: DataFrame, commands: DataFrame) -> DataFrame:
    """Per timer seen in the commands: its latest opened or closed session event, if any."""
    seen = commands.select("timer_id", F.lit(None).cast("long").alias("seq"), F.lit("seen").alias("kind"),
                           F.lit(None).cast("string").alias("project"), F.lit(None).cast("timestamp").alias("started_at"))
    sessions = events.where(F.col("kind").isin("opened", "closed")).select("timer_id", "seq", "kind", "project", "started_at")
    latest = F.struct(F.col("kind").alias("kind"), F.col("project").alias("project"), F.col("started_at").alias("started_at"))
    return seen.unionByName(sessions).groupBy("timer_id").agg(F.max_by(latest, F.col("seq")).alias("last"))


def timer_status(snapshot: DataFrame, clock: Clock, lang: str = "en") -> DataFrame:
    """Status rows from a snapshot of ``timer_status_stream``."""
    running = F.coalesce(F.col("last.kind") == "opened", F.lit(False))
    elapsed = truncate_secs(elapsed_us(clock, F.col("last.started_at")))
    return snapshot.select(
        "timer_id",
        running.alias("running"),
        F.when(running, F.col("last.project")).alias("project"),
        F.when(running, elapsed).alias("elapsed_secs"),
    ).withColumn(
        "label",
        F.when(F.col("running"), F.concat(F.col("project"), F.lit(" – "), fmt_hms("elapsed_secs"))).otherwise(
            F.lit(label("no_timer", lang))
        ),
    )


def snapshot_sink(path: str):
    """A ``foreachBatch`` function writing each complete result over the previous one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_complete(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run an aggregating stream over what is available, keeping its complete result at ``path``."""
    q = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(snapshot_sink(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# --------------------------------------------------------------------------
# Time entries kept current from the stream
# --------------------------------------------------------------------------


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet folder at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


ADDED_PROJECTS = StructType(
    [StructField("id", LongType()), StructField("name", StringType()), StructField("created_at", TimestampType()),
     StructField("batch_id", LongType())]
)
ENTRY_VERSIONS = StructType(
    [StructField(f.name, f.dataType) for f in S.SESSIONS.fields]
    + [StructField("project_id", LongType()), StructField("seq", LongType()), StructField("batch_id", LongType())]
)


def entries_upsert_batch(projects: DataFrame, state_dir: str):
    """A ``foreachBatch`` step that keeps time entries current from session events.

    New project names get ids above every known id in order of first start;
    each opened or closed event becomes the current version of the entry
    ``(timer_id, start_seq)``.  Output of a batch goes to a folder named by
    its batch id and is overwritten on a replay, so a re-run batch changes
    nothing.
    """
    added_path = state_dir.rstrip("/") + "/projects_added"
    versions_path = state_dir.rstrip("/") + "/entry_versions"

    def write(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        sessions = events.where(F.col("kind").isin("opened", "closed"))
        earlier = _read_or_none(spark, added_path, ADDED_PROJECTS)
        known = projects.select("id", "name")
        if earlier is not None:
            known = known.unionByName(earlier.where(F.col("batch_id") < batch_id).select("id", "name"))
        names = sessions.groupBy(F.col("project").alias("name")).agg(F.min("started_at").alias("created_at"))
        fresh = names.join(known, "name", "left_anti")
        numbered = dense_new_ids(fresh, [F.col("created_at"), F.col("name")], max_id(known), "id")
        numbered.select("id", "name", "created_at", F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
            "overwrite"
        ).parquet(f"{added_path}/batch={batch_id}")
        ids = known.unionByName(
            spark.read.schema(ADDED_PROJECTS).parquet(f"{added_path}/batch={batch_id}").select("id", "name")
        ).select(F.col("name").alias("project"), F.col("id").alias("project_id"))
        sessions.join(ids, "project").select(
            *[f.name for f in S.SESSIONS.fields], "project_id", "seq", F.lit(batch_id).cast("long").alias("batch_id")
        ).write.mode("overwrite").parquet(f"{versions_path}/batch={batch_id}")

    return write


def current_entries(state_dir: str, spark: SparkSession) -> DataFrame:
    """Each stream-kept entry in its latest version (a close supersedes the open)."""
    versions = spark.read.schema(ENTRY_VERSIONS).parquet(state_dir.rstrip("/") + "/entry_versions")
    latest = versions.groupBy("timer_id", "start_seq").agg(
        F.max_by(F.struct(*[c for c in ENTRY_VERSIONS.fieldNames() if c not in ("timer_id", "start_seq")]), F.col("seq")).alias("v")
    )
    return latest.select(
        "timer_id",
        "start_seq",
        F.col("v.project").alias("project"),
        F.col("v.project_id").alias("project_id"),
        F.col("v.issue_id").alias("issue_id"),
        F.col("v.description").alias("description"),
        F.col("v.started_at").alias("started_at"),
        F.col("v.ended_at").alias("ended_at"),
    )


# --------------------------------------------------------------------------
# Runs over a folder of exported tables and logs
# --------------------------------------------------------------------------


def _session_log(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Run the event-log query over the folder's commands; returns (work folder, events path)."""
    use_utc(spark)
    work = new_folder(output_base(spark), "stream")
    events_path = work + "/events.parquet"
    q = start_session_events(command_stream(spark, folder), events_path, work + "/_checkpoints/events")
    q.awaitTermination()
    return work, events_path


def run_stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The event log of the folder's commands, one row per (timer_id, seq, kind).

    A command rejected for its time and delivered again is rejected twice in
    the log; the result lists that event once.
    """
    _, events_path = _session_log(spark, folder)
    return spark.read.schema(S.SESSION_EVENTS).parquet(events_path).dropDuplicates()


def run_stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    clock = run_clock(spark)
    work, events_path = _session_log(spark, folder)
    snapshot = work + "/daily_totals.parquet"
    run_complete(daily_totals_stream(event_stream(spark, events_path), clock.tz), snapshot, work + "/_checkpoints/daily")
    return daily_totals(spark.read.parquet(snapshot), clock)


def run_stream_timer_status(spark: SparkSession, folder: str) -> DataFrame:
    clock = run_clock(spark)
    work, events_path = _session_log(spark, folder)
    snapshot = work + "/timer_status.parquet"
    stream = timer_status_stream(event_stream(spark, events_path), command_stream(spark, folder))
    run_complete(stream, snapshot, work + "/_checkpoints/status")
    return timer_status(spark.read.parquet(snapshot), clock, "en")


def run_timer_stream_entries(spark: SparkSession, folder: str) -> DataFrame:
    work, events_path = _session_log(spark, folder)
    projects = read_table(spark, folder, "projects")
    q = (
        event_stream(spark, events_path)
        .writeStream.foreachBatch(entries_upsert_batch(projects, work + "/entries"))
        .option("checkpointLocation", work + "/_checkpoints/entries")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_entries(work + "/entries", spark)
