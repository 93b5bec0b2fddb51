"""Rebuilding work sessions from timer command logs.

A timer is idle or running.  While idle, a ``toggle`` whose stripped project
is non-empty opens a session; any other command does nothing.  While
running, any command closes the session; a non-NULL description on the
closing command replaces the opening one.  A command stamped before the
timer's last accepted command is rejected and has no effect.

The replay is a prefix computation per timer, done without a loop:

* Accepted: a command is accepted iff its ``ts`` is not below the maximum
  ``ts`` of all earlier commands of its timer (a rejected command never
  raises that maximum, so the running maximum over all commands equals the
  one over accepted commands).
* A ``stop`` or a toggle with a blank project always leaves the timer idle;
  call it a reset.  Between resets the remaining toggles alternate between
  opening and closing, so a non-reset command opens a session iff it is at
  an odd position counted from the last reset.  A session ends at the
  timer's next accepted command of any kind.

Scale: one timer may hold a third of all commands, so no window is
partitioned by the timer alone.  Each timer's log is cut into chunks of
consecutive ``seq`` numbers; windows run per (timer, chunk), and the values
carried from earlier chunks (running maximum, position since the last reset,
first command of the next chunk) are computed over one summary row per chunk
and joined back.  Every task therefore holds at most one chunk of a timer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.labels import label
from worklog.functions.text import strip, strip_or_empty
from worklog.functions.timing import elapsed_us, fmt_hms, truncate_secs
from worklog.operators.ranking import dense_new_ids, max_id
from worklog.plans.changes import Applied, ensure_projects
from worklog.plans.common import log_at, output_base, run_clock, tables_at
from worklog.session import checkpoint_dir
from worklog.sources.tables import Tables, new_folder, write_tables

DEFAULT_CHUNK = 1 << 16

_KEY = ["timer_id", "_chunk"]


def _chunked(commands: DataFrame, chunk: int) -> DataFrame:
    return commands.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)).cast("long"))


def stage_commands(commands: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Commands once per (timer_id, seq), stored bucketed by (timer, chunk) in a new shared folder.

    One shuffle places every chunk of a timer's log in one partition and
    drops repeated deliveries there (the de-duplication key includes the
    partitioning key, so it needs no second shuffle); each task then writes
    exactly one bucket.  Reading the bucketed table keeps that partitioning,
    so the later windows and per-chunk aggregates run without another
    shuffle of the log, and the written table cuts the lineage: a lost
    executor re-reads staged rows instead of re-running the scan.

    The catalog knows the table only while it is being opened.
    """
    spark = commands.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = new_folder(output_base(spark), "staged-commands")
    name = "worklog_staged_" + folder.rsplit("-", 1)[-1]
    (
        _chunked(commands, chunk)
        .repartition(parts, "timer_id", "_chunk")
        .dropDuplicates(["timer_id", "_chunk", "seq"])
        .sortWithinPartitions("timer_id", "_chunk", "seq")
        .write.bucketBy(parts, "timer_id", "_chunk")
        .sortBy("timer_id", "_chunk", "seq")
        .option("path", folder)
        .saveAsTable(name)
    )
    staged = spark.table(name)
    # The files are external to the catalog and stay.
    spark.sql(f"DROP TABLE {name}")
    return staged


def _local(order: str = "seq", start=W.unboundedPreceding, end=W.currentRow):
    return W.partitionBy(*_KEY).orderBy(order).rowsBetween(start, end)


def _across(start=W.unboundedPreceding, end=-1):
    return W.partitionBy("timer_id").orderBy("_chunk").rowsBetween(start, end)


def accept_commands(staged: DataFrame) -> DataFrame:
    """Staged commands with ``accepted``: ts not below every earlier ts of the timer."""
    c = staged.withColumn("_prev_local", F.max("ts").over(_local(end=-1)))
    summary = c.groupBy(*_KEY).agg(F.max("ts").alias("_cmax"))
    carry = summary.select(*_KEY, F.max("_cmax").over(_across()).alias("_prev_chunks"))
    c = c.join(carry, _KEY)
    prev = F.greatest(F.col("_prev_local"), F.col("_prev_chunks"))
    return c.withColumn("accepted", prev.isNull() | (F.col("ts") >= prev)).drop("_prev_local", "_prev_chunks")


def _opens(c: DataFrame) -> Column:
    return (F.col("action") == "toggle") & (strip_or_empty("project") != "")


def _placed(acc: DataFrame) -> DataFrame:
    """Add the place of each accepted command in its timer's log.

    ``_pos``: the 1-based count of non-reset commands since the last reset (0
    for a reset).  ``_next``: the timer's next accepted command as (seq, ts,
    description), or NULL.
    """
    command = F.struct("seq", "ts", "description")
    a = (
        acc.withColumn("_n", _opens(acc).cast("int"))
        .withColumn("_cum_n", F.sum("_n").over(_local()))
        .withColumn("_cum_at_reset", F.max(F.when(F.col("_n") == 0, F.col("_cum_n"))).over(_local()))
    )
    # What a chunk hands to its neighbours: its count since the last reset, or all if it has none, and its first command.
    chunks = a.groupBy(*_KEY).agg(
        F.sum("_n").alias("_total"), F.max("_cum_at_reset").alias("_at_reset"), F.min_by(command, F.col("seq")).alias("_first")
    )
    chunks = chunks.withColumn("_all", F.sum("_total").over(_across(end=W.currentRow)))
    reset = F.when(F.col("_at_reset").isNotNull(), F.col("_all") - F.col("_total") + F.col("_at_reset"))
    carry = chunks.withColumn("_reset_all", F.last(reset, ignorenulls=True).over(_across())).select(
        *_KEY,
        (F.col("_all") - F.col("_total") - F.coalesce("_reset_all", F.lit(0))).alias("_carry_n"),
        F.lead("_first").over(W.partitionBy("timer_id").orderBy("_chunk")).alias("_next_chunk"),
    )
    pos = F.col("_cum_n") + F.coalesce(-F.col("_cum_at_reset"), F.col("_carry_n"))
    return (
        a.withColumn("_next", F.lead(command).over(W.partitionBy(*_KEY).orderBy("seq")))
        .join(carry, _KEY)
        .withColumn("_next", F.coalesce("_next", "_next_chunk"))
        .withColumn("_pos", F.when(F.col("_n") == 1, pos).otherwise(F.lit(0)))
        .drop("_cum_n", "_cum_at_reset", "_carry_n", "_next_chunk")
    )


def replay(commands: DataFrame, chunk: int = DEFAULT_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Replay timer commands into ``(sessions, rejected)``.

    ``sessions``: timer_id, start_seq, project, issue_id, description,
    started_at, ended_at (NULL while open).  ``rejected``: timer_id, seq,
    ts, reason for commands stamped before the timer's last accepted one.
    """
    checked = accept_commands(stage_commands(commands, chunk))
    rejected = checked.where(~F.col("accepted")).select(
        "timer_id", "seq", "ts", F.lit("ts_before_last_accepted").alias("reason")
    )
    return _sessions(_placed(checked.where(F.col("accepted")))), rejected


def _starts() -> Column:
    return (F.col("_n") == 1) & (F.pmod(F.col("_pos"), F.lit(2)) == 1)


def _sessions(placed: DataFrame) -> DataFrame:
    closing_desc = F.when(F.col("_next").isNotNull() & F.col("_next.description").isNotNull(), F.col("_next.description"))
    return placed.where(_starts()).select(
        "timer_id",
        F.col("seq").alias("start_seq"),
        strip("project").alias("project"),
        "issue_id",
        strip_or_empty(F.coalesce(closing_desc, F.col("description"))).alias("description"),
        F.col("ts").alias("started_at"),
        F.col("_next.ts").alias("ended_at"),
    )


def sessionize(commands: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Work sessions replayed from timer commands (see ``replay``)."""
    return replay(commands, chunk)[0]


def timer_status(commands: DataFrame, clock: Clock, lang: str = "en", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per timer: running or idle; for a running timer its project, elapsed seconds and label.

    Every timer has an accepted command, its first one, and only the session
    of its last command can be open.
    """
    placed = _placed(accept_commands(stage_commands(commands, chunk)).where("accepted"))
    still_open = F.when(_starts() & F.col("_next").isNull(), F.struct(strip("project").alias("project"), "ts"))
    timers = placed.groupBy("timer_id").agg(F.max(still_open).alias("session"))
    return timers.select(
        "timer_id", "session.project", truncate_secs(elapsed_us(clock, "session.ts")).alias("elapsed_secs")
    ).select(
        "timer_id",
        F.col("project").isNotNull().alias("running"),
        "project",
        "elapsed_secs",
        F.when(
            F.col("project").isNotNull(),
            F.concat(F.col("project"), F.lit(" – "), fmt_hms("elapsed_secs")),
        )
        .otherwise(F.lit(label("no_timer", lang)))
        .alias("label"),
    )


def timer_replay(t: Tables, commands: DataFrame, chunk: int = DEFAULT_CHUNK) -> Applied:
    """Replay timer logs into sessions, create projects named for the first time, append entries.

    Result: ``timer_id, start_seq, project, project_id, issue_id,
    description, started_at, ended_at``.  A session's project is the
    project with exactly that name, else a new one (one id per distinct
    name, created at its first session's start).  Tables: ``projects`` with
    the new projects and ``time_entries`` with one new entry per session;
    rejects: commands stamped before their timer's last accepted command.
    """
    sessions, rejected = replay(commands, chunk)
    checkpoint_dir(commands.sparkSession)
    sessions = sessions.checkpoint()
    ensured = ensure_projects(t.projects, sessions.select(F.col("project").alias("name"), F.col("started_at").alias("ts")))
    ids = ensured.result.select(F.col("name").alias("project"), "project_id")
    result = sessions.join(ids, "project").select(
        "timer_id", "start_seq", "project", "project_id", "issue_id", "description", "started_at", "ended_at"
    )
    entries = dense_new_ids(
        result, [F.col("started_at"), F.col("timer_id"), F.col("start_seq")], max_id(t.time_entries), "id"
    )
    appended = t.time_entries.unionByName(
        entries.select("id", "project_id", "description", "started_at", "ended_at", "issue_id"),
        allowMissingColumns=True,
    )
    return Applied(result, {"projects": ensured.tables["projects"], "time_entries": appended}, rejected)


# --------------------------------------------------------------------------
# Runs over a folder of exported tables
# --------------------------------------------------------------------------


def run_sessionize(spark: SparkSession, folder: str) -> DataFrame:
    return sessionize(log_at(spark, folder, "timer_commands"))


def run_timer_status(spark: SparkSession, folder: str) -> DataFrame:
    return timer_status(log_at(spark, folder, "timer_commands"), run_clock(spark), "en")


def run_timer_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's timer log and write the resulting tables to a new folder."""
    t = tables_at(spark, folder)
    applied = timer_replay(t, log_at(spark, folder, "timer_commands"))
    target = new_folder(output_base(spark), "timer-replay")
    write_tables(t.replace(**applied.tables), target)
    applied.rejects.write.parquet(target + "/rejected_commands.parquet")
    applied.result.write.parquet(target + "/sessions.parquet")
    return spark.read.schema(applied.result.schema).parquet(target + "/sessions.parquet")
