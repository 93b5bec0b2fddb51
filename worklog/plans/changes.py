"""Bulk changes to the work-log tables.

The timer writes one row at a time under autocommit.  Here every change is a
row of a change table carrying ``seq`` (its order) and, where it stamps a
time, ``ts``.  A job returns the same tables as applying the rows one by one
in ``seq`` order: invalid rows are rejected first (and reported with a
reason), then the last valid change per target row wins, and the first
insert per unique key wins.  A change to an unknown id does nothing.

"Last per key" is a ``max_by`` aggregate and "first per key" a ``min``
aggregate joined back, never a window per key, so a key that receives a
third of all changes is still pre-aggregated on every partition.  New ids
are the current maximum id plus the rank in request order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.text import blank_to_null, strip, strip_or_empty
from worklog.functions.timing import ts_literal
from worklog.operators.dedupe import one_per_key
from worklog.operators.ranking import dense_new_ids, max_id
from worklog import schema as S
from worklog.plans.common import log_at, output_base, tables_at
from worklog.session import checkpoint_dir
from worklog.sources.tables import Tables, new_folder, table_path, write_table


@dataclass(frozen=True)
class Applied:
    """What a change job produced: its result rows, the new tables and the rejects."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None


def save_applied(spark: SparkSession, applied: Applied, label: str) -> DataFrame:
    """Write what a job produced to a new folder below the output base; returns its result as written.

    Tables are plain Parquet files here (entries ordered by start, so scans
    still skip row groups by time); ``write_tables`` gives the date-partitioned
    layout for a full copy.
    """
    target = new_folder(output_base(spark), label)
    for name, df in applied.tables.items():
        if name in S.TABLES:
            write_table(df, target, name, by_start_date=False)
    if applied.rejects is not None:
        applied.rejects.write.parquet(table_path(target, "rejects"))
    saved = next((name for name, df in applied.tables.items() if df is applied.result and name in S.TABLES), "result")
    if saved == "result":
        applied.result.write.parquet(table_path(target, saved))
    return spark.read.schema(applied.result.schema).parquet(table_path(target, saved))


def _rejects(df: DataFrame, reason, *keys: str) -> DataFrame:
    return df.select(*keys, reason.alias("reason") if not isinstance(reason, str) else F.lit(reason).alias("reason"))


def _last_per(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """The change with the highest ``seq`` per ``key`` (a partial aggregate)."""
    payload = F.struct(*[F.col(c).alias(c) for c in value_cols])
    return changes.groupBy(key).agg(F.max_by(payload, F.col("seq")).alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in value_cols]
    )


# --------------------------------------------------------------------------
# Get-or-create by name
# --------------------------------------------------------------------------


def _ensure_by_name(existing: DataFrame, requests: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shared get-or-create: (per-name result, new rows, rejects of blank names)."""
    named = requests.withColumn("_name", strip("name"))
    rejects = named.where(F.col("_name").isNull() | (F.col("_name") == "")).select(
        *[c for c in requests.columns if c not in ("name",)], F.col("name"), F.lit("blank_name").alias("reason")
    )
    wanted = (
        named.where(F.col("_name") != "")
        .groupBy(F.col("_name").alias("name"))
        .agg(F.min("ts").alias("_first_ts"))
    )
    have = existing.select(F.col("name"), F.col("id").alias("_old_id"), F.col("created_at").alias("_old_created"))
    joined = wanted.join(have, "name", "left")
    fresh = dense_new_ids(
        joined.where(F.col("_old_id").isNull()), [F.col("_first_ts"), F.col("name")], max_id(existing), "_new_id"
    )
    result = joined.where(F.col("_old_id").isNotNull()).select(
        "name",
        F.col("_old_id").alias(id_col),
        F.lit(False).alias("is_new"),
        F.col("_old_created").alias("created_at"),
    ).unionByName(
        fresh.select(
            "name",
            F.col("_new_id").alias(id_col),
            F.lit(True).alias("is_new"),
            F.col("_first_ts").alias("created_at"),
        )
    )
    new_rows = result.where("is_new")
    return result, new_rows, rejects


def ensure_projects(projects: DataFrame, requests: DataFrame) -> Applied:
    """Get or create projects by stripped, case-sensitive name.

    ``requests`` has ``name`` and ``ts``; a new project is created at the
    ``ts`` of its first request.  Existing projects are unchanged; blank
    names are rejected.  Result: ``name, project_id, is_new, created_at``.
    """
    result, new_rows, rejects = _ensure_by_name(projects, requests, "project_id")
    appended = projects.unionByName(
        new_rows.select(
            F.col("project_id").alias("id"),
            "name",
            F.lit(None).cast("long").alias("customer_id"),
            "created_at",
            F.lit(None).cast("string").alias("github_repo"),
        )
    )
    return Applied(result, {"projects": appended}, rejects)


def ensure_projects_from_commands(projects: DataFrame, commands: DataFrame) -> Applied:
    """Get or create the projects typed into timer toggles (one request per command)."""
    req = one_per_key(commands.where((F.col("action") == "toggle") & F.col("project").isNotNull()), ["timer_id", "seq"])
    return ensure_projects(projects, req.select("timer_id", "seq", "ts", F.col("project").alias("name")))


def ensure_customers(customers: DataFrame, names: DataFrame, as_of: dt.datetime) -> Applied:
    """Get or create customers by stripped, case-sensitive name; new ones are created at ``as_of``.

    Result: ``name, customer_id, is_new``.
    """
    req = names.select("name").withColumn("ts", ts_literal(as_of))
    result, new_rows, rejects = _ensure_by_name(customers, req, "customer_id")
    appended = customers.unionByName(new_rows.select(F.col("customer_id").alias("id"), "name", "created_at"))
    return Applied(result.select("name", "customer_id", "is_new"), {"customers": appended}, rejects.drop("ts"))


# --------------------------------------------------------------------------
# Project attributes
# --------------------------------------------------------------------------


def assign_customers(projects: DataFrame, customers: DataFrame, changes: DataFrame) -> Applied:
    """Set (or, with NULL, clear) project customers; an unknown customer id is rejected.

    ``changes``: ``seq, project_id, customer_id``.  The last valid change per
    project wins; past entries follow in every report because reports read
    the project's current customer.
    """
    known = customers.select(F.col("id").alias("customer_id"))
    valid = changes.where(F.col("customer_id").isNull()).unionByName(
        changes.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_semi")
    )
    rejects = changes.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti")
    last = _last_per(valid, "project_id", ["customer_id"]).select(
        F.col("project_id").alias("id"), F.col("customer_id").alias("_new"), F.lit(True).alias("_hit")
    )
    out = projects.join(last, "id", "left").select(
        "id",
        "name",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("customer_id")).alias("customer_id"),
        "created_at",
        "github_repo",
    )
    return Applied(out, {"projects": out}, _rejects(rejects, "unknown_customer", "seq"))


def set_project_repos(projects: DataFrame, changes: DataFrame) -> Applied:
    """Set project repositories from typed text: stripped, blank becomes NULL, no format check.

    ``changes``: ``seq, project_id, repo``; the last change per project wins.
    """
    last = _last_per(changes.withColumn("repo", blank_to_null("repo")), "project_id", ["repo"]).select(
        F.col("project_id").alias("id"), F.col("repo").alias("_new"), F.lit(True).alias("_hit")
    )
    out = projects.join(last, "id", "left").select(
        "id",
        "name",
        "customer_id",
        "created_at",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("github_repo")).alias("github_repo"),
    )
    return Applied(out, {"projects": out})


# --------------------------------------------------------------------------
# Time entries
# --------------------------------------------------------------------------

ENTRY_COLUMNS = ["id", "project_id", "description", "started_at", "ended_at", "issue_id"]


def start_entries(t: Tables, starts: DataFrame) -> Applied:
    """Append open entries for timer starts; other open entries stay open.

    ``starts``: ``timer_id, seq, ts, project_id, description, issue_id``.  A
    start naming an unknown project or issue is rejected.  Result:
    ``timer_id, seq, entry_id, project_id, description, started_at,
    ended_at, issue_id``.
    """
    projects = t.projects.select(F.col("id").alias("project_id"))
    issues = t.issues.select(F.col("id").alias("issue_id"))
    s = starts
    no_project = s.join(projects, "project_id", "left_anti")
    s = s.join(projects, "project_id", "left_semi")
    bad_issue = s.where(F.col("issue_id").isNotNull()).join(issues, "issue_id", "left_anti")
    ok = s.where(F.col("issue_id").isNull()).unionByName(
        s.where(F.col("issue_id").isNotNull()).join(issues, "issue_id", "left_semi")
    )
    numbered = dense_new_ids(ok, [F.col("ts"), F.col("timer_id"), F.col("seq")], max_id(t.time_entries), "entry_id")
    result = numbered.select(
        "timer_id",
        "seq",
        "entry_id",
        "project_id",
        strip_or_empty("description").alias("description"),
        F.col("ts").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
        "issue_id",
    )
    appended = t.time_entries.unionByName(
        result.select(F.col("entry_id").alias("id"), *ENTRY_COLUMNS[1:]), allowMissingColumns=True
    )
    rejects = _rejects(no_project, "unknown_project", "timer_id", "seq").unionByName(
        _rejects(bad_issue, "unknown_issue", "timer_id", "seq")
    )
    return Applied(result, {"time_entries": appended}, rejects)


def _entry_changes(changes: DataFrame, op: str) -> DataFrame:
    return one_per_key(changes.where(F.col("op") == op), ["seq"])


def stop_entries(time_entries: DataFrame, changes: DataFrame) -> Applied:
    """Apply stops: end = ts and description = stripped text; an end before the start is rejected."""
    entries = one_per_key(time_entries, ["id"])
    stops = _entry_changes(changes, "stop").join(
        entries.select(F.col("id").alias("entry_id"), "started_at"), "entry_id"
    )
    valid = stops.where(F.col("ts") >= F.col("started_at"))
    rejects = _rejects(stops.where(F.col("ts") < F.col("started_at")), "end_before_start", "seq")
    last = _last_per(valid.withColumn("_desc", strip_or_empty("description")), "entry_id", ["ts", "_desc"])
    out = entries.join(last.withColumnRenamed("entry_id", "id"), "id", "left").select(
        "id",
        "project_id",
        F.coalesce("_desc", "description").alias("description"),
        "started_at",
        F.when(F.col("ts").isNotNull(), F.col("ts")).otherwise(F.col("ended_at")).alias("ended_at"),
        "issue_id",
    )
    return Applied(out, {"time_entries": out}, rejects)


def edit_descriptions(time_entries: DataFrame, changes: DataFrame) -> Applied:
    """Replace descriptions with stripped text, the highest ``seq`` per entry winning."""
    entries = one_per_key(time_entries, ["id"])
    edits = _entry_changes(changes, "edit").withColumn("_desc", strip_or_empty("description"))
    last = _last_per(edits, "entry_id", ["_desc"]).withColumnRenamed("entry_id", "id")
    out = entries.join(last, "id", "left").select(
        "id", "project_id", F.coalesce("_desc", "description").alias("description"), "started_at", "ended_at", "issue_id"
    )
    return Applied(out, {"time_entries": out})


def discard_entries(time_entries: DataFrame, changes: DataFrame) -> Applied:
    """Delete the entries named by discards, open or closed."""
    entries = one_per_key(time_entries, ["id"])
    ids = _entry_changes(changes, "discard").select(F.col("entry_id").alias("id"))
    out = entries.join(ids, "id", "left_anti").select(*ENTRY_COLUMNS)
    return Applied(out, {"time_entries": out})


def merge_entry_changes(time_entries: DataFrame, changes: DataFrame) -> Applied:
    """Apply the history window's edit log (stop, edit, discard) in ``seq`` order.

    Per entry: changes after its first discard find no entry and do nothing;
    a stop stamped before the start is rejected; the last valid stop sets the
    end; the last valid stop or edit sets the (stripped) description; a
    discard deletes the entry.
    """
    checkpoint_dir(changes.sparkSession)
    entries = one_per_key(time_entries, ["id"])
    known = one_per_key(changes, ["seq"]).join(entries.select(F.col("id").alias("entry_id"), "started_at"), "entry_id").checkpoint()
    first_discard = known.where(F.col("op") == "discard").groupBy("entry_id").agg(F.min("seq").alias("_discard_seq"))
    live = known.join(first_discard, "entry_id", "left").where(
        F.col("_discard_seq").isNull() | (F.col("seq") <= F.col("_discard_seq"))
    )
    bad_stop = (F.col("op") == "stop") & (F.col("ts") < F.col("started_at"))
    rejects = _rejects(live.where(bad_stop), "end_before_start", "seq")
    valid_text = F.when(F.col("op").isin("stop", "edit") & ~bad_stop, F.col("seq"))
    outcome = live.groupBy(F.col("entry_id").alias("id")).agg(
        F.max(F.col("op") == "discard").alias("_discarded"),
        F.max_by(strip_or_empty("description"), valid_text).alias("_desc"),
        F.max_by("ts", F.when(F.col("op") == "stop", valid_text)).alias("_end"),
    )
    out = entries.join(outcome, "id", "left").where(~F.coalesce("_discarded", F.lit(False))).select(
        "id",
        "project_id",
        F.coalesce("_desc", "description").alias("description"),
        "started_at",
        F.coalesce("_end", "ended_at").alias("ended_at"),
        "issue_id",
    )
    return Applied(out, {"time_entries": out}, rejects)


# --------------------------------------------------------------------------
# Notes and issues
# --------------------------------------------------------------------------

NOTE_COLUMNS = ["id", "project_id", "customer_id", "title", "body", "created_at", "updated_at"]


def create_notes(t: Tables, rows: DataFrame) -> Applied:
    """Append notes that have at least one owner, every given owner existing.

    ``rows``: ``seq, ts, project_id, customer_id, title, body``.  NULL texts
    become ''; texts are stored as given.  Result: ``seq, note_id,
    project_id, customer_id, title, body, created_at, updated_at``.
    """
    p = t.projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_p_ok"))
    c = t.customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_c_ok"))
    checked = rows.join(p, "project_id", "left").join(c, "customer_id", "left")
    reason = (
        F.when(F.col("project_id").isNull() & F.col("customer_id").isNull(), F.lit("no_owner"))
        .when(F.col("project_id").isNotNull() & F.col("_p_ok").isNull(), F.lit("unknown_project"))
        .when(F.col("customer_id").isNotNull() & F.col("_c_ok").isNull(), F.lit("unknown_customer"))
    )
    checked = checked.withColumn("_reason", reason)
    rejects = _rejects(checked.where(F.col("_reason").isNotNull()), F.col("_reason"), "seq")
    ok = checked.where(F.col("_reason").isNull())
    numbered = dense_new_ids(ok, [F.col("seq")], max_id(t.notes), "note_id")
    result = numbered.select(
        "seq",
        "note_id",
        "project_id",
        "customer_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("body", F.lit("")).alias("body"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    appended = t.notes.unionByName(result.select(F.col("note_id").alias("id"), *NOTE_COLUMNS[1:]))
    return Applied(result, {"notes": appended}, rejects)


def update_notes(notes: DataFrame, changes: DataFrame) -> Applied:
    """Replace title (stripped) and body (as given) and stamp ``updated_at``; highest ``seq`` wins."""
    prepared = changes.withColumn("_title", strip_or_empty("title")).withColumn("_body", F.coalesce("body", F.lit("")))
    last = _last_per(prepared, "note_id", ["ts", "_title", "_body"]).withColumnRenamed("note_id", "id")
    out = notes.join(last, "id", "left").select(
        "id",
        "project_id",
        "customer_id",
        F.when(F.col("ts").isNotNull(), F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(F.col("ts").isNotNull(), F.col("_body")).otherwise(F.col("body")).alias("body"),
        "created_at",
        F.coalesce("ts", "updated_at").alias("updated_at"),
    )
    return Applied(out, {"notes": out})


def delete_notes(notes: DataFrame, issues: DataFrame, ids: DataFrame) -> Applied:
    """Delete notes; issues that came from them stay, with ``note_id`` cleared.

    Result: ``id, note_id`` of every issue after the deletion.
    """
    gone = ids.select(F.col("id")).distinct().join(notes.select("id"), "id", "left_semi")
    kept = notes.join(gone, "id", "left_anti")
    cleared = gone.select(F.col("id").alias("note_id"), F.lit(True).alias("_gone"))
    new_issues = issues.join(cleared, "note_id", "left").withColumn(
        "note_id", F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col("note_id"))
    ).select(*issues.columns)
    return Applied(new_issues.select("id", "note_id"), {"notes": kept, "issues": new_issues})


ISSUE_COLUMNS = ["id", "project_id", "note_id", "repo", "number", "title", "url", "state", "created_at"]


def create_issues(t: Tables, rows: DataFrame) -> Applied:
    """Append issues in state 'open'; a repeated (repo, number) is rejected, never merged.

    ``rows``: ``seq, ts, project_id, note_id, repo, number, title, url``.  In
    ``seq`` order a row is rejected if its project is unknown, its non-NULL
    note is unknown, or its (repo, number) belongs to an issue or to an
    earlier accepted row.  Result: ``seq, status, repo, number, issue_id``.
    """
    checkpoint_dir(rows.sparkSession)
    p = t.projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_p_ok"))
    n = t.notes.select(F.col("id").alias("note_id"), F.lit(True).alias("_n_ok"))
    taken = t.issues.select("repo", "number", F.lit(True).alias("_taken"))
    checked = rows.join(p, "project_id", "left").join(n, "note_id", "left").join(taken, ["repo", "number"], "left")
    reason = (
        F.when(F.col("_p_ok").isNull(), F.lit("unknown_project"))
        .when(F.col("note_id").isNotNull() & F.col("_n_ok").isNull(), F.lit("unknown_note"))
        .when(F.col("_taken").isNotNull(), F.lit("duplicate_repo_number"))
    )
    checked = checked.withColumn("_reason", reason)
    firsts = (
        checked.where(F.col("_reason").isNull())
        .groupBy("repo", "number")
        .agg(F.min("seq").alias("_first_seq"))
    )
    checked = checked.join(firsts, ["repo", "number"], "left").withColumn(
        "_reason",
        F.when(F.col("_reason").isNotNull(), F.col("_reason")).when(
            F.col("seq") != F.col("_first_seq"), F.lit("duplicate_repo_number")
        ),
    ).checkpoint()
    accepted = dense_new_ids(checked.where(F.col("_reason").isNull()), [F.col("seq")], max_id(t.issues), "issue_id")
    refused = checked.where(F.col("_reason").isNotNull())
    result = accepted.select(
        "seq", F.lit("created").alias("status"), "repo", "number", "issue_id"
    ).unionByName(
        refused.select("seq", F.lit("rejected").alias("status"), "repo", "number", F.lit(None).cast("long").alias("issue_id"))
    )
    new_rows = accepted.select(
        F.col("issue_id").alias("id"),
        "project_id",
        "note_id",
        "repo",
        "number",
        "title",
        "url",
        F.lit("open").alias("state"),
        F.col("ts").alias("created_at"),
    )
    return Applied(
        result,
        {"issues": t.issues.unionByName(new_rows), "created": accepted},
        _rejects(refused, F.col("_reason"), "seq"),
    )


def set_issue_states(issues: DataFrame, changes: DataFrame) -> Applied:
    """Set issue states to any string; the last change per issue by ``seq`` wins."""
    last = _last_per(changes, "issue_id", ["state"]).select(F.col("issue_id").alias("id"), F.col("state").alias("_new"), F.lit(True).alias("_hit"))
    out = issues.join(last, "id", "left").withColumn(
        "state", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("state"))
    ).select(*ISSUE_COLUMNS)
    return Applied(out.select("id", "state"), {"issues": out})


# --------------------------------------------------------------------------
# Runs over a folder of exported tables and logs
# --------------------------------------------------------------------------


def run_ensure_projects(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    applied = ensure_projects_from_commands(t.projects, log_at(spark, folder, "timer_commands"))
    return save_applied(spark, applied, "ensure-projects")


def run_stop_entries(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    applied = stop_entries(t.time_entries, log_at(spark, folder, "entry_changes"))
    return save_applied(spark, applied, "stop-entries")


def run_edit_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return edit_descriptions(t.time_entries, log_at(spark, folder, "entry_changes")).result


def run_discard_entries(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return discard_entries(t.time_entries, log_at(spark, folder, "entry_changes")).result


def run_entry_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    applied = merge_entry_changes(t.time_entries, log_at(spark, folder, "entry_changes"))
    return save_applied(spark, applied, "entry-changes")
