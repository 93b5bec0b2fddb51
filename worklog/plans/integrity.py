"""Integrity of the work-log tables: reports, cascades, quarantine and link audits.

The database declares five primary keys, three unique keys, seven foreign
keys with delete rules, two checks and NOT NULL columns.  Exported data can
break any of them; these jobs find the breaks, apply the delete rules in
bulk, and load exports into clean tables with the offending rows set aside.

The foreign-key graph is acyclic: customers -> projects -> notes -> issues
-> time entries (entries also reference projects, notes also customers).  A
single pass in that order therefore reaches the fixed point that "apply the
rules until nothing changes" asks for: a table's kept rows depend only on its
parents' final kept rows.  Duplicate keys are found with partial aggregates
(``count > 1``) and joined back, not with windows, so a hot key is spread out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog import schema as S
from worklog.functions.text import WS_CLASS, strip
from worklog.operators.skew import join_frequent
from worklog.plans.common import output_base, tables_at
from worklog.session import use_utc
from worklog.sources.tables import PARENTS_FIRST, Tables, new_folder, read_table, table_path, write_table

# (child table, column, parent table, delete rule of the parent)
FOREIGN_KEYS = [
    ("projects", "customer_id", "customers", "set_null"),
    ("time_entries", "project_id", "projects", "cascade"),
    ("time_entries", "issue_id", "issues", "set_null"),
    ("notes", "project_id", "projects", "cascade"),
    ("notes", "customer_id", "customers", "cascade"),
    ("issues", "project_id", "projects", "cascade"),
    ("issues", "note_id", "notes", "set_null"),
]

UNIQUE_KEYS = {"customers": ["name"], "projects": ["name"], "issues": ["repo", "number"]}
UNIQUE_RULE = {"customers": "unique:name", "projects": "unique:name", "issues": "unique:repo_number"}


# Rejected rows as JSON from which they can be restored: microseconds and NULLs included.
EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key values (all non-NULL) occur in more than one row."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    nonnull = df.where(cond)
    dup = nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return nonnull.join(dup, keys, "left_semi")


def _row_rules(name: str, df: DataFrame) -> Column:
    """The rules that a row breaks on its own (NOT NULL and checks), with NULL in place of those it keeps."""
    rules: list[Column] = []
    for f in S.TABLES[name].fields:
        if not f.nullable:
            rules.append(F.when(F.col(f.name).isNull(), F.lit(f"not_null:{f.name}")))
    if name == "time_entries":
        rules.append(F.when(F.col("ended_at") < F.col("started_at"), F.lit("check:ended_at")))
    if name == "notes":
        rules.append(F.when(F.col("project_id").isNull() & F.col("customer_id").isNull(), F.lit("check:owner")))
    return F.array(*rules)


def _claims(name: str, df: DataFrame) -> DataFrame:
    """All that one pass over a table says about broken rules: ``rule, id``, and the ``parent`` row that would heal it.

    A rule that the row breaks on its own has no parent.
    """
    nobody = F.struct(F.lit(None).cast("string").alias("table"), F.lit(None).cast("long").alias("id"))
    broken = F.transform(F.array_compact(_row_rules(name, df)), lambda rule: F.struct(rule.alias("rule"), nobody.alias("parent")))
    links = [
        F.when(
            F.col(column).isNotNull(),
            F.struct(
                F.lit(f"foreign_key:{column}").alias("rule"),
                F.struct(F.lit(parent).alias("table"), F.col(column).cast("long").alias("id")).alias("parent"),
            ),
        )
        for child, column, parent, _ in FOREIGN_KEYS
        if child == name
    ]
    claims = F.concat(broken, F.array_compact(F.array(*links))) if links else broken
    return df.select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"), F.inline(claims))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def integrity_violations(t: Tables) -> DataFrame:
    """One row per distinct (table_name, rule, id) breaking a declared rule.

    References are counted per parent before they are looked up, so that those
    to a parent that very many rows name are dealt over many tasks.
    """
    tables = dict(t.items())
    claims = _union([_claims(name, df) for name, df in tables.items()])
    links = claims.where("parent.table IS NOT NULL")
    named = links.groupBy("parent").agg(F.count(F.lit(1)).alias("links"))
    rows = _union([df.select(F.lit(1).alias("row")) for df in tables.values()]).count()
    ids = _union([df.where("id IS NOT NULL").select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id")) for name, df in tables.items()])
    ids = ids.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n"))
    parents = ids.select(F.struct(F.col("table_name").alias("table"), "id").alias("parent"))
    named = named.join(parents.withColumn("exists", F.lit(True)), "parent", "left")
    columns = ["table_name", "rule", "id"]
    found = [
        claims.where("parent.table IS NULL"),
        join_frequent(links, named, ["parent"], "links", rows).where("exists IS NULL"),
        ids.where("n > 1").withColumn("rule", F.lit("primary_key")),
    ]
    for name, keys in UNIQUE_KEYS.items():
        shared = _shared_keys(tables[name].select(F.col("id").cast("long").alias("id"), *keys), keys)
        found.append(shared.select(F.lit(name).alias("table_name"), F.lit(UNIQUE_RULE[name]).alias("rule"), "id"))
    return _union([df.select(*columns) for df in found]).distinct()


# --------------------------------------------------------------------------
# Cascading deletes
# --------------------------------------------------------------------------


def _ids(df: DataFrame | None, existing: DataFrame) -> DataFrame:
    """Requested ids that exist (a delete of an unknown id does nothing)."""
    have = existing.select("id").where(F.col("id").isNotNull()).distinct()
    if df is None:
        return have.limit(0)
    return df.select(F.col("id").cast("long")).distinct().join(have, "id", "left_semi")


def cascade_delete(
    t: Tables,
    customers: DataFrame | None = None,
    projects: DataFrame | None = None,
    issues: DataFrame | None = None,
) -> tuple[DataFrame, Tables]:
    """Delete customers, projects and issues and follow every delete rule.

    Returns ``(changes, tables)``: ``changes`` has one row per affected row,
    ``table_name, id, action`` with action ``deleted`` or ``cleared <column>``
    (a row both cleared and deleted is only ``deleted``); ``tables`` are the
    five tables afterwards.  Links that were already broken are left alone.
    """
    entries = t.time_entries.distinct()
    del_c = _ids(customers, t.customers)
    del_p = _ids(projects, t.projects)
    marker = F.lit(True)

    proj = t.projects.join(del_p.withColumn("_gone", marker), "id", "left").join(
        del_c.select(F.col("id").alias("customer_id"), marker.alias("_cust_gone")), "customer_id", "left"
    )
    notes = (
        t.notes.join(del_p.select(F.col("id").alias("project_id"), marker.alias("_p_gone")), "project_id", "left")
        .join(del_c.select(F.col("id").alias("customer_id"), marker.alias("_c_gone")), "customer_id", "left")
        .withColumn("_gone", F.coalesce("_p_gone", "_c_gone", F.lit(False)))
    )
    del_n = notes.where("_gone").select("id")
    req_i = _ids(issues, t.issues)
    iss = (
        t.issues.join(del_p.select(F.col("id").alias("project_id"), marker.alias("_p_gone")), "project_id", "left")
        .join(req_i.withColumn("_req", marker), "id", "left")
        .join(del_n.select(F.col("id").alias("note_id"), marker.alias("_note_gone")), "note_id", "left")
        .withColumn("_gone", F.coalesce("_p_gone", "_req", F.lit(False)))
    )
    del_i = iss.where("_gone").select("id")
    ent = (
        entries.join(del_p.select(F.col("id").alias("project_id"), marker.alias("_gone")), "project_id", "left")
        .join(del_i.select(F.col("id").alias("issue_id"), marker.alias("_issue_gone")), "issue_id", "left")
        .withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    )

    def report(name: str, df: DataFrame, cleared: Column, column: str) -> DataFrame:
        return df.where(F.col("_gone") | cleared).select(
            F.lit(name).alias("table_name"),
            "id",
            F.when(F.col("_gone"), F.lit("deleted")).otherwise(F.lit(f"cleared {column}")).alias("action"),
        )

    proj = proj.withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    changes = (
        del_c.select(F.lit("customers").alias("table_name"), "id", F.lit("deleted").alias("action"))
        .unionByName(report("projects", proj, F.col("_cust_gone").isNotNull(), "customer_id"))
        .unionByName(report("notes", notes, F.lit(False), ""))
        .unionByName(report("issues", iss, F.col("_note_gone").isNotNull(), "note_id"))
        .unionByName(report("time_entries", ent, F.col("_issue_gone").isNotNull(), "issue_id"))
        .distinct()
    )
    after = Tables(
        customers=t.customers.join(del_c, "id", "left_anti"),
        projects=proj.where(~F.col("_gone"))
        .withColumn("customer_id", F.when(F.col("_cust_gone").isNotNull(), F.lit(None).cast("long")).otherwise(F.col("customer_id")))
        .select(*t.projects.columns),
        time_entries=ent.where(~F.col("_gone"))
        .withColumn("issue_id", F.when(F.col("_issue_gone").isNotNull(), F.lit(None).cast("long")).otherwise(F.col("issue_id")))
        .select(*t.time_entries.columns),
        notes=notes.where(~F.col("_gone")).select(*t.notes.columns),
        issues=iss.where(~F.col("_gone"))
        .withColumn("note_id", F.when(F.col("_note_gone").isNotNull(), F.lit(None).cast("long")).otherwise(F.col("note_id")))
        .select(*t.issues.columns),
    )
    return changes, after


# --------------------------------------------------------------------------
# Ingest with quarantine
# --------------------------------------------------------------------------

# Parents before children, so each table is checked against its parents'
# final kept rows.
INGEST_ORDER = PARENTS_FIRST


def _quarantine_reasons(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` (distinct) with ``_rule``: the first rule each row breaks, or NULL."""
    reasons: list[Column] = []
    for f in S.TABLES[name].fields:
        if not f.nullable:
            reasons.append(F.when(F.col(f.name).isNull(), F.lit(f"not_null:{f.name}")))
    checked = rows
    dup_id = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    checked = checked.join(dup_id.select("id", F.lit(True).alias("_dup_id")), "id", "left")
    reasons.append(F.when(F.col("_dup_id"), F.lit("primary_key")))
    if name in UNIQUE_KEYS:
        keys = UNIQUE_KEYS[name]
        dup = (
            rows.where(F.col(keys[0]).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where("_n > 1")
            .select(*keys, F.lit(True).alias("_dup_key"))
        )
        checked = checked.join(dup, keys, "left")
        reasons.append(F.when(F.col("_dup_key"), F.lit(UNIQUE_RULE[name])))
    for child, col, parent, _ in FOREIGN_KEYS:
        if child != name:
            continue
        ids = parents[parent].select(F.col("id").alias(col), F.lit(True).alias(f"_ok_{col}")).distinct()
        checked = checked.join(ids, col, "left")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull(), F.lit(f"foreign_key:{col}")))
    if name == "time_entries":
        reasons.append(F.when(F.col("ended_at") < F.col("started_at"), F.lit("check:ended_at")))
    if name == "notes":
        reasons.append(F.when(F.col("project_id").isNull() & F.col("customer_id").isNull(), F.lit("check:owner")))
    return checked.withColumn("_rule", F.coalesce(*reasons))


def ingest_worklog(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the five tables with declared schemas, drop exact repeats, quarantine rule breakers.

    Clean tables are written as Parquet below ``target`` (a new folder; time
    entries partitioned by UTC start date) together with a ``quarantine``
    table of ``table_name, rule, row`` (the row as JSON).  Each table is
    checked against its parents as written, which also cuts the lineage.
    Returns ``table_name, rows_in, rows_out, rows_quarantined``.
    """
    use_utc(spark)
    kept: dict[str, DataFrame] = {}
    summary: list[DataFrame] = []
    for name in INGEST_ORDER:
        raw = read_table(spark, source, name)
        rows = raw.distinct()
        checked = _quarantine_reasons(name, rows, kept)
        cols = [f.name for f in S.TABLES[name].fields]
        good = checked.where(F.col("_rule").isNull()).select(*cols)
        bad = checked.where(F.col("_rule").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_rule").alias("rule"), F.to_json(F.struct(*cols), EXACT_JSON).alias("row")
        )
        write_table(good, target, name)
        bad.write.mode("append").parquet(table_path(target, "quarantine"))
        kept[name] = read_table(spark, target, name)
        quarantined = spark.read.parquet(table_path(target, "quarantine")).where(F.col("table_name") == name)
        rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = kept[name].agg(F.count(F.lit(1)).alias("rows_out"))
        rows_q = quarantined.agg(F.count(F.lit(1)).alias("rows_quarantined"))
        summary.append(_one_row(name, rows_in, rows_out, rows_q))
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


def _one_row(name: str, *singles: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row by a tagged union and a final aggregate."""
    cols = [s.columns[0] for s in singles]
    tagged = None
    for s, c in zip(singles, cols):
        part = s.select(*[(F.col(c) if o == c else F.lit(None).cast("long")).alias(o) for o in cols])
        tagged = part if tagged is None else tagged.unionByName(part)
    assert tagged is not None
    return tagged.agg(*[F.max(c).cast("long").alias(c) for c in cols]).select(F.lit(name).alias("table_name"), *cols)


# --------------------------------------------------------------------------
# Back-link audit
# --------------------------------------------------------------------------

BACKLINK_PATTERN = r"\A→ Issue #([0-9]+) \(([^)]*)\): ([^" + WS_CLASS[1:-1] + r"]+)\z"


def note_backlinks(notes: DataFrame, issues: DataFrame) -> DataFrame:
    """Back-link lines in note bodies, checked against the issues table.

    A body splits at '\\n' (a trailing '\\r' is dropped); lines are numbered
    from 1.  A stripped line reading exactly '→ Issue #<digits> (<repo>):
    <url>' is a back-link.  Each is matched to the issue with that (repo,
    number): ``linked`` says whether that issue names this note, and
    ``url_matches`` whether the URLs agree (NULL without an issue).
    """
    lines = notes.select(
        F.col("id").alias("note_id"), F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line")
    ).select(
        "note_id",
        (F.col("pos") + 1).cast("long").alias("line_no"),
        strip(F.regexp_replace("line", r"\r\z", "")).alias("line"),
    )
    found = lines.where(F.col("line").rlike(BACKLINK_PATTERN)).select(
        "note_id",
        "line_no",
        F.regexp_extract("line", BACKLINK_PATTERN, 1).try_cast("int").alias("number"),
        F.regexp_extract("line", BACKLINK_PATTERN, 2).alias("repo"),
        F.regexp_extract("line", BACKLINK_PATTERN, 3).alias("url"),
    )
    iss = issues.select(
        F.col("id").alias("issue_id"), "repo", "number", F.col("note_id").alias("_inote"), F.col("url").alias("_iurl")
    )
    return found.join(iss, ["repo", "number"], "left").select(
        "note_id",
        "line_no",
        "number",
        "repo",
        "url",
        "issue_id",
        F.coalesce(F.col("_inote") == F.col("note_id"), F.lit(False)).alias("linked"),
        F.when(F.col("issue_id").isNotNull(), F.col("url") == F.col("_iurl")).alias("url_matches"),
    )


# --------------------------------------------------------------------------
# Runs over a folder of exported tables
# --------------------------------------------------------------------------


def run_integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_violations(tables_at(spark, folder))


def run_note_backlinks(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return note_backlinks(t.notes, t.issues)


def run_ingest_worklog(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_worklog(spark, folder, new_folder(output_base(spark), "ingest"))
