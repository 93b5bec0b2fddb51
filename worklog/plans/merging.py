"""Making one work log out of records that exist twice.

* ``merge_worklogs``: take the rows of a second installation into a shared
  log.  What both have becomes one; everything else gets a new id.
* ``merge_duplicate_projects``: projects whose names differ only in case or
  spacing become one, with all their bookings.

Scale notes.  Rows find their counterpart by joins on names, new ids come from
a parallel rank, and references follow through joins with the maps of old to
new ids, which Spark broadcasts while they are small.  Only ids travel through
these joins; the rows themselves stay where their id put them.  The maps are
worked out once and kept for all tables that refer to them.  Names are looked up
once per project and issue booked together, not once per entry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklog.functions.text import WS_CLASS, strip
from worklog.operators.dedupe import one_per_key
from worklog.operators.ranking import dense_new_ids
from worklog.operators.skew import join_frequent, left_join_sparse
from worklog.plans.changes import Applied
from worklog.plans.integrity import FOREIGN_KEYS, UNIQUE_KEYS
from worklog.session import checkpoint_dir
from worklog.sources.tables import Tables


@dataclass(frozen=True)
class Merged:
    """The merged tables, and per table the ids of the second log's rows: ``old``, ``new``, and whether ``fresh``."""

    tables: Tables
    ids: dict[str, DataFrame]


def _extent(t: Tables, name: str) -> tuple[int, int]:
    """Lowest and highest id of a table, including ids that only references name."""
    frames = dict(t.items())
    ids = frames[name].select("id")
    for child, column, parent, _ in FOREIGN_KEYS:
        if parent == name:
            ids = ids.union(frames[child].select(column))
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    return low or 0, high or 0


def _new_ids(first: DataFrame, second: DataFrame, keys: list[str], above: int) -> DataFrame:
    """Ids of the second table's rows in the merged one.

    A row merges into the lowest id of the first table with its keys, or else
    into the first row of its own table that has them.
    """
    checkpoint_dir(second.sparkSession)
    if not keys:
        return dense_new_ids(second.select(F.col("id").alias("old")), [F.col("old")], F.lit(above), "new").withColumn("fresh", F.lit(True))
    groups = second.groupBy(*keys).agg(F.min("id").alias("leader"))
    groups = groups.join(first.groupBy(*keys).agg(F.min("id").alias("new")), keys, "left").checkpoint()
    fresh = dense_new_ids(groups.filter("new IS NULL").drop("new"), [F.col("leader")], F.lit(above), "new")
    met = groups.filter("new IS NOT NULL").withColumn("leader", F.lit(None).cast("long"))
    found = second.join(fresh.unionByName(met), keys).select(
        F.col("id").alias("old"), "new", F.coalesce(F.col("id") == F.col("leader"), F.lit(False)).alias("fresh")
    )
    return found.checkpoint()


def merge_worklogs(first: Tables, second: Tables) -> Merged:
    """Take the rows of ``second`` into ``first``, whose rows and ids stay as they are.

    Customers and projects with the same name, and issues with the same
    repository and number, become one; notes and entries are all taken over.
    All references of the second log follow its rows.  A reference that names
    no row of its own log gets an id that no row has, and stays broken.
    Repeated rows of a log count once.
    """
    a = {name: one_per_key(df, ["id"]) for name, df in first.items()}
    b = {name: one_per_key(df, ["id"]) for name, df in second.items()}
    extents = {name: _extent(first, name) for name in a}
    ids = {name: _new_ids(a[name], b[name], UNIQUE_KEYS.get(name, []), extents[name][1]) for name in a}
    # Below all ids of the first log, and different for each id that is missing.
    parents = {parent for _, _, parent, _ in FOREIGN_KEYS}
    unused = {parent: min(extents[parent][0], 0) - 1 + _extent(second, parent)[0] for parent in parents}
    taken = {}
    for name, rows in b.items():
        links = {column: parent for child, column, parent, _ in FOREIGN_KEYS if child == name}
        followed = rows.select("id", *links)
        for column, parent in links.items():
            follow = ids[parent].select(F.col("old").alias(column), "new")
            followed = left_join_sparse(followed, follow, column, "id")
            followed = followed.withColumn(column, F.coalesce("new", unused[parent] - F.col(column))).drop("new")
        fresh = ids[name].filter("fresh").select(F.col("old").alias("id"), "new")
        renewed = rows.drop(*links).join(fresh, "id").join(followed, "id").drop("id").withColumnRenamed("new", "id")
        taken[name] = renewed.select(*rows.columns)
    return Merged(Tables(**{name: a[name].unionByName(taken[name]) for name in a}), ids)


def entries_by_origin(merged: Tables, entry_ids: DataFrame) -> DataFrame:
    """Every entry of a merged log whose project exists, with the log ('a' or 'b') and the id that it came from."""
    projects = merged.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"), "customer_id")
    customers = merged.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    issues = merged.issues.select(
        F.col("id").alias("issue_id"), F.col("repo").alias("issue_repo"), F.col("number").alias("issue_number")
    )
    entries = merged.time_entries.select("id", "project_id", "issue_id")
    # Names are joined to the few distinct bookings, so that each entry travels only once to get them all.
    booked = entries.groupBy("project_id", "issue_id").agg(F.count("*").alias("entries"))
    booked = left_join_sparse(booked, issues, "issue_id", "project_id")
    projects = left_join_sparse(projects, customers, "customer_id", "project_id")
    booked = booked.join(projects, "project_id")
    # Entries below the lowest new id are from the first log, and need no look-up.
    lowest = entry_ids.agg(F.min("new")).first()[0]
    taken = F.lit(False) if lowest is None else F.coalesce(F.col("id") >= lowest, F.lit(False))
    origins = entry_ids.select(F.col("new").alias("id"), "old")
    entries = entries.filter(taken).join(origins, "id", "left").unionByName(
        entries.filter(~taken).withColumn("old", F.lit(None).cast("long"))
    )
    # No issue is a booking of its own, but NULL equals nothing in a join.
    filled = {"has_issue": F.col("issue_id").isNotNull(), "issue_id": F.coalesce("issue_id", F.lit(0))}
    entries, booked = entries.withColumns(filled), booked.withColumns(filled)
    keys = ["project_id", "issue_id", "has_issue"]
    return join_frequent(entries, booked, keys, "entries", merged.time_entries.count()).select(
        F.when(F.col("old").isNull(), "a").otherwise("b").alias("log"),
        F.coalesce("old", "id").alias("source_id"),
        "id",
        "project",
        "customer",
        "issue_repo",
        "issue_number",
    )


def comparable_name(name: Column | str) -> Column:
    """A name without regard to case and to white space around and between its words."""
    return F.lower(F.regexp_replace(strip(name), WS_CLASS + "+", " "))


def merge_duplicate_projects(t: Tables, established: DataFrame) -> Applied:
    """Keep one of all projects with the same comparable name, and move the bookings of the others to it.

    ``established`` holds the ids of projects that go before all others; of
    several the lowest id stays, and where there is none, the first name by
    code point.  The project that stays is unchanged.  Result per removed
    project: ``name``, ``kept_name`` and the number of ``entries`` moved.
    """
    known = established.select("id").distinct().withColumn("known", F.lit(True))
    checkpoint_dir(t.projects.sparkSession)
    named = one_per_key(t.projects, ["id"]).join(known, "id", "left").select("id", "name", "known", comparable_name("name").alias("key"))
    rank = F.struct(F.col("known").isNull(), F.when(F.col("known"), F.col("id")), "name", "id")
    kept = named.groupBy("key").agg(F.min(rank).alias("kept")).select("key", F.col("kept.id").alias("kept_id"), F.col("kept.name").alias("kept_name"))
    moved = named.join(kept, "key").filter("id <> kept_id").select(F.col("id").alias("project_id"), "name", "kept_id", "kept_name")
    moved = moved.checkpoint()

    def follow(rows: DataFrame) -> DataFrame:
        joined = rows.join(moved.select("project_id", "kept_id"), "project_id", "left")
        return joined.withColumn("project_id", F.coalesce("kept_id", "project_id")).select(*rows.columns)

    entries = one_per_key(t.time_entries, ["id"])
    counts = entries.groupBy("project_id").agg(F.count("*").alias("entries"))
    result = moved.join(counts, "project_id", "left").select("name", "kept_name", F.coalesce("entries", F.lit(0)).alias("entries"))
    tables = {
        "projects": t.projects.join(moved.select(F.col("project_id").alias("id")), "id", "left_anti").select(*t.projects.columns),
        "time_entries": follow(entries),
        "notes": follow(t.notes),
        "issues": follow(t.issues),
    }
    return Applied(result, tables)
