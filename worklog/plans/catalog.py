"""Look-ups over projects, customers, notes and issues.

These are the lists a timer or note editor shows: open issues to book on,
notes per owner, the customer tree, name resolution and search suggestions.
Where the editor asks about one key, these jobs take a table of keys.

Scale notes.  Lists that need a global order and a rank (customers by name,
projects by recency, suggestions per term) rank in parallel over range
partitions instead of a window without PARTITION BY, and per-term ranks
subtract each term's first global rank rather than windowing per term, so a
term that matches most projects is still spread over many tasks.  Substring
search joins substrings by equality instead of testing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.labels import label
from worklog.functions.text import LINE_BREAK_CLASS, WHITESPACE, strip
from worklog.functions.timing import local_wall
from worklog.operators.dedupe import one_per_key
from worklog.operators.matching import substring_matches
from worklog.operators.ranking import ordered_rank, ordered_rank_within
from worklog.plans.common import log_at, tables_at
from worklog.sources.tables import Tables


def open_issues(issues: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Issues in state exactly 'open' of the given projects; highest number first per project."""
    ids = project_ids.select(F.col("project_id")).distinct()
    return (
        issues.where(F.col("state") == "open")
        .join(ids, "project_id", "left_semi")
        .select("project_id", "id", "repo", "number", "title", "url")
        .orderBy("project_id", F.col("number").desc(), F.col("id").desc())
    )


def notes_for(notes: DataFrame, owners: DataFrame, tz: str, lang: str = "en") -> DataFrame:
    """Notes per owner, latest update first, with display title and modified label.

    ``owners`` has ``project_id`` and ``customer_id``.  An owner with both
    keys counts as its project; one with neither yields nothing.  A customer
    does not inherit its projects' notes.  Two equi-joins and a union avoid
    the nested-loop join an OR condition would force.
    """
    o = owners.select("project_id", "customer_id").distinct()
    by_project = (
        o.where(F.col("project_id").isNotNull())
        .select(F.col("project_id").alias("owner_id"))
        .distinct()
        .join(notes, F.col("owner_id") == notes["project_id"])
        .select(F.lit("project").alias("owner_kind"), "owner_id", notes["id"], "title", "body", "updated_at")
    )
    by_customer = (
        o.where(F.col("project_id").isNull() & F.col("customer_id").isNotNull())
        .select(F.col("customer_id").alias("owner_id"))
        .distinct()
        .join(notes, F.col("owner_id") == notes["customer_id"])
        .select(F.lit("customer").alias("owner_kind"), "owner_id", notes["id"], "title", "body", "updated_at")
    )
    return (
        by_project.unionByName(by_customer)
        .withColumn(
            "display_title",
            F.when(F.col("title") == "", F.lit(label("untitled", lang))).otherwise(F.col("title")),
        )
        .withColumn("modified", F.date_format(local_wall("updated_at", tz), "dd.MM.yyyy HH:mm"))
        .orderBy("owner_kind", "owner_id", F.col("updated_at").desc(), F.col("id").desc())
    )


def projects_with_customers(t: Tables) -> DataFrame:
    """Every project with its customer's name (NULL if none or missing), by name."""
    c = t.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    return (
        t.projects.select("id", "name", "customer_id")
        .join(c, "customer_id", "left")
        .select("id", "name", "customer_id", "customer")
        .orderBy("name", "id")
    )


def customer_tree(t: Tables, lang: str = "en") -> DataFrame:
    """One row per customer with its projects as a name-sorted array of (name, id).

    Projects without a (known) customer form one last row with a NULL id,
    present only if such a project exists.  The arrays are built with a
    partial ``collect_list`` on every partition before the shuffle.
    """
    c = t.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    known = c.select(F.col("customer_id").alias("cid"))
    p = t.projects.select("id", "name", "customer_id").join(
        known, F.col("customer_id") == F.col("cid"), "left"
    )
    owned = (
        p.where(F.col("cid").isNotNull())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("name", "id"))).alias("projects"))
    )
    empty = F.array().cast("array<struct<name:string,id:bigint>>")
    customers = c.join(owned, "customer_id", "left").select(
        "customer_id", "customer", F.coalesce("projects", empty).alias("projects"), F.lit(0).alias("_last")
    )
    orphans = (
        p.where(F.col("cid").isNull())
        .groupBy()
        .agg(F.sort_array(F.collect_list(F.struct("name", "id"))).alias("projects"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(
            F.lit(None).cast("long").alias("customer_id"),
            F.lit(label("without_customer", lang)).alias("customer"),
            "projects",
            F.lit(1).alias("_last"),
        )
    )
    return customers.unionByName(orphans).orderBy("_last", "customer", "customer_id").drop("_last")


def projects_by_id(projects: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, name, customer_id, github_repo`` per requested id; unknown ids give no row."""
    want = ids.select(F.col("id")).distinct()
    return projects.join(want, "id", "left_semi").select("id", "name", "customer_id", "github_repo")


def resolve_project_ids(projects: DataFrame, names: DataFrame) -> DataFrame:
    """Typed name (as typed) → id of the project named exactly like the stripped text, or NULL."""
    typed = names.select("name").where(F.col("name").isNotNull()).distinct()
    p = projects.select(F.col("name").alias("_pname"), F.col("id").alias("project_id"))
    return (
        typed.withColumn("_pname", strip("name"))
        .join(p, "_pname", "left")
        .select("name", "project_id")
    )


def resolve_names_from_commands(projects: DataFrame, commands: DataFrame) -> DataFrame:
    """Resolve every distinct name typed into timer commands."""
    return resolve_project_ids(projects, commands.select(F.col("project").alias("name")))


def booking_targets(t: Tables, requests: DataFrame) -> DataFrame:
    """Per start request: how many issue choices are offered and which stays selected.

    The choices are a 'no issue' option and the open issues of the project
    named by the stripped text.  The requested issue stays selected only if
    it is one of them; otherwise the 'no issue' option is (a NULL id).
    """
    req = one_per_key(requests, ["timer_id", "seq"]).select(
        "timer_id", "seq", strip("project").alias("_pname"), F.col("issue_id").alias("_want")
    )
    p = t.projects.select(F.col("name").alias("_pname"), F.col("id").alias("project_id"))
    open_ = t.issues.where(F.col("state") == "open").select(F.col("id").alias("_iid"), "project_id")
    counts = open_.groupBy("project_id").agg(F.count(F.lit(1)).alias("_n"))
    resolved = req.join(p, "_pname", "left")
    return (
        resolved.join(counts, "project_id", "left")
        .join(
            open_.withColumnRenamed("project_id", "_ipid"),
            (F.col("_want") == F.col("_iid")) & (F.col("_ipid") == F.col("project_id")),
            "left",
        )
        .select(
            "timer_id",
            "seq",
            "project_id",
            (F.lit(1) + F.coalesce("_n", F.lit(0))).cast("long").alias("option_count"),
            F.col("_iid").alias("selected_issue_id"),
        )
    )


def booking_targets_from_commands(t: Tables, commands: DataFrame) -> DataFrame:
    """Booking choices for every toggle command of the timers."""
    return booking_targets(t, commands.where(F.col("action") == "toggle"))


def projects_by_recency(t: Tables) -> DataFrame:
    """Every project name with its latest entry start and a rank: newest first, never used last."""
    last = t.time_entries.groupBy("project_id").agg(F.max("started_at").alias("last_used"))
    ranked = t.projects.select(F.col("id").alias("project_id"), "name").join(last, "project_id", "left")
    return ordered_rank(
        ranked, [F.col("last_used").desc_nulls_last(), F.col("name").asc(), F.col("project_id").asc()]
    ).select("name", "last_used", "rank")


def list_customers(customers: DataFrame) -> DataFrame:
    """All customers with a rank by name (binary order), ties by id."""
    return ordered_rank(customers.select("id", "name"), [F.col("name").asc(), F.col("id").asc()]).select(
        "id", "name", "rank"
    )


def suggest_projects(t: Tables, terms: DataFrame) -> DataFrame:
    """Per term, the project names containing it ignoring case, ranked most recently used first."""
    recency = t.time_entries.groupBy("project_id").agg(F.max("started_at").alias("last_used"))
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project")).join(
        recency, "project_id", "left"
    )
    hits = substring_matches(names, "project", terms.select("term").distinct(), "term")
    return ordered_rank_within(
        hits,
        ["term"],
        [F.col("last_used").desc_nulls_last(), F.col("project").asc(), F.col("project_id").asc()],
    ).select("term", "rank", "project")


def repo_lines(listings: DataFrame) -> DataFrame:
    """Per listing, the sorted array of cleaned repository lines.

    Lines split at every Unicode line break; those containing '/' are kept,
    stripped and sorted by code point; repeats stay.  All inside the row.
    """
    lines = F.split(F.col("stdout"), LINE_BREAK_CLASS)
    kept = F.filter(lines, lambda ln: F.contains(ln, F.lit("/")))
    cleaned = F.transform(kept, lambda ln: F.btrim(ln, F.lit(WHITESPACE)))
    return listings.select("listing_id", F.array_sort(cleaned).alias("lines"))


def suggest_repos(listings: DataFrame, terms: list[str]) -> DataFrame:
    """Per (listing, term): the cleaned repo lines containing the term ignoring case, ranked.

    ``terms`` is a short list given by the caller; each listing's lines are
    filtered per term inside the row, so no join and no shuffle is needed.
    """
    per_listing = repo_lines(listings)
    term_arr = F.array(*[F.lit(x) for x in terms]) if terms else F.array().cast("array<string>")
    per_term = per_listing.select(
        "listing_id",
        F.explode(
            F.transform(
                term_arr,
                lambda term: F.struct(
                    term.alias("term"),
                    F.filter("lines", lambda ln: F.contains(F.lower(ln), F.lower(term))).alias("hits"),
                ),
            )
        ).alias("m"),
    )
    return per_term.select(
        "listing_id", F.col("m.term").alias("term"), F.posexplode("m.hits").alias("pos", "repo")
    ).select("listing_id", "term", (F.col("pos") + 1).cast("long").alias("rank"), "repo")


# --------------------------------------------------------------------------
# Runs over a folder of exported tables
# --------------------------------------------------------------------------

CATALOG_LANG = "en"


def run_projects_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    return projects_with_customers(tables_at(spark, folder))


def run_customer_tree(spark: SparkSession, folder: str) -> DataFrame:
    return customer_tree(tables_at(spark, folder), CATALOG_LANG)


def run_resolve_project_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return resolve_names_from_commands(t.projects, log_at(spark, folder, "timer_commands"))


def run_booking_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return booking_targets_from_commands(t, log_at(spark, folder, "timer_commands"))


def run_projects_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return projects_by_recency(tables_at(spark, folder))


def run_list_customers(spark: SparkSession, folder: str) -> DataFrame:
    return list_customers(tables_at(spark, folder).customers)
