import os

import pytest

from worklog.plans import catalog as C
from worklog.plans.catalog_sql import CATALOG_SQL
from worklog.plans.common import run_clock
from worklog.plans.reports_sql import render

from oracle import assert_same, duck

RUNS = {
    "projects_with_customers": C.run_projects_with_customers,
    "customer_tree": C.run_customer_tree,
    "resolve_project_ids": C.run_resolve_project_ids,
    "booking_targets": C.run_booking_targets,
    "projects_by_recency": C.run_projects_by_recency,
    "list_customers": C.run_list_customers,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RUNS))
def test_catalog_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same(RUNS[name](spark, folder), duck(folder), render(CATALOG_SQL[name], run_clock(spark)))


def test_suggest_repos_example(spark):
    # A made-up listing-tool output: two repo lines, a repeat and a noise line.
    listings = spark.createDataFrame([(1, "b/x\nnoise\n A/y \r\nb/x")], "listing_id long, stdout string")
    rows = C.suggest_repos(listings, ["/"]).orderBy("rank").collect()
    assert [(r.rank, r.repo) for r in rows] == [(1, "A/y"), (2, "b/x"), (3, "b/x")]


def test_suggest_projects_case_insensitive(spark):
    from worklog.sources.tables import Tables
    from worklog import schema as S
    import datetime as dt

    # Made-up projects and entries: two names differing only in case.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    projects = spark.createDataFrame(
        [(1, "api", None, t0, None), (2, "Web", None, t0, None), (4, "API", None, t0, None), (5, "docs", None, t0, None)],
        S.PROJECTS,
    )
    entries = spark.createDataFrame(
        [(1, 1, "", dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), None, None),
         (2, 4, "", dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), None, None)],
        S.TIME_ENTRIES,
    )
    empty = spark.createDataFrame([], S.CUSTOMERS)
    t = Tables(empty, projects, entries, spark.createDataFrame([], S.NOTES), spark.createDataFrame([], S.ISSUES))
    terms = spark.createDataFrame([("aP",), ("zz",)], "term string")
    rows = C.suggest_projects(t, terms).orderBy("term", "rank").collect()
    assert [(r.term, r.rank, r.project) for r in rows] == [("aP", 1, "api"), ("aP", 2, "API")]
