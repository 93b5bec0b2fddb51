"""Rows that share a key, or that have none, are dealt over many tasks; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from worklog import schema as S
from worklog.operators import ranking
from worklog.operators.skew import left_join_sparse
from worklog.plans.integrity import integrity_violations
from worklog.sources.tables import Tables


@pytest.fixture()
def plain_joins(spark):
    """Joins by shuffle, with the partitions as planned."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def fullest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_ranks_of_a_large_group(spark, plain_joins, monkeypatch):
    monkeypatch.setattr(ranking, "_BLOCK", 50, raising=False)
    df = spark.range(4000).select((F.col("id") % 1000 == 0).alias("few"), "id")
    ranked = ranking.ordered_rank_within(df, ["few"], [F.col("id")]).localCheckpoint()
    assert fullest_task(ranked) < 2400
    found = {r.id: r["rank"] for r in ranked.collect()}
    assert found == {i: i // 1000 + 1 if i % 1000 == 0 else i - i // 1000 for i in range(4000)}


def test_rows_without_a_key(spark, plain_joins):
    big = spark.range(4000).select("id", F.when(F.col("id") < 3, F.col("id")).alias("k"))
    joined = left_join_sparse(big, spark.createDataFrame([(1, "one"), (None, "none")], "k long, name string"), "k", "id").localCheckpoint()
    assert fullest_task(joined) < 2400 and joined.count() == 4000
    assert [tuple(r) for r in joined.filter("name IS NOT NULL").select("id", "name").collect()] == [(1, "one")]


def test_many_references_to_one_parent(spark, plain_joins):
    tables = {name: spark.createDataFrame([], S.TABLES[name]) for name in S.TABLES}
    entries = spark.range(2000).selectExpr("id", "7L AS project_id", "'' AS description", "timestamp'2025-01-01' AS started_at")
    entries = entries.selectExpr("*", "CAST(NULL AS timestamp) AS ended_at", "CAST(NULL AS bigint) AS issue_id")
    found = integrity_violations(Tables(**{**tables, "time_entries": entries.select(*S.TABLES["time_entries"].fieldNames())}))
    assert found.filter("rule = 'foreign_key:project_id'").count() == found.count() == 2000
    # The join with the parents is not by parent alone.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
