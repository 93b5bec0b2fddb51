import datetime as dt
import os

import pytest

from worklog import schema as S
from worklog.plans import storage as ST
from worklog.plans.common import run_clock
from worklog.plans.reports_sql import render
from worklog.plans.storage_sql import STORAGE_SQL
from worklog.sources.tables import _count_and_compare, conform_schema, read_table, read_tables, write_and_verify

from oracle import assert_same, duck
from test_plans import plan_text


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["load_tables", "write_tables"])
def test_storage_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    run = {"load_tables": ST.run_load_tables, "write_tables": ST.run_write_tables}[name]
    assert_same(run(spark, folder), duck(folder), render(STORAGE_SQL[name], run_clock(spark)))


def test_round_trip_keeps_open_entries_and_micros(spark, data_root, scratch):
    t = read_tables(spark, os.path.join(data_root, "odd"))
    target = os.path.join(scratch, "copy")
    rows = {r.table_name: r for r in write_and_verify(t, target).collect()}
    assert all(r.same for r in rows.values())
    back = read_table(spark, target, "time_entries")
    assert back.where("ended_at IS NULL").count() == t.time_entries.where("ended_at IS NULL").count()
    parts = os.path.join(target, "time_entries.parquet")
    assert os.path.isdir(parts)
    assert any(d.startswith("start_date=") for d in os.listdir(parts))


def test_verifying_reads_each_side_once(spark, data_root, scratch):
    t = read_tables(spark, os.path.join(data_root, "odd"))
    tree = plan_text(write_and_verify(t, os.path.join(scratch, "copy"))).split("\n\n")[0]
    assert tree.count("Scan parquet") == 2 * len(S.TABLES)


def test_comparing_counts_copies_and_nulls(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "id long, text string")
    one, none = (1, "a"), (None, None)
    cases = [
        ([one, one, none], [none, one, one], (3, True)),
        ([one, one, none], [one, none, none], (3, False)),
        ([one, one], [one], (2, False)),
        ([one], [one, one], (1, False)),
        ([one], [], (1, False)),
        ([], [one], (0, False)),
        ([], [], (0, True)),
    ]
    for written, back, expected in cases:
        assert tuple(_count_and_compare(frame(*written), frame(*back)).first()) == expected


def test_conform_schema_is_idempotent_and_fills_defaults(spark):
    as_of = dt.datetime(2024, 1, 24, 12, tzinfo=dt.timezone.utc)
    older = spark.createDataFrame([(1, 2, None, None)], "id long, project_id long, description string, ended_at timestamp")
    once = conform_schema(older.drop("description"), "time_entries", as_of)
    twice = conform_schema(once, "time_entries", as_of)
    assert once.schema == twice.schema
    assert once.collect() == twice.collect()
    row = once.collect()[0]
    assert (row.description, row.started_at.hour, row.ended_at, row.issue_id) == ("", 12, None, None)
    kept = conform_schema(older, "time_entries", as_of).collect()[0]
    assert kept.description is None
    assert [f.name for f in once.schema.fields] == [f.name for f in S.TIME_ENTRIES.fields]
