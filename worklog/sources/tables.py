"""Typed reading, conforming and writing of the five work-log tables.

Scans always pass a declared schema, so types never depend on the files, and
a file written before a nullable column existed reads that column as NULL.
Time entries are stored partitioned by the UTC date of ``started_at``; the
period reports add a matching predicate on that column so that whole
partitions are skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklog import schema as S
from worklog.functions.timing import ts_literal
from worklog.session import use_utc

START_DATE = "start_date"

# Tables ordered so that every referenced table comes before its referrers.
PARENTS_FIRST = ["customers", "projects", "notes", "issues", "time_entries"]


@dataclass(frozen=True)
class Tables:
    """The five database tables of one work log."""

    customers: DataFrame
    projects: DataFrame
    time_entries: DataFrame
    notes: DataFrame
    issues: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **changes: DataFrame) -> "Tables":
        return Tables(**{**dict(self.items()), **changes})


def table_path(folder: str, name: str) -> str:
    """Path of one table in a folder: ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema.

    A ``start_date`` partition column of time entries written by
    ``write_table`` is kept as a trailing column, so that period filters can
    prune whole date partitions; other undeclared columns are dropped.
    """
    df = spark.read.schema(schema).parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if START_DATE in df.columns and START_DATE not in schema.fieldNames():
        cols.append(F.col(START_DATE))
    return df.select(*cols)


def declared(df: DataFrame, table: str) -> DataFrame:
    """Only the declared columns of ``table``, in order."""
    return df.select(*S.ALL[table].fieldNames())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One work-log table or log from a Parquet folder, with its declared schema."""
    return read_parquet(spark, table_path(folder, name), S.ALL[name])


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(**{name: read_table(spark, folder, name) for name in S.TABLES})


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read one table from a database in parallel ranges of ``id``.

    The id bounds come from one aggregate query; Spark then issues
    ``num_partitions`` range queries, one per task.
    """
    props = dict(properties or {})
    target = S.TABLES[name]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) bounds", properties=props
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            name,
            column="id",
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
            properties=props,
        )
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = lowered.get(f.name.lower())
        cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_tables(spark: SparkSession, source: str, properties: dict[str, str] | None = None) -> Tables:
    """The five tables from a Parquet folder or a JDBC URL (``jdbc:...``)."""
    if source.startswith("jdbc:"):
        return Tables(**{n: read_jdbc_table(spark, source, n, properties) for n in S.TABLES})
    return read_tables(spark, source)


def table_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """``table_name, row_count`` of every table as read, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Defaults for columns that older or partial exports lack.  Columns without an
# entry here are required: a frame that lacks them cannot be conformed.
_TEXT_DEFAULT = {"description", "title", "body"}
_NOW_DEFAULT = {"started_at", "created_at", "updated_at"}
_NULL_DEFAULT = {"github_repo", "issue_id", "customer_id", "note_id", "ended_at"}


def conform_schema(df: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Bring a frame to the current schema of ``table`` (columns, order, types).

    Absent nullable columns become NULL, absent texts '', an absent state
    'open' and absent creation or start times ``as_of``.  Values present in
    the input, NULLs included, are kept.  Applying it twice changes nothing.
    """
    target = S.TABLES[table]
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            c = F.col(f.name)
        elif f.name in _NULL_DEFAULT or (table == "notes" and f.name == "project_id"):
            c = F.lit(None)
        elif f.name in _TEXT_DEFAULT:
            c = F.lit("")
        elif f.name == "state":
            c = F.lit("open")
        elif f.name in _NOW_DEFAULT:
            c = ts_literal(as_of)
        else:
            raise ValueError(f"{table}: required column {f.name!r} is missing")
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def new_folder(base: str, prefix: str = "worklog") -> str:
    """A fresh, not yet existing folder below ``base`` for one run's output."""
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return base.rstrip("/") + f"/{prefix}-{stamp}"


def write_table(
    df: DataFrame, folder: str, name: str, mode: str = "errorifexists", by_start_date: bool = True
) -> str:
    """Write one table as Parquet; time entries are partitioned by UTC start date.

    Entries are range-partitioned by ``started_at`` first: each task writes
    one contiguous stretch of time, so the folder holds about one file per
    day plus one per task, and a busy day is still split over several tasks.
    ``by_start_date=False`` writes them as plain files in the same order.
    """
    path = table_path(folder, name)
    if name == "time_entries" and not by_start_date:
        parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        declared(df, name).repartitionByRange(parts, "started_at", "id").write.mode(mode).parquet(path)
    elif name == "time_entries":
        spark = df.sparkSession
        parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        (
            declared(df, name)
            .repartitionByRange(parts, "started_at", "id")
            .withColumn(START_DATE, F.to_date(F.col("started_at")))
            .write.mode(mode)
            .partitionBy(START_DATE)
            .parquet(path)
        )
    else:
        declared(df, name).write.mode(mode).parquet(path)
    return path


def write_tables(tables: Tables, target: str, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Persist the five tables below a new folder ``target``, or into a database (``jdbc:`` URL).

    A database write appends each table with Spark's JDBC writer, one
    connection per task; parents are written before children so that
    declared foreign keys hold at every step.
    """
    spark = tables.customers.sparkSession
    use_utc(spark)
    if target.startswith("jdbc:"):
        frames = dict(tables.items())
        for name in PARENTS_FIRST:
            declared(frames[name], name).write.jdbc(target, name, mode="append", properties=dict(properties or {}))
        return {name: f"{target}#{name}" for name in PARENTS_FIRST}
    return {name: write_table(df, target, name) for name, df in tables.items()}


def _count_and_compare(written: DataFrame, back: DataFrame) -> DataFrame:
    """One row ``row_count, same``: rows written, and whether the rows read back
    equal them as a multiset (every row with the same number of copies).

    One grouping of both sides by all columns answers both, so that each side
    is read only once."""
    both = written.withColumn("_written", F.lit(1)).unionByName(back.withColumn("_written", F.lit(0)))
    copies = both.groupBy(*written.columns).agg(F.sum("_written").alias("_n"), F.count("*").alias("_of_both"))
    return copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.bool_and(F.col("_of_both") == 2 * F.col("_n")), F.lit(True)).alias("same"),
    )


def write_and_verify(tables: Tables, target: str) -> DataFrame:
    """Write the tables, read them back and compare them as multisets.

    Returns ``table_name, row_count, same`` per table.
    """
    spark = tables.customers.sparkSession
    write_tables(tables, target)
    back = read_tables(spark, target)
    parts = []
    for name, df in tables.items():
        summary = _count_and_compare(declared(df, name), declared(getattr(back, name), name))
        parts.append(summary.select(F.lit(name).alias("table_name"), "row_count", "same"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "START_DATE",
    "Tables",
    "conform_schema",
    "declared",
    "load_tables",
    "new_folder",
    "read_jdbc_table",
    "read_parquet",
    "read_table",
    "read_tables",
    "table_counts",
    "table_path",
    "write_and_verify",
    "write_table",
    "write_tables",
]
