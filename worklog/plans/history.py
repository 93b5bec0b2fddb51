"""What happened to the work log after it was exported or reported.

The timer overwrites and deletes rows without a trace.

* ``compare_exports``: what was added, changed or deleted between two exports,
  with the replaced and deleted rows for a history.
* ``restated_months``: months whose reported project hours change through
  late edits, with old and new totals.

Scale notes.  Two exports meet in one join per table.  Restated totals come
from the edited entries alone: their old amounts are taken off and their new
ones added.  Other entries are only summed for months that change, and not
even that if the reported totals are at hand.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.timing import duration_us, exact_sum_us, local_wall, ts_literal, us_to_secs
from worklog.operators.dedupe import one_per_key
from worklog.plans.changes import merge_entry_changes
from worklog.plans.common import log_at, run_clock, tables_at
from worklog.sources.tables import Tables, declared, table_path


def compare_table(name: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of one table that differ between two exports, by id.

    ``id``, ``change`` (added, deleted or changed), ``changed_columns`` in the
    table's order, and the ``old`` row, NULL for added ones.  Values compare
    exactly, NULL equals NULL, and repeated rows count once.
    """
    old, new = (one_per_key(declared(df, name), ["id"]) for df in (earlier, later))
    columns = old.columns
    pair = old.select("id", F.struct(*columns).alias("old")).join(new.select("id", F.struct(*columns).alias("new")), "id", "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted").otherwise("changed")
    none = F.array().cast("array<string>")
    return pair.select(
        "id", change.alias("change"), F.when(change == "changed", changed).otherwise(none).alias("changed_columns"), "old"
    ).filter("change <> 'changed' OR size(changed_columns) > 0")


def compare_exports(earlier: Tables, later: Tables) -> dict[str, DataFrame]:
    """The differences of every table, by its name."""
    return {name: compare_table(name, df, getattr(later, name)) for name, df in earlier.items()}


def keep_history(changes: dict[str, DataFrame], as_of: dt.datetime, target: str) -> DataFrame:
    """Add the differences to a history of typed tables below ``target``, and list them.

    Each history table has the differing ids with ``change``,
    ``changed_columns``, the time ``as_of`` of the later export, and all
    columns of the replaced or deleted row.  Every export adds a folder of its
    own, so writing one again replaces it and changes no other.  Returns
    ``table_name, id, change, changed_columns``.
    """
    listed = []
    for name, differences in changes.items():
        old = [F.col(f"old.{c}").alias(f"old_{c}") for c in differences.schema["old"].dataType.fieldNames() if c != "id"]
        path = f"{table_path(target, name + '_history')}/export={as_of:%Y%m%dT%H%M%S%f}"
        rows = differences.select("id", "change", "changed_columns", ts_literal(as_of).alias("as_of"), *old)
        rows.write.mode("overwrite").parquet(path)
        back = differences.sparkSession.read.schema(rows.schema).parquet(path)
        listed.append(back.select(F.lit(name).alias("table_name"), "id", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, listed)


def monthly_totals(entries: DataFrame, clock: Clock) -> DataFrame:
    """Number and exact microseconds of entries per local month and project: ``month, project_id, entries, us``."""
    month = F.date_format(local_wall("started_at", clock.tz), "yyyy-MM").alias("month")
    return entries.groupBy(month, "project_id").agg(
        F.count("*").alias("entries"), exact_sum_us(duration_us(clock)).alias("us")
    )


def restated_months(t: Tables, changes: DataFrame, clock: Clock, reported: DataFrame | None = None) -> DataFrame:
    """Project months whose number of entries or exact total changes through the edit log.

    ``reported`` may give the totals before the edits as ``monthly_totals``
    returns them; without it they are summed from the entries of the months
    that change.  Entries of unknown projects are left out.  Result:
    ``month, project_id, project, entries_before, entries_after, secs_before,
    secs_after``.
    """
    edited = changes.select(F.col("entry_id").alias("id")).distinct()
    before = one_per_key(t.time_entries.join(edited, "id", "left_semi"), ["id"])
    after = merge_entry_changes(before, changes).result
    removed = monthly_totals(before, clock).withColumns({"entries": -F.col("entries"), "us": -F.col("us")})
    difference = (
        removed.unionByName(monthly_totals(after, clock))
        .groupBy("month", "project_id")
        .agg(F.sum("entries").alias("more"), F.sum("us").alias("longer"))
        .filter("more <> 0 OR longer <> 0")
        .join(t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project")), "project_id")
    )
    if reported is None:
        month = F.date_format(local_wall("started_at", clock.tz), "yyyy-MM")
        concerned = t.time_entries.withColumn("month", month).join(difference, ["month", "project_id"], "left_semi")
        reported = monthly_totals(one_per_key(concerned, ["id"]), clock)
    return difference.join(reported, ["month", "project_id"]).select(
        "month",
        "project_id",
        "project",
        F.col("entries").alias("entries_before"),
        (F.col("entries") + F.col("more")).alias("entries_after"),
        us_to_secs("us").alias("secs_before"),
        us_to_secs(F.col("us") + F.col("longer")).alias("secs_after"),
    )


def run_restated_months(spark: SparkSession, folder: str) -> DataFrame:
    return restated_months(tables_at(spark, folder), log_at(spark, folder, "entry_changes"), run_clock(spark))
