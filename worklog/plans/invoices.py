"""Invoice lines: booked hours priced with the rate that was valid when the work was done.

Scale notes.  Rates become validity ranges first, so that an entry meets at
most one rate of its project and one of its customer, and the joins make no
extra rows.  Entries are summed per month, project and rate with map-side
partial aggregation; names join only those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.timing import MICROS_PER_HOUR, duration_us, exact_sum_us, local_wall
from worklog.plans.common import entries_from, log_at, run_clock, tables_at
from worklog.plans.reports_sql import DUR_US
from worklog.sources.tables import Tables

BILLABLE_HOURS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM time_entries),
priced AS (
  SELECT strftime(timezone('{{tz}}', e.started_at), '%Y-%m') AS month, c.id AS customer_id, c.name AS customer,
         p.id AS project_id, p.name AS project, {DUR_US} AS us,
         coalesce(
           (SELECT arg_max(r.hourly_rate, {{'f': r.valid_from, 'i': r.id}}) FROM rates r
            WHERE r.project_id = p.id AND r.valid_from <= e.started_at),
           (SELECT arg_max(r.hourly_rate, {{'f': r.valid_from, 'i': r.id}}) FROM rates r
            WHERE r.project_id IS NULL AND r.customer_id = c.id AND r.valid_from <= e.started_at)) AS hourly_rate
  FROM e JOIN projects p ON p.id = e.project_id JOIN customers c ON c.id = p.customer_id),
lines AS (
  SELECT month, customer_id, customer, project_id, project, hourly_rate, sum(us) AS us
  FROM priced GROUP BY ALL),
rounded AS (
  SELECT *, CAST(sign(us) * ((abs(us) + 18000000) // 36000000) AS DECIMAL(18,0)) AS hundredths FROM lines)
SELECT month, customer_id, customer, project_id, project, hourly_rate,
       CAST(hundredths * 0.01 AS DECIMAL(18,2)) AS hours,
       CAST(round(hundredths * 0.01 * hourly_rate, 2) AS DECIMAL(18,2)) AS amount
FROM rounded
"""


def _valid_rates(rates: DataFrame, owner: str) -> DataFrame:
    """Each owner's rates with the time range in which they hold; of equal starts the highest id counts."""
    chosen = rates.groupBy(F.col(owner).alias("owner"), "valid_from").agg(F.max_by("hourly_rate", "id").alias("rate"))
    until = F.lead("valid_from").over(Window.partitionBy("owner").orderBy("valid_from"))
    return chosen.withColumn("valid_until", until)


def _with_rate(entries: DataFrame, rates: DataFrame, owner: str, name: str) -> DataFrame:
    valid = _valid_rates(rates, owner).withColumnRenamed("rate", name)
    start = F.col("started_at")
    holds = (start >= F.col("valid_from")) & (F.col("valid_until").isNull() | (start < F.col("valid_until")))
    return entries.join(valid, (F.col(owner) == F.col("owner")) & holds, "left").drop("owner", "valid_from", "valid_until")


def billable_hours(t: Tables, rates: DataFrame, clock: Clock) -> DataFrame:
    """Hours and amount per local month, customer, project and hourly rate.

    A rate of the project goes before one of its customer; a rate that names
    both is the project's alone.  Work without a rate stays as a line without
    an amount.  Entries of projects without a customer are not billed.
    """
    projects = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"), "customer_id")
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    billed = projects.join(customers, "customer_id")
    entries = entries_from(t.time_entries).select("project_id", "started_at", duration_us(clock).alias("us"))
    entries = entries.join(billed.select("project_id", "customer_id"), "project_id")
    priced = _with_rate(entries, rates.where("project_id IS NOT NULL"), "project_id", "project_rate")
    priced = _with_rate(
        priced, rates.where("project_id IS NULL AND customer_id IS NOT NULL"), "customer_id", "customer_rate"
    )
    month = F.date_format(local_wall("started_at", clock.tz), "yyyy-MM").alias("month")
    rate = F.coalesce("project_rate", "customer_rate").alias("hourly_rate")
    sums = priced.groupBy(month, "project_id", rate).agg(exact_sum_us("us").alias("us"))
    exact = F.col("us").cast("decimal(28,0)") / F.lit(MICROS_PER_HOUR).cast("decimal(10,0)")
    return (
        sums.withColumn("hours", F.round(exact, 2).cast("decimal(18,2)"))
        .join(billed, "project_id")
        .select(
            "month",
            "customer_id",
            "customer",
            "project_id",
            "project",
            "hourly_rate",
            "hours",
            F.round(F.col("hours") * F.col("hourly_rate"), 2).cast("decimal(18,2)").alias("amount"),
        )
    )


def run_billable_hours(spark: SparkSession, folder: str) -> DataFrame:
    return billable_hours(tables_at(spark, folder), log_at(spark, folder, "rates"), run_clock(spark))
