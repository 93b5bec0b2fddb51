"""How many timers run at once, per local day, for capacity planning.

A session adds one timer at its start and takes one off at its end; the number
running at an instant is the sum of all changes up to it.

Scale notes.  Sessions are cut at local midnight, so days are independent.
Within a day the sum runs over slots of ten minutes: each slot is summed on
its own and gets the total of the slots before it, of which a day has at most
150.  No task holds a whole day, however many timers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.clock import Clock
from worklog.functions.timing import exact_sum_us, local_date, ts_literal, us_to_secs
from worklog.plans.common import log_at, run_clock
from worklog.plans.sessions import sessionize

SLOT_SECONDS = 600


def daily_pieces(sessions: DataFrame, clock: Clock) -> DataFrame:
    """Add ``day`` and cut sessions at local midnight: ``started_at`` to ``ended_at`` lie within the day.

    Open sessions run to the clock's time; sessions without length are left out.
    """
    ended = F.coalesce("ended_at", ts_literal(clock.as_of))
    ran = sessions.withColumn("ended_at", ended).filter("ended_at > started_at")
    # The last microsecond tells the last day; a session that ends at midnight does not reach the next one.
    last = F.timestamp_micros(F.unix_micros("ended_at") - 1)
    days = F.sequence(local_date("started_at", clock.tz), local_date(last, clock.tz))
    midnight = lambda day: F.to_utc_timestamp(day.cast("timestamp"), clock.tz)
    return (
        ran.withColumn("day", F.explode(days))
        .withColumn("started_at", F.greatest("started_at", midnight(F.col("day"))))
        .withColumn("ended_at", F.least("ended_at", midnight(F.date_add("day", 1))))
        .filter("ended_at > started_at")
    )


def timer_concurrency(sessions: DataFrame, clock: Clock) -> DataFrame:
    """Per local day on which a timer runs: the ``peak`` number at once, when it was first reached, and all ``secs``.

    A timer runs from a session's ``started_at`` up to, but not including, its
    ``ended_at``.  Result: ``day, peak, peak_at, secs``.
    """
    pieces = daily_pieces(sessions, clock)
    length = F.unix_micros("ended_at") - F.unix_micros("started_at")
    both = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"), length.alias("us")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("us")),
    )
    slot = F.floor(F.unix_seconds("at") / SLOT_SECONDS).alias("slot")
    changes = (
        pieces.select("day", F.inline(both))
        .groupBy("day", slot, "at")
        .agg(F.sum("change").alias("change"), exact_sum_us("us").alias("us"))
    )
    within = Window.partitionBy("day", "slot").orderBy("at")
    running = changes.withColumn("running", F.sum("change").over(within))
    # The most that run within a slot, the earliest time first; times are negated to be the largest.
    peak = F.max(F.struct(F.col("running"), (-F.unix_micros("at")).alias("earlier")))
    slots = running.groupBy("day", "slot").agg(peak.alias("peak"), F.sum("change").alias("change"), F.sum("us").alias("us"))
    before = F.coalesce(F.sum("change").over(Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    highest = F.struct((F.col("peak.running") + before).alias("running"), F.col("peak.earlier").alias("earlier"))
    return (
        slots.withColumn("highest", highest)
        .groupBy("day")
        .agg(F.max("highest").alias("highest"), F.sum("us").alias("us"))
        .select(
            "day",
            F.col("highest.running").alias("peak"),
            F.timestamp_micros(-F.col("highest.earlier")).alias("peak_at"),
            us_to_secs("us").alias("secs"),
        )
    )


def run_timer_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return timer_concurrency(sessionize(log_at(spark, folder, "timer_commands")), run_clock(spark))
