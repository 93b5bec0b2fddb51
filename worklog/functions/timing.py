"""Durations, local calendar values and the two duration label formats.

Durations are differences of ``unix_micros``: subtracting timestamps in Spark
goes through the session's wall clock and would stretch or shrink an interval
that crosses a daylight-saving change.  Sums are exact decimals of
microseconds, never float additions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklog.clock import Clock

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exact sums: one duration fits decimal(18,0); Spark widens the sum to
# decimal(28,0).  Dividing that by 3.6e9 keeps 11 fractional digits, enough
# to round hours to two places without a second rounding step.
DURATION_DECIMAL = "decimal(18,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A UTC instant as a ``timestamp`` literal."""
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def duration_us(clock: Clock, start: Column | str = "started_at", end: Column | str = "ended_at") -> Column:
    """Exact microseconds from start to end; an open end runs to ``as_of``."""
    stop = F.coalesce(_col(end), ts_literal(clock.as_of))
    return F.unix_micros(stop) - F.unix_micros(_col(start))


def elapsed_us(clock: Clock, start: Column | str = "started_at") -> Column:
    """Exact microseconds from start to ``as_of``."""
    return F.unix_micros(ts_literal(clock.as_of)) - F.unix_micros(_col(start))


def exact_sum_us(us: Column | str) -> Column:
    """Aggregate: exact decimal sum of microsecond durations."""
    return F.sum(_col(us).cast(DURATION_DECIMAL))


def us_to_secs(us: Column | str) -> Column:
    """Microseconds (long or decimal) as fractional seconds (double)."""
    return (_col(us).cast("double") / F.lit(float(MICROS_PER_SECOND))).cast("double")


def truncate_secs(us: Column | str) -> Column:
    """Whole seconds, truncated toward zero, of a microsecond amount."""
    c = _col(us).cast("decimal(38,0)")
    return F.when(c >= 0, F.floor(c / MICROS_PER_SECOND)).otherwise(-F.floor(-c / MICROS_PER_SECOND)).cast("long")


def hours_2dp(us_sum: Column | str) -> Column:
    """Exact microsecond sum as hours rounded to two places, halves away from zero."""
    c = _col(us_sum).cast("decimal(28,0)")
    return F.round(c / F.lit(MICROS_PER_HOUR).cast("decimal(10,0)"), 2).cast("double")


def local_wall(ts: Column | str, tz: str) -> Column:
    """The local wall-clock time of an instant in ``tz`` (rendered under a UTC session)."""
    return F.from_utc_timestamp(_col(ts), tz)


def local_date(ts: Column | str, tz: str) -> Column:
    """Local calendar date of an instant in ``tz``."""
    return F.to_date(local_wall(ts, tz))


def fmt_hours(secs: Column | str) -> Column:
    """'H:MM h' with t = secs truncated toward zero, H = floor(t/3600), MM = floor((t-3600H)/60).

    Minutes are truncated and nothing is clamped, so -61 s reads '-1:58 h'.
    """
    t = F.when(_col(secs) >= 0, F.floor(_col(secs))).otherwise(F.ceil(_col(secs))).cast("long")
    h = F.floor(t / 3600).cast("long")
    mm = F.floor((t - h * 3600) / 60).cast("long")
    return F.format_string("%d:%02d h", h, mm)


def fmt_hms(whole_secs: Column | str) -> Column:
    """'HH:MM:SS' of max(secs, 0); hours take two digits at least and may exceed 99."""
    s = F.greatest(_col(whole_secs).cast("long"), F.lit(0).cast("long"))
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60), F.pmod(s, F.lit(60)))


__all__ = [
    "DURATION_DECIMAL",
    "MICROS_PER_HOUR",
    "MICROS_PER_SECOND",
    "duration_us",
    "elapsed_us",
    "exact_sum_us",
    "fmt_hms",
    "fmt_hours",
    "hours_2dp",
    "local_date",
    "local_wall",
    "truncate_secs",
    "ts_literal",
    "us_to_secs",
]
