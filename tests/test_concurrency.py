"""Timers running at once against a sweep over all instants; sessions written out here are made up."""

import collections
import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest

from worklog.clock import Clock
from worklog.plans.common import run_clock
from worklog.plans.concurrency import run_timer_concurrency, timer_concurrency
from worklog.plans.sessions import run_sessionize

UTC = dt.timezone.utc
SESSIONS = "timer_id long, started_at timestamp, ended_at timestamp"


def sweep(sessions, clock):
    """Cut sessions at local midnight and count the timers at every start."""
    zone, days = ZoneInfo(clock.tz), collections.defaultdict(list)
    for start, end in sessions:
        start, end = start.replace(tzinfo=UTC), end.replace(tzinfo=UTC) if end else clock.as_of
        while start < end:
            day = start.astimezone(zone).date()
            midnight = dt.datetime.combine(day + dt.timedelta(1), dt.time(), zone).astimezone(UTC)
            days[day].append((start, min(end, midnight)))
            start = min(end, midnight)
    result = set()
    for day, parts in days.items():
        changes = collections.Counter()
        for start, end in parts:
            changes[start] += 1
            changes[end] -= 1
        running = peak = 0
        for at in sorted(changes):
            running += changes[at]
            if running > peak:
                peak, peak_at = running, at
        secs = sum((end - start for start, end in parts), dt.timedelta()).total_seconds()
        result.add((day, peak, peak_at.replace(tzinfo=None), secs))
    return result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    sessions = [(r.started_at, r.ended_at) for r in run_sessionize(spark, folder).collect()]
    assert {tuple(r) for r in run_timer_concurrency(spark, folder).collect()} == sweep(sessions, run_clock(spark))


def test_small_cases(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute)
    clock = Clock("2025-03-31T10:00:00Z", "Europe/Berlin")
    cases = [
        (at(3, 8), at(3, 10)), (at(3, 9), at(3, 11)), (at(3, 10), at(3, 12)),  # one ends as the next begins
        (at(5, 9), at(5, 9)),  # no length
        (at(29, 20), at(31, 1)),  # over a day of 23 hours
        (at(30, 22), None), (at(31, 11), None),  # running; starting after the clock
        (at(10, 9), at(10, 23)), (at(11, 8), at(11, 7)),  # to local midnight; ends before it starts
    ]
    found = timer_concurrency(spark.createDataFrame([(k, *c) for k, c in enumerate(cases)], SESSIONS), clock)
    rows = {r.day.day: tuple(r)[1:] for r in found.collect()}
    assert rows[3] == (2, at(3, 9), 6 * 3600.0) and rows[30] == (1, at(29, 23), 23 * 3600.0)
    assert set(rows) == {3, 10, 29, 30, 31}
    assert {tuple(r) for r in found.collect()} == sweep(cases, clock)
    assert timer_concurrency(spark.createDataFrame([], SESSIONS), clock).count() == 0
