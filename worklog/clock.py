"""The clock every report runs under.

A desktop timer asks its database for ``now()`` in each statement; a batch
job must instead fix one instant for the whole run so that every output of
the run (list, totals, labels) agrees.  ``Clock`` carries that instant
(``as_of``, a UTC instant) and the zone (``tz``) whose calendar defines
"today", "this week" (Monday based) and "this month".

Period bounds are computed once on the Spark driver as literals, so the
filter on ``started_at`` is a plain comparison with a constant: Catalyst
pushes it into the Parquet scan and, when the data is partitioned by start
date, prunes whole partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

PERIODS = ("today", "week", "month", "all")


def _utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class Clock:
    """One instant and one calendar zone for a whole run."""

    as_of: dt.datetime
    tz: str = "UTC"

    def __init__(self, as_of: dt.datetime | str, tz: str = "UTC"):
        object.__setattr__(self, "as_of", _utc(as_of))
        ZoneInfo(tz)  # fail early on an unknown zone name
        object.__setattr__(self, "tz", tz)

    @property
    def zone(self) -> ZoneInfo:
        return ZoneInfo(self.tz)

    def local_as_of(self) -> dt.datetime:
        return self.as_of.astimezone(self.zone)

    def period_start(self, period: str) -> dt.datetime | None:
        """UTC instant at which the local day, week or month of ``as_of`` begins.

        ``all`` has no bound and returns ``None``.  The start of the local
        calendar unit is resolved in ``tz``, so it follows daylight-saving
        changes (Berlin's "today" for 2024-01-24 23:30Z begins at 23:00Z).
        """
        if period not in PERIODS:
            raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
        if period == "all":
            return None
        local = self.local_as_of()
        day = local.date()
        if period == "week":
            day = day - dt.timedelta(days=day.weekday())
        elif period == "month":
            day = day.replace(day=1)
        midnight = dt.datetime.combine(day, dt.time(0), tzinfo=self.zone)
        # A midnight that does not exist locally (a spring-forward gap at 00:00)
        # resolves forward, as the zone's first valid instant of that day.
        return midnight.astimezone(dt.timezone.utc)

    def day_start(self) -> dt.datetime:
        start = self.period_start("today")
        assert start is not None
        return start


__all__ = ["Clock", "PERIODS"]
