import datetime as dt

import pytest

from worklog.clock import Clock


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_period_bounds_in_utc():
    clock = Clock("2024-01-24T12:00:00Z", "UTC")
    assert clock.period_start("today") == utc("2024-01-24 00:00:00")
    assert clock.period_start("week") == utc("2024-01-22 00:00:00")
    assert clock.period_start("month") == utc("2024-01-01 00:00:00")
    assert clock.period_start("all") is None


def test_bounds_follow_the_local_calendar():
    clock = Clock("2024-01-24T23:30:00Z", "Europe/Berlin")
    assert clock.period_start("today") == utc("2024-01-24 23:00:00")
    # In summer Berlin is two hours ahead.
    assert Clock("2024-07-01T05:00:00Z", "Europe/Berlin").period_start("month") == utc("2024-06-30 22:00:00")


def test_missing_local_midnight_starts_at_the_first_valid_instant():
    # On 2018-11-04 Sao Paulo moved its clocks from 00:00 to 01:00 (UTC-2).
    clock = Clock("2018-11-04T12:00:00Z", "America/Sao_Paulo")
    assert clock.period_start("today") == utc("2018-11-04 03:00:00")


def test_unknown_zone_and_period_fail_early():
    with pytest.raises(Exception):
        Clock("2024-01-01T00:00:00Z", "Mars/Olympus")
    with pytest.raises(ValueError):
        Clock("2024-01-01T00:00:00Z", "UTC").period_start("year")
