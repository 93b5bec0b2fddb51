import datetime as dt
import os
from decimal import Decimal

import pytest

from worklog import schema as S
from worklog.clock import Clock
from worklog.plans.common import run_clock
from worklog.plans.invoices import BILLABLE_HOURS_SQL, billable_hours, run_billable_hours
from worklog.plans.reports_sql import render
from worklog.sources.tables import Tables

from oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_invoice_lines_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(run_billable_hours(spark, folder), duck(folder), render(BILLABLE_HOURS_SQL, run_clock(spark)))


def test_rate_changes_and_precedence(spark):
    def at(day, hour=0, minute=0):
        return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)

    def frame(schema, *rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    def entry(key, project, start, end):
        return {"id": key, "project_id": project, "started_at": start, "ended_at": end, "description": ""}

    new = {"created_at": at(1)}
    tables = Tables(
        customers=frame(S.CUSTOMERS, {"id": 1, "name": "Acme", **new}),
        projects=frame(
            S.PROJECTS,
            {"id": 1, "name": "api", "customer_id": 1, **new},
            {"id": 2, "name": "web", "customer_id": 1, **new},
            {"id": 3, "name": "own", **new},
        ),
        time_entries=frame(
            S.TIME_ENTRIES,
            entry(1, 1, at(4, 8), at(4, 9)),  # before the project's own rate
            entry(2, 1, at(10), at(10, 0, 20)),  # the moment it starts
            entry(2, 1, at(10), at(10, 0, 20)),
            entry(3, 2, at(2, 8), at(2, 10)),  # before any rate
            entry(4, 3, at(12, 8), at(12, 10)),  # no customer
            entry(5, 2, at(20, 8), None),
        ),
        notes=frame(S.NOTES),
        issues=frame(S.ISSUES),
    )
    rates = frame(
        S.RATES,
        {"id": 1, "customer_id": 1, "valid_from": at(3), "hourly_rate": Decimal("80.00")},
        {"id": 2, "customer_id": 1, "project_id": 1, "valid_from": at(10), "hourly_rate": Decimal("99.00")},
        {"id": 3, "project_id": 1, "valid_from": at(10), "hourly_rate": Decimal("100.50")},
        {"id": 4, "valid_from": at(1), "hourly_rate": Decimal("1.00")},
    )
    lines = billable_hours(tables, rates, Clock("2025-03-20T09:30:00+00:00", "UTC")).collect()
    got = {(r.project, r.hourly_rate): (r.month, r.customer, r.hours, r.amount) for r in lines}
    assert len(lines) == 4
    assert got == {
        ("api", Decimal("80.00")): ("2025-03", "Acme", Decimal("1.00"), Decimal("80.00")),
        ("api", Decimal("100.50")): ("2025-03", "Acme", Decimal("0.33"), Decimal("33.17")),
        ("web", None): ("2025-03", "Acme", Decimal("2.00"), None),
        ("web", Decimal("80.00")): ("2025-03", "Acme", Decimal("1.50"), Decimal("120.00")),
    }
