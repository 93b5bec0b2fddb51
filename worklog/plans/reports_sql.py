"""SQL (DuckDB dialect) stating what the report jobs return.

Each constant reads the exported tables as views under their own names and
is written independently of the Spark code, as a second statement of the
same rules.  The tokens ``{as_of}`` and ``{tz}`` are filled in by ``render``;
the period-dependent statements use the period ``month``.
"""

from __future__ import annotations

from worklog.functions.sqltext import naive_utc

from worklog.clock import Clock

AS_OF = "TIMESTAMPTZ '{as_of}'"
MONTH_START = "timezone('{tz}', date_trunc('month', timezone('{tz}', TIMESTAMPTZ '{as_of}')))"
DAY_START = "timezone('{tz}', date_trunc('day', timezone('{tz}', TIMESTAMPTZ '{as_of}')))"
DUR_US = f"(epoch_us(coalesce(e.ended_at, {AS_OF})) - epoch_us(e.started_at))"


def render(sql: str, clock: Clock) -> str:
    """Fill in the clock; only the two tokens are replaced, other braces stay."""
    as_of = clock.as_of.strftime("%Y-%m-%d %H:%M:%S.%f+00")
    return sql.replace("{as_of}", as_of).replace("{tz}", clock.tz)


def _hours_label(secs: str) -> str:
    t = f"CAST(trunc({secs}) AS BIGINT)"
    h = f"CAST(floor({t} / 3600.0) AS BIGINT)"
    return f"printf('%d:%02d h', {h}, CAST(floor(({t} - 3600 * {h}) / 60.0) AS BIGINT))"


def _hms_label(secs: str) -> str:
    s = f"greatest({secs}, 0)"
    return f"printf('%02d:%02d:%02d', {s} // 3600, ({s} % 3600) // 60, {s} % 60)"


_ROUND_HOURS = "(sign(us) * ((abs(us) + 18000000) // 36000000))::DOUBLE / 100"
_TRUNC_SECS = "CAST(CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS BIGINT)"

MONTH_ENTRIES = f"SELECT DISTINCT * FROM time_entries WHERE started_at >= {MONTH_START}"

TIME_REPORT_SQL = f"""
SELECT e.id, e.started_at, e.ended_at, {DUR_US} AS duration_us,
       p.name AS project, c.name AS customer, e.description,
       i.repo AS issue_repo, i.number AS issue_number, i.title AS issue_title, i.url AS issue_url
FROM (SELECT DISTINCT * FROM time_entries) e
JOIN projects p ON p.id = e.project_id
LEFT JOIN customers c ON c.id = p.customer_id
LEFT JOIN issues i ON i.id = e.issue_id
"""

FILTER_PERIOD_SQL = f"SELECT * FROM time_entries WHERE started_at >= {MONTH_START}"

ENTRIES_SINCE_SQL = f"""
SELECT e.id, e.started_at, e.ended_at, {DUR_US}::DOUBLE / 1000000 AS secs,
       p.name AS project, c.name AS customer, e.description,
       i.repo AS issue_repo, i.number AS issue_number, i.title AS issue_title
FROM ({MONTH_ENTRIES}) e
JOIN projects p ON p.id = e.project_id
LEFT JOIN customers c ON c.id = p.customer_id
LEFT JOIN issues i ON i.id = e.issue_id
ORDER BY e.started_at DESC, e.id DESC
"""

TIMESHEET_SQL = f"""
WITH r AS ({ENTRIES_SINCE_SQL})
SELECT id,
       strftime(timezone('{{tz}}', started_at), '%a %d.%m.%Y') AS date,
       strftime(timezone('{{tz}}', started_at), '%H:%M') || ' – ' ||
         coalesce(strftime(timezone('{{tz}}', ended_at), '%H:%M'), 'running') AS time,
       {_hours_label('secs')} AS duration,
       project, coalesce(customer, '') AS customer,
       CASE WHEN issue_number IS NOT NULL THEN '#' || issue_number || ' ' || issue_title ELSE '' END AS issue,
       description
FROM r
"""

PROJECT_TOTALS_SQL = f"""
WITH s AS (
  SELECT p.name AS project, sum({DUR_US})::DOUBLE / 1000000 AS secs
  FROM ({MONTH_ENTRIES}) e JOIN projects p ON p.id = e.project_id
  GROUP BY p.name)
SELECT project, secs, {_hours_label('secs')} AS label FROM s ORDER BY secs DESC, project
"""

ISSUE_TOTALS_SQL = f"""
WITH s AS (
  SELECT i.repo AS issue_repo, i.number AS issue_number, i.title AS issue_title, p.name AS project,
         sum({DUR_US})::DOUBLE / 1000000 AS secs
  FROM ({MONTH_ENTRIES}) e
  JOIN projects p ON p.id = e.project_id
  JOIN issues i ON i.id = e.issue_id
  GROUP BY 1, 2, 3, 4)
SELECT issue_repo, issue_number, issue_title, project, secs, {_hours_label('secs')} AS label,
       issue_repo || '#' || issue_number || '  ' || issue_title AS issue_label
FROM s ORDER BY secs DESC, issue_repo, issue_number, project
"""

TODAY_SECONDS_SQL = f"""
WITH s AS (
  SELECT coalesce(sum({DUR_US}), 0) AS us
  FROM (SELECT DISTINCT * FROM time_entries WHERE started_at >= {DAY_START}) e)
SELECT {_TRUNC_SECS} AS secs, {_hms_label(_TRUNC_SECS)} AS label FROM s
"""

PERIOD_TOTAL_SQL = f"""
WITH s AS (
  SELECT coalesce(sum({DUR_US})::DOUBLE / 1000000, 0) AS secs
  FROM ({MONTH_ENTRIES}) e WHERE e.project_id IN (SELECT id FROM projects))
SELECT secs, {_hours_label('secs')} AS label FROM s
"""

MONTHLY_HOURS_SQL = f"""
WITH g AS (
  SELECT p.name AS project, c.name AS customer, sum({DUR_US}) AS us
  FROM ({MONTH_ENTRIES}) e
  JOIN projects p ON p.id = e.project_id
  LEFT JOIN customers c ON c.id = p.customer_id
  GROUP BY 1, 2)
SELECT project, customer, {_ROUND_HOURS} AS hours FROM g ORDER BY hours DESC, project
"""

OPEN_ENTRY_SQL = """
SELECT e.id, e.description, e.started_at, e.issue_id, p.name AS project
FROM (SELECT DISTINCT * FROM time_entries WHERE ended_at IS NULL) e
JOIN projects p ON p.id = e.project_id
ORDER BY e.started_at DESC, e.id DESC
LIMIT 1
"""

HISTORY_REPORT_SQL = TIMESHEET_SQL

DAILY_PROJECT_HOURS_SQL = f"""
SELECT CAST(timezone('{{tz}}', e.started_at) AS DATE) AS day, p.name AS project,
       count(*) AS entries, sum({DUR_US})::DOUBLE / 1000000 AS secs
FROM (SELECT DISTINCT * FROM time_entries) e JOIN projects p ON p.id = e.project_id
GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_HOURS_SQL = f"""
WITH g AS (
  SELECT strftime(timezone('{{tz}}', e.started_at), '%Y-%m') AS month, c.name AS customer,
         count(DISTINCT p.id) AS projects, sum({DUR_US}) AS us
  FROM (SELECT DISTINCT * FROM time_entries) e
  JOIN projects p ON p.id = e.project_id
  LEFT JOIN customers c ON c.id = p.customer_id
  GROUP BY 1, 2)
SELECT month, customer, projects, {_ROUND_HOURS} AS hours FROM g
"""

DISTINCT_PROJECTS_PER_DAY_SQL = """
SELECT CAST(timezone('{tz}', started_at) AS DATE) AS day, count(*) AS entries,
       count(DISTINCT project_id) AS projects
FROM (SELECT DISTINCT * FROM time_entries) e
GROUP BY 1
"""

REPO_HOURS_SQL = f"""
SELECT i.repo, count(DISTINCT i.id) AS issues, count(*) AS entries,
       sum({DUR_US})::DOUBLE / 1000000 AS secs
FROM ({MONTH_ENTRIES}) e
JOIN projects p ON p.id = e.project_id
JOIN issues i ON i.id = e.issue_id
GROUP BY i.repo
"""

STALE_OPEN_ENTRIES_SQL = f"""
WITH o AS (
  SELECT e.id, p.name AS project, e.started_at,
         CAST(trunc((epoch_us({AS_OF}) - epoch_us(e.started_at)) / 1000000.0) AS BIGINT) AS elapsed_secs
  FROM (SELECT DISTINCT * FROM time_entries WHERE ended_at IS NULL) e
  LEFT JOIN projects p ON p.id = e.project_id)
SELECT id, project, started_at, elapsed_secs, {_hms_label('elapsed_secs')} AS label
FROM o WHERE elapsed_secs >= 36000 ORDER BY elapsed_secs DESC, id
"""

CROSS_PROJECT_BOOKINGS_SQL = f"""
SELECT e.id, e.project_id, e.issue_id, i.project_id AS issue_project_id,
       pe.name AS entry_project, pi.name AS issue_project,
       {DUR_US}::DOUBLE / 1000000 AS secs
FROM (SELECT DISTINCT * FROM time_entries) e
JOIN issues i ON i.id = e.issue_id AND i.project_id <> e.project_id
LEFT JOIN projects pe ON pe.id = e.project_id
LEFT JOIN projects pi ON pi.id = i.project_id
"""

UNBOOKED_OPEN_ISSUES_SQL = """
SELECT id, project_id, repo, number, title FROM issues i
WHERE state = 'open'
  AND NOT EXISTS (SELECT 1 FROM time_entries e WHERE e.issue_id = i.id)
"""

OVERLAPPING_ENTRIES_SQL = f"""
WITH e AS (SELECT *, coalesce(ended_at, {AS_OF}) AS stop FROM (SELECT DISTINCT * FROM time_entries)
           WHERE coalesce(ended_at, {AS_OF}) >= started_at),
s AS (SELECT e.*, max(stop) OVER (PARTITION BY project_id ORDER BY started_at, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
      FROM e)
SELECT s.id, s.project_id, p.name AS project, s.started_at, s.ended_at, s.covered_until,
       (epoch_us(least(s.stop, s.covered_until)) - epoch_us(s.started_at))::DOUBLE / 1000000 AS overlap_secs
FROM s LEFT JOIN projects p ON p.id = s.project_id
WHERE s.covered_until > s.started_at
"""

WEEKLY_PROJECT_HOURS_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('week', timezone('{{tz}}', e.started_at)) AS DATE) AS week_start, p.name AS project,
         count(*) AS entries, sum({DUR_US}) AS us
  FROM (SELECT DISTINCT * FROM time_entries) e JOIN projects p ON p.id = e.project_id
  GROUP BY 1, 2)
SELECT week_start, project, entries, us::DOUBLE / 1000000 AS secs, {_ROUND_HOURS} AS hours FROM g
"""

IDLE_GAPS_SQL = f"""
WITH e AS (SELECT id, CAST(timezone('{{tz}}', started_at) AS DATE) AS day, started_at,
                  greatest(started_at, coalesce(ended_at, started_at)) AS stop
           FROM (SELECT DISTINCT * FROM time_entries)),
s AS (SELECT e.*, max(stop) OVER (ORDER BY started_at, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
      FROM e)
SELECT day, gap_start, started_at AS gap_end, id AS next_entry_id,
       (epoch_us(started_at) - epoch_us(gap_start))::DOUBLE / 1000000 AS gap_secs
FROM s WHERE epoch_us(started_at) - epoch_us(gap_start) > 1800000000
  AND CAST(timezone('{{tz}}', gap_start) AS DATE) = day
"""

# Query name -> statement, for every report whose result SQL can state exactly.
REPORT_SQL: dict[str, str] = {
    "time_report": naive_utc(TIME_REPORT_SQL, ["started_at", "ended_at"]),
    "filter_period": naive_utc(FILTER_PERIOD_SQL, ["started_at", "ended_at"]),
    "entries_since": naive_utc(ENTRIES_SINCE_SQL, ["started_at", "ended_at"]),
    "timesheet": TIMESHEET_SQL,
    "project_totals": PROJECT_TOTALS_SQL,
    "issue_totals": ISSUE_TOTALS_SQL,
    "today_seconds": TODAY_SECONDS_SQL,
    "period_total": PERIOD_TOTAL_SQL,
    "monthly_hours": MONTHLY_HOURS_SQL,
    "open_entry": naive_utc(OPEN_ENTRY_SQL, ["started_at"]),
    "history_report": HISTORY_REPORT_SQL,
    "daily_project_hours": DAILY_PROJECT_HOURS_SQL,
    "customer_monthly_hours": CUSTOMER_MONTHLY_HOURS_SQL,
    "repo_hours": REPO_HOURS_SQL,
    "distinct_projects_per_day": DISTINCT_PROJECTS_PER_DAY_SQL,
    "overlapping_entries": naive_utc(OVERLAPPING_ENTRIES_SQL, ["started_at", "ended_at", "covered_until"]),
    "weekly_project_hours": WEEKLY_PROJECT_HOURS_SQL,
    "idle_gaps": naive_utc(IDLE_GAPS_SQL, ["gap_start", "gap_end"]),
    "stale_open_entries": naive_utc(STALE_OPEN_ENTRIES_SQL, ["started_at"]),
    "cross_project_bookings": CROSS_PROJECT_BOOKINGS_SQL,
    "unbooked_open_issues": UNBOOKED_OPEN_ISSUES_SQL,
}
