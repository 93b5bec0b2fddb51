"""SQL (DuckDB dialect) stating what the change jobs return."""

from __future__ import annotations

from worklog.functions.sqltext import naive_utc

from worklog.functions.sqltext import strip_sql

ENSURE_PROJECTS_SQL = f"""
WITH req AS (SELECT DISTINCT timer_id, seq, ts, project FROM timer_commands
             WHERE action = 'toggle' AND project IS NOT NULL),
w AS (SELECT {strip_sql('project')} AS name, min(ts) AS first_ts FROM req
      WHERE {strip_sql('project')} <> '' GROUP BY 1),
j AS (SELECT w.name, w.first_ts, p.id, p.created_at FROM w LEFT JOIN projects p ON p.name = w.name)
SELECT name, id AS project_id, false AS is_new, created_at FROM j WHERE id IS NOT NULL
UNION ALL
SELECT name, (SELECT coalesce(max(id), 0) FROM projects) + row_number() OVER (ORDER BY first_ts, name),
       true, first_ts
FROM j WHERE id IS NULL
"""

_ENTRIES = "SELECT DISTINCT * FROM time_entries"

STOP_ENTRIES_SQL = f"""
WITH e AS ({_ENTRIES}),
s AS (SELECT DISTINCT seq, ts, entry_id, description FROM entry_changes WHERE op = 'stop'),
v AS (SELECT s.* FROM s JOIN e ON e.id = s.entry_id WHERE s.ts >= e.started_at),
l AS (SELECT entry_id, arg_max(ts, seq) AS ts,
             arg_max({strip_sql("coalesce(description, '')")}, seq) AS d
      FROM v GROUP BY entry_id)
SELECT e.id, e.project_id, coalesce(l.d, e.description) AS description, e.started_at,
       coalesce(l.ts, e.ended_at) AS ended_at, e.issue_id
FROM e LEFT JOIN l ON l.entry_id = e.id
"""

EDIT_DESCRIPTIONS_SQL = f"""
WITH e AS ({_ENTRIES}),
l AS (SELECT entry_id, arg_max({strip_sql("coalesce(description, '')")}, seq) AS d
      FROM (SELECT DISTINCT * FROM entry_changes WHERE op = 'edit') GROUP BY entry_id)
SELECT e.id, e.project_id, coalesce(l.d, e.description) AS description, e.started_at, e.ended_at, e.issue_id
FROM e LEFT JOIN l ON l.entry_id = e.id
"""

DISCARD_ENTRIES_SQL = f"""
SELECT * FROM ({_ENTRIES}) e
WHERE e.id NOT IN (SELECT entry_id FROM entry_changes WHERE op = 'discard')
"""

ENTRY_CHANGE_MERGE_SQL = f"""
WITH e AS ({_ENTRIES}),
c AS (SELECT DISTINCT c.seq, c.ts, c.op, c.entry_id, c.description, e.started_at
      FROM entry_changes c JOIN e ON e.id = c.entry_id),
d AS (SELECT entry_id, min(seq) AS dseq FROM c WHERE op = 'discard' GROUP BY 1),
v AS (SELECT c.* FROM c LEFT JOIN d USING (entry_id)
      WHERE (d.dseq IS NULL OR c.seq < d.dseq) AND c.op IN ('stop', 'edit')
        AND NOT (c.op = 'stop' AND c.ts < c.started_at)),
ld AS (SELECT entry_id, arg_max({strip_sql("coalesce(description, '')")}, seq) AS dsc FROM v GROUP BY 1),
ls AS (SELECT entry_id, arg_max(ts, seq) AS ts FROM v WHERE op = 'stop' GROUP BY 1)
SELECT e.id, e.project_id, coalesce(ld.dsc, e.description) AS description, e.started_at,
       coalesce(ls.ts, e.ended_at) AS ended_at, e.issue_id
FROM e LEFT JOIN ld ON ld.entry_id = e.id LEFT JOIN ls ON ls.entry_id = e.id
WHERE e.id NOT IN (SELECT entry_id FROM d)
"""

CHANGES_SQL: dict[str, str] = {
    "ensure_projects": naive_utc(ENSURE_PROJECTS_SQL, ["created_at"]),
    "stop_entries": naive_utc(STOP_ENTRIES_SQL, ["started_at", "ended_at"]),
    "edit_descriptions": naive_utc(EDIT_DESCRIPTIONS_SQL, ["started_at", "ended_at"]),
    "discard_entries": naive_utc(DISCARD_ENTRIES_SQL, ["started_at", "ended_at"]),
    "entry_change_merge": naive_utc(ENTRY_CHANGE_MERGE_SQL, ["started_at", "ended_at"]),
}
