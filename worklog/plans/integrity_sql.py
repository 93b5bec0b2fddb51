"""SQL (DuckDB dialect) stating what the integrity jobs return."""

from __future__ import annotations

from worklog import schema as S
from worklog.functions.sqltext import WS_RE2, strip_sql


def _integrity_sql() -> str:
    parts = []
    for name, schema in S.TABLES.items():
        for f in schema.fields:
            if not f.nullable:
                parts.append(f"SELECT '{name}' AS table_name, 'not_null:{f.name}' AS rule, id FROM {name} WHERE {f.name} IS NULL")
        parts.append(
            f"SELECT '{name}', 'primary_key', id FROM {name} WHERE id IN "
            f"(SELECT id FROM {name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
        )
    for name in ("customers", "projects"):
        parts.append(
            f"SELECT '{name}', 'unique:name', id FROM {name} WHERE name IN "
            f"(SELECT name FROM {name} WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)"
        )
    parts.append(
        "SELECT 'issues', 'unique:repo_number', id FROM issues WHERE (repo, number) IN "
        "(SELECT (repo, number) FROM issues WHERE repo IS NOT NULL AND number IS NOT NULL "
        "GROUP BY repo, number HAVING count(*) > 1)"
    )
    fks = [
        ("projects", "customer_id", "customers"),
        ("time_entries", "project_id", "projects"),
        ("time_entries", "issue_id", "issues"),
        ("notes", "project_id", "projects"),
        ("notes", "customer_id", "customers"),
        ("issues", "project_id", "projects"),
        ("issues", "note_id", "notes"),
    ]
    for child, col, parent in fks:
        parts.append(
            f"SELECT '{child}', 'foreign_key:{col}', id FROM {child} c WHERE c.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
        )
    parts.append("SELECT 'time_entries', 'check:ended_at', id FROM time_entries WHERE ended_at < started_at")
    parts.append("SELECT 'notes', 'check:owner', id FROM notes WHERE project_id IS NULL AND customer_id IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


INTEGRITY_VIOLATIONS_SQL = _integrity_sql()

_BACKLINK_RE2 = r"^→ Issue #([0-9]+) \(([^)]*)\): ([^" + WS_RE2 + r"]+)$"

NOTE_BACKLINKS_SQL = f"""
WITH raw AS (
  SELECT id AS note_id, unnest(string_split(body, chr(10))) AS line,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM notes),
l AS (SELECT note_id, line_no, {strip_sql("regexp_replace(line, '\\r$', '')")} AS line FROM raw),
f AS (
  SELECT note_id, line_no,
         TRY_CAST(regexp_extract(line, '{_BACKLINK_RE2}', 1) AS INTEGER) AS number,
         regexp_extract(line, '{_BACKLINK_RE2}', 2) AS repo,
         regexp_extract(line, '{_BACKLINK_RE2}', 3) AS url
  FROM l WHERE regexp_matches(line, '{_BACKLINK_RE2}'))
SELECT f.note_id, f.line_no, f.number, f.repo, f.url, i.id AS issue_id,
       coalesce(i.note_id = f.note_id, false) AS linked,
       CASE WHEN i.id IS NOT NULL THEN f.url = i.url END AS url_matches
FROM f LEFT JOIN issues i ON i.repo = f.repo AND i.number = f.number
"""

INGEST_WORKLOG_SQL = """
WITH
c0 AS (SELECT DISTINCT * FROM customers),
c AS (SELECT *, (id IS NULL OR name IS NULL OR created_at IS NULL
                 OR id IN (SELECT id FROM c0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
                 OR name IN (SELECT name FROM c0 WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)) AS bad
      FROM c0),
ck AS (SELECT id FROM c WHERE NOT bad),
p0 AS (SELECT DISTINCT * FROM projects),
p AS (SELECT *, (id IS NULL OR name IS NULL OR created_at IS NULL
                 OR id IN (SELECT id FROM p0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
                 OR name IN (SELECT name FROM p0 WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
                 OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM ck))) AS bad
      FROM p0),
pk AS (SELECT id FROM p WHERE NOT bad),
n0 AS (SELECT DISTINCT * FROM notes),
n AS (SELECT *, (id IS NULL OR title IS NULL OR body IS NULL OR created_at IS NULL OR updated_at IS NULL
                 OR id IN (SELECT id FROM n0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
                 OR (project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM pk))
                 OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM ck))
                 OR (project_id IS NULL AND customer_id IS NULL)) AS bad
      FROM n0),
nk AS (SELECT id FROM n WHERE NOT bad),
i0 AS (SELECT DISTINCT * FROM issues),
i AS (SELECT *, (id IS NULL OR project_id IS NULL OR repo IS NULL OR number IS NULL OR title IS NULL
                 OR url IS NULL OR state IS NULL OR created_at IS NULL
                 OR id IN (SELECT id FROM i0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
                 OR (repo, number) IN (SELECT (repo, number) FROM i0 WHERE repo IS NOT NULL AND number IS NOT NULL
                                       GROUP BY repo, number HAVING count(*) > 1)
                 OR (project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM pk))
                 OR (note_id IS NOT NULL AND note_id NOT IN (SELECT id FROM nk))) AS bad
      FROM i0),
ik AS (SELECT id FROM i WHERE NOT bad),
e0 AS (SELECT DISTINCT * FROM time_entries),
e AS (SELECT *, (id IS NULL OR project_id IS NULL OR description IS NULL OR started_at IS NULL
                 OR id IN (SELECT id FROM e0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
                 OR (project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM pk))
                 OR (issue_id IS NOT NULL AND issue_id NOT IN (SELECT id FROM ik))
                 OR coalesce(ended_at < started_at, false)) AS bad
      FROM e0)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_out, count(*) FILTER (WHERE bad) AS rows_quarantined FROM c
UNION ALL
SELECT 'projects', (SELECT count(*) FROM projects), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM p
UNION ALL
SELECT 'notes', (SELECT count(*) FROM notes), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM n
UNION ALL
SELECT 'issues', (SELECT count(*) FROM issues), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM i
UNION ALL
SELECT 'time_entries', (SELECT count(*) FROM time_entries), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad) FROM e
"""

INTEGRITY_SQL: dict[str, str] = {
    "integrity_violations": INTEGRITY_VIOLATIONS_SQL,
    "note_backlinks": NOTE_BACKLINKS_SQL,
    "ingest_worklog": INGEST_WORKLOG_SQL,
}
