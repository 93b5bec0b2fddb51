"""SQL (DuckDB dialect) stating what the catalog jobs return."""

from __future__ import annotations

from worklog.functions.sqltext import naive_utc

from worklog.functions.sqltext import strip_sql

PROJECTS_WITH_CUSTOMERS_SQL = """
SELECT p.id, p.name, p.customer_id, c.name AS customer
FROM projects p LEFT JOIN customers c ON c.id = p.customer_id
ORDER BY p.name, p.id
"""

CUSTOMER_TREE_SQL = """
WITH p AS (SELECT p.id, p.name, c.id AS cid FROM projects p LEFT JOIN customers c ON c.id = p.customer_id)
SELECT c.id AS customer_id, c.name AS customer,
       coalesce((SELECT list_sort(list(struct_pack(name := p.name, id := p.id))) FROM p WHERE p.cid = c.id),
                []::STRUCT(name VARCHAR, id BIGINT)[]) AS projects
FROM customers c
UNION ALL
SELECT NULL, '— without customer —', list_sort(list(struct_pack(name := name, id := id)))
FROM p WHERE cid IS NULL HAVING count(*) > 0
"""

RESOLVE_PROJECT_IDS_SQL = f"""
SELECT n.name, p.id AS project_id
FROM (SELECT DISTINCT project AS name FROM timer_commands WHERE project IS NOT NULL) n
LEFT JOIN projects p ON p.name = {strip_sql('n.name')}
"""

BOOKING_TARGETS_SQL = f"""
WITH r AS (SELECT DISTINCT timer_id, seq, {strip_sql('project')} AS pname, issue_id
           FROM timer_commands WHERE action = 'toggle'),
     o AS (SELECT id, project_id FROM issues WHERE state = 'open')
SELECT r.timer_id, r.seq, p.id AS project_id,
       1 + (SELECT count(*) FROM o WHERE o.project_id = p.id) AS option_count,
       (SELECT o.id FROM o WHERE o.id = r.issue_id AND o.project_id = p.id) AS selected_issue_id
FROM r LEFT JOIN projects p ON p.name = r.pname
"""

PROJECTS_BY_RECENCY_SQL = """
WITH l AS (SELECT p.id, p.name, max(e.started_at) AS last_used
           FROM projects p LEFT JOIN time_entries e ON e.project_id = p.id GROUP BY p.id, p.name)
SELECT name, last_used, row_number() OVER (ORDER BY last_used DESC NULLS LAST, name, id) AS rank FROM l
"""

LIST_CUSTOMERS_SQL = """
SELECT id, name, row_number() OVER (ORDER BY name, id) AS rank FROM customers
"""

CATALOG_SQL: dict[str, str] = {
    "projects_with_customers": PROJECTS_WITH_CUSTOMERS_SQL,
    "customer_tree": CUSTOMER_TREE_SQL,
    "resolve_project_ids": RESOLVE_PROJECT_IDS_SQL,
    "booking_targets": BOOKING_TARGETS_SQL,
    "projects_by_recency": naive_utc(PROJECTS_BY_RECENCY_SQL, ["last_used"]),
    "list_customers": LIST_CUSTOMERS_SQL,
}
