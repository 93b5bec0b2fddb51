"""SQL (DuckDB dialect) restating the batch replay of timer commands with window functions."""

from __future__ import annotations

from worklog.functions.sqltext import naive_utc, strip_sql

SESSIONIZE_SQL = f"""
WITH c AS (SELECT DISTINCT ON (timer_id, seq) * FROM timer_commands ORDER BY timer_id, seq),
a AS (SELECT *, max(ts) OVER (PARTITION BY timer_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c),
f AS (SELECT *, CASE WHEN action = 'toggle' AND {strip_sql("coalesce(project, '')")} <> '' THEN 1 ELSE 0 END AS n
      FROM a WHERE prev IS NULL OR ts >= prev),
g AS (SELECT *, sum(1 - n) OVER (PARTITION BY timer_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM f),
h AS (SELECT *, sum(n) OVER (PARTITION BY timer_id, seg ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pos,
             lead(seq) OVER (PARTITION BY timer_id ORDER BY seq) AS next_seq,
             lead(ts) OVER (PARTITION BY timer_id ORDER BY seq) AS next_ts,
             lead(description) OVER (PARTITION BY timer_id ORDER BY seq) AS next_desc
      FROM g)
SELECT timer_id, seq AS start_seq, {strip_sql('project')} AS project, issue_id,
       {strip_sql("coalesce(CASE WHEN next_seq IS NOT NULL THEN next_desc END, description, '')")} AS description,
       ts AS started_at, next_ts AS ended_at
FROM h WHERE n = 1 AND pos % 2 = 1
"""

_ELAPSED = "epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(started_at)"
_SECS = f"CASE WHEN {_ELAPSED} >= 0 THEN ({_ELAPSED}) // 1000000 ELSE -((-({_ELAPSED})) // 1000000) END"
_HMS = "printf('%02d:%02d:%02d', greatest(el, 0) // 3600, (greatest(el, 0) % 3600) // 60, greatest(el, 0) % 60)"

TIMER_STATUS_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
o AS (SELECT timer_id, project, CAST({_SECS} AS BIGINT) AS el FROM s WHERE ended_at IS NULL),
t AS (SELECT DISTINCT timer_id FROM timer_commands)
SELECT t.timer_id, o.project IS NOT NULL AS running, o.project, o.el AS elapsed_secs,
       CASE WHEN o.project IS NOT NULL THEN o.project || ' – ' || {_HMS} ELSE 'No timer running' END AS label
FROM t LEFT JOIN o ON o.timer_id = t.timer_id
"""

TIMER_REPLAY_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
n AS (SELECT project AS name, min(started_at) AS first FROM s GROUP BY 1),
j AS (SELECT n.name, n.first, p.id FROM n LEFT JOIN projects p ON p.name = n.name),
ids AS (SELECT name, id FROM j WHERE id IS NOT NULL
        UNION ALL
        SELECT name, (SELECT max(id) FROM projects) + row_number() OVER (ORDER BY first, name) FROM j WHERE id IS NULL)
SELECT s.timer_id, s.start_seq, s.project, ids.id AS project_id, s.issue_id, s.description, s.started_at, s.ended_at
FROM s JOIN ids ON ids.name = s.project
"""

STREAM_SESSIONS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (timer_id, seq) * FROM timer_commands ORDER BY timer_id, seq),
a AS (SELECT *, max(ts) OVER (PARTITION BY timer_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c),
f AS (SELECT *, CASE WHEN action = 'toggle' AND {strip_sql("coalesce(project, '')")} <> '' THEN 1 ELSE 0 END AS n
      FROM a WHERE prev IS NULL OR ts >= prev),
g AS (SELECT *, sum(1 - n) OVER (PARTITION BY timer_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM f),
h AS (SELECT *, sum(n) OVER (PARTITION BY timer_id, seg ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pos,
             lead(seq) OVER (PARTITION BY timer_id ORDER BY seq) AS next_seq,
             lead(ts) OVER (PARTITION BY timer_id ORDER BY seq) AS next_ts,
             lead(description) OVER (PARTITION BY timer_id ORDER BY seq) AS next_desc
      FROM g),
s AS (
  SELECT timer_id, seq AS start_seq, {strip_sql('project')} AS project, issue_id,
         {strip_sql("coalesce(description, '')")} AS opening,
         {strip_sql("coalesce(CASE WHEN next_seq IS NOT NULL THEN next_desc END, description, '')")} AS closing,
         ts AS started_at, next_seq, next_ts
  FROM h WHERE n = 1 AND pos % 2 = 1),
r AS (
  SELECT timer_id, seq FROM a WHERE prev IS NOT NULL AND ts < prev
  UNION
  SELECT timer_id, seq FROM timer_commands GROUP BY timer_id, seq HAVING count(*) > 1)
SELECT timer_id, start_seq AS seq, 'opened' AS kind, start_seq, project, issue_id, opening AS description,
       started_at, NULL::TIMESTAMPTZ AS ended_at
FROM s
UNION ALL
SELECT timer_id, next_seq, 'closed', start_seq, project, issue_id, closing, started_at, next_ts
FROM s WHERE next_seq IS NOT NULL
UNION ALL
SELECT timer_id, seq, 'rejected', NULL, NULL, NULL, NULL, NULL, NULL FROM r
"""

STREAM_DAILY_TOTALS_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
d AS (SELECT CAST(timezone('{{tz}}', started_at) AS DATE) AS day,
             count(*) FILTER (WHERE ended_at IS NULL) AS open_count,
             sum(epoch_us(coalesce(ended_at, TIMESTAMPTZ '{{as_of}}')) - epoch_us(started_at)) AS us
      FROM s GROUP BY 1),
t AS (SELECT day, open_count,
             CAST(CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS BIGINT) AS secs FROM d)
SELECT day, open_count, secs,
       printf('%02d:%02d:%02d', greatest(secs, 0) // 3600, (greatest(secs, 0) % 3600) // 60, greatest(secs, 0) % 60)
         AS label
FROM t
"""

SESSIONS_SQL: dict[str, str] = {
    "sessionize": naive_utc(SESSIONIZE_SQL, ["started_at", "ended_at"]),
    "timer_status": TIMER_STATUS_SQL,
    "timer_replay": naive_utc(TIMER_REPLAY_SQL, ["started_at", "ended_at"]),
    "stream_sessions": naive_utc(STREAM_SESSIONS_SQL, ["started_at", "ended_at"]),
    "stream_daily_totals": STREAM_DAILY_TOTALS_SQL,
    "stream_timer_status": TIMER_STATUS_SQL,
    "timer_stream_entries": naive_utc(TIMER_REPLAY_SQL, ["started_at", "ended_at"]),
}
