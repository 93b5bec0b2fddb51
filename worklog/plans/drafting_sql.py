"""SQL (DuckDB dialect) stating what the drafting jobs return.

JSON is read with DuckDB's JSON functions and text with RE2 patterns, so the
statements restate the rules independently of the Spark expressions.
"""

from __future__ import annotations

from worklog.functions.sqltext import WS_RE2, strip_sql
from worklog.plans.drafting import CLOSING_PROMPT, DEFAULT_ASSISTANT, DEFAULT_FORGE, OPENING_PROMPT


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_before, _rest = OPENING_PROMPT["en"].split("{title}")
_middle, _after = _rest.split("{body}")

DRAFT_REQUESTS_SQL = f"""
WITH n AS (
  SELECT n.id AS note_id, n.project_id, coalesce(p.github_repo, '') AS repo,
         CASE WHEN {strip_sql('n.title')} = '' THEN '(untitled)' ELSE {strip_sql('n.title')} END AS title,
         CASE WHEN n.body = '' THEN '(empty)' ELSE n.body END AS body
  FROM notes n JOIN projects p ON p.id = n.project_id)
SELECT note_id, project_id, repo, title, body,
       {_lit(_before)} || title || {_lit(_middle)} || body || {_lit(_after)} AS opening_prompt,
       {_lit(CLOSING_PROMPT['en'])} AS closing_prompt
FROM n
"""

CHAT_TRANSCRIPTS_SQL = f"""
WITH t AS (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns),
k AS (
  SELECT conv_id, turn, role,
         CASE role WHEN 'user' THEN 'You' WHEN 'assistant' THEN {_lit(DEFAULT_ASSISTANT)}
                   WHEN 'error' THEN 'Error' ELSE role END AS who,
         CASE WHEN role = 'user' THEN {strip_sql('text')} ELSE text END AS txt
  FROM t)
SELECT conv_id, count(*) AS turns,
       string_agg('**' || who || ':**' || chr(10) || chr(10) || txt,
                  chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY turn) AS transcript
FROM k WHERE role <> 'user' OR txt <> '' GROUP BY conv_id
"""

_IS_ERROR = """
CASE json_type(res, '$.is_error')
  WHEN 'BOOLEAN' THEN CAST(json_extract(res, '$.is_error') AS BOOLEAN)
  WHEN 'BIGINT' THEN CAST(json_extract(res, '$.is_error') AS DOUBLE) <> 0
  WHEN 'UBIGINT' THEN CAST(json_extract(res, '$.is_error') AS DOUBLE) <> 0
  WHEN 'DOUBLE' THEN CAST(json_extract(res, '$.is_error') AS DOUBLE) <> 0
  WHEN 'VARCHAR' THEN length(json_extract_string(res, '$.is_error')) > 0
  WHEN 'ARRAY' THEN json_array_length(res, '$.is_error') > 0
  WHEN 'OBJECT' THEN len(json_keys(json_extract(res, '$.is_error'))) > 0
  ELSE false END
"""

EXTRACT_RESULTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM assistant_replies),
p AS (
  SELECT *, CASE WHEN json_valid(stdout) AND json_type(stdout) = 'ARRAY' THEN
           list_extract(list_filter(CAST(json_extract(stdout, '$[*]') AS JSON[]),
                        lambda x: json_type(x) = 'OBJECT' AND json_extract_string(x, '$.type') = 'result'), -1)
         END AS res
  FROM r),
s AS (
  SELECT conv_id, turn,
         CASE WHEN res IS NULL THEN 'failed' WHEN {_IS_ERROR} THEN 'error' ELSE 'ok' END AS status,
         CASE WHEN res IS NOT NULL THEN coalesce(json_extract_string(res, '$.result'), '') END AS text,
         CASE WHEN res IS NULL THEN coalesce(nullif({strip_sql('stderr')}, ''),
                                             nullif(substring({strip_sql('stdout')}, 1, 500), ''),
                                             'Exit-Code ' || exit_code) END AS detail,
         json_extract_string(res, '$.session_id') AS sid
  FROM p)
SELECT conv_id, turn, status, text, detail,
       last_value(CASE WHEN status = 'ok' THEN sid END IGNORE NULLS)
         OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
FROM s
"""

_DRAFT_RE2 = r"(?m)^(?:TITLE|TITEL):[" + WS_RE2 + r"]*([^" + WS_RE2 + r"][^\n]*)(?:\n((?s:.*)))?\z"
_DRAFT_START_RE2 = r"(?m)^(?:TITLE|TITEL):[" + WS_RE2 + r"]*[^" + WS_RE2 + r"]"


def _drafts_from(source: str) -> str:
    title = strip_sql(f"regexp_extract(text, '{_DRAFT_RE2}', 1)")
    body = strip_sql(f"regexp_extract(text, '{_DRAFT_RE2}', 2)")
    ok = f"(regexp_matches(text, '{_DRAFT_START_RE2}') AND {title} <> '')"
    return f"""
SELECT conv_id, turn, CASE WHEN {ok} THEN 'parsed' ELSE 'unparsed' END AS status,
       CASE WHEN {ok} THEN {title} ELSE '' END AS title,
       CASE WHEN {ok} THEN {body} ELSE '' END AS body
FROM ({source}) src
"""


EXTRACT_DRAFTS_SQL = _drafts_from(
    f"SELECT conv_id, turn, text FROM ({EXTRACT_RESULTS_SQL}) x WHERE status = 'ok'"
)

ASSISTANT_REPLY_PARSING_SQL = f"""
WITH calls AS ({EXTRACT_RESULTS_SQL}),
last_ok AS (SELECT conv_id, arg_max(turn, turn) AS turn, arg_max(text, turn) AS text
            FROM calls WHERE status = 'ok' GROUP BY conv_id),
d AS ({_drafts_from("SELECT * FROM last_ok")}),
s AS (SELECT conv_id, arg_max(session_id, turn) AS session_id FROM calls GROUP BY conv_id)
SELECT s.conv_id, d.turn, s.session_id, coalesce(d.status, 'failed') AS status,
       coalesce(d.title, '') AS title, coalesce(d.body, '') AS body
FROM s LEFT JOIN d ON d.conv_id = s.conv_id
"""

VALIDATE_SUBMISSIONS_SQL = f"""
WITH d AS (SELECT conv_id, {strip_sql('repo')} AS repo, {strip_sql('title')} AS title, {strip_sql('body')} AS body
           FROM issue_drafts)
SELECT conv_id,
       CASE WHEN NOT regexp_full_match(repo, '[\\pL\\pN_.\\-]+/[\\pL\\pN_.\\-]+') THEN 'bad_repo'
            WHEN title = '' THEN 'no_title' ELSE 'valid' END AS status,
       repo, title, CASE WHEN body = '' THEN '(no body)' ELSE body END AS body
FROM d
"""

_FORGE_RE2 = DEFAULT_FORGE.replace(".", r"\.") + r"/[^" + WS_RE2 + r"]+?/issues/([0-9]+)"

REGISTER_ISSUES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM issue_receipts),
m AS (
  SELECT r.*, regexp_extract(stdout, '({_FORGE_RE2})', 1) AS url,
         TRY_CAST(nullif(regexp_extract(stdout, '{_FORGE_RE2}', 1), '') AS INTEGER) AS number,
         {strip_sql('repo')} AS srepo
  FROM r),
ok AS (SELECT * FROM m WHERE exit_code = 0 AND number IS NOT NULL),
c AS (
  SELECT ok.*, CASE
      WHEN project_id NOT IN (SELECT id FROM projects) THEN 'unknown_project'
      WHEN note_id IS NOT NULL AND note_id NOT IN (SELECT id FROM notes) THEN 'unknown_note'
      WHEN EXISTS (SELECT 1 FROM issues i WHERE i.repo = ok.srepo AND i.number = ok.number) THEN 'duplicate_repo_number'
    END AS bad
  FROM ok),
f AS (SELECT srepo, number, min(seq) AS first FROM c WHERE bad IS NULL GROUP BY 1, 2),
d AS (
  SELECT c.seq, c.url, c.number,
         coalesce(c.bad, CASE WHEN c.seq <> f.first THEN 'duplicate_repo_number' END) AS reason
  FROM c LEFT JOIN f ON f.srepo = c.srepo AND f.number = c.number)
SELECT seq, CASE WHEN reason IS NULL THEN 'created' ELSE 'rejected' END AS status,
       CASE WHEN reason IS NULL THEN number END AS number,
       CASE WHEN reason IS NULL THEN url END AS url, reason AS detail
FROM d
UNION ALL
SELECT seq, 'failed', NULL, NULL, coalesce(nullif({strip_sql('stderr')}, ''), {strip_sql('stdout')})
FROM m WHERE NOT (exit_code = 0 AND number IS NOT NULL)
"""

DRAFTING_SQL: dict[str, str] = {
    "draft_requests": DRAFT_REQUESTS_SQL,
    "chat_transcripts": CHAT_TRANSCRIPTS_SQL,
    "extract_results": EXTRACT_RESULTS_SQL,
    "extract_drafts": EXTRACT_DRAFTS_SQL,
    "assistant_reply_parsing": ASSISTANT_REPLY_PARSING_SQL,
    "validate_submissions": VALIDATE_SUBMISSIONS_SQL,
    "register_issues": REGISTER_ISSUES_SQL,
    "issue_recording": REGISTER_ISSUES_SQL,
}
