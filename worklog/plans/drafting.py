"""From notes to forge issues: the table work around the drafting and forge tools.

A note becomes an issue in three stages with external calls between them:
an assistant drafts the issue over a few turns, the user submits it, and a
forge tool creates it.  These jobs prepare the requests, parse what the tools
printed, validate submissions, record created issues and link them back to
their notes.  Malformed tool output never fails a job; it yields a status.

Everything runs as column expressions inside each row (JSON through Spark's
VARIANT type, text through Java regular expressions) plus per-key aggregates,
so no parser runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.labels import label
from worklog.functions.text import WS_CLASS, strip, strip_or_empty
from worklog.operators.dedupe import one_per_key
from worklog.operators.scan import DEFAULT_CHUNK, running_last
from worklog.plans.changes import Applied, create_issues, save_applied, set_project_repos
from worklog.plans.common import log_at, output_base, tables_at
from worklog.session import checkpoint_dir
from worklog.sources.tables import Tables, new_folder, table_path

# Prompt templates of the drafting dialog, per language.  ``{title}`` and
# ``{body}`` are replaced by the note's texts verbatim.
OPENING_PROMPT = {
    "en": (
        "A project note is to become an issue. Its heading and text follow between the lines.\n"
        "---\n{title}\n\n{body}\n---\n"
        "Draft the issue: what is wrong or wanted, why it matters, and how to tell that it is done. "
        "List open points first if the note leaves any."
    ),
    "de": (
        "Aus einer Projektnotiz soll ein Issue werden. Überschrift und Text stehen zwischen den Linien.\n"
        "---\n{title}\n\n{body}\n---\n"
        "Entwirf das Issue: was fehlt oder gewünscht ist, warum es zählt und woran man die Lösung erkennt. "
        "Nenne zuerst offene Punkte, falls die Notiz welche lässt."
    ),
}
CLOSING_PROMPT = {
    "en": "The draft is settled. Return it for filing, headed by a line 'TITLE: <title>' with the Markdown text below it.",
    "de": "Der Entwurf steht. Gib ihn zum Anlegen aus, oben eine Zeile 'TITEL: <Titel>', darunter der Text in Markdown.",
}

DEFAULT_FORGE = "https://git.example.org"
DEFAULT_ASSISTANT = "Assistant"


def _lang(lang: str) -> str:
    return lang if lang in OPENING_PROMPT else "de"


# --------------------------------------------------------------------------
# Requests and transcripts
# --------------------------------------------------------------------------


def draft_requests(t: Tables, lang: str = "en") -> DataFrame:
    """One drafting request per note owned by an existing project.

    ``repo`` is the project's repository or ''; an empty stripped title and
    an exactly empty body are replaced by placeholders; the opening prompt
    embeds both texts verbatim and the closing prompt asks for the final
    issue in the 'TITLE:' (or 'TITEL:') form.
    """
    lg = _lang(lang)
    projects = t.projects.select(F.col("id").alias("project_id"), F.coalesce("github_repo", F.lit("")).alias("repo"))
    title = F.when(strip("title") == "", F.lit(label("untitled", lg))).otherwise(strip("title"))
    body = F.when(F.col("body") == "", F.lit(label("empty", lg))).otherwise(F.col("body"))
    before, rest = OPENING_PROMPT[lg].split("{title}")
    middle, after = rest.split("{body}")
    notes = t.notes.where(F.col("project_id").isNotNull()).select(
        F.col("id").alias("note_id"), "project_id", title.alias("title"), body.alias("body")
    )
    return notes.join(projects, "project_id").select(
        "note_id",
        "project_id",
        "repo",
        "title",
        "body",
        F.concat(F.lit(before), F.col("title"), F.lit(middle), F.col("body"), F.lit(after)).alias("opening_prompt"),
        F.lit(CLOSING_PROMPT[lg]).alias("closing_prompt"),
    )


def chat_transcripts(turns: DataFrame, lang: str = "en", assistant_name: str = DEFAULT_ASSISTANT) -> DataFrame:
    """One Markdown transcript per conversation: '**who:**', a blank line, the text; turns joined by '---'."""
    lg = _lang(lang)
    t = one_per_key(turns, ["conv_id", "turn"])
    text = F.when(F.col("role") == "user", strip("text")).otherwise(F.col("text"))
    who = (
        F.when(F.col("role") == "user", F.lit(label("you", lg)))
        .when(F.col("role") == "assistant", F.lit(assistant_name))
        .when(F.col("role") == "error", F.lit(label("error", lg)))
        .otherwise(F.col("role"))
    )
    kept = t.select("conv_id", "turn", "role", who.alias("who"), text.alias("text")).where(
        (F.col("role") != "user") | (F.col("text") != "")
    )
    part = F.concat(F.lit("**"), F.col("who"), F.lit(":**\n\n"), F.col("text"))
    grouped = kept.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"), F.sort_array(F.collect_list(F.struct("turn", part.alias("part")))).alias("_parts")
    )
    return grouped.select(
        "conv_id",
        F.col("turns").cast("long").alias("turns"),
        F.array_join(F.transform("_parts", lambda p: p["part"]), "\n\n---\n\n").alias("transcript"),
    )


# --------------------------------------------------------------------------
# Assistant output
# --------------------------------------------------------------------------


def _truthy(v: Column) -> Column:
    """Python truthiness of a VARIANT value; JSON null and absence are false."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(v, "$", "double") != 0)
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
        .otherwise(F.lit(False))
    )


def _is_json(text: str) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser ignores what follows the first value.  Inside brackets such text
    breaks the array or makes a second element; inside an object it breaks
    the object.
    """
    in_array = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce((F.size(in_array) == 1) & in_object.isNotNull(), F.lit(False))


def extract_results(replies: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Status, text, error detail and carried session id of each assistant call.

    The output must be a JSON array holding an object whose "type" is
    "result"; the last such object counts.  A truthy "is_error" gives
    ``error``, otherwise ``ok`` whatever the exit code.  Anything else is
    ``failed`` with the first non-empty of stripped stderr, the first 500
    characters of stripped stdout, and 'Exit-Code n'.  The session id runs
    along each conversation; only ``ok`` rows with a session id change it.
    """
    r = one_per_key(replies, ["conv_id", "turn"])
    events = F.when(_is_json("stdout"), F.try_variant_get(F.try_parse_json("stdout"), "$", "array<variant>"))
    results = F.filter(events, lambda x: F.try_variant_get(x, "$.type", "string") == F.lit("result"))
    last = F.try_element_at(results, F.lit(-1))
    parsed = r.select("conv_id", "turn", "exit_code", "stdout", "stderr", last.alias("_res"))
    is_error = _truthy(F.try_variant_get(F.col("_res"), "$.is_error", "variant"))
    status = F.when(F.col("_res").isNull(), F.lit("failed")).when(is_error, F.lit("error")).otherwise(F.lit("ok"))
    out_text = strip("stdout")
    detail = F.coalesce(
        F.when(strip("stderr") != "", strip("stderr")),
        F.when(out_text != "", F.substring(out_text, 1, 500)),
        F.concat(F.lit("Exit-Code "), F.col("exit_code").cast("string")),
    )
    staged = parsed.select(
        "conv_id",
        "turn",
        status.alias("status"),
        F.when(F.col("_res").isNotNull(), F.coalesce(F.try_variant_get("_res", "$.result", "string"), F.lit(""))).alias("text"),
        detail.alias("_detail"),
        F.try_variant_get("_res", "$.session_id", "string").alias("_sid"),
    )
    staged = staged.withColumn("detail", F.when(F.col("status") == "failed", F.col("_detail"))).withColumn(
        "_new_sid", F.when(F.col("status") == "ok", F.col("_sid"))
    )
    carried = running_last(staged, "conv_id", "turn", "_new_sid", "session_id", chunk)
    return carried.select("conv_id", "turn", "status", "text", "detail", "session_id")


# The final draft: the first line that starts with 'TITLE:' or 'TITEL:' and is
# followed, after any white space including line breaks, by more text.  Only
# '\n' ends a line (flag d); the title is the rest of the line where that text
# starts, the body everything after that line.
_NOT_WS = "[^" + WS_CLASS[1:-1] + "]"
DRAFT_PATTERN = r"(?dm)^(?:TITLE|TITEL):" + WS_CLASS + r"*+(" + _NOT_WS + r"[^\n]*)(?:\n([\s\S]*))?\z"
_DRAFT_START = r"(?dm)^(?:TITLE|TITEL):" + WS_CLASS + r"*+" + _NOT_WS


def extract_drafts(results: DataFrame) -> DataFrame:
    """Split reply texts (``conv_id, turn, text``) into issue title and body."""
    # The match must begin at the first qualifying line; anchoring the rest of
    # the text with \z makes the engine take the earliest such line.
    found = F.col("text").rlike(_DRAFT_START)
    title = strip(F.regexp_extract("text", DRAFT_PATTERN, 1))
    body = strip(F.regexp_extract("text", DRAFT_PATTERN, 2))
    parsed = found & (title != "")
    return results.select(
        "conv_id",
        "turn",
        F.when(parsed, F.lit("parsed")).otherwise(F.lit("unparsed")).alias("status"),
        F.when(parsed, title).otherwise(F.lit("")).alias("title"),
        F.when(parsed, body).otherwise(F.lit("")).alias("body"),
    )


def assistant_reply_parsing(replies: DataFrame, chunk: int = DEFAULT_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Per conversation: its current session and the final draft of its last ``ok`` reply.

    Returns ``(drafts, calls)``: ``calls`` is ``extract_results`` for every
    call; ``drafts`` has one row per conversation with ``status`` parsed,
    unparsed, or failed when no call was ok.
    """
    calls = extract_results(replies, chunk)
    last_ok = (
        calls.where(F.col("status") == "ok")
        .groupBy("conv_id")
        .agg(F.max_by(F.struct("turn", "text"), F.col("turn")).alias("_ok"))
        .select("conv_id", F.col("_ok.turn").alias("turn"), F.col("_ok.text").alias("text"))
    )
    session = calls.groupBy("conv_id").agg(F.max_by("session_id", F.col("turn")).alias("session_id"))
    drafts = extract_drafts(last_ok)
    out = session.join(drafts, "conv_id", "left").select(
        "conv_id",
        "turn",
        "session_id",
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("body", F.lit("")).alias("body"),
    )
    return out, calls


# --------------------------------------------------------------------------
# Submissions and forge receipts
# --------------------------------------------------------------------------

# owner/name, each one or more word characters (Unicode letters, digits, '_'),
# dots or hyphens.
REPO_PATTERN = r"\A[\p{L}\p{N}_.\-]+/[\p{L}\p{N}_.\-]+\z"


def validate_submissions(drafts: DataFrame, lang: str = "en") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check submitted drafts: repository format first, then title; fill an empty body.

    Returns ``(checked, outbox, rejects)``: every row with its status, the
    valid rows ready for the forge tool, and the others.
    """
    lg = _lang(lang)
    repo, title, body = strip("repo"), strip("title"), strip("body")
    status = (
        F.when(~repo.rlike(REPO_PATTERN), F.lit("bad_repo"))
        .when(title == "", F.lit("no_title"))
        .otherwise(F.lit("valid"))
    )
    checked = drafts.select(
        "conv_id",
        status.alias("status"),
        repo.alias("repo"),
        title.alias("title"),
        F.when(body == "", F.lit(label("no_body", lg))).otherwise(body).alias("body"),
    )
    outbox = checked.where(F.col("status") == "valid").join(
        drafts.select("conv_id", "project_id", "note_id"), "conv_id"
    )
    return checked, outbox, checked.where(F.col("status") != "valid")


def _url_regex(forge: str) -> str:
    """forge + '/' + non-space characters + '/issues/' + digits, the shortest such URL."""
    return "\\Q" + forge.rstrip("/") + "\\E/" + _NOT_WS + r"+?/issues/([0-9]+)"


def register_issues(t: Tables, receipts: DataFrame, forge: str = DEFAULT_FORGE) -> Applied:
    """Turn forge-tool receipts into issues and project repositories.

    A receipt succeeds when the exit code is 0 and stdout holds an issue URL
    of ``forge``; the first such URL (ending at its digits) and its number
    are taken.  A successful receipt creates an issue under its (stripped)
    repo unless its project or note is unknown or the (repo, number) is
    taken; the project then records that repo.  Result per ``seq``:
    ``status`` (created, failed, rejected), ``number``, ``url``, ``detail``.
    """
    checkpoint_dir(receipts.sparkSession)
    pattern = _url_regex(forge)
    r = one_per_key(receipts, ["seq"])
    url = F.regexp_extract("stdout", "(" + pattern + ")", 1)
    digits = F.regexp_extract("stdout", pattern, 1)
    number = F.when(url != "", digits).try_cast("int")
    staged = r.withColumn("_url", url).withColumn("_number", number).withColumn(
        "_ok", (F.col("exit_code") == 0) & F.col("_number").isNotNull()
    ).checkpoint()
    failed = staged.where(~F.col("_ok")).select(
        "seq",
        F.lit("failed").alias("status"),
        F.lit(None).cast("int").alias("number"),
        F.lit(None).cast("string").alias("url"),
        F.coalesce(F.when(strip("stderr") != "", strip("stderr")), strip_or_empty("stdout")).alias("detail"),
    )
    rows = staged.where(F.col("_ok")).select(
        "seq",
        "ts",
        "project_id",
        "note_id",
        strip("repo").alias("repo"),
        F.col("_number").alias("number"),
        "title",
        F.col("_url").alias("url"),
    )
    applied = create_issues(t, rows)
    reasons = applied.rejects.select("seq", F.col("reason").alias("_reason"))
    decided = applied.result.join(reasons, "seq", "left").join(rows.select("seq", "url"), "seq")
    done = decided.select(
        "seq",
        "status",
        F.when(F.col("status") == "created", F.col("number")).alias("number"),
        F.when(F.col("status") == "created", F.col("url")).alias("url"),
        F.when(F.col("status") == "rejected", F.col("_reason")).alias("detail"),
    )
    created = applied.tables["created"]
    repos = set_project_repos(t.projects, created.select("seq", "project_id", "repo")).result
    return Applied(
        done.unionByName(failed),
        {"issues": applied.tables["issues"], "projects": repos, "created": created},
        applied.rejects,
    )


def append_backlinks(notes: DataFrame, created: DataFrame) -> Applied:
    """Append '→ Issue #n (repo): url' to each source note, in ``seq`` order.

    ``created``: ``seq, ts, note_id, repo, number, url``.  A link follows a
    blank line, or a single newline if the body is empty; ``updated_at``
    becomes the latest ``ts`` of the note's links.  Links to unknown notes do
    nothing.  Result: ``id, body, updated_at`` of the notes that got a link.
    """
    line = F.format_string("→ Issue #%d (%s): %s", F.col("number"), F.col("repo"), F.col("url"))
    links = (
        created.where(F.col("note_id").isNotNull())
        .groupBy(F.col("note_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", line.alias("line")))).alias("_links"),
            F.max("ts").alias("_ts"),
        )
    )
    joined = notes.join(links, "id")
    text = F.array_join(F.transform("_links", lambda x: x["line"]), "\n\n")
    new_body = F.concat(F.when(F.col("body") == "", F.lit("\n")).otherwise(F.concat(F.col("body"), F.lit("\n\n"))), text)
    changed = joined.select("id", new_body.alias("body"), F.col("_ts").alias("updated_at"))
    renamed = changed.select("id", F.col("body").alias("_new_body"), F.col("updated_at").alias("_new_ts"))
    full = notes.join(renamed, "id", "left").select(
        "id",
        "project_id",
        "customer_id",
        "title",
        F.coalesce("_new_body", "body").alias("body"),
        "created_at",
        F.coalesce("_new_ts", "updated_at").alias("updated_at"),
    )
    return Applied(changed, {"notes": full})


def issue_recording(t: Tables, receipts: DataFrame, forge: str = DEFAULT_FORGE) -> Applied:
    """Record forge receipts: new issues, project repos, and back-links in the source notes.

    The result equals ``register_issues`` for the same receipts.
    """
    registered = register_issues(t, receipts, forge)
    created = registered.tables["created"].select("seq", "ts", "note_id", "repo", "number", "url")
    linked = append_backlinks(t.notes, created)
    return Applied(
        registered.result,
        {
            "issues": registered.tables["issues"],
            "projects": registered.tables["projects"],
            "notes": linked.tables["notes"],
            "customers": t.customers,
            "time_entries": t.time_entries,
        },
        registered.rejects,
    )


# --------------------------------------------------------------------------
# Runs over a folder of exported tables and tool logs
# --------------------------------------------------------------------------

DRAFTING_LANG = "en"


def run_draft_requests(spark: SparkSession, folder: str) -> DataFrame:
    requests = draft_requests(tables_at(spark, folder), DRAFTING_LANG)
    requests.write.parquet(new_folder(output_base(spark), "draft-requests"))
    return requests


def run_chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    return chat_transcripts(log_at(spark, folder, "chat_turns"), DRAFTING_LANG, DEFAULT_ASSISTANT)


def run_extract_results(spark: SparkSession, folder: str) -> DataFrame:
    return extract_results(log_at(spark, folder, "assistant_replies"))


def run_extract_drafts(spark: SparkSession, folder: str) -> DataFrame:
    calls = extract_results(log_at(spark, folder, "assistant_replies"))
    return extract_drafts(calls.where(F.col("status") == "ok").select("conv_id", "turn", "text"))


def run_assistant_reply_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Per-conversation drafts, with the per-call table written beside them."""
    drafts, calls = assistant_reply_parsing(log_at(spark, folder, "assistant_replies"))
    target = new_folder(output_base(spark), "assistant-replies")
    calls.write.parquet(table_path(target, "calls"))
    drafts.write.parquet(table_path(target, "drafts"))
    return spark.read.schema(drafts.schema).parquet(table_path(target, "drafts"))


def run_validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """All checked submissions; the outbox and the rejects are written to a new folder."""
    checked, outbox, rejects = validate_submissions(log_at(spark, folder, "issue_drafts"), DRAFTING_LANG)
    target = new_folder(output_base(spark), "submissions")
    outbox.write.parquet(table_path(target, "outbox"))
    rejects.write.parquet(table_path(target, "rejects"))
    return checked


def run_register_issues(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    return save_applied(spark, register_issues(t, log_at(spark, folder, "issue_receipts")), "register-issues")


def run_issue_recording(spark: SparkSession, folder: str) -> DataFrame:
    t = tables_at(spark, folder)
    applied = issue_recording(t, log_at(spark, folder, "issue_receipts"))
    return save_applied(spark, applied, "issue-recording")
