"""Declared schemas of the work-log tables and of the logs the jobs consume.

Every reader passes one of these schemas explicitly; nothing is inferred.
Ids are ``bigint``, the issue number is ``int`` and every time is a UTC
instant with microsecond precision (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


CUSTOMERS = _schema(
    ("id", LongType(), False),
    ("name", StringType(), False),
    ("created_at", TimestampType(), False),
)

PROJECTS = _schema(
    ("id", LongType(), False),
    ("name", StringType(), False),
    ("customer_id", LongType(), True),
    ("created_at", TimestampType(), False),
    ("github_repo", StringType(), True),
)

TIME_ENTRIES = _schema(
    ("id", LongType(), False),
    ("project_id", LongType(), False),
    ("description", StringType(), False),
    ("started_at", TimestampType(), False),
    ("ended_at", TimestampType(), True),
    ("issue_id", LongType(), True),
)

NOTES = _schema(
    ("id", LongType(), False),
    ("project_id", LongType(), True),
    ("customer_id", LongType(), True),
    ("title", StringType(), False),
    ("body", StringType(), False),
    ("created_at", TimestampType(), False),
    ("updated_at", TimestampType(), False),
)

ISSUES = _schema(
    ("id", LongType(), False),
    ("project_id", LongType(), False),
    ("note_id", LongType(), True),
    ("repo", StringType(), False),
    ("number", IntegerType(), False),
    ("title", StringType(), False),
    ("url", StringType(), False),
    ("state", StringType(), False),
    ("created_at", TimestampType(), False),
)

# The five database tables, in dependency order (parents first).
TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "projects": PROJECTS,
    "time_entries": TIME_ENTRIES,
    "notes": NOTES,
    "issues": ISSUES,
}

# Logs and tool outputs that feed the re-playing and parsing jobs.
TIMER_COMMANDS = _schema(
    ("timer_id", LongType(), False),
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("action", StringType(), False),
    ("project", StringType(), True),
    ("description", StringType(), True),
    ("issue_id", LongType(), True),
)

ENTRY_CHANGES = _schema(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("op", StringType(), False),
    ("entry_id", LongType(), False),
    ("description", StringType(), True),
)

CHAT_TURNS = _schema(
    ("conv_id", LongType(), False),
    ("turn", LongType(), False),
    ("role", StringType(), False),
    ("text", StringType(), False),
)

ASSISTANT_REPLIES = _schema(
    ("conv_id", LongType(), False),
    ("turn", LongType(), False),
    ("exit_code", IntegerType(), False),
    ("stdout", StringType(), False),
    ("stderr", StringType(), False),
)

ISSUE_DRAFTS = _schema(
    ("conv_id", LongType(), False),
    ("project_id", LongType(), False),
    ("note_id", LongType(), True),
    ("repo", StringType(), False),
    ("title", StringType(), False),
    ("body", StringType(), False),
)

ISSUE_RECEIPTS = _schema(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("project_id", LongType(), False),
    ("note_id", LongType(), True),
    ("repo", StringType(), False),
    ("title", StringType(), False),
    ("exit_code", IntegerType(), False),
    ("stdout", StringType(), False),
    ("stderr", StringType(), False),
)

REPO_LISTINGS = _schema(
    ("listing_id", LongType(), False),
    ("stdout", StringType(), False),
)

RATES = _schema(
    ("id", LongType(), False),
    ("customer_id", LongType(), True),
    ("project_id", LongType(), True),
    ("valid_from", TimestampType(), False),
    ("hourly_rate", DecimalType(10, 2), False),
)

LOGS: dict[str, StructType] = {
    "timer_commands": TIMER_COMMANDS,
    "entry_changes": ENTRY_CHANGES,
    "chat_turns": CHAT_TURNS,
    "assistant_replies": ASSISTANT_REPLIES,
    "issue_drafts": ISSUE_DRAFTS,
    "issue_receipts": ISSUE_RECEIPTS,
    "repo_listings": REPO_LISTINGS,
    "rates": RATES,
}

ALL: dict[str, StructType] = {**TABLES, **LOGS}

# Session rows produced by replaying timer commands.
SESSIONS = _schema(
    ("timer_id", LongType(), False),
    ("start_seq", LongType(), False),
    ("project", StringType(), False),
    ("issue_id", LongType(), True),
    ("description", StringType(), False),
    ("started_at", TimestampType(), False),
    ("ended_at", TimestampType(), True),
)

SESSION_EVENTS = _schema(
    ("timer_id", LongType(), False),
    ("seq", LongType(), False),
    ("kind", StringType(), False),
    ("start_seq", LongType(), True),
    ("project", StringType(), True),
    ("issue_id", LongType(), True),
    ("description", StringType(), True),
    ("started_at", TimestampType(), True),
    ("ended_at", TimestampType(), True),
)

__all__ = [
    "ALL",
    "ASSISTANT_REPLIES",
    "CHAT_TURNS",
    "CUSTOMERS",
    "ENTRY_CHANGES",
    "ISSUES",
    "ISSUE_DRAFTS",
    "ISSUE_RECEIPTS",
    "LOGS",
    "NOTES",
    "PROJECTS",
    "REPO_LISTINGS",
    "SESSIONS",
    "SESSION_EVENTS",
    "TABLES",
    "TIMER_COMMANDS",
    "TIME_ENTRIES",
]
