"""The text rules of ``worklog.functions.text`` spelled for DuckDB SQL.

Used by the SQL statements that restate what the jobs return.
"""

from __future__ import annotations

from worklog.functions.text import WHITESPACE_CODEPOINTS

# Python's white space as a DuckDB string expression, for trim(x, chars).
WS_CHARS_SQL = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS) + ")"

# The same set as an RE2 character class body.
WS_RE2 = r"\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Line breaks of Python's str.splitlines(), as an RE2 alternation.
LINE_BREAK_RE2 = r"\r\n|[\n\x0b\f\r\x1c-\x1e\x{85}\x{2028}\x{2029}]"


def strip_sql(expr: str) -> str:
    """DuckDB expression: ``expr`` with Unicode white space removed at both ends."""
    return f"trim({expr}, {WS_CHARS_SQL})"


def naive_utc(sql: str, columns: list[str]) -> str:
    """``sql`` with the listed instant columns given as UTC wall-clock timestamps without zone.

    Spark hands timestamps to Python as naive UTC values under a UTC session;
    this makes DuckDB's results directly comparable.
    """
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql}) q"


__all__ = ["LINE_BREAK_RE2", "WS_CHARS_SQL", "WS_RE2", "naive_utc", "strip_sql"]
