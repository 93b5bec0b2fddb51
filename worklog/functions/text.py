"""Text rules as Spark column expressions.

The timer trims typed text with Python's ``str.strip()``.  Spark's ``trim``
removes only the ASCII space, so stripping here removes exactly the 29
characters Python treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII tab to carriage return, the
# four information separators 0x1C-0x1F, space, NEL, no-break space, ogham
# space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a Java regex character class, for patterns.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Unicode line breaks that Python's str.splitlines() splits on.
LINE_BREAK_CLASS = r"(?:\r\n|[\n\x0B\f\r\x1C-\x1E\x85\u2028\u2029])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_or_empty(c: Column | str) -> Column:
    """Stripped text, with NULL read as the empty string."""
    return strip(F.coalesce(_col(c), F.lit("")))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or NULL when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def words(c: Column | str) -> Column:
    """The longest runs of Unicode letters and digits in order, lower-cased; NULL has none."""
    text = F.coalesce(_col(c), F.lit(""))
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def contains_ignore_case(text: Column | str, term: Column | str) -> Column:
    """Substring match after lower-casing both sides with Unicode rules."""
    return F.contains(F.lower(_col(text)), F.lower(_col(term)))


__all__ = [
    "LINE_BREAK_CLASS",
    "WHITESPACE",
    "WS_CLASS",
    "blank_to_null",
    "contains_ignore_case",
    "strip",
    "strip_or_empty",
    "words",
]
