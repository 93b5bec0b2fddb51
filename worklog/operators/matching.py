"""Case-insensitive substring matching between two tables, as an equi-join.

Testing every term against every name is a cross product that grows with the
product of both tables.  Instead each name is cut, inside its row, into its
distinct substrings no longer than the longest term, and those are joined to
the terms by equality.  The work grows with (names x name length x longest
term), and the join is a plain hash or sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def substring_matches(
    texts: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str = "term",
) -> DataFrame:
    """Rows of ``texts`` joined with each term contained in ``text_col``, ignoring case.

    Both sides are lower-cased with Unicode rules.  Returns the columns of
    ``texts`` plus ``term_col``; a (text row, term) pair appears once.  An
    empty term is not matched: typed search terms are never blank.
    """
    t = terms.select(F.col(term_col), F.lower(F.col(term_col)).alias("_needle")).where(
        F.length("_needle") > 0
    )
    longest = t.agg(F.max(F.length("_needle"))).scalar()
    hay = F.lower(F.col(text_col))
    n = F.length(hay)
    capped = texts.where(n > 0).withColumn("_cap", F.least(n, longest))
    # Every distinct substring of the lower-cased text no longer than the
    # longest term, built inside the row: no join and no shuffle to cut.
    pieces = F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.col("_cap")),
                lambda ln: F.transform(F.sequence(F.lit(1), n - ln + 1), lambda pos: F.substr(hay, pos, ln)),
            )
        )
    )
    cut = capped.where(F.col("_cap") >= 1).select("*", F.explode(pieces).alias("_needle")).drop("_cap")
    return cut.join(t, "_needle").drop("_needle")


__all__ = ["substring_matches"]
