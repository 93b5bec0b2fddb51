"""Relational building blocks shared by the jobs."""

from worklog.operators.dedupe import distinct_rows, one_per_key
from worklog.operators.matching import substring_matches
from worklog.operators.ranking import dense_new_ids, max_id, ordered_rank, ordered_rank_within
from worklog.operators.scan import running_last, running_max_before
from worklog.operators.skew import join_frequent

__all__ = [
    "dense_new_ids",
    "distinct_rows",
    "join_frequent",
    "max_id",
    "one_per_key",
    "ordered_rank",
    "ordered_rank_within",
    "running_last",
    "running_max_before",
    "substring_matches",
]
