"""Column expressions shared by the jobs: text rules, durations, labels."""

from worklog.functions.labels import LABELS, label
from worklog.functions.text import blank_to_null, contains_ignore_case, strip, strip_or_empty
from worklog.functions.timing import (
    duration_us,
    elapsed_us,
    exact_sum_us,
    fmt_hms,
    fmt_hours,
    hours_2dp,
    local_date,
    local_wall,
    truncate_secs,
    ts_literal,
    us_to_secs,
)

__all__ = [
    "LABELS",
    "blank_to_null",
    "contains_ignore_case",
    "duration_us",
    "elapsed_us",
    "exact_sum_us",
    "fmt_hms",
    "fmt_hours",
    "hours_2dp",
    "label",
    "local_date",
    "local_wall",
    "strip",
    "strip_or_empty",
    "truncate_secs",
    "ts_literal",
    "us_to_secs",
]
