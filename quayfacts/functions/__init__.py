"""Column expressions shared by all jobs. All are built-in Spark expressions."""

from quayfacts.functions.columns import all_set, names_where, ratio
from quayfacts.functions.outcomes import (
    OUTCOME_COUNTS,
    is_failed,
    is_finished,
    is_no_data,
    is_successful,
    outcome_counts,
    status_in,
    sums_of,
)
from quayfacts.functions.times import (
    day_of,
    hour_of,
    month_of,
    seconds_between,
    time_literal,
)

__all__ = [
    "OUTCOME_COUNTS",
    "all_set",
    "day_of",
    "hour_of",
    "is_failed",
    "is_finished",
    "is_no_data",
    "is_successful",
    "month_of",
    "names_where",
    "outcome_counts",
    "ratio",
    "seconds_between",
    "status_in",
    "sums_of",
    "time_literal",
]
