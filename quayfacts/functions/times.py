"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``timestamp_diff`` and ``date_trunc`` first convert such timestamps to the session time zone, so they are
off by an hour around DST transitions. These helpers do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayfacts.functions.columns import as_column


def time_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def day_of(timestamp: Column | str) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")
