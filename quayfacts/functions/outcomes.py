"""Predicates and counts over the ``status`` column of sessions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayfacts.vocabulary import (
    COMPLETED,
    FAILED_STATUSES,
    FINISHED_STATUSES,
    NO_DATA_FOUND,
)

OUTCOME_COUNTS = ("session_count", "successful_count", "no_data_count", "failed_count")


def status_in(*statuses: str) -> Column:
    """Return true where the status exactly matches one of ``statuses``, or null where it is null."""
    return F.col("status").isin(*statuses)


def is_successful() -> Column:
    """Return true where the scrape completed with data."""
    return status_in(COMPLETED)


def is_no_data() -> Column:
    """Return true where the scrape finished but the target had no data for the entity."""
    return status_in(NO_DATA_FOUND)


def is_finished() -> Column:
    """Return true where the scrape finished, with or without data. Such a session is called a run."""
    return status_in(*FINISHED_STATUSES)


def is_failed() -> Column:
    """Return true where the scrape failed or was aborted."""
    return status_in(*FAILED_STATUSES)


def outcome_counts() -> list[Column]:
    """Return the aggregates named in ``OUTCOME_COUNTS``. Assumes one row per session."""
    conditions = (F.lit(True), is_successful(), is_no_data(), is_failed())
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(OUTCOME_COUNTS, conditions)
    ]


def sums_of(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and coalescing null to 0."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]
