"""Idempotent Parquet sinks that let an interrupted job be rerun safely."""

from quayfacts.sinks.batch_log import BatchLog
from quayfacts.sinks.editions import Editions
from quayfacts.sinks.fact_store import FACT_SOURCES, FactStore
from quayfacts.sinks.monthly_table import MonthlyTable
from quayfacts.sinks.parquet import (
    FINISHED_NOTE,
    months_in,
    overwrite_months,
    pin_settings,
    stored_months,
    write_table,
)

__all__ = [
    "FACT_SOURCES",
    "FINISHED_NOTE",
    "BatchLog",
    "Editions",
    "FactStore",
    "MonthlyTable",
    "months_in",
    "overwrite_months",
    "pin_settings",
    "stored_months",
    "write_table",
]
