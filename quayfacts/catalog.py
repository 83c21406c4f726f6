"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quayfacts.plans import (
    archive,
    backfill,
    entity_reports,
    event_reports,
    fact_tables,
    merges,
    models,
    quality,
    rebuild,
    schedule_reports,
    series_reports,
    steps,
    target_reports,
)
from quayfacts.streaming import events, monitors, schedules, sessions

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    fact_tables,
    rebuild,
    merges,
    backfill,
    archive,
    quality,
    steps,
    event_reports,
    schedule_reports,
    target_reports,
    series_reports,
    entity_reports,
    models,
    sessions,
    events,
    schedules,
    monitors,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return every public function defined in the given modules as a job, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)
