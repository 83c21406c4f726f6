"""Normalize session references, resolve sessions to transaction level and build the session fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.bridge import expand_sample, expand_shipments
from quayfacts.functions import all_set, is_finished, is_successful
from quayfacts.operators.copies import with_dedup_weights
from quayfacts.operators.hot_keys import sample_rows
from quayfacts.vocabulary import SERIES_KEYS

_RESOLVED_COLUMNS = (
    "created_at",
    "id",
    "context",
    "status",
    "target_id",
    "transaction_id",
    "derived_from_shipment",
)


def with_references(sessions: DataFrame) -> DataFrame:
    """Add type and id columns for the target and the entity. Terminal and transaction take precedence."""
    return sessions.withColumns(
        _coalesce_foreign_keys("target", "terminal", "shipping_line")
        | _coalesce_foreign_keys("entity", "transaction", "shipment")
    )


def _coalesce_foreign_keys(
    prefix: str, preferred: str, fallback: str
) -> dict[str, Column]:
    """Coalesce two foreign keys into type and id columns. If both are null, the type is ``fallback``."""
    return {
        f"{prefix}_type": F.nvl2(f"{preferred}_id", F.lit(preferred), F.lit(fallback)),
        f"{prefix}_id": F.coalesce(f"{preferred}_id", f"{fallback}_id"),
    }


def select_series_sessions(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the series key, timestamp, id and given columns from sessions with a complete series key."""
    keyed_sessions = with_references(sessions).where(all_set(*SERIES_KEYS))
    return keyed_sessions.select(*SERIES_KEYS, "created_at", "id", *columns)


def normalize(sessions: DataFrame) -> DataFrame:
    """Return every session row with typed references and candidate timestamps for event boundaries."""
    return with_references(sessions).select(
        "id",
        "created_at",
        "context",
        "status",
        "target_type",
        "target_id",
        "entity_type",
        "entity_id",
        *candidate_times(),
        "_export_timestamp",
    )


def candidate_times() -> list[Column]:
    """Return the origin and previous-run candidate timestamps, each null if the session is not eligible."""
    created_at = F.col("created_at")
    return [
        F.when(is_successful(), created_at).alias("origin_candidate_created_at"),
        F.when(is_finished(), created_at).alias("previous_candidate_created_at"),
    ]


def resolve_sessions(
    sessions: DataFrame,
    bridge: DataFrame,
    *extra_columns: str,
    only: DataFrame | None = None,
    piles: bool = True,
) -> DataFrame:
    """Resolve sessions to transaction level, fanning out each shipment session to its members.

    Rows are not deduplicated. ``extra_columns`` lists additional columns to keep, such as ``target_type``.
    See ``expand_shipments`` for ``only`` and ``piles``.
    """
    return expand_shipments(with_references(sessions), bridge, only, piles).select(
        *_RESOLVED_COLUMNS, *extra_columns
    )


def resolve_sample(sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Approximate ``sample_rows`` over the resolved sessions in one scan by sampling before the join."""
    return expand_sample(sample_rows(with_references(sessions)), bridge).select(
        *_RESOLVED_COLUMNS
    )


def summarize_sessions(sessions: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Build the session fact table: counts and first/last times of all and of successful sessions per series.

    Duplicate sessions are counted once. ``may_repeat=False`` skips duplicate detection.
    """
    df = with_references(sessions).select(
        *SERIES_KEYS, "id", "created_at", is_successful().alias("succeeded")
    )
    weighted = with_dedup_weights(
        df, (*SERIES_KEYS, "id", "succeeded"), may_repeat, id_column="id"
    )
    succeeded_at = F.expr("if(succeeded, created_at, NULL)")
    return weighted.groupBy(*SERIES_KEYS).agg(
        F.sum("weight").alias("scraping_session_count"),
        F.expr("sum(if(succeeded, weight, 0))").alias(
            "successful_scraping_session_count"
        ),
        F.min("created_at").alias("first_session_on"),
        F.min(succeeded_at).alias("first_successful_session_on"),
        F.max("created_at").alias("last_session_on"),
        F.max(succeeded_at).alias("last_successful_session_on"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial ``summarize_sessions`` aggregates that cover disjoint sessions of the same series."""
    aggregations = {
        "scraping_session_count": F.sum,
        "successful_scraping_session_count": F.sum,
        "first_session_on": F.min,
        "first_successful_session_on": F.min,
        "last_session_on": F.max,
        "last_successful_session_on": F.max,
    }
    return summaries.groupBy(*SERIES_KEYS).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
