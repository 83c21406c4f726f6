"""Point-in-time training examples, with one row per distinct session.

History is read as of just before each session's timestamp, so neither the session itself nor a simultaneous
or later one can leak into its features. Each example also includes the ``outcome`` to predict.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.bridge import with_member_count
from quayfacts.facts.sessions import with_references
from quayfacts.functions import is_failed, is_finished, is_successful, time_literal
from quayfacts.operators.asof import self_as_of_join
from quayfacts.operators.measures import (
    count_before,
    last_before,
    collect_preceding,
    sum_before,
)
from quayfacts.scratch import materialize
from quayfacts.vocabulary import SCOPES, SERIES_KEYS, TARGET_KEYS

CATEGORICAL_FEATURES = ("target", "context", "entity_type")

# Numeric features are rounded to keep the number of distinct examples far below the number of sessions.
DECIMALS = 1

# Failure rates are smoothed toward this prior, using these session counts as pseudo-counts.
PRIOR_FAILURE_RATE = 0.15
SERIES_PRIOR_SESSIONS = 2
TARGET_PRIOR_SESSIONS = 20

# A target's recent failures suggest an outage. The signal decays exponentially with this time constant.
RECENT_TARGET_SESSIONS = 3
OUTAGE_DECAY_HOURS = 6

# Sorting is fastest when the leading sort key resolves most comparisons.
_SERIES_BY_ENTITY = (
    "entity_id",
    *(name for name in SERIES_KEYS if name != "entity_id"),
)


def build_failure_examples(sessions: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return finished and failed sessions labelled by whether they failed, and the feature column names.

    The features capture three sources of correlated failures: retry chains, lookups that
    always fail, and target-wide outages.
    """
    terminal_sessions = with_references(
        sessions.where(is_finished() | is_failed())
    ).select(*SERIES_KEYS, "created_at", "id", is_failed().cast("int").alias("failed"))
    attempt = F.struct("created_at", "failed")
    # Compute target history first: exports are almost in time order, so this sort is cheap.
    with_target_history = self_as_of_join(
        terminal_sessions,
        TARGET_KEYS,
        target_recent=collect_preceding(attempt, RECENT_TARGET_SESSIONS),
        target_sessions=count_before(),
        target_failures=sum_before("failed"),
    )
    target_features = {
        "target_failure_rate": _failure_rate("target", TARGET_PRIOR_SESSIONS)
    }
    for i in range(RECENT_TARGET_SESSIONS):
        decay = F.exp(
            -_hours_since(f"get(target_recent, {i}).created_at") / OUTAGE_DECAY_HOURS
        )
        target_features[f"target_failed_{i + 1}_ago"] = F.when(
            F.expr(f"get(target_recent, {i}).failed = 1"), decay
        )
    with_series_history = self_as_of_join(
        materialize(
            _with_numeric_features(with_target_history, target_features).select(
                *terminal_sessions.columns, *target_features
            )
        ),
        _SERIES_BY_ENTITY,
        series_recent=collect_preceding(attempt, 2),
        series_sessions=count_before(),
        series_failures=sum_before("failed"),
    )
    series_features = {
        "last_failed": F.expr("get(series_recent, 0).failed"),
        "second_last_failed": F.expr("get(series_recent, 1).failed"),
        "log_minutes_since_last": F.log1p(
            60 * _hours_since("get(series_recent, 0).created_at")
        ),
        "series_failure_rate": _failure_rate("series", SERIES_PRIOR_SESSIONS),
    }
    features_df = _with_numeric_features(with_series_history, series_features)
    return _build_examples(
        features_df,
        [*series_features, *target_features],
        outcome="failed = 1",
        label="failed = 1",
    )


def build_yield_examples(
    sessions: DataFrame, bridge: DataFrame, timeliness: DataFrame, cutoff: date
) -> tuple[DataFrame, list[str]]:
    """Return successful sessions labelled by whether they found an event, and the feature column names.

    The training ``label`` counts only events recorded before ``cutoff``, so that later data
    cannot leak into the model.
    """
    successful_sessions = with_references(sessions.where(is_successful()))
    first_event_times = timeliness.groupBy(F.expr("origin_session_id AS id")).agg(
        F.min("created_at").alias("found_at")
    )
    labelled = materialize(
        with_member_count(successful_sessions, bridge)
        .select(*SERIES_KEYS, "created_at", "id", "member_count")
        .distinct()
        .join(first_event_times, "id", "left")
        .withColumn("found_in_time", F.col("found_at") < time_literal(cutoff))
    )
    with_series_history = self_as_of_join(
        labelled,
        SERIES_KEYS,
        last_success_at=last_before("created_at"),
        earlier_successes=count_before(),
    )
    can_match = F.col("context").isin(*SCOPES) & F.expr(
        "entity_id IS NOT NULL AND target_id IS NOT NULL AND NOT member_count <=> 0"
    )
    features = {
        "can_match": can_match,
        "is_first_success": F.expr("earlier_successes = 0"),
        "log_earlier_successes": F.log1p("earlier_successes"),
        "log_hours_since_success": F.log1p(_hours_since("last_success_at")),
        "log_member_count": F.log("member_count"),
    }
    features_df = _with_numeric_features(with_series_history, features)
    return _build_examples(
        features_df,
        list(features),
        "found_at IS NOT NULL",
        label="found_in_time IS TRUE",
    )


def _build_examples(
    df: DataFrame, numeric_cols: list[str], outcome: str, label: str
) -> tuple[DataFrame, list[str]]:
    examples = df.select(
        F.expr("id AS session_id"),
        "created_at",
        F.expr(f"{outcome} AS outcome"),
        F.expr(f"double({label}) AS label"),
        F.concat_ws(" ", *TARGET_KEYS).alias("target"),
        "context",
        "entity_type",
        *numeric_cols,
    )
    return examples, [*CATEGORICAL_FEATURES, *numeric_cols]


def _with_numeric_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add numeric features, filling nulls with 0 and rounding with ``round_feature``."""
    raw_df = df.withColumns(
        {name: feature.cast("double") for name, feature in features.items()}
    )
    return raw_df.fillna(0.0, list(features)).withColumns(
        {name: round_feature(F.col(name)) for name in features}
    )


def round_feature(value: Column) -> Column:
    """Round a feature to ``DECIMALS`` like ``F.round``, avoiding its per-value string and decimal conversions."""
    scale, magnitude = 10**DECIMALS, F.abs(value)
    scaled = F.floor(magnitude * scale)
    scaled += (magnitude >= (scaled + 0.5) / scale).cast("bigint")
    return F.when(value < 0, -scaled).otherwise(scaled) / scale


def _hours_since(timestamp_expr: str) -> Column:
    return F.expr(f"bigint(created_at - {timestamp_expr}) / 3600")


def _failure_rate(prefix: str, prior_sessions: int) -> Column:
    failures = F.col(f"{prefix}_failures") + PRIOR_FAILURE_RATE * prior_sessions
    return failures / (F.col(f"{prefix}_sessions") + prior_sessions)
