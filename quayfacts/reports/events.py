"""Reports on how reliably and quickly scrapes detect container events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.events import (
    match_runs_by_both_rules,
    detection_window,
    is_recent,
    session_history,
    with_scope,
)
from quayfacts.facts.sessions import with_references
from quayfacts.functions import (
    OUTCOME_COUNTS,
    all_set,
    is_failed,
    is_finished,
    is_no_data,
    is_successful,
    month_of,
    ratio,
    seconds_between,
    sums_of,
)
from quayfacts.operators.asof import (
    as_of_join,
    interleave,
    interval_join,
    is_history,
    just_after,
    just_before,
    select_points,
)
from quayfacts.operators.distribution import describe_values
from quayfacts.operators.hot_keys import Rows
from quayfacts.operators.joins import join_groups
from quayfacts.operators.measures import (
    count_before,
    first_after,
    last_before,
    collect_preceding,
)
from quayfacts.scratch import materialize
from quayfacts.vocabulary import LOOKUP_KEYS

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def count_runs(events: DataFrame, resolved: Rows) -> DataFrame:
    """Return the distinct run count and latest run timestamp for each event with matching runs."""
    run_counts = as_of_join(
        _select_event_lookups(events),
        session_history(resolved.where(is_finished())),
        LOOKUP_KEYS,
        just_after("created_at"),
        run_count=count_before(),
        latest_run_at=last_before("created_at"),
    )
    return run_counts.where("run_count > 0").select(
        "event_id", "run_count", "latest_run_at"
    )


def get_recent_sessions(events: DataFrame, resolved: Rows, n: int) -> DataFrame:
    """Return the last ``n`` sessions of any status at or before each event, one row each, ranked latest first."""
    matched = as_of_join(
        _select_event_lookups(events),
        session_history(resolved, "status"),
        LOOKUP_KEYS,
        just_after("created_at"),
        sessions=collect_preceding(F.struct("id", "created_at", "status"), n),
    )
    return matched.selectExpr("*", "posexplode(sessions) AS (place, session)").select(
        "event_id",
        F.expr("place + 1 AS recency_rank"),
        *(
            F.expr(f"session.{field} AS session_{field}")
            for field in ("id", "created_at", "status")
        ),
        seconds_between("session.created_at", "created_at").alias("age_seconds"),
    )


def compute_scrape_effort(events: DataFrame, resolved: Rows) -> DataFrame:
    """For each event, count sessions by outcome since the last strictly earlier event with the same lookup key."""
    is_session = is_history()
    event_time = F.when(~is_session, F.col("created_at"))
    outcomes = (is_session, is_successful(), is_no_data(), is_failed())
    # Carry forward only the last event at each timestamp so that tied events do not treat each other as prior.
    is_last_event_at_timestamp = ~is_session & F.expr(
        "NOT next_event_at <=> created_at"
    )
    timeline = (
        interleave(
            _select_event_lookups(events).where(all_set(*LOOKUP_KEYS)),
            session_history(resolved, "status"),
            LOOKUP_KEYS,
            [just_after("created_at")],
        )
        .scan(
            next_event_at=first_after(event_time),
            **{
                name: count_before(outcome)
                for name, outcome in zip(OUTCOME_COUNTS, outcomes)
            },
        )
        .scan(
            prior=last_before(F.struct("created_at", *OUTCOME_COUNTS)).among(
                is_last_event_at_timestamp
            )
        )
    )
    return select_points(timeline, "prior", *OUTCOME_COUNTS).selectExpr(
        "event_id",
        "prior.created_at AS prior_event_at",
        *(f"{name} - coalesce(prior.{name}, 0) AS {name}" for name in OUTCOME_COUNTS),
    )


def classify_unmatched_events(events: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return events with no origin session, each labeled with the first applicable reason."""
    first_session_times = (
        session_history(resolved, "status")
        .where(all_set(*LOOKUP_KEYS))
        .groupBy(*LOOKUP_KEYS)
        .agg(
            F.min("created_at").alias("first_session_at"),
            F.min(F.when(is_successful(), F.col("created_at"))).alias(
                "first_success_at"
            ),
        )
    )
    reason = (
        F.when(F.isnull("scope"), "unmapped_source")
        .when(F.isnull("transaction_id"), "no_transaction")
        .when(F.isnull("target_id"), "no_target")
        .when(F.isnull("first_session_at"), "never_scraped")
        .when(F.expr("first_session_at > created_at"), "scraped_later")
        .otherwise("no_success")
    )
    return (
        join_groups(
            _select_event_lookups(events), first_session_times, LOOKUP_KEYS, "left"
        )
        .where("first_success_at IS NULL OR first_success_at > created_at")
        .select("event_id", "scope", "target_id", reason.alias("reason"))
    )


def find_window_failures(timeliness: DataFrame, resolved: Rows) -> DataFrame:
    """Find events with failed sessions strictly between their previous run and their origin."""
    windows = _with_detection_windows(timeliness).where("window IS NOT NULL")
    window_stats = interval_join(
        materialize(
            windows.select(
                *LOOKUP_KEYS,
                "id",
                "window",
                "previous_session_created_at",
                "origin_session_created_at",
            )
        ),
        session_history(resolved.where(is_failed())),
        LOOKUP_KEYS,
        {
            "opening": just_after("previous_session_created_at"),
            "closing": just_before("origin_session_created_at"),
        },
        failures=count_before(),
        next_at=first_after("created_at"),
    )
    return window_stats.where("closing.failures > opening.failures").select(
        F.expr("id AS event_id"),
        F.expr("window AS window_seconds"),
        F.expr("closing.failures - opening.failures AS failed_session_count"),
        F.expr("opening.next_at AS first_failed_at"),
        seconds_between("opening.next_at", "origin_session_created_at").alias(
            "lost_seconds"
        ),
    )


def summarize_windows_by_target(timeliness: DataFrame) -> DataFrame:
    """Compute exact distribution statistics for detection windows and recording lags per scope and target."""
    target_keys = ["scope", "target_id"]
    durations = (
        _with_detection_windows(timeliness)
        .where(all_set(*target_keys))
        .withColumn("lag", seconds_between("origin_session_created_at", "created_at"))
        .unpivot(target_keys, ["window", "lag"], "duration", "seconds")
    )
    duration_stats = describe_values(
        durations,
        [*target_keys, "duration"],
        "seconds",
        (50, 90, 99),
        event_count=F.count("*"),
    )
    output_metrics = {
        "with_origin_count": ("lag", "count"),
        **{
            f"window_{stat}": ("window", stat)
            for stat in ("count", "mean", "p50", "p90", "p99")
        },
        **{f"lag_{stat}": ("lag", stat) for stat in ("p50", "p90")},
    }
    return duration_stats.groupBy(*target_keys).agg(
        F.max("event_count").alias("event_count"),
        *(
            F.expr(
                f"max(seconds_{stat}) FILTER (WHERE duration = '{duration}') AS {name}"
            )
            for name, (duration, stat) in output_metrics.items()
        ),
    )


def compute_monthly_trend(timeliness: DataFrame, timely_within: timedelta) -> DataFrame:
    """Compute the share of timely detection windows per scope and month, with the previous month's share."""
    is_timely = F.col("window") <= timely_within.total_seconds()
    month_number = F.expr("year(event_month) * 12 + month(event_month)")
    previous_month_window = (
        Window.partitionBy("scope").orderBy(month_number).rangeBetween(-1, -1)
    )
    return (
        _with_detection_windows(timeliness)
        .where("scope IS NOT NULL")
        .groupBy("scope", "event_month")
        .agg(
            F.count("*").alias("event_count"),
            F.count("window").alias("window_count"),
            F.count_if(is_timely).alias("timely_count"),
        )
        .withColumn("timely_share", ratio("timely_count", "window_count"))
        .withColumn(
            "previous_month_share", F.max("timely_share").over(previous_month_window)
        )
    )


def estimate_window_quantiles(timeliness: DataFrame) -> DataFrame:
    """Estimate detection window percentiles per scope and month using a mergeable sketch."""
    percentiles = (50, 90, 99)
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        _with_detection_windows(timeliness)
        .where("window IS NOT NULL")
        .groupBy("scope", "event_month")
        .agg(
            F.count("*").alias("window_count"),
            F.percentile_approx("window", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS window_p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def compare_timeliness_methods(
    events: DataFrame, resolved: Rows, as_of: date
) -> DataFrame:
    """Return recent events whose origin or previous session differs between the two fact tables."""
    return (
        match_runs_by_both_rules(events.where(is_recent(as_of)), resolved)
        .withColumn(
            "origin_differs", F.expr("NOT timeliness_origin_id <=> facts_origin_id")
        )
        .where("origin_differs OR NOT timeliness_previous_id <=> facts_previous_id")
    )


def compute_yield_by_target(sessions: DataFrame, timeliness: DataFrame) -> DataFrame:
    """Count successful sessions and those that were an event's origin, per target and context."""
    group_keys = ["target_type", "target_id", "context"]
    events_per_session = timeliness.groupBy(F.expr("origin_session_id AS id")).agg(
        F.count("*").alias("event_count")
    )
    return (
        with_references(sessions)
        .select(*group_keys, "id", is_successful().alias("succeeded"))
        .dropDuplicates(["id"])
        .join(events_per_session, "id", "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("session_count"),
            F.count_if("succeeded").alias("successful_count"),
            F.count("event_count").alias("productive_count"),
            *sums_of("event_count"),
        )
        .withColumn("productive_share", ratio("productive_count", "successful_count"))
    )


def _select_event_lookups(events: DataFrame) -> DataFrame:
    return with_scope(events).selectExpr(*LOOKUP_KEYS, "id AS event_id", "created_at")


def _with_detection_windows(timeliness: DataFrame) -> DataFrame:
    return with_scope(timeliness).withColumns(
        {"window": detection_window(), "event_month": month_of("created_at")}
    )
