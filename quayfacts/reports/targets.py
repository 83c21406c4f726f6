"""The health and load of the terminals and shipping lines that are scraped.

Sessions are reduced to distinct rows before they are counted. A few targets take most scrapes, and
that first step spreads their rows evenly, because it is keyed by the session's id too.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.events import detection_window, with_scope
from quayfacts.facts.sessions import resolve_sessions, with_references
from quayfacts.functions import (
    OUTCOME_COUNTS,
    all_set,
    day_of,
    hour_of,
    is_failed,
    month_of,
    outcome_counts,
    ratio,
    sums_of,
)
from quayfacts.operators.measures import sum_before
from quayfacts.operators.ranking import top_k_per_key, with_group_size
from quayfacts.operators.timeline import Timeline
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize
from quayfacts.vocabulary import SHIPPING_LINE_SOURCE, TARGET_KEYS

TARGET_HOUR_KEYS = ("target_type", "target_id", "hour_start")

# Default minimum failure count and failure share for a target to be considered down in an hour.
OUTAGE_MIN_FAILURES = 3
OUTAGE_MIN_FAILURE_SHARE = 0.8

# Sketches of 2**14 registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_daily_health(sessions: DataFrame) -> DataFrame:
    """Count outcomes per target, context and day, with daily and rolling 7-day failure rates."""
    keys = ("target_type", "target_id", "context")
    rolling_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        with_references(sessions)
        .select(*keys, day_of("created_at").alias("day"), "id", "status")
        .distinct()
        .groupBy(*keys, "day")
        .agg(*outcome_counts())
        .withColumns(
            {
                "failure_rate": ratio("failed_count", "session_count"),
                "failure_rate_7d": ratio(
                    F.sum("failed_count").over(rolling_window),
                    F.sum("session_count").over(rolling_window),
                ),
            }
        )
    )


def select_sessions_with_target(sessions: DataFrame) -> DataFrame:
    """Select the target, id, creation time and status of sessions with a non-null target."""
    with_target = with_references(sessions).where("target_id IS NOT NULL")
    return with_target.select(*TARGET_KEYS, "id", "created_at", "status")


def count_hourly_outcomes(scrapes: DataFrame) -> DataFrame:
    """Count outcomes per target and clock hour from deduplicated ``select_sessions_with_target`` output."""
    by_hour = scrapes.withColumn("hour_start", hour_of("created_at")).groupBy(
        *TARGET_HOUR_KEYS
    )
    return by_hour.agg(*outcome_counts())


def is_outage_hour(min_failures: int, min_failure_share: float) -> Column:
    """Return whether an hour meets both the failure count and failure share thresholds."""
    return (F.col("failed_count") >= min_failures) & (
        ratio("failed_count", "session_count") >= min_failure_share
    )


def find_outage_hours(
    sessions: DataFrame, min_failures: int, min_failure_share: float
) -> DataFrame:
    """Find the hours in which a target appeared to be down. Consecutive hours share an ``outage`` key."""
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy(*TARGET_KEYS).orderBy("hour_start")
    )
    return (
        count_hourly_outcomes(select_sessions_with_target(sessions).distinct())
        .where(is_outage_hour(min_failures, min_failure_share))
        .withColumn(
            "outage", F.col("hour_start") - F.make_dt_interval(hours=row_number)
        )
    )


def aggregate_outages(outage_hours: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate ``find_outage_hours`` output to one row per outage, with session counts and any extra aggregates."""
    return (
        outage_hours.groupBy("target_type", "target_id", "outage")
        .agg(
            F.expr("min(hour_start) AS outage_start"),
            F.expr("max(hour_start) + INTERVAL 1 HOUR AS outage_end"),
            *sums_of("session_count", "failed_count"),
            *extra_aggregates,
        )
        .drop("outage")
    )


def aggregate_outages_with_containers(
    outage_hours: DataFrame, sessions: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return ``aggregate_outages`` output with the number of containers whose scrapes failed in each outage."""
    outage_hours = materialize(outage_hours)
    affected_containers = (
        resolve_sessions(sessions.where(is_failed()), bridge, "target_type")
        .withColumn("hour_start", hour_of("created_at"))
        .join(outage_hours, list(TARGET_HOUR_KEYS))
        .select(*TARGET_KEYS, "outage", "transaction_id")
        .distinct()
    )
    return aggregate_outages(
        union_all(outage_hours, affected_containers),
        F.count("transaction_id").alias("transaction_count"),
    )


def summarize_outage_events(outages: DataFrame, timeliness: DataFrame) -> DataFrame:
    """Summarize the target's events whose detection window overlaps each outage from ``aggregate_outages``.

    The count is the windows that opened before the outage ended, minus those that closed before it began.
    Outages begin and end on the hour, so windows are aggregated per hour, which avoids a range join.
    """
    is_shipping_line = F.col("source") == SHIPPING_LINE_SOURCE
    window_bounds = with_scope(timeliness).select(
        "target_id",
        F.when(is_shipping_line, "shipping_line")
        .otherwise("terminal")
        .alias("target_type"),
        detection_window().alias("seconds"),
        F.expr(
            "stack(2, 1, previous_session_created_at, -1, origin_session_created_at) AS (sign, moment)"
        ),
    )
    hourly_totals = (
        window_bounds.where("seconds IS NOT NULL")
        .groupBy(
            *TARGET_KEYS,
            "sign",
            (hour_of("moment") + F.expr("INTERVAL 1 HOUR")).alias("moment"),
        )
        .agg(F.count("*").alias("windows"), F.sum("seconds").alias("seconds"))
    )
    outage_bounds = outages.selectExpr(
        "*", "stack(2, 1, outage_end, -1, outage_start) AS (sign, moment)"
    )
    running_window = Window.partitionBy(*TARGET_KEYS, "sign").orderBy("moment")
    return (
        union_all(hourly_totals, outage_bounds)
        .withColumns(
            {
                name: F.col("sign") * F.sum(name).over(running_window)
                for name in ("windows", "seconds")
            }
        )
        .where("outage_start IS NOT NULL")
        .groupBy("target_type", "target_id", "outage_start", "outage_end")
        .agg(
            F.expr("coalesce(sum(windows), 0) AS event_count"),
            ratio(F.sum("seconds"), F.sum("windows")).alias("mean_window_seconds"),
        )
    )


def rollup_outcomes(sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count outcomes and distinct containers per target, per context and in total, labeled by ``level``."""
    keys = ["context", "target_type", "target_id"]
    grouping_sets = [keys, ["context"], []]
    level = F.expr(
        "CASE 0 WHEN grouping(target_id) THEN 'target' WHEN grouping(context) THEN 'context' "
        "ELSE 'total' END AS level"
    )
    outcomes = (
        with_references(sessions)
        .select(*keys, "id", "status")
        .distinct()
        .groupBy(*keys)
        .agg(*outcome_counts())
        .groupingSets(grouping_sets, *keys)
        .agg(level, *sums_of(*OUTCOME_COUNTS))
    )
    container_counts = (
        resolve_sessions(sessions, bridge, "target_type")
        .select(*keys, "transaction_id")
        .distinct()
        .groupingSets(grouping_sets, *keys)
        .agg(level, F.count_distinct("transaction_id").alias("transaction_count"))
    )
    # Grouping sets produce no grand total row for empty input.
    total_row = sessions.sparkSession.range(1, numPartitions=1).selectExpr(
        "'total' AS level"
    )
    return (
        union_all(outcomes, container_counts, total_row)
        .groupBy("level", *keys)
        .agg(*sums_of(*OUTCOME_COUNTS, "transaction_count"))
    )


def compute_peak_load(sessions: DataFrame) -> DataFrame:
    """Compute the peak session count in any one-hour window ending at a session, per known target and day.

    Each session increments the load and decrements it an hour later, so the load is a running
    sum. A sliding window frame would recount the whole hour for every row.
    """
    load_deltas = select_sessions_with_target(sessions).selectExpr(
        *TARGET_KEYS,
        "id",
        "stack(2, created_at, 1, created_at + INTERVAL 1 HOUR, -1) AS (moment, step)",
    )
    timeline = Timeline.of(load_deltas, TARGET_KEYS, ("moment", "step", "id"))
    return (
        timeline.scan(load_before=sum_before("step"))
        .rows.where("step = 1")
        .groupBy(
            *TARGET_KEYS,
            day_of("moment").alias("day"),
            F.expr("load_before + 1 AS load"),
        )
        .agg(F.count("*").alias("session_count"), F.min("moment").alias("first_at"))
        .groupBy("target_type", "target_id", "day")
        .agg(
            *sums_of("session_count"),
            F.max("load").alias("peak_load"),
            F.max_by("first_at", "load").alias("peak_at"),
        )
    )


def build_container_sketches(resolved: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the containers scraped per context, target id and month."""
    return (
        resolved.where(all_set("transaction_id", "context", "target_id"))
        .groupBy("context", "target_id", month_of("created_at").alias("session_month"))
        .agg(F.hll_sketch_agg("transaction_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_distinct_containers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct containers per month from any subset of ``build_container_sketches`` output.
    Rows with a null month hold the estimate across all selected months."""
    keys = ["context", "target_id"]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupingSets(
        [[*keys, "session_month"], keys], *keys, "session_month"
    ).agg(estimate.alias("approx_transaction_count"))


def sample_sessions_for_audit(sessions: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` distinct sessions per target and status, using a seeded hash of the id."""
    stratum_keys = ("target_type", "target_id", "status")
    candidates = (
        with_references(sessions)
        .selectExpr(*stratum_keys, "id AS session_id", "created_at")
        .distinct()
    )
    session_hash = F.xxhash64(F.lit(seed), "session_id")
    sampled = top_k_per_key(
        candidates, stratum_keys, [session_hash, "session_id"], size, "draw_number"
    )
    return with_group_size(sampled, candidates, stratum_keys, "stratum_size").select(
        *stratum_keys, "draw_number", "session_id", "created_at", "stratum_size"
    )
