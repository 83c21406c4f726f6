"""Reports on schedule coverage of containers and refresh performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.schedule_activity import get_pending_refreshes, scheduled_history
from quayfacts.facts.schedules import (
    FIRST_SESSION_WHEN_DUE,
    schedule_scope,
    with_span,
    with_valid_span,
)
from quayfacts.functions import all_set, is_successful, seconds_between, sums_of
from quayfacts.operators.asof import as_of_join, just_after, just_before
from quayfacts.operators.distribution import describe_values
from quayfacts.operators.hot_keys import Rows
from quayfacts.operators.joins import join_groups
from quayfacts.operators.measures import first_after, max_before, max_per_key
from quayfacts.operators.ranking import top_k_per_key, with_group_size
from quayfacts.operators.spans import (
    find_longest_gaps,
    merge_spans,
    find_overlapping_pairs,
)
from quayfacts.scratch import materialize
from quayfacts.vocabulary import LOOKUP_KEYS, SCHEDULE_KEYS, TERMINATED

_SCOPE_TARGET_KEYS = ("scope", "target_id")
_SPAN_COLUMNS = ("span_start", "span_end")


def summarize_delay_by_target(schedule_facts: DataFrame) -> DataFrame:
    """Summarize the refresh backlog, exact delay percentiles and mean refresh rate per scope and target."""
    delay_stats = describe_values(
        schedule_facts.withColumn("scope", schedule_scope()),
        _SCOPE_TARGET_KEYS,
        "delay",
        (50, 95),
        row_count=F.count("*"),
        pending_count=F.count_if("is_refresh_pending"),
        served_count=F.count_if(all_set("delay", FIRST_SESSION_WHEN_DUE)),
        rate_sum=F.sum("refresh_rate"),
        rate_count=F.count("refresh_rate"),
    )
    return delay_stats.selectExpr(
        *_SCOPE_TARGET_KEYS,
        "row_count",
        "pending_count",
        "served_count",
        "delay_count - served_count AS waiting_count",
        "delay_p50",
        "delay_p95",
        "delay_max",
        "try_divide(rate_sum, rate_count) AS mean_refresh_rate",
    )


def build_overdue_queue(unified: DataFrame, resolved: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` pending refreshes that have waited longest for any session, per scope and target."""
    due_refreshes = get_pending_refreshes(unified).where(
        all_set(*LOOKUP_KEYS)
        & F.expr("is_refresh_pending AND next_refresh_at <= _export_timestamp")
    )
    latest_scrapes = (
        scheduled_history(resolved)
        .groupBy(*LOOKUP_KEYS)
        .agg(F.max("created_at").alias("scraped_at"))
    )
    overdue = materialize(
        join_groups(due_refreshes, latest_scrapes, LOOKUP_KEYS, "left")
        .where("scraped_at IS NULL OR scraped_at < next_refresh_at")
        .withColumn("delay", seconds_between("next_refresh_at", "_export_timestamp"))
    )
    refresh_keys = ("schedule_kind", "schedule_id", "transaction_id")
    queue = top_k_per_key(
        overdue, _SCOPE_TARGET_KEYS, [F.desc("delay"), *refresh_keys], k, "queue_rank"
    )
    return with_group_size(queue, overdue, _SCOPE_TARGET_KEYS, "overdue_count").select(
        *_SCOPE_TARGET_KEYS,
        "queue_rank",
        *refresh_keys,
        "next_refresh_at",
        "delay",
        "overdue_count",
    )


def find_unscheduled_sessions(unified: DataFrame, resolved: Rows) -> DataFrame:
    """Find sessions that are out of scope for every schedule of their transactions, with the reason.

    A session is in scope if the span of an already started schedule covers it. Otherwise it is
    late for the schedules that have started and early for those that have not.
    """
    session_columns = ("id", "created_at", "context", "status")
    with_coverage = as_of_join(
        scheduled_history(resolved, "context", "status", "derived_from_shipment"),
        with_span(unified).selectExpr(
            *LOOKUP_KEYS, "created_at", "schedule_id AS id", "span_end"
        ),
        LOOKUP_KEYS,
        just_after("created_at"),
        covered_until=max_before("span_end"),
        next_start=first_after("created_at"),
    ).withColumn("in_scope", F.expr("(created_at <= covered_until) IS TRUE"))
    reason = (
        F.when(F.expr("is_early AND is_late"), "between")
        .when(F.col("is_early"), "early")
        .when(F.col("is_late"), "late")
        .otherwise("no_schedule")
    )
    # A transaction-level session has only one row, so it can be dropped before the shuffle if it is in scope.
    return (
        with_coverage.where("NOT in_scope OR derived_from_shipment IS NOT NULL")
        .groupBy(*session_columns)
        .agg(
            F.expr("bool_or(in_scope) AS in_scope"),
            F.expr("count(next_start) > 0 AS is_early"),
            F.expr("count(covered_until) > 0 AS is_late"),
        )
        .where("NOT in_scope")
        .select(*session_columns, reason.alias("reason"))
        .withColumnRenamed("id", "session_id")
    )


def find_overlapping_schedules(unified: DataFrame) -> DataFrame:
    """Find pairs of schedules with overlapping spans for the same container and target."""
    spans = (
        with_valid_span(unified)
        .where(all_set(*LOOKUP_KEYS))
        .select(*LOOKUP_KEYS, *SCHEDULE_KEYS, *_SPAN_COLUMNS)
    )
    return (
        find_overlapping_pairs(spans, LOOKUP_KEYS, ("schedule_kind", "schedule_id"))
        .selectExpr(
            "transaction_id",
            "scope",
            "target_id",
            "earlier.schedule_kind AS first_kind",
            "earlier.schedule_id AS first_id",
            "later.schedule_kind AS second_kind",
            "later.schedule_id AS second_id",
            "later.span_start AS overlap_start",
            "least(earlier.span_end, later.span_end) AS overlap_end",
        )
        .withColumn("overlap_seconds", seconds_between("overlap_start", "overlap_end"))
    )


def compute_coverage_periods(unified: DataFrame) -> DataFrame:
    """Compute the continuous tracking periods per container and scope, and the gaps between them."""
    keys = ("transaction_id", "scope")
    spans = (
        with_valid_span(unified)
        .where(all_set(*keys))
        .select(*keys, *SCHEDULE_KEYS, *_SPAN_COLUMNS)
    )
    return merge_spans(
        spans, keys, SCHEDULE_KEYS, [F.count("*").alias("schedule_count")]
    ).select(
        *keys,
        F.expr("span_start AS period_start"),
        F.expr("span_end AS period_end"),
        "schedule_count",
        seconds_between("previous_end", "span_start").alias("gap_seconds"),
    )


def find_longest_success_gaps(unified: DataFrame, resolved: Rows) -> DataFrame:
    """Find the longest interval without a successful session within the span, per schedule and transaction."""
    spans = with_valid_span(unified).select(
        *LOOKUP_KEYS, *SCHEDULE_KEYS, *_SPAN_COLUMNS
    )
    successes = scheduled_history(resolved.where(is_successful()))
    return (
        find_longest_gaps(spans, successes, LOOKUP_KEYS)
        .selectExpr(
            "schedule_kind",
            "schedule_id",
            "transaction_id",
            "row_count AS success_count",
            "gap_start AS blind_start",
            "gap_end AS blind_end",
        )
        .withColumn("blind_seconds", seconds_between("blind_start", "blind_end"))
    )


def count_open_per_day(schedules: DataFrame) -> DataFrame:
    """Count the stacked schedules that were open, started and ended per scope, target and day.

    Spans are first aggregated to the days on which the counts change, then the days between are forward-filled.
    """
    changes = with_valid_span(schedules).selectExpr(
        *_SCOPE_TARGET_KEYS,
        """stack(
            2,
            date(span_start), 1, 0, 0,
            date(span_end), 0, 1, int(terminated_at IS NOT NULL)
        ) AS (changed_on, started, closed, ended)""",
    )
    day_window = Window.partitionBy(*_SCOPE_TARGET_KEYS).orderBy("changed_on")
    last_day = "if(staying_open > 0, date_sub(next_change, 1), changed_on)"
    return (
        changes.groupBy(*_SCOPE_TARGET_KEYS, "changed_on")
        .agg(*sums_of("started", "closed", "ended"))
        .withColumns(
            {
                "staying_open": F.expr("sum(started - closed)").over(day_window),
                "next_change": F.lead("changed_on").over(day_window),
            }
        )
        .withColumn(
            "elapsed", F.expr(f"explode(sequence(0, datediff({last_day}, changed_on)))")
        )
        .selectExpr(
            *_SCOPE_TARGET_KEYS,
            "date_add(changed_on, elapsed) AS day",
            "staying_open + if(elapsed = 0, closed, 0) AS open_count",
            "if(elapsed = 0, started, 0) AS started_count",
            "if(elapsed = 0, ended, 0) AS ended_count",
        )
    )


def summarize_terminations(unified: DataFrame, resolved: Rows) -> DataFrame:
    """Summarize the lifetime and scrape outcomes of terminated schedules by kind, search type and code."""
    lifetime = seconds_between("span_start", "terminated_at")
    terminated = with_span(unified.where(F.col("status") == TERMINATED))
    return (
        _aggregate_schedule_outcomes(
            terminated, resolved, "search_type", "termination_code", "terminated_at"
        )
        .groupBy("schedule_kind", "search_type", "termination_code")
        .agg(
            F.count("*").alias("schedule_count"),
            F.avg(F.when(F.expr("terminated_at >= span_start"), lifetime)).alias(
                "mean_lifetime_seconds"
            ),
            F.expr("count_if(first_success_at IS NULL) AS never_successful_count"),
            F.count_if(
                F.expr("last_session_at >= span_start AND last_session_at > span_end")
            ).alias("scraped_after_end_count"),
        )
    )


def estimate_first_success_survival(unified: DataFrame, resolved: Rows) -> DataFrame:
    """Estimate the Kaplan-Meier curve of hours until a schedule's first success, per scope.

    A schedule that ends or is exported before any success is right-censored at that time.
    """
    schedules = _aggregate_schedule_outcomes(
        with_valid_span(unified).where("scope IS NOT NULL"), resolved
    )
    wait_seconds = seconds_between("span_start", "coalesce(first_success_at, span_end)")
    scope_window = Window.partitionBy("scope")
    at_risk = F.expr("sum(success_count + censored_count)").over(
        scope_window.orderBy(F.desc("wait_hours"))
    )
    survival_probability = F.product(F.expr("1 - success_count / at_risk_count"))
    return (
        schedules.groupBy("scope", F.floor(wait_seconds / 3600).alias("wait_hours"))
        .agg(
            F.expr("count(first_success_at) AS success_count"),
            F.expr("count_if(first_success_at IS NULL) AS censored_count"),
        )
        .select(
            "scope",
            "wait_hours",
            at_risk.alias("at_risk_count"),
            "success_count",
            "censored_count",
        )
        .withColumn(
            "still_waiting",
            survival_probability.over(scope_window.orderBy("wait_hours")),
        )
    )


def _aggregate_schedule_outcomes(
    spans: DataFrame, resolved: Rows, *extra_columns: str
) -> DataFrame:
    """Return one row per schedule with its first in-scope success and last session across all members."""
    member_outcomes = as_of_join(
        spans.select(*LOOKUP_KEYS, *SCHEDULE_KEYS, *_SPAN_COLUMNS, *extra_columns),
        scheduled_history(resolved, "status"),
        LOOKUP_KEYS,
        just_before("span_start"),
        success_at=first_after("created_at").among(is_successful()),
        session_at=max_per_key("created_at"),
    )
    return member_outcomes.groupBy(
        *SCHEDULE_KEYS, "scope", *_SPAN_COLUMNS, *extra_columns
    ).agg(
        F.expr("min(if(success_at <= span_end, success_at, NULL)) AS first_success_at"),
        F.max("session_at").alias("last_session_at"),
    )
