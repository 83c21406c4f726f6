"""Reconcile stored fact tables against their source exports.

Expected totals are computed from the exports alone, independently of the table build. They use plain
aggregates and joins of aggregates instead of timelines, so they can also expose bugs in the build.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.bridge import IS_SHIPMENT_LEVEL, expand_shipments
from quayfacts.facts.events import is_recent, session_history, with_scope
from quayfacts.facts.schedule_activity import scheduled_history
from quayfacts.facts.schedules import with_span
from quayfacts.facts.sessions import with_references
from quayfacts.functions import all_set, is_finished, is_successful, sums_of
from quayfacts.operators.copies import build_duplicate_id_filter
from quayfacts.operators.id_sets import distinct_counts
from quayfacts.operators.joins import join_groups
from quayfacts.operators.ranking import top_k_per_key
from quayfacts.operators.unions import union_all
from quayfacts.vocabulary import LOOKUP_KEYS, SCHEDULE_KEYS

# Metrics to reconcile, as aggregate expressions over each stored table.
STORED_TOTAL_EXPRS = {
    "session_stats": {
        "sessions": "sum(scraping_session_count)",
        "successful_sessions": "sum(successful_scraping_session_count)",
    },
    "resolved_sessions": {"rows": "count(*)"},
    "event_timeliness": {"events": "count(*)", "origins": "count(origin_session_id)"},
    "events_facts": {
        "events": "count(*)",
        "previous_runs": "count(previous_session_id)",
    },
    "search_engine_facts": {
        "rows": "count(*)",
        "matched_sessions": "sum(total_session_count)",
        "successful_sessions": "sum(successful_session_count)",
    },
}

# Additional metrics, each the distinct count of a column in a stored table.
STORED_ID_COLUMNS = {"resolved_sessions": {"sessions": "id"}}

# Row hashes are summed in chunks of this many bits. Each sum fits in a long for two trillion rows,
# whereas summing full hashes requires decimals, which are much slower.
HASH_PART_BITS = 22


def compute_session_totals(sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute the expected totals for the two session tables."""
    per_shipment = sessions.groupBy(
        F.expr(f"if({IS_SHIPMENT_LEVEL}, shipment_id, NULL) AS shipment_id")
    ).count()
    fan_out = bridge.groupBy("shipment_id").agg(F.count("*").alias("bridge_rows"))
    return union_all(
        aggregate_totals(
            distinct_counts(
                sessions.withColumn("succeeded", is_successful()), "id", "succeeded"
            ),
            session_stats={
                "sessions": "sum(count)",
                "successful_sessions": "sum(count) FILTER (WHERE succeeded)",
            },
            resolved_sessions={"sessions": "sum(count)"},
        ),
        aggregate_totals(
            per_shipment.join(fan_out, "shipment_id", "left"),
            resolved_sessions={"rows": "sum(count * coalesce(bridge_rows, 1))"},
        ),
    )


def compute_event_totals(
    events: DataFrame, resolved: DataFrame, as_of: date
) -> DataFrame:
    """Compute the expected totals for the two event tables.

    An event has an origin if it is at or after the first success for its lookup key, and a
    second-latest run if it is at or after that key's second run.
    """
    runs = session_history(
        resolved.where(is_finished()), is_successful().alias("succeeded")
    )
    earliest = top_k_per_key(
        runs.where(all_set(*LOOKUP_KEYS)),
        [*LOOKUP_KEYS, "succeeded"],
        ["created_at"],
        2,
        "place",
    )
    # The second run overall is either ranked second within its outcome or the later of the two first-ranked runs.
    later_first_run_at = (
        "if(count_if(place = 1) = 2, max(created_at) FILTER (WHERE place = 1), NULL)"
    )
    run_times = earliest.groupBy(*LOOKUP_KEYS).agg(
        F.expr("min(created_at) FILTER (WHERE succeeded) AS first_success_at"),
        F.expr(
            f"least(min(created_at) FILTER (WHERE place = 2), {later_first_run_at}) AS second_run_at"
        ),
    )
    return aggregate_totals(
        join_groups(with_scope(events), run_times, LOOKUP_KEYS, "left").withColumn(
            "is_recent", is_recent(as_of)
        ),
        event_timeliness={
            "events": "count(*)",
            "origins": "count_if(first_success_at <= created_at)",
        },
        events_facts={
            "events": "count(*)",
            "previous_runs": "count_if(is_recent AND second_run_at <= created_at)",
        },
    )


def compute_schedule_totals(
    unified: DataFrame, resolved: DataFrame, sessions: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Compute the expected totals for the schedule fact table.

    Each schedule-container pair counts all distinct sessions with its lookup key. Only sessions with
    potentially duplicate IDs are deduplicated row by row. The rest are pre-aggregated, and shipment
    counts are then expanded to member containers.
    """
    duplicate_filter = build_duplicate_id_filter(sessions, "id")
    counts = F.count("*").alias("sessions"), F.count_if("succeeded").alias("successes")
    deduplicated = scheduled_history(
        duplicate_filter.inside(resolved), is_successful().alias("succeeded")
    ).distinct()
    unique_sessions = with_references(duplicate_filter.outside(sessions)).withColumn(
        "succeeded", is_successful()
    )
    per_entity = unique_sessions.groupBy(
        "transaction_id", "shipment_id", "target_id", "context"
    ).agg(*counts)
    per_member = expand_shipments(per_entity, bridge.distinct()).withColumn(
        "scope", F.upper("context")
    )
    combined = union_all(
        per_member, deduplicated.groupBy(*LOOKUP_KEYS).agg(*counts)
    ).where(all_set(*LOOKUP_KEYS))
    per_lookup = combined.groupBy(*LOOKUP_KEYS).agg(*sums_of("sessions", "successes"))
    return aggregate_totals(
        join_groups(
            with_span(unified).select(*SCHEDULE_KEYS, *LOOKUP_KEYS).distinct(),
            per_lookup,
            LOOKUP_KEYS,
            "left",
        ),
        search_engine_facts={
            "rows": "count(*)",
            "matched_sessions": "sum(sessions)",
            "successful_sessions": "sum(successes)",
        },
    )


def compute_stored_totals(
    table_name: str, stored: DataFrame, derived: DataFrame
) -> DataFrame:
    """Compute a stored table's metrics. ``same_content`` is 1 if its row hash sums match those of ``derived``."""
    row_hash = F.xxhash64(*derived.columns, *map(F.isnull, derived.columns)).alias(
        "digest"
    )
    signed_hashes = stored.select(row_hash, F.lit(1).alias("sign")).union(
        derived.select(row_hash, F.lit(-1))
    )
    checksums_match = " AND ".join(
        f"coalesce(sum(sign * (shiftrightunsigned(digest, {shift}) & {2**HASH_PART_BITS - 1})), 0) = 0"
        for shift in range(0, 64, HASH_PART_BITS)
    )
    distinct_id_totals = [
        aggregate_totals(
            distinct_counts(stored.where(all_set(column)), column),
            **{table_name: {metric: "sum(count)"}},
        )
        for metric, column in STORED_ID_COLUMNS.get(table_name, {}).items()
    ]
    return union_all(
        aggregate_totals(stored, **{table_name: STORED_TOTAL_EXPRS[table_name]}),
        aggregate_totals(
            signed_hashes,
            **{table_name: {"same_content": f"bigint({checksums_match})"}},
        ),
        *distinct_id_totals,
    )


def compare_totals(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare expected and actual totals per fact table and metric, treating missing totals as 0."""
    combined = union_all(
        expected.withColumnRenamed("total", "expected"),
        actual.withColumnRenamed("total", "actual"),
    )
    totals = combined.groupBy("fact_table", "quantity").agg(
        *sums_of("expected", "actual")
    )
    return totals.withColumn("agrees", F.col("expected") == F.col("actual"))


def aggregate_totals(rows: DataFrame, **metrics: Mapping[str, str]) -> DataFrame:
    """Evaluate SQL aggregates in a single pass over ``rows``, returning one row per fact table and metric."""
    entries = [
        f"'{table}', '{name}', {sql}"
        for table, exprs in metrics.items()
        for name, sql in exprs.items()
    ]
    return rows.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (fact_table, quantity, total)"
    )
