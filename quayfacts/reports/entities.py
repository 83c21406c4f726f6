"""Container-level and shipment-level reports."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.bridge import select_memberships
from quayfacts.facts.events import detection_window
from quayfacts.facts.sessions import with_references
from quayfacts.functions import is_successful, seconds_between, sums_of, time_literal
from quayfacts.operators.components import component_roots
from quayfacts.operators.hot_keys import Rows, Sampled
from quayfacts.operators.joins import join_groups
from quayfacts.operators.measures import count_before, last_before
from quayfacts.operators.timeline import Timeline
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize
from quayfacts.vocabulary import SCHEDULE_KEYS, SCOPES

# Entry types in a container's history, in tie-break order for equal timestamps.
ENTRY_TYPES = ("transaction_schedule", "shipment_schedule", "session", "event")

# A frequent-items sketch with this many counters per potential heavy hitter overestimates by
# less than 6% of the threshold. Spark allows at most a million counters.
COUNTERS_PER_HEAVY_ENTITY = 50
MAX_COUNTERS = 1_000_000
# Include entities just below the threshold so that estimation error does not drop any that meet it.
HEAVY_HITTER_MARGIN = 0.95


def get_first_and_last_targets(sessions: DataFrame) -> DataFrame:
    """Return the distinct target count and the first and last targets per entity and context."""
    group_keys = ("entity_type", "entity_id", "context")
    session = F.struct("created_at", "id", "target_id")
    successful_session = F.when(is_successful(), session)
    agg_specs = {
        "first_session_target": (F.min, session),
        "first_successful_session_target": (F.min, successful_session),
        "last_session_target": (F.max, session),
        "last_successful_session_target": (F.max, successful_session),
    }
    return (
        with_references(sessions)
        .groupBy("entity_id", "entity_type", "context", "target_id")
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in agg_specs.items()
            )
        )
        .groupBy(*group_keys)
        .agg(
            F.count("target_id").alias("distinct_target_count"),
            *(
                agg_fn(name)["target_id"].alias(name)
                for name, (agg_fn, _) in agg_specs.items()
            ),
        )
    )


def find_heavy_hitters(sessions: DataFrame, min_share: float) -> DataFrame:
    """Find entities with approximately ``min_share`` or more of a known context's rows, including duplicates.

    Builds fixed-size frequent-items sketches in a single scan and shuffles only the sketches.
    """
    if not COUNTERS_PER_HEAVY_ENTITY / MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"min_share must be from {COUNTERS_PER_HEAVY_ENTITY / MAX_COUNTERS} to 1."
        )
    num_counters = min(ceil(COUNTERS_PER_HEAVY_ENTITY / min_share), MAX_COUNTERS)
    return (
        with_references(sessions)
        .where(F.isnotnull("entity_id") & F.col("context").isin(*SCOPES))
        .groupBy("context", "entity_type")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"approx_top_k(entity_id, {ceil(2 / min_share)}, {num_counters}) AS candidates"
            ),
        )
        .withColumn(
            "context_row_count", F.sum("row_count").over(Window.partitionBy("context"))
        )
        .selectExpr(
            "context",
            "entity_type",
            "inline(candidates) AS (entity_id, approx_row_count)",
            "context_row_count",
        )
        .where(
            F.expr("approx_row_count / context_row_count")
            >= HEAVY_HITTER_MARGIN * min_share
        )
    )


def compute_freshness(
    resolved: DataFrame, events: DataFrame, unified: DataFrame, as_of: date
) -> DataFrame:
    """Compute each container's last success per scope, last event and pending refresh count at ``as_of``."""
    as_of_time = time_literal(as_of)
    eligible_time = F.when(F.col("created_at") <= as_of_time, F.col("created_at"))
    success_times = {
        f"last_{scope.lower()}_success_at": F.when(
            is_successful() & (F.col("context") == scope), eligible_time
        )
        for scope in SCOPES
    }
    activity = union_all(
        resolved.withColumns(success_times).select("transaction_id", *success_times),
        events.select("transaction_id", eligible_time.alias("last_event_at")),
        unified.select(
            "transaction_id", *SCHEDULE_KEYS, "is_refresh_pending"
        ).distinct(),
    )
    return (
        activity.where("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            *(F.max(name).alias(name) for name in success_times),
            seconds_between(F.greatest(*map(F.max, success_times)), as_of_time).alias(
                "stale_seconds"
            ),
            F.max("last_event_at").alias("last_event_at"),
            F.count_if("is_refresh_pending").alias("pending_schedule_count"),
        )
    )


def build_container_histories(
    resolved: Rows, events: DataFrame, unified: DataFrame
) -> DataFrame:
    """Combine each container's schedules, sessions and events into one chronologically numbered history."""
    entry_types = F.lit(list(ENTRY_TYPES))

    def select_entries(
        df: DataFrame, entry_type: str, entry_id: str, detail: str
    ) -> DataFrame:
        return df.where("transaction_id IS NOT NULL").select(
            "transaction_id",
            F.array_position(entry_types, F.expr(entry_type))
            .cast("int")
            .alias("type_number"),
            *map(
                F.expr,
                (
                    f"{entry_id} AS entry_id",
                    "created_at AS entry_at",
                    f"{detail} AS detail",
                ),
            ),
        )

    all_entries = (
        Sampled.of(resolved)
        .transform(
            lambda sessions: select_entries(sessions, "'session'", "id", "status")
        )
        .plus(
            select_entries(
                unified, "schedule_kind || '_schedule'", "schedule_id", "target_type"
            )
        )
        .plus(select_entries(events, "'event'", "id", "source"))
    )
    timeline = Timeline.of(
        all_entries, ["transaction_id"], ("entry_at", "type_number", "entry_id")
    )
    numbered = timeline.scan(
        earlier=count_before(), previous_at=last_before("entry_at")
    )
    return numbered.rows.select(
        "transaction_id",
        F.expr("earlier + 1 AS entry_number"),
        F.try_element_at(entry_types, "type_number").alias("entry_type"),
        "entry_id",
        "entry_at",
        "detail",
        seconds_between("previous_at", "entry_at").alias("gap_seconds"),
    )


def compute_shipment_totals(
    resolved: DataFrame, bridge: DataFrame, timeliness: DataFrame, delays: DataFrame
) -> DataFrame:
    """Compute shipment-level session counts and totals over distinct members for each shipment in the bridge.

    ``delays`` may have multiple ``delay`` rows per ``transaction_id``, one per refresh. Metrics are
    aggregated to one row per container before the bridge join to avoid double counting.
    """
    direct_transaction_id = (
        "nvl2(derived_from_shipment, NULL, transaction_id) AS transaction_id"
    )
    sessions_per_entity = materialize(
        resolved.selectExpr(
            "derived_from_shipment AS shipment_id", direct_transaction_id, "id"
        )
        .groupBy("shipment_id", "transaction_id")
        .agg(F.count_distinct("id").alias("count"))
    )
    container_session_counts, shipment_session_counts = (
        sessions_per_entity.dropna(subset=key).selectExpr(key, f"count AS {name}")
        for key, name in (
            ("transaction_id", "member_session_count"),
            ("shipment_id", "shipment_session_count"),
        )
    )
    per_container = (
        union_all(
            container_session_counts,
            timeliness.select(
                "transaction_id",
                F.expr("1 AS event_count"),
                detection_window().alias("window"),
            ),
            delays.select("transaction_id", "delay"),
        )
        .groupBy("transaction_id")
        .agg(
            *sums_of("member_session_count", "event_count"),
            *(F.max(name).alias(name) for name in ("window", "delay")),
        )
    )
    members = join_groups(
        select_memberships(bridge).distinct(), per_container, ["transaction_id"], "left"
    )
    return (
        union_all(members, shipment_session_counts)
        .groupBy("shipment_id")
        .agg(
            F.count("transaction_id").alias("member_count"),
            *sums_of("shipment_session_count", "member_session_count", "event_count"),
            F.expr("count_if(event_count > 0) AS members_with_events"),
            F.max("window").alias("max_window_seconds"),
            F.max("delay").alias("max_delay"),
        )
        .where("member_count > 0")
    )


def find_linked_groups(bridge: DataFrame) -> DataFrame:
    """Return each shipment's connected component and its size, linking shipments by shared containers.

    Each container links its shipments only to the one with the lowest ID. This gives the same
    components as linking all pairs, and counts each container under exactly one shipment.
    """
    members = select_memberships(bridge)
    anchors = members.groupBy("transaction_id").agg(
        F.min("shipment_id").alias("anchor")
    )
    edges = materialize(
        join_groups(members.distinct(), anchors, ["transaction_id"])
        .groupBy("shipment_id", "anchor")
        .count()
    )
    roots = component_roots(edges.select("shipment_id", "anchor"))
    shipments = (
        edges.groupBy("shipment_id")
        .agg(F.expr("sum(if(shipment_id = anchor, count, 0)) AS anchored"))
        .join(roots, F.expr("shipment_id = node"), "left")
        .selectExpr(
            "shipment_id", "coalesce(root, shipment_id) AS group_id", "anchored"
        )
    )
    group_sizes = shipments.groupBy("group_id").agg(
        F.count("*").alias("group_shipment_count"),
        F.sum("anchored").alias("group_transaction_count"),
    )
    return join_groups(shipments.drop("anchored"), group_sizes, ["group_id"])
