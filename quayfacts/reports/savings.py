"""Reports on avoidable scrapes and the cost of skipping them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.bridge import select_memberships
from quayfacts.facts.sessions import select_series_sessions, with_references
from quayfacts.functions import (
    all_set,
    hour_of,
    is_finished,
    is_successful,
    seconds_between,
    sums_of,
)
from quayfacts.operators.copies import find_duplicate_keys
from quayfacts.operators.joins import join_groups
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.measures import first_after, last_before
from quayfacts.operators.thinning import throttle_history
from quayfacts.operators.timeline import Timeline
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize, scratch_scope
from quayfacts.vocabulary import ENTITY_KEYS, SERIES_KEYS

_TARGET_CONTEXT_KEYS = ("target_type", "target_id", "context")


def find_batchable_scrapes(sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Find the hours in which several members of a shipment were scraped individually at the same target.

    A single shipment scrape could replace them, and none is needed if one already ran. Runs are aggregated
    per container and hour before the join to the bridge table.
    """
    hour_keys = (*_TARGET_CONTEXT_KEYS, "hour_start")
    runs = with_references(sessions.where(is_finished())).where(all_set(*SERIES_KEYS))
    entity_counts = materialize(
        runs.withColumn("hour_start", hour_of("created_at"))
        .groupBy(*ENTITY_KEYS, *hour_keys)
        .agg(F.count_distinct("id").alias("runs"))
    )
    members = select_memberships(bridge).distinct()
    member_counts = entity_counts.where("entity_type = 'transaction'").selectExpr(
        "entity_id AS transaction_id", *hour_keys, "runs AS member_session_count"
    )
    shipment_counts = entity_counts.where("entity_type = 'shipment'").selectExpr(
        "entity_id AS shipment_id", *hour_keys, "runs AS shipment_session_count"
    )
    count_columns = ("member_session_count", "shipment_session_count")
    batchable = (
        union_all(member_counts.join(members, "transaction_id"), shipment_counts)
        .groupBy("shipment_id", *hour_keys)
        .agg(
            F.count("transaction_id").alias("scraped_member_count"),
            *sums_of(*count_columns),
        )
        .where("scraped_member_count > 1")
    )
    shipment_sizes = members.groupBy("shipment_id").agg(
        F.count("*").alias("member_count")
    )
    return join_groups(batchable, shipment_sizes, ["shipment_id"]).selectExpr(
        "shipment_id",
        *hour_keys,
        "member_count",
        "scraped_member_count",
        *count_columns,
        "member_session_count - int(shipment_session_count = 0) AS saved_count",
    )


def simulate_throttling(
    sessions: DataFrame, timeliness: DataFrame, pause_hours: Sequence[int]
) -> DataFrame:
    """Count the scrapes skipped by pausing after each success, and their events, per pause, target and context.

    An event whose origin session is skipped is delayed until the next retained success in its series,
    or missed if there is none.
    """
    pauses = sorted(set(pause_hours))
    if not pauses or pauses[0] < 1:
        raise ValueError("There must be pauses, each of an hour or more.")
    event_counts = materialize(
        timeliness.groupBy(F.expr("origin_session_id AS id")).agg(
            F.count("*").alias("event_count")
        )
    )
    scrapes = select_series_sessions(sessions, is_successful().alias("succeeded"))
    # Most sessions have no duplicates and no events, so let them bypass the deduplication and join shuffle.
    id_filter = KeyFilter.of(
        find_duplicate_keys(sessions, ["id"]).union(event_counts.select("id")), ["id"]
    )
    enriched = (
        id_filter.inside(scrapes)
        .dropDuplicates(["id"])
        .join(event_counts, "id", "left")
    )
    scrapes = materialize(union_all(id_filter.outside(scrapes), enriched))
    # Each retained success gets a marker row that sorts immediately after the session itself.
    with scratch_scope():
        markers = materialize(
            throttle_history(scrapes.where("succeeded"), SERIES_KEYS, pauses),
            lasting=True,
        )
    nearest_successes = {
        f"{direction}_{pause}": measure("created_at").among(F.col(f"kept_{pause}"))
        for pause in pauses
        for direction, measure in (("last", last_before), ("next", first_after))
    }
    with_markers = union_all(scrapes, markers.withColumn("is_mark", F.lit(True))).drop(
        "succeeded"
    )
    timeline = Timeline.of(
        with_markers, SERIES_KEYS, ("created_at", "id", "is_mark")
    ).scan(**nearest_successes)
    stack_args = ", ".join(f"{pause}, last_{pause}, next_{pause}" for pause in pauses)
    simulated = timeline.rows.where("is_mark IS NULL").selectExpr(
        "*", f"stack({len(pauses)}, {stack_args}) AS (pause_hours, last_at, next_at)"
    )
    is_skipped = F.expr("created_at - last_at") < _pause_interval()
    affected_event_count = F.when(is_skipped, F.col("event_count"))
    costs = {
        "delayed_count": F.when(F.isnotnull("next_at"), affected_event_count),
        "missed_count": F.when(F.isnull("next_at"), affected_event_count),
        "added_delay_seconds": affected_event_count
        * seconds_between("created_at", "next_at"),
    }
    return (
        simulated.withColumns(costs)
        .groupBy("pause_hours", *_TARGET_CONTEXT_KEYS)
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(is_skipped).alias("skipped_count"),
            *sums_of("event_count", *costs),
        )
    )


def _pause_interval() -> Column:
    return F.make_dt_interval(hours="pause_hours")
