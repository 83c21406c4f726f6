"""Container and shipment reporting jobs. The business logic is in ``quayfacts.reports.entities``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayfacts.facts.schedule_activity import refresh_delays
from quayfacts.reports import entities
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import DEFAULT_AS_OF


def entity_first_last_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of targets tried for each entity, along with the first and last.

    Returns one row per entity and context. Multiple targets mean that the container had to be searched
    for, or that it moved. The first and last successful targets show where it was found.
    """
    return entities.get_first_and_last_targets(Snapshot(spark, source_dir).sessions)


def approx_heavy_entities(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: transactions and shipments that account for a large share of a context's scrapes.

    Returns one row per known context and entity with about ``min_share`` or more of the context's rows.
    Counts are estimated with a fixed-size sketch, making this a cheap first check for skew or a retry loop.
    """
    return entities.find_heavy_hitters(Snapshot(spark, source_dir).sessions, min_share)


def transaction_freshness(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each container's last success per scope, last event and pending refreshes.

    Returns one row per container referenced by any session, schedule or event. Only activity up to the
    start of ``as_of`` is included, and ``stale_seconds`` is the age of the last success at that time.
    """
    snapshot = Snapshot(spark, source_dir)
    return entities.compute_freshness(
        snapshot.resolved, snapshot.events, snapshot.unified, as_of
    )


def transaction_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine each container's schedules, scrapes and events into one numbered history.

    Returns one row per distinct entry, with the seconds since the previous entry, for tracing a
    container's activity. When timestamps tie, schedules sort first and events last.
    """
    snapshot = Snapshot(spark, source_dir)
    return entities.build_container_histories(
        snapshot.history, snapshot.events, snapshot.unified
    )


def shipment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sessions, events, timeliness and refresh delay from containers to shipments.

    Returns one row per shipment in the bridge table. A shipment-level scrape counts once rather than
    once per container, while a shared container counts in full for each of its shipments.
    """
    snapshot = Snapshot(spark, source_dir)
    snapshot.resolve_once()
    delays = refresh_delays(snapshot.unified, snapshot.resolved)
    return entities.compute_shipment_totals(
        snapshot.resolved, snapshot.bridge, snapshot.timeliness, delays
    )


def linked_shipment_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of shipments that share containers, and whose scrapes contribute to each other's facts.

    Returns one row per shipment. Groups are connected components, each identified by
    its smallest shipment id.
    """
    return entities.find_linked_groups(Snapshot(spark, source_dir).bridge)
