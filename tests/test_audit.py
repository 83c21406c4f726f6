"""Tests for the sort, shuffle and scan costs of an audit."""

from unittest.mock import Mock

from pyspark.sql import DataFrame

from quayfacts.facts import events
from quayfacts.plans.rebuild import fact_tables_audit
from quayfacts.reports import reconciliation
from quayfacts.snapshot import Snapshot
from tests.support.exports import event, members, schedule, session, write_exports
from tests.support.results import collect_tuples

NUM_SESSIONS = 6_400


def make_skewed_shipment_snapshot(spark, export_dir) -> Snapshot:
    """Build a snapshot with many sessions for a two-container shipment, duplicating one session and one bridge row."""
    sessions = [
        session(id, id, transaction_id=None, shipment_id=1)
        for id in (*range(NUM_SESSIONS), 7)
    ]
    tables = {
        "shipment_transactions": members(1, 1, 2, 2),
        "shipment_schedules": [schedule(1, 0)],
    }
    return Snapshot(
        spark, write_exports(export_dir, scraping_sessions=sessions, **tables)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.toArrow()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_trial_build_and_audit_each_sort_events_once(spark, tmp_path, monkeypatch):
    isolated_spark = spark.newSession()
    source_dir = write_exports(
        tmp_path, scraping_sessions=[session(1, 0)], container_events=[event(1, 10)]
    )
    monkeypatch.setattr(
        events, "interleave", interleave_spy := Mock(wraps=events.interleave)
    )
    assert set(
        collect_tuples(fact_tables_audit(isolated_spark, source_dir), "agrees")
    ) == {(True,)}
    assert (
        sum(
            call.args[0].sparkSession is isolated_spark
            for call in interleave_spy.call_args_list
        )
        == 2
    )


def test_session_stats_deduplicate_without_shuffling_every_session(spark, tmp_path):
    stats_df = make_skewed_shipment_snapshot(spark, tmp_path).derive("session_stats")
    assert 0 < count_shuffled_rows(stats_df) < NUM_SESSIONS / 10
    assert collect_tuples(stats_df, "scraping_session_count") == [(NUM_SESSIONS,)]


def test_source_and_stored_session_totals_avoid_shuffling_every_id(spark, tmp_path):
    snapshot = make_skewed_shipment_snapshot(spark, tmp_path)
    resolved_df = snapshot.derive("resolved_sessions")
    for totals_df in (
        reconciliation.compute_session_totals(snapshot.sessions, snapshot.bridge),
        reconciliation.compute_stored_totals(
            "resolved_sessions", resolved_df, resolved_df
        ),
    ):
        assert 0 < count_shuffled_rows(totals_df) < NUM_SESSIONS / 10
        assert {("sessions", NUM_SESSIONS), ("rows", 3 * (NUM_SESSIONS + 1))} < set(
            collect_tuples(totals_df, "quantity", "total")
        )


def test_schedule_totals_aggregate_by_shipment_before_fan_out(spark, tmp_path):
    snapshot = make_skewed_shipment_snapshot(spark, tmp_path)
    totals_df = reconciliation.compute_schedule_totals(
        snapshot.unified, snapshot.resolved, snapshot.sessions, snapshot.bridge
    )
    assert 0 < count_shuffled_rows(totals_df) < NUM_SESSIONS / 10
    assert dict(collect_tuples(totals_df, "quantity", "total")) == {
        "rows": 2,
        "matched_sessions": 2 * NUM_SESSIONS,
        "successful_sessions": 2 * NUM_SESSIONS,
    }


def test_shared_timeline_sample_does_not_rescan_sessions(spark, tmp_path):
    snapshot = make_skewed_shipment_snapshot(spark, tmp_path)
    snapshot.sample_once()
    snapshot.resolve_once()
    assert snapshot.history.rows.count() == 3 * (NUM_SESSIONS + 1)
    assert set(snapshot.history.sample.inputFiles()).isdisjoint(
        snapshot.resolved.inputFiles()
    )
