"""Incremental fact table updates process only changed data and match a full rebuild."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from quayfacts.facts import events
from quayfacts.scratch import materialize
from quayfacts.snapshot import (
    EVENT_FACT_TABLES,
    DeduplicatedSnapshot,
    Snapshot,
    UpdatedSnapshot,
)
from quayfacts.vocabulary import DEFAULT_AS_OF
from tests.support.exports import event, session, write_exports
from tests.support.results import assert_matches_reference, collect_tuples


def test_reassigned_session_recomputes_only_its_old_and_new_containers(spark, tmp_path):
    source = write_exports(
        tmp_path,
        scraping_sessions=[session(id, 0, transaction_id=id) for id in (1, 2, 3)],
        session_updates=[
            session(1, 5, transaction_id=2),
            session(3, 0, transaction_id=3),
        ],
        container_events=[event(id, 10, transaction_id=id) for id in (1, 2, 3)],
    )
    sentinel_df = Snapshot(spark, source).timeliness.withColumn(
        "origin_session_id", F.lit(-1).cast("bigint")
    )
    updated_snapshot = UpdatedSnapshot(
        spark,
        source,
        str(tmp_path / "new"),
        {"event_timeliness": sentinel_df},
        DEFAULT_AS_OF,
    )
    assert collect_tuples(
        updated_snapshot.derive("event_timeliness"), "id", "origin_session_id"
    ) == [(1, None), (2, 1), (3, -1)]


@pytest.mark.parametrize("before, after, origin", [(2025, 2026, None), (2026, 2025, 1)])
def test_as_of_date_change_recomputes_facts_for_unchanged_container(
    spark, tmp_path, before, after, origin
):
    source = write_exports(
        tmp_path, scraping_sessions=[session(1, 0)], container_events=[event(1, 10)]
    )
    previous_tables = {
        "events_facts": materialize(
            DeduplicatedSnapshot(spark, source).derive(
                "events_facts", date(before, 1, 1)
            )
        )
    }
    updated_snapshot = UpdatedSnapshot(
        spark, source, str(tmp_path / "new"), previous_tables, date(before, 1, 1)
    )
    assert collect_tuples(
        updated_snapshot.derive("events_facts", date(after, 1, 1)), "origin_session_id"
    ) == [(origin,)]


@pytest.mark.parametrize("cut", [False, True])
def test_event_fact_tables_built_with_single_sort_match_reference(
    spark, sliced_spark, odd_exports, cut
):
    snapshot = Snapshot(sliced_spark if cut else spark, odd_exports)
    for name, facts_df in zip(
        EVENT_FACT_TABLES,
        events.build_event_fact_tables(
            snapshot.events, snapshot.history, DEFAULT_AS_OF
        ),
    ):
        assert_matches_reference(facts_df, odd_exports, name)
