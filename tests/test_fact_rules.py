"""Test fact table business rules against hand-computed results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from quayfacts.facts.events import get_recent_matching_runs
from quayfacts.plans import fact_tables, steps
from quayfacts.snapshot import Snapshot
from tests.support.exports import (
    MICROSECOND,
    make_arrow_table,
    at_minute,
    event,
    members,
    schedule,
    session,
    write_exports,
)
from tests.support.results import collect_tuples

BOUNDARY_ID_COLUMNS = ("id", "origin_session_id", "previous_session_id")

RUNS = [
    session(1, 0, "NO_DATA_FOUND"),
    session(2, 10),
    session(3, 20, "NO_DATA_FOUND"),
    session(4, 25, "FAILED"),
    session(5, 30),
    session(6, 30),
    session(7, 30, "NO_DATA_FOUND"),
    session(8, 40),
    session(8, 40),
    session(9, 45, context="gate"),
]
EVENTS = [
    event(100, -1),
    event(101, 10, created_at=at_minute(10) - MICROSECOND),
    event(102, 10),
    event(103, 26),
    event(104, 30),
    event(105, 50),
    event(106, 50, source="manual"),
    event(107, 50, source="shipping line"),
]


def test_normalize_prefers_terminal_and_transaction_and_defaults_to_line_and_shipment(
    spark, tmp_path
):
    rows = [
        session(1, 0, shipping_line_id=7, shipment_id=8),
        session(
            2,
            0,
            terminal_id=None,
            shipping_line_id=7,
            transaction_id=None,
            shipment_id=8,
        ),
        session(3, 0, terminal_id=None, transaction_id=None),
    ]
    result = steps.normalize_sessions(
        spark, write_exports(tmp_path, scraping_sessions=rows)
    )
    assert collect_tuples(
        result, "id", "target_type", "target_id", "entity_type", "entity_id"
    ) == [
        (1, "terminal", 1, "transaction", 1),
        (2, "shipping_line", 7, "shipment", 8),
        (3, "shipping_line", None, "shipment", None),
    ]


def test_shipment_sessions_fan_out_per_bridge_row_and_are_kept_when_unmatched(
    spark, tmp_path
):
    rows = [
        session(1, 0, transaction_id=5, shipment_id=1),
        session(2, 0, transaction_id=None, shipment_id=1),
        session(3, 0, transaction_id=None, shipment_id=2),
        session(4, 0, transaction_id=None),
    ]
    source = write_exports(
        tmp_path, scraping_sessions=rows, shipment_transactions=members(1, 6, 6, 7)
    )
    result = fact_tables.resolved_sessions(spark, source)
    assert collect_tuples(result, "id", "transaction_id", "derived_from_shipment") == [
        (1, 5, None),
        (2, 6, 1),
        (2, 6, 1),
        (2, 7, 1),
        (3, None, 2),
        (4, None, None),
    ]


def test_origin_is_latest_success_and_previous_run_is_strictly_earlier(spark, tmp_path):
    source = write_exports(tmp_path, scraping_sessions=RUNS, container_events=EVENTS)
    assert collect_tuples(
        fact_tables.event_timeliness(spark, source), *BOUNDARY_ID_COLUMNS
    ) == [
        (100, None, None),
        (101, None, 1),
        (102, 2, 1),
        (103, 2, 1),
        (104, 6, 3),
        (105, 8, 7),
        (106, None, None),
        (107, None, None),
    ]


def test_lookback_prunes_runs_before_previous_run_of_earlier_event_with_origin(
    spark, tmp_path
):
    snapshot = Snapshot(
        spark, write_exports(tmp_path, scraping_sessions=RUNS, container_events=EVENTS)
    )

    def get_candidate_run_ids(facts_predicate: str) -> set[int]:
        facts_df = snapshot.timeliness.where(facts_predicate)
        runs_df = get_recent_matching_runs(
            snapshot.events.where("id = 105"), snapshot.resolved, facts_df
        )
        return {id for (id,) in collect_tuples(runs_df, "id")}

    assert get_candidate_run_ids("id <= 104") == {3, 5, 6, 7, 8}
    assert get_candidate_run_ids("id <= 101") == {1, 2, 3, 5, 6, 7, 8}


def test_legacy_rule_lets_no_data_mask_success_and_ranks_duplicates_separately(
    spark, tmp_path
):
    source = write_exports(
        tmp_path, scraping_sessions=RUNS, container_events=EVENTS[:6]
    )
    assert collect_tuples(
        fact_tables.events_facts(spark, source), *BOUNDARY_ID_COLUMNS
    ) == [
        (100, None, None),
        (101, None, None),
        (102, 2, 1),
        (103, None, 2),
        (104, None, 6),
        (105, 8, 8),
    ]


def test_legacy_rule_keeps_events_older_than_one_year_unmatched(spark, tmp_path):
    boundary_events = [event(1, 0, created_at=at_minute(0) - MICROSECOND), event(2, 0)]
    source = write_exports(
        tmp_path, scraping_sessions=[session(9, -5)], container_events=boundary_events
    )
    result = fact_tables.events_facts(spark, source, as_of=date(2025, 6, 1))
    assert collect_tuples(result, *BOUNDARY_ID_COLUMNS) == [
        (1, None, None),
        (2, 9, None),
    ]


def test_all_event_columns_keeps_extra_columns_but_drops_payload(spark, tmp_path):
    source = write_exports(tmp_path, scraping_sessions=RUNS)
    wide_table = make_arrow_table("container_events", [event(1, 10)]).append_column(
        "origin", pa.array(["yard"])
    )
    pq.write_table(wide_table, tmp_path / "container_events.parquet/part-0.parquet")
    assert "origin" not in fact_tables.event_timeliness(spark, source).columns
    for job in (fact_tables.event_timeliness, fact_tables.events_facts):
        result = job(spark, source, all_event_columns=True)
        assert collect_tuples(result, "origin", *BOUNDARY_ID_COLUMNS) == [
            ("yard", 1, 2, 1)
        ]
        assert "data" not in result.columns


def test_schedule_bounds_are_inclusive_and_early_takes_precedence_over_late(
    spark, tmp_path
):
    sessions = [session(i, 10 * i, context="Gate") for i in range(5)]
    schedules = [
        schedule(1, 10, terminated_at=at_minute(30)),
        schedule(2, 30, terminated_at=at_minute(10)),
        schedule(3, 40),
        schedule(4, 0, target_id=2),
    ]
    source = write_exports(
        tmp_path, scraping_sessions=sessions * 2, transaction_schedules=schedules
    )
    count_columns = [f"{name}_session_count" for name in ("early", "in_scope", "late")]
    result = fact_tables.search_engine_facts(spark, source)
    assert collect_tuples(
        result, "schedule_id", *count_columns, "_interval", "refresh_rate"
    ) == [
        (1, 1, 3, 1, 1200, 3 / 1200),
        (2, 3, 0, 2, None, None),
        (3, 4, 1, 0, 0, None),
        (4, 0, 0, 0, None, None),
    ]


def test_delay_ends_at_first_session_or_export_time_unless_pending_is_false(
    spark, tmp_path
):
    schedules = [
        schedule(1, 0),
        schedule(2, 0, next_refresh_at=at_minute(9), last_refresh_at=at_minute(9)),
        schedule(3, 0, next_refresh_at=at_minute(9), status="terminated"),
        schedule(4, 0, next_refresh_at=at_minute(9) + MICROSECOND),
        schedule(5, 0, next_refresh_at=at_minute(10), status=None),
        schedule(6, 0, next_refresh_at=at_minute(11), _export_timestamp=at_minute(13)),
        schedule(7, 0, next_refresh_at=at_minute(14), _export_timestamp=at_minute(13)),
    ]
    source = write_exports(
        tmp_path,
        scraping_sessions=[session(1, 10, "FAILED")],
        transaction_schedules=schedules,
    )
    result = fact_tables.search_engine_facts(spark, source)
    assert collect_tuples(result, "schedule_id", "is_refresh_pending", "delay") == [
        (1, False, None),
        (2, False, None),
        (3, False, None),
        (4, True, 59),
        (5, None, 0),
        (6, True, 120),
        (7, True, None),
    ]


def test_counts_for_colliding_schedule_ids_are_merged_only_in_compat_table(
    spark, tmp_path
):
    source = write_exports(
        tmp_path,
        scraping_sessions=[session(i, 10 * i) for i in range(6)],
        shipment_transactions=members(1, 1),
        transaction_schedules=[
            schedule(1, 0, terminated_at=at_minute(10)),
            schedule(2, 0, terminated_at=at_minute(30)),
        ],
        shipment_schedules=[
            schedule(1, 50),
            schedule(2, 20, terminated_at=at_minute(40)),
        ],
    )
    columns = ("schedule_id", "in_scope_session_count")
    facts_df = fact_tables.search_engine_facts(spark, source)
    compat_df = fact_tables.search_engine_facts_compat(spark, source)
    assert collect_tuples(facts_df, *columns) == [(1, 1), (1, 2), (2, 3), (2, 4)]
    assert collect_tuples(compat_df, *columns) == [(1, 3), (1, 3), (2, 5), (2, 5)]
