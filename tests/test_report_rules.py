"""Tests for the business rules of selected reports, using hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from quayfacts.catalog import JOBS
from quayfacts.plans import quality, target_reports
from tests.support.exports import (
    EXPORT_TIMESTAMP,
    MICROSECOND,
    at_minute,
    event,
    members,
    schedule,
    session,
    write_exports,
)
from tests.support.results import collect_tuples

HOUR, DAY = 60, 24 * 60
SHIPMENT_OVERRIDES = {"transaction_id": None, "shipment_id": 1}


def test_event_is_duplicate_only_if_full_payload_matches(spark, tmp_path):
    long_text = "x" * 70_000
    events = [
        event(1, 0, data=long_text + "a"),
        event(2, 0, data=long_text + "b"),
        event(3, 0, data=long_text + "a"),
        event(4, 1, data=long_text + "a"),
        event(5, 0, data=None, source=None, terminal_id=None),
        event(6, 0, data=None, source=None, terminal_id=None),
    ]
    source = write_exports(tmp_path / "in", container_events=events)
    output = tmp_path / "out"
    assert collect_tuples(quality.event_quarantine(spark, source, str(output))) == [
        (3, "recorded_again"),
        (5, "no_target"),
        (5, "unknown_source"),
        (6, "no_target"),
        (6, "recorded_again"),
        (6, "unknown_source"),
    ]
    assert collect_tuples(spark.read.parquet(str(output / "clean")), "id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_update_is_compared_with_previously_exported_version(spark, tmp_path):
    def make_session_version(id: int, status: str, day_offset: int) -> dict:
        return session(
            id,
            0,
            status,
            _export_timestamp=EXPORT_TIMESTAMP + timedelta(days=day_offset),
        )

    updates = [
        make_session_version(1, "FAILED", -1),
        make_session_version(1, "COMPLETED", 1),
        make_session_version(1, "COMPLETED", 2),
    ]
    source = write_exports(
        tmp_path,
        scraping_sessions=[make_session_version(1, "IN_PROGRESS", 0)],
        session_updates=updates + [make_session_version(2, "FAILED", 2)] * 2,
    )
    count_columns = (
        "inserted_count",
        "corrected_count",
        "unchanged_count",
        "outdated_count",
    )
    result = collect_tuples(
        quality.session_changes_daily(spark, source), "export_day", *count_columns
    )
    assert [row[1:] for row in result] == [(0, 0, 0, 1), (0, 1, 0, 0), (1, 0, 1, 0)]


def test_window_overlap_includes_outage_start_and_excludes_outage_end(spark, tmp_path):
    windows = [
        (at_minute(0), at_minute(60) - MICROSECOND),
        (at_minute(0), at_minute(60)),
        (at_minute(30), at_minute(150)),
        (at_minute(120), at_minute(180)),
    ]
    boundary_sessions = [
        session(
            100 + 2 * container_id + bound_index,
            0,
            created_at=timestamp,
            transaction_id=container_id,
        )
        for container_id, bounds in enumerate(windows)
        for bound_index, timestamp in enumerate(bounds)
    ]
    source = write_exports(
        tmp_path,
        scraping_sessions=boundary_sessions
        + [session(session_id, 70, "FAILED") for session_id in range(4)],
        container_events=[
            event(container_id, 200, transaction_id=container_id)
            for container_id in range(4)
        ],
    )
    assert collect_tuples(target_reports.outage_delayed_events(spark, source)) == [
        ("terminal", 1, at_minute(60), at_minute(120), 2, 90 * 60)
    ]


def test_session_stats_count_distinct_ids_and_distinguish_nulls_and_case_variants(
    spark, tmp_path
):
    sessions = [
        session(1, 0, "FAILED"),
        *[session(2, 5, shipping_line_id=9, shipment_id=9)] * 2,
        session(3, 9, "completed"),
        session(4, 1, None, context="gate"),
        session(5, 2, context=None, terminal_id=None, transaction_id=None),
        session(6, 3, terminal_id=None, shipping_line_id=1, **SHIPMENT_OVERRIDES),
    ]
    source = write_exports(
        tmp_path, scraping_sessions=sessions, shipment_transactions=members(1, 1, 2)
    )
    assert collect_tuples(JOBS["session_stats"](spark, source)) == [
        (
            None,
            "shipment",
            None,
            "shipping_line",
            None,
            1,
            1,
            at_minute(2),
            at_minute(2),
            at_minute(2),
            at_minute(2),
        ),
        (
            1,
            "shipment",
            1,
            "shipping_line",
            "GATE",
            1,
            1,
            at_minute(3),
            at_minute(3),
            at_minute(3),
            at_minute(3),
        ),
        (
            1,
            "transaction",
            1,
            "terminal",
            "GATE",
            3,
            1,
            at_minute(0),
            at_minute(5),
            at_minute(9),
            at_minute(5),
        ),
        (
            1,
            "transaction",
            1,
            "terminal",
            "gate",
            1,
            0,
            at_minute(1),
            None,
            at_minute(1),
            None,
        ),
    ]


def test_longest_blind_spot_uses_microsecond_precision_and_breaks_ties_by_earliest_start(
    spark, tmp_path
):
    source = write_exports(
        tmp_path,
        scraping_sessions=[
            session(1, 0),
            *[session(2, 30)] * 2,
            session(3, 45, "NO_DATA_FOUND"),
            session(4, 60),
        ],
        transaction_schedules=[
            schedule(1, 0, terminated_at=at_minute(60)),
            schedule(2, 0, terminated_at=at_minute(90) + MICROSECOND),
            schedule(3, 31, terminated_at=at_minute(59)),
            schedule(4, 30, terminated_at=at_minute(30)),
            schedule(5, 30, terminated_at=at_minute(29)),
        ],
        shipment_schedules=[schedule(1, 0, _export_timestamp=at_minute(10))],
    )
    assert collect_tuples(JOBS["schedule_blind_spots"](spark, source)) == [
        ("shipment", 1, None, 0, at_minute(0), at_minute(10), 600),
        ("transaction", 1, 1, 3, at_minute(0), at_minute(30), 1800),
        ("transaction", 2, 1, 3, at_minute(60), at_minute(90) + MICROSECOND, 1800),
        ("transaction", 3, 1, 0, at_minute(31), at_minute(59), 1680),
        ("transaction", 4, 1, 1, at_minute(30), at_minute(30), 0),
    ]


def test_session_is_unscheduled_only_if_outside_all_member_schedule_spans(
    spark, tmp_path
):
    sessions = [
        session(id, minutes) for id, minutes in enumerate((9, 10, 20, 21, 41))
    ] * 2
    sessions += [
        session(5, 15, context=None),
        session(6, 15, terminal_id=2),
        session(7, 15, context="Gate"),
    ]
    sessions += [
        session(8, 55, **SHIPMENT_OVERRIDES),
        session(9, 45, **SHIPMENT_OVERRIDES),
        session(10, 15, transaction_id=None),
    ]
    spans = [(1, 10, 20), (1, 30, 40), (2, 50, 60)]
    source = write_exports(
        tmp_path,
        scraping_sessions=sessions,
        shipment_transactions=members(1, 1, 2),
        transaction_schedules=[
            schedule(start, start, terminated_at=at_minute(end), transaction_id=id)
            for id, start, end in spans
        ],
    )
    assert dict(
        collect_tuples(
            JOBS["unscheduled_sessions"](spark, source), "session_id", "reason"
        )
    ) == {
        0: "early",
        3: "between",
        4: "late",
        5: "no_schedule",
        6: "no_schedule",
        9: "between",
        10: "no_schedule",
    }


def test_time_to_first_success_is_right_censored_and_counts_shipment_once(
    spark, tmp_path
):
    source = write_exports(
        tmp_path,
        scraping_sessions=[
            session(1, -5),
            session(2, 2 * HOUR),
            session(3, 5 * HOUR, transaction_id=2),
        ],
        shipment_transactions=members(1, 1, 2),
        shipment_schedules=[schedule(1, 0)],
        transaction_schedules=[
            schedule(1, 1, terminated_at=at_minute(2 * HOUR)),
            schedule(2, 0, terminated_at=at_minute(2 * HOUR) - MICROSECOND),
            schedule(3, 0, transaction_id=3, _export_timestamp=at_minute(7 * HOUR)),
            schedule(4, 0, target_type=None),
            schedule(5, 9, terminated_at=at_minute(8)),
        ],
    )
    assert collect_tuples(JOBS["time_to_first_success"](spark, source)) == [
        ("GATE", 1, 4, 1, 1, 0.75),
        ("GATE", 2, 2, 1, 0, 0.375),
        ("GATE", 7, 1, 0, 1, 0.375),
    ]


def test_sliding_hour_window_excludes_start_includes_end_ties_and_crosses_midnight(
    spark, tmp_path
):
    sessions = [
        session(id, minutes, None)
        for id, minutes in enumerate((-70, -10, 20, 20, 50, 300))
    ] * 2
    sessions += [
        session(10, 20, terminal_id=None, shipping_line_id=1),
        session(11, 20, terminal_id=None),
    ]
    assert collect_tuples(
        JOBS["target_peak_load"](
            spark, write_exports(tmp_path, scraping_sessions=sessions)
        )
    ) == [
        ("shipping_line", 1, date(2024, 6, 1), 1, 1, at_minute(20)),
        ("terminal", 1, date(2024, 5, 31), 2, 1, at_minute(-70)),
        ("terminal", 1, date(2024, 6, 1), 4, 3, at_minute(20)),
    ]


def test_scrape_effort_starts_after_previous_event_and_is_equal_for_simultaneous_events(
    spark, tmp_path
):
    outcomes = [
        (0, "FAILED"),
        (10, "COMPLETED"),
        (11, "ABORTED"),
        (12, None),
        (20, "NO_DATA_FOUND"),
        (21, "FAILED"),
    ]
    sessions = [session(id, *outcome) for id, outcome in enumerate(outcomes)] * 2 + [
        session(9, 15, context="gate")
    ]
    events = [
        event(1, 10),
        event(2, 20),
        event(3, 20),
        event(4, 15, terminal_id=2),
        event(5, 15, source="manual"),
    ]
    source = write_exports(
        tmp_path, scraping_sessions=sessions, container_events=events
    )
    assert collect_tuples(JOBS["event_scrape_effort"](spark, source)) == [
        (1, None, 2, 1, 0, 1),
        (2, at_minute(10), 3, 0, 1, 1),
        (3, at_minute(10), 3, 0, 1, 1),
        (4, None, 0, 0, 0, 0),
    ]


def test_failure_streak_skips_inconclusive_sessions_and_breaks_timestamp_ties_by_id(
    spark, tmp_path
):
    sessions = [
        *[session(1, 0, "FAILED", created_at=at_minute(0) + MICROSECOND)] * 2,
        session(2, 1, "IN_PROGRESS"),
        session(3, 2, "ABORTED"),
        session(4, 2, "NO_DATA_FOUND"),
        session(5, 2, "FAILED"),
        session(6, 3, "completed"),
        session(7, 4, "FAILED", context=None),
    ]
    series_key = ("transaction", 1, "terminal", 1, "GATE")
    assert collect_tuples(
        JOBS["failure_recovery"](
            spark, write_exports(tmp_path, scraping_sessions=sessions)
        )
    ) == [
        (*series_key, 1, at_minute(0) + MICROSECOND, 2, 4, 119),
        (*series_key, 5, at_minute(2), 1, None, None),
    ]


def test_compat_facts_id_collision_across_schedule_kinds_yields_negative_delay_truncated_toward_zero(
    spark, tmp_path
):
    source = write_exports(
        tmp_path,
        scraping_sessions=[session(1, 10)],
        transaction_schedules=[schedule(7, 0, next_refresh_at=at_minute(9))],
        shipment_schedules=[
            schedule(
                7, 0, next_refresh_at=at_minute(11.01), _export_timestamp=at_minute(11)
            )
        ],
    )
    facts_df = JOBS["search_engine_facts_compat"](spark, source)
    assert collect_tuples(facts_df, "transaction_id", "next_refresh_at", "delay") == [
        (None, at_minute(9), (EXPORT_TIMESTAMP - at_minute(9)).total_seconds()),
        (None, at_minute(11.01), None),
        (1, at_minute(9), 60),
        (1, at_minute(11.01), -60),
    ]


@pytest.mark.parametrize("cut", [False, True])
def test_throttle_cooldown_starts_only_on_retained_success_and_is_end_exclusive(
    spark, sliced_spark, tmp_path, cut
):
    sessions = [session(id, 20 * id) for id in range(50)] + [
        session(-1, 0, "FAILED"),
        session(99, 0, None),
    ]
    events = [event(1, 0), event(2, 25), event(3, 25), event(4, 49 * 20)]
    source = write_exports(
        tmp_path, scraping_sessions=sessions * 2, container_events=events
    )
    replayed_df = JOBS["scrape_throttle_replay"](
        sliced_spark if cut else spark, source, [1, 24]
    )
    assert collect_tuples(replayed_df) == [
        (1, "terminal", 1, "GATE", 52, 34, 4, 2, 1, 2 * 40 * 60),
        (24, "terminal", 1, "GATE", 52, 50, 4, 0, 3, 0),
    ]


def test_hourly_savings_count_all_but_one_member_scrape_or_all_if_shipment_was_scraped(
    spark, tmp_path
):
    scrapes = [(0, 1), (5, 1), (59, 2), (60, 1), (61, 2), (120, 1), (121, 1)]
    sessions = [
        session(id, minutes, transaction_id=container_id)
        for id, (minutes, container_id) in enumerate(scrapes)
    ] * 2
    sessions += [
        session(10, 70, **SHIPMENT_OVERRIDES),
        session(11, 122, "FAILED", transaction_id=2),
    ]
    source = write_exports(
        tmp_path,
        scraping_sessions=sessions,
        shipment_transactions=members(1, 1, 2, 2, 3),
    )
    assert collect_tuples(JOBS["shipment_scrape_savings"](spark, source)) == [
        (1, "terminal", 1, "GATE", at_minute(0), 3, 2, 3, 0, 2),
        (1, "terminal", 1, "GATE", at_minute(60), 3, 2, 2, 1, 2),
    ]


def test_tracked_time_counts_overlaps_once_and_freshness_can_start_before_tracking(
    spark, tmp_path
):
    source = write_exports(
        tmp_path,
        scraping_sessions=[
            session(1, -18 * HOUR, context="gate"),
            session(2, 30 * HOUR, "NO_DATA_FOUND"),
        ],
        transaction_schedules=[
            schedule(1, 0, terminated_at=at_minute(30 * HOUR)),
            schedule(2, 12 * HOUR, _export_timestamp=at_minute(2 * DAY)),
            schedule(3, 0, terminated_at=at_minute(6 * HOUR), transaction_id=2),
            schedule(4, 5 * DAY, terminated_at=at_minute(4 * DAY)),
        ],
    )
    assert collect_tuples(JOBS["fresh_time_share_daily"](spark, source)) == [
        ("GATE", 1, date(2024, 6, 1), 2, 1, 30.0, 6.0, 0.2),
        ("GATE", 1, date(2024, 6, 2), 1, 1, 24.0, 0.0, 0.0),
    ]


def test_refresh_becomes_overdue_without_reexport_and_is_cleared_by_later_export(
    spark, tmp_path
):
    def make_schedule_state(id: int, export_minute: int, due: int, **overrides) -> dict:
        return schedule(
            id,
            0,
            _export_timestamp=at_minute(export_minute),
            next_refresh_at=at_minute(due),
            **overrides,
        )

    source = write_exports(
        tmp_path,
        transaction_schedules=[
            make_schedule_state(1, 5, due=10),
            make_schedule_state(2, 10, due=DAY),
            make_schedule_state(3, 10, due=0, status=None),
        ],
        transaction_schedule_updates=[
            make_schedule_state(1, 2 * DAY, due=10, last_refresh_at=at_minute(10))
        ]
        * 2,
    )
    assert collect_tuples(JOBS["refresh_backlog_daily"](spark, source)) == [
        (date(2024, 6, 1), "transaction", at_minute(10), 3, 2, 1, 1, 1, 0, 0.0, 0),
        (
            date(2024, 6, 3),
            "transaction",
            at_minute(2 * DAY),
            3,
            1,
            1,
            1,
            1,
            1,
            86_400.0,
            86_400,
        ),
    ]


def test_old_session_is_archived_unless_live_event_or_schedule_depends_on_it(
    spark, tmp_path
):
    cutoff = datetime(2024, 1, 15)
    old_minute = -200 * DAY
    statuses = ["COMPLETED"] * 3 + ["NO_DATA_FOUND"] * 3
    sessions = [
        session(id, old_minute + id, status) for id, status in enumerate(statuses)
    ]
    sessions += [session(id, old_minute, "FAILED", transaction_id=id) for id in (6, 7)]
    source = write_exports(
        tmp_path,
        scraping_sessions=[*sessions, session(8, 0, "FAILED", created_at=cutoff)],
        container_events=[event(1, 0, created_at=cutoff), event(2, old_minute)],
        transaction_schedules=[
            schedule(1, 0, transaction_id=6, terminated_at=cutoff),
            schedule(2, 0, transaction_id=7, terminated_at=cutoff - MICROSECOND),
        ],
    )
    assert dict(
        collect_tuples(
            JOBS["session_archive"](spark, source), "session_id", "placement"
        )
    ) == {
        **dict.fromkeys([0, 3, 7], "archived"),
        **dict.fromkeys([1, 2, 4, 5], "kept_for_event"),
        6: "kept_for_schedule",
        8: "recent",
    }
