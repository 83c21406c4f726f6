"""Validate sketches, sampling and the Markov chain against exact results."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from quayfacts.plans.entity_reports import approx_heavy_entities
from quayfacts.plans.event_reports import approx_detection_quantiles
from quayfacts.plans.series_reports import expected_scrapes_to_success
from quayfacts.plans.target_reports import (
    approx_transactions_per_target,
    session_audit_sample,
)
from quayfacts.vocabulary import SCOPES, SESSION_STATUSES
from tests.support.exports import session, write_exports
from tests.support.results import get_reference_rows, collect_rows, collect_tuples

parametrize_exports = pytest.mark.parametrize("exports", ["odd", "sample"])


def get_exports_dir(exports, odd_exports, data_dir) -> str:
    return odd_exports if exports == "odd" else str(data_dir / "sf0.01")


@parametrize_exports
def test_approx_transaction_counts_are_accurate_monthly_overall_and_from_stored_sketches(
    spark, odd_exports, data_dir, tmp_path, exports
):
    source = get_exports_dir(exports, odd_exports, data_dir)
    resolved_sessions = get_reference_rows(source, "resolved_sessions")

    def assert_close(estimates_df, start_month):
        exact_ids = defaultdict(set)
        for row in resolved_sessions:
            month = row["created_at"].date().replace(day=1)
            if month >= start_month and None not in (
                row["transaction_id"],
                row["context"],
                row["target_id"],
            ):
                for period in (month, None):
                    exact_ids[row["context"], row["target_id"], period].add(
                        row["transaction_id"]
                    )
        estimates = {row[:3]: row[3] for row in collect_tuples(estimates_df)}
        assert estimates.keys() == exact_ids.keys()
        assert all(
            abs(estimates[key] - len(ids)) <= max(2, 0.05 * len(ids))
            for key, ids in exact_ids.items()
        )

    assert_close(approx_transactions_per_target(spark, source, str(tmp_path)), date.min)
    july = date(2024, 7, 1)
    missing_source = str(tmp_path / "absent")
    since_july_df = approx_transactions_per_target(
        spark, missing_source, str(tmp_path), july, from_stored=True
    )
    assert_close(since_july_df, july)


@parametrize_exports
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_exports, data_dir, exports
):
    source = get_exports_dir(exports, odd_exports, data_dir)
    exact_windows = defaultdict(list)
    for row in get_reference_rows(source, "event_windows"):
        if row["window_seconds"] is not None:
            exact_windows[row["scope"], row["event_month"]].append(
                row["window_seconds"]
            )
    result = collect_tuples(approx_detection_quantiles(spark, source))
    assert {row[:2]: row[2] for row in result} == {
        key: len(windows) for key, windows in exact_windows.items()
    }
    for scope, month, count, *estimates in result:
        windows, tolerance = np.array(exact_windows[scope, month]), 0.002 + 1 / count
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in windows
            assert (
                np.mean(windows < estimate) - tolerance
                <= quantile
                <= np.mean(windows <= estimate) + tolerance
            )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    entity_ids = [*range(100, 78_000), *[1] * 1300, *[2] * 400, *[3] * 300, *[4] * 100]
    random.Random(1).shuffle(entity_ids)
    rows = [
        session(i, 0, transaction_id=entity_id)
        for i, entity_id in enumerate(entity_ids)
    ]
    rows += [session(-1, 0, context="SSL", transaction_id=None, shipment_id=1)] * 2
    rows += [session(-2, 0, context="gate"), session(-3, 0, transaction_id=None)]
    result = collect_tuples(
        approx_heavy_entities(spark, write_exports(tmp_path, scraping_sessions=rows))
    )
    assert result == [
        ("GATE", "transaction", 1, pytest.approx(1300, abs=80), 80_000),
        ("GATE", "transaction", 2, pytest.approx(400, abs=80), 80_000),
        ("SSL", "shipment", 1, 2, 2),
    ]


@parametrize_exports
def test_heavy_hitter_estimates_are_close_to_exact_counts(
    spark, odd_exports, data_dir, exports
):
    source = get_exports_dir(exports, odd_exports, data_dir)
    exact_counts = Counter(
        (row["context"], row["entity_type"], row["entity_id"])
        for row in get_reference_rows(source, "normalize_sessions")
        if row["context"] in SCOPES and row["entity_id"] is not None
    )
    totals = Counter(key[0] for key in exact_counts.elements())
    estimates = {
        row[:3]: row[3:] for row in collect_tuples(approx_heavy_entities(spark, source))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


@parametrize_exports
def test_audit_sample_covers_every_stratum_without_time_bias(
    spark, odd_exports, data_dir, exports
):
    source = get_exports_dir(exports, odd_exports, data_dir)
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in get_reference_rows(source, "distinct_sessions"):
        strata[row["target_type"], row["target_id"], row["status"]].append(
            (row["created_at"], row["id"])
        )
    for row in collect_rows(session_audit_sample(spark, source)):
        samples[row["target_type"], row["target_id"], row["status"]].append(row)
    assert samples.keys() == strata.keys()
    in_earlier_half = []
    for key, rows in samples.items():
        stratum = sorted(strata[key])
        positions = {
            stratum.index((row["created_at"], row["session_id"])) for row in rows
        }
        assert len(positions) == min(20, len(stratum))
        assert sorted(row["draw_number"] for row in rows) == list(
            range(1, len(positions) + 1)
        )
        assert {row["stratum_size"] for row in rows} == {len(stratum)}
        in_earlier_half += [
            position < len(stratum) / 2 for position in positions if len(stratum) > 20
        ]
    assert abs(np.mean(in_earlier_half) - 0.5) <= 0.03 + 2 / len(in_earlier_half) ** 0.5


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, tmp_path):
    rows = [session(i, i) for i in range(200)]
    source = write_exports(tmp_path / "a", scraping_sessions=rows)
    reordered_source = write_exports(
        tmp_path / "b", scraping_sessions=rows[::-1] + rows[:50] * 9
    )
    sample = collect_tuples(session_audit_sample(spark, source))
    assert collect_tuples(session_audit_sample(spark, reordered_source)) == sample
    assert collect_tuples(session_audit_sample(spark, source, seed=1)) != sample


@parametrize_exports
def test_expected_scrapes_match_transition_matrix_power_series(
    spark, odd_exports, data_dir, exports
):
    source = get_exports_dir(exports, odd_exports, data_dir)
    status_index = SESSION_STATUSES.index
    transition_counts = defaultdict(lambda: np.zeros((5, 5)))
    for row in get_reference_rows(source, "status_transitions"):
        matrix = transition_counts[row["target_type"], row["target_id"], row["context"]]
        matrix[status_index(row["from_status"]), status_index(row["to_status"])] = row[
            "transition_count"
        ]
    expected = {}
    for key, counts in transition_counts.items():
        transition_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        matrix_power = transition_probs * (np.arange(5) != status_index("COMPLETED"))
        visits = np.eye(5)
        for _ in range(25):
            visits = visits + matrix_power @ visits
            matrix_power = matrix_power @ matrix_power
        absorption_probs = visits @ transition_probs[:, status_index("COMPLETED")]
        for index in np.flatnonzero(counts.sum(axis=1)):
            steps = (
                pytest.approx(visits[index].sum())
                if absorption_probs[index] > 1 - 1e-9
                else None
            )
            expected[*key, SESSION_STATUSES[index]] = (counts[index].sum(), steps)
    assert {
        row[:4]: row[4:]
        for row in collect_tuples(expected_scrapes_to_success(spark, source))
    } == expected
