"""Test the models for holdout accuracy, temporal data leakage and edge case handling."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayfacts.learning import classifier
from quayfacts.learning.clusters import SHARE_COLUMNS
from quayfacts.learning.features import DECIMALS, round_feature
from quayfacts.plans import models
from tests.support.exports import (
    EdgeCaseGenerator,
    at_minute,
    event,
    schedule,
    session,
    write_exports,
)
from tests.support.results import get_reference_rows, collect_rows, collect_tuples

CUTOFF = datetime(2024, 10, 1)
MINUTES_PER_DAY = 24 * 60


def get_true_labels(source: str, model: str) -> dict[int, bool]:
    holdout_rows = [
        row
        for row in get_reference_rows(source, "distinct_sessions")
        if row["created_at"] >= CUTOFF
    ]
    if model == "session_failure_model":
        return {
            row["id"]: row["failed"]
            for row in holdout_rows
            if row["failed"] or row["finished"]
        }
    origin_ids = {
        row["origin_session_id"] for row in get_reference_rows(source, "event_origin")
    }
    return {
        row["id"]: row["id"] in origin_ids for row in holdout_rows if row["successful"]
    }


def total_wait(stages: list[dict], column_prefix: str) -> float:
    intervals = [
        row[f"{column_prefix}_interval_hours"] or float("inf") for row in stages
    ]
    event_counts = [row["events_per_hour"] * row["watched_hours"] for row in stages]
    return sum(count * interval / 2 for count, interval in zip(event_counts, intervals))


def compute_roc_auc(labels, probabilities) -> float:
    ranks = pd.Series(probabilities).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    "model, least_area", [("session_failure_model", 0.72), ("event_yield_model", 0.68)]
)
def test_accuracy_on_held_out_sessions(spark, data_dir, model, least_area):
    source = str(data_dir / "sf0.01")
    ids, labels, probabilities = zip(
        *collect_tuples(getattr(models, model)(spark, source))
    )
    assert sorted(zip(ids, labels)) == sorted(get_true_labels(source, model).items())
    assert compute_roc_auc(labels, probabilities) >= least_area
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.02)


@pytest.mark.parametrize("model", ["session_failure_model", "event_yield_model"])
def test_edge_case_scores_have_no_leakage_and_are_reproducible_from_saved_model(
    spark, tmp_path, model
):
    job = getattr(models, model)
    tables = EdgeCaseGenerator(seed=4).tables()
    source = write_exports(tmp_path / "all", **tables)
    scores = {
        id: probability for id, _, probability in collect_tuples(job(spark, source))
    }
    assert scores.keys() == get_true_labels(source, model).keys()
    assert all(0 <= probability <= 1 for probability in scores.values())

    # Keep the history before as_of, drop everything after it, and flip the outcomes at exactly as_of.
    as_of = datetime(2024, 10, 1, 1)
    status_swaps = {"FAILED": "NO_DATA_FOUND", "NO_DATA_FOUND": "FAILED"}
    tables["container_events"] = [
        row for row in tables["container_events"] if row["created_at"] < as_of
    ]
    tables["scraping_sessions"] = [
        (
            row | {"status": status_swaps.get(row["status"], row["status"])}
            if row["created_at"] == as_of
            else row
        )
        for row in tables["scraping_sessions"]
        if row["created_at"] <= as_of
    ]
    output_dir = str(tmp_path / "out")
    as_of_predictions = collect_tuples(
        job(spark, write_exports(tmp_path / "past", **tables), output_dir)
    )
    assert [row[2] for row in as_of_predictions] == pytest.approx(
        [scores[row[0]] for row in as_of_predictions], abs=1e-6
    )
    saved_model_predictions = collect_tuples(
        job(spark, source, output_dir, score_only=True)
    )
    assert {
        id: probability for id, _, probability in saved_model_predictions
    } == pytest.approx(scores, abs=1e-6)


@pytest.mark.parametrize("model", ["session_failure_model", "event_yield_model"])
def test_probability_defaults_to_half_without_training_data(spark, tmp_path, model):
    source = write_exports(
        tmp_path, scraping_sessions=[session(1, 200 * MINUTES_PER_DAY)]
    )
    assert collect_tuples(getattr(models, model)(spark, source)) == [
        (1, False, pytest.approx(0.5))
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    rows = collect_rows(models.target_load_forecast(spark, str(data_dir / "sf0.1")))
    absolute_error = {
        column: sum(abs(row[column] - row["actual_count"]) for row in rows)
        for column in ("forecast_count", "baseline_count")
    }
    assert absolute_error["forecast_count"] < absolute_error["baseline_count"]


def test_forecast_includes_actual_and_baseline_counts_for_targets_with_history(
    spark, odd_exports
):
    cutoff = date(2024, 10, 1)
    daily_counts = Counter(
        (row["target_type"], row["target_id"], row["created_at"].date())
        for row in get_reference_rows(odd_exports, "distinct_sessions")
        if row["target_id"] is not None
    )
    expected = [
        (
            *target,
            day,
            daily_counts[*target, day],
            daily_counts[*target, cutoff + timedelta(days=horizon % 7 - 7)],
        )
        for target in sorted({key[:2] for key in daily_counts if key[2] < cutoff})
        for horizon in range(14)
        for day in [cutoff + timedelta(days=horizon)]
    ]
    result = collect_tuples(models.target_load_forecast(spark, odd_exports, cutoff))
    assert [row[:5] for row in result] == expected
    assert all(0 <= row[5] < float("inf") for row in result)


def test_forecast_preserves_weekly_seasonality_and_ignores_data_after_cutoff(
    spark, tmp_path
):
    daily_counts = [10 if day % 7 < 2 else 40 for day in range(91)] + [500] * 3
    rows = [
        session(1000 * day + n, MINUTES_PER_DAY * day)
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    source = write_exports(tmp_path, scraping_sessions=rows)
    result = models.target_load_forecast(
        spark, source, at_minute(91 * MINUTES_PER_DAY).date()
    )
    forecast = [count for _, count in collect_tuples(result, "day", "forecast_count")]
    assert forecast == pytest.approx(daily_counts[:14], rel=0.02)


@pytest.mark.parametrize("days", [3, 10, 28])
def test_forecast_is_constant_for_short_constant_history(spark, tmp_path, days):
    rows = [
        session(1000 * day + n, MINUTES_PER_DAY * day)
        for day in range(days)
        for n in range(400)
    ]
    result = models.target_load_forecast(
        spark,
        write_exports(tmp_path, scraping_sessions=rows),
        at_minute(days * MINUTES_PER_DAY).date(),
    )
    assert collect_tuples(result, "forecast_count") == [(pytest.approx(400),)] * 14


def test_forecast_uses_history_older_than_twelve_weeks(spark, tmp_path):
    daily_counts = [10 if day < 70 and day % 7 == 0 else 40 for day in range(168)]
    rows = [
        session(1000 * day + n, MINUTES_PER_DAY * day)
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    result = models.target_load_forecast(
        spark,
        write_exports(tmp_path, scraping_sessions=rows),
        at_minute(168 * MINUTES_PER_DAY).date(),
    )
    (_, low_day_forecast), (_, normal_day_forecast), *_ = collect_tuples(
        result, "day", "forecast_count"
    )
    assert 30 < low_day_forecast < 0.95 * normal_day_forecast


def test_forecast_for_constant_target_ignores_seasonality_of_other_targets(
    spark, tmp_path
):
    rows = [
        session(
            1000 * day + 100 * terminal + n, MINUTES_PER_DAY * day, terminal_id=terminal
        )
        for day in range(91)
        for terminal, count in ((1, 10 if day % 7 < 2 else 80), (2, 20))
        for n in range(count)
    ]
    source = write_exports(tmp_path, scraping_sessions=rows)
    result = models.target_load_forecast(
        spark, source, at_minute(91 * MINUTES_PER_DAY).date()
    ).where("target_id = 2")
    assert collect_tuples(result, "forecast_count") == [(pytest.approx(20),)] * 14


def test_forecast_tracks_growth_trend_better_than_baseline(spark, tmp_path):
    rows = [
        session(1000 * day + n, MINUTES_PER_DAY * day)
        for day in range(105)
        for n in range(int(200 * 1.004**day))
    ]
    source = write_exports(tmp_path, scraping_sessions=rows)
    result = models.target_load_forecast(
        spark, source, at_minute(91 * MINUTES_PER_DAY).date()
    )
    for actual, baseline, forecast in collect_tuples(
        result, "actual_count", "baseline_count", "forecast_count"
    ):
        assert abs(forecast - actual) < abs(baseline - actual)


@pytest.mark.parametrize("exports", ["odd", "sample"])
def test_clusters_are_compact_and_centroids_are_saved(
    spark, odd_exports, data_dir, tmp_path, exports
):
    source = odd_exports if exports == "odd" else str(data_dir / "sf0.01")
    assignments = pd.DataFrame(
        collect_rows(models.schedule_outcome_clusters(spark, source, str(tmp_path)))
    )
    facts = [
        row
        for row in get_reference_rows(source, "search_engine_facts")
        if row["total_session_count"]
    ]
    failed_shares = [
        row["failed_session_count"] / row["total_session_count"] for row in facts
    ]
    assert sorted(assignments.failed_share) == sorted(failed_shares)

    points = assignments[list(SHARE_COLUMNS)].to_numpy()
    centroids = assignments.groupby("cluster_id")[list(SHARE_COLUMNS)].mean()
    assigned_sq_dist = (
        (points - centroids.loc[assignments.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(centroids.index) <= set(range(5))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.97
    assert assigned_sq_dist.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()

    saved_centroids = (
        pd.DataFrame(collect_rows(spark.read.parquet(str(tmp_path))))
        .set_index("cluster_id")
        .sort_index()
    )
    assert np.allclose(saved_centroids[list(SHARE_COLUMNS)], centroids)
    assert saved_centroids.row_count.to_dict() == Counter(assignments.cluster_id)


def test_fewer_distinct_points_than_clusters(spark, tmp_path):
    source = write_exports(
        tmp_path,
        scraping_sessions=[session(1, 5)],
        transaction_schedules=[schedule(1, 0), schedule(2, 0)],
    )
    assert collect_tuples(
        models.schedule_outcome_clusters(spark, source), "cluster_id"
    ) == [(0,), (0,)]


def test_advice_doubles_refresh_rate_when_event_rate_quadruples(spark, tmp_path):
    high_rate_events = [event(i, MINUTES_PER_DAY * i / 400) for i in range(400)]
    low_rate_events = [
        event(1000 + i, MINUTES_PER_DAY + MINUTES_PER_DAY * i / 100) for i in range(200)
    ]
    source = write_exports(
        tmp_path,
        transaction_schedules=[
            schedule(1, 0, terminated_at=at_minute(2 * MINUTES_PER_DAY)),
            schedule(2, MINUTES_PER_DAY, terminated_at=at_minute(3 * MINUTES_PER_DAY)),
        ],
        scraping_sessions=[session(hour, 60 * hour) for hour in range(80)] * 2,
        container_events=high_rate_events + low_rate_events,
    )
    advice_df = models.refresh_interval_advice(spark, source)
    activity_columns = (
        "stage_start_day",
        "tracked_hours",
        "refresh_count",
        "event_count",
    )
    assert collect_tuples(
        advice_df, *activity_columns, "recommended_interval_hours"
    ) == [
        (0, 24, 24, 400, pytest.approx(2 / 3, rel=0.01)),
        (1, 48, 48, 200, pytest.approx(4 / 3, rel=0.01)),
    ]


def test_advice_excludes_unmonitored_periods_from_event_rate(spark, tmp_path):
    source = write_exports(
        tmp_path,
        transaction_schedules=[schedule(1, 0)],
        scraping_sessions=[session(hour, 60 * hour) for hour in range(37)],
        container_events=[event(hour, 60 * hour + 1) for hour in range(37)],
    )
    columns = ("stage_start_day", "tracked_hours", "watched_hours", "events_per_hour")
    assert collect_tuples(models.refresh_interval_advice(spark, source), *columns) == [
        (0, 24, 24, pytest.approx(1, rel=0.1)),
        (1, 48, 12, pytest.approx(1, rel=0.1)),
    ]


def test_bounded_advice_preserves_load_as_far_as_interval_bounds_allow(spark, data_dir):
    rows = collect_rows(
        models.refresh_interval_advice(
            spark, str(data_dir / "sf0.01"), longest=timedelta(days=1)
        )
    )
    assert all(0.5 <= row["recommended_interval_hours"] <= 24 for row in rows)
    for key in {(row["scope"], row["target_id"]) for row in rows}:
        stages = [row for row in rows if (row["scope"], row["target_id"]) == key]
        hours, current_load, recommended_load = (
            sum(row[name] for row in stages)
            for name in ("watched_hours", "refresh_count", "recommended_refresh_count")
        )
        clamped_load = min(max(current_load, hours / 24), hours / 0.5)
        assert recommended_load == pytest.approx(clamped_load)


@pytest.mark.parametrize("exports", ["odd", "sample"])
def test_unbounded_advice_preserves_load_per_target_without_increasing_wait(
    spark, odd_exports, data_dir, exports
):
    source = odd_exports if exports == "odd" else str(data_dir / "sf0.01")
    advice_df = models.refresh_interval_advice(
        spark, source, shortest=timedelta(0), longest=timedelta.max
    )
    stages_by_target = defaultdict(list)
    for row in collect_rows(advice_df):
        stages_by_target[row["scope"], row["target_id"]].append(row)
    refreshed_targets = [
        stages
        for stages in stages_by_target.values()
        if any(row["refresh_count"] for row in stages)
    ]
    assert refreshed_targets
    for stages in refreshed_targets:
        current_load = sum(row["refresh_count"] for row in stages)
        assert sum(row["recommended_refresh_count"] for row in stages) == pytest.approx(
            current_load
        )
        assert total_wait(stages, "recommended") <= total_wait(stages, "current") + 1e-6


def test_round_feature_matches_spark_round_at_and_near_ties(spark):
    half_steps = np.arange(-2_000, 2_001) / 20
    values = np.concatenate(
        [
            half_steps,
            np.nextafter(half_steps, np.inf),
            np.nextafter(half_steps, -np.inf),
        ]
    )
    df = spark.createDataFrame(pd.DataFrame({"number": values}))
    assert (
        df.where(round_feature(F.col("number")) != F.round("number", DECIMALS)).count()
        == 0
    )


def test_training_reads_each_example_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    training_df = spark.range(200).selectExpr(
        "double(id % 5) AS number", "double(id % 5 > 2) AS label"
    )
    classifier.train(training_df.mapInArrow(count_rows, training_df.schema), ["number"])
    assert rows_read.value == 200
