"""Jobs that fit models on the exports. See ``quayfacts.learning`` for the algorithms."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.files import Location
from quayfacts.functions import time_literal
from quayfacts.learning import classifier, clusters, features, forecast, intervals
from quayfacts.scratch import materialize, resolve_output_location
from quayfacts.sinks import write_table
from quayfacts.snapshot import Snapshot

DEFAULT_TRAINING_CUTOFF = date(2024, 10, 1)
DEFAULT_FORECAST_CUTOFF = date(2025, 1, 1)


def session_failure_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
    score_only: bool = False,
) -> DataFrame:
    """Train a failure classifier on sessions before the cutoff, and score those on or after it.

    The model is saved to ``<output_dir>/model``. ``score_only`` loads the saved model instead of training.
    """
    examples, feature_names = features.build_failure_examples(
        Snapshot(spark, source_dir).sessions
    )
    scores = _train_and_score(
        examples,
        feature_names,
        resolve_output_location(spark, output_dir),
        cutoff,
        score_only,
    )
    return scores.toDF("session_id", "is_failed", "failure_probability")


def event_yield_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
    score_only: bool = False,
) -> DataFrame:
    """Predict which successful scrapes detect an event, so low-yield scrapes can run less often.

    The model is saved to ``<output_dir>/model``. ``score_only`` loads the saved model instead of training.
    """
    snapshot = Snapshot(spark, source_dir)
    examples, feature_names = features.build_yield_examples(
        snapshot.sessions, snapshot.bridge, snapshot.timeliness, cutoff
    )
    scores = _train_and_score(
        examples,
        feature_names,
        resolve_output_location(spark, output_dir),
        cutoff,
        score_only,
    )
    return scores.toDF("session_id", "found_event", "event_probability")


def target_load_forecast(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_FORECAST_CUTOFF,
    days: int = 14,
) -> DataFrame:
    """Forecast each target's daily scrape count from the cutoff onward, alongside the actuals.

    One row per day of the ``days``-day horizon for each target scraped before ``cutoff``.
    ``baseline_count`` is a seasonal naive baseline for evaluating the forecast: it repeats the last week
    before the cutoff.
    """
    return forecast.forecast_load(Snapshot(spark, source_dir).sessions, cutoff, days)


def schedule_outcome_clusters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster schedules by session outcomes, and write each cluster's centroid and size.

    Runs k-means with ``k`` clusters on the shares of in-scope, successful, no-data and failed sessions.
    The result has one row per schedule and container with sessions.
    """
    clustered = clusters.cluster_outcomes(
        Snapshot(spark, source_dir).schedule_facts, k, seed
    )
    write_table(
        clusters.describe_clusters(clustered),
        resolve_output_location(spark, output_dir),
    )
    return clustered


def refresh_interval_advice(
    spark: SparkSession,
    source_dir: str,
    load_factor: float = 1.0,
    shortest: timedelta = timedelta(minutes=30),
    longest: timedelta = timedelta(days=7),
) -> DataFrame:
    """Recommend refresh intervals that minimize detection latency for a given scrape load.

    One row per scope, target and tracking stage, with the estimated event rate and the current and
    recommended intervals. Each target keeps its current load scaled by ``load_factor``, subject to the
    interval bounds ``shortest`` and ``longest``.
    """
    snapshot = Snapshot(spark, source_dir)
    activity = intervals.stage_activity(
        snapshot.unified, snapshot.history, snapshot.events
    )
    return intervals.recommend_intervals(activity, load_factor, shortest, longest)


def _train_and_score(
    examples: DataFrame,
    names: Sequence[str],
    output: Location,
    cutoff: date,
    score_only: bool,
) -> DataFrame:
    is_before_cutoff = F.col("created_at") < time_literal(cutoff)
    model_path = (output / "model").path
    if score_only:
        model = PipelineModel.load(model_path)
    else:
        examples = materialize(examples)
        model = classifier.train(examples.where(is_before_cutoff), names)
        model.write().overwrite().save(model_path)
    return classifier.score(model, examples.where(~is_before_cutoff))
