"""Forecasts of daily scrape counts per target.

A forecast is the product of the target's recent level, a weekday factor and the global growth trend.
All are fitted on every day between the first session and the cutoff, with exponentially decaying
weights. Days are indexed by their ``offset`` from the cutoff, which is negative in the past.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayfacts.facts.sessions import with_references
from quayfacts.functions import day_of, ratio
from quayfacts.scratch import materialize
from quayfacts.vocabulary import TARGET_KEYS

DAYS_PER_WEEK = 7
LEVEL_HALF_LIFE_DAYS = 4
PATTERN_HALF_LIFE_DAYS = 6 * DAYS_PER_WEEK
# Prior scale of weekly growth. A trend with little support in the data is shrunk toward zero.
TYPICAL_WEEKLY_GROWTH = 0.02


def forecast_load(sessions: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return forecast, actual and baseline (last week's) counts per target and day, starting at ``cutoff``."""
    if horizon_days < 1:
        raise ValueError(
            f"The forecast must cover at least one day, not {horizon_days}."
        )
    daily_counts = _daily_counts(sessions, cutoff, horizon_days)
    global_factors, daily_growth = _fit_global_seasonality_and_trend(daily_counts)
    multiplier = F.col("factor") * F.pow(F.lit(daily_growth), "offset")
    weight = _decay_weight(LEVEL_HALF_LIFE_DAYS, "offset")
    target_window = Window.partitionBy(*TARGET_KEYS)
    level = ratio(
        F.sum(weight * F.col("count")).over(target_window),
        F.sum(weight * multiplier).over(target_window),
    )
    last_week_count = F.expr(
        f"max(if(offset BETWEEN {-DAYS_PER_WEEK} AND -1, count, 0))"
    )
    return (
        _with_weekday_factor(daily_counts, global_factors)
        .withColumn(
            "baseline_count",
            last_week_count.over(Window.partitionBy(*TARGET_KEYS, "weekday")),
        )
        .withColumn("forecast_count", F.coalesce(level * multiplier, F.lit(0.0)))
        .where("offset >= 0")
        .select(
            "target_type",
            "target_id",
            F.date_add(F.lit(cutoff), "offset").alias("day"),
            F.col("count").alias("actual_count"),
            "baseline_count",
            "forecast_count",
        )
    )


def _daily_counts(sessions: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return zero-filled daily counts from ``first_offset`` to the horizon, per target scraped before the cutoff."""
    counts = materialize(
        with_references(sessions)
        .select(
            *TARGET_KEYS,
            "id",
            F.datediff(day_of("created_at"), F.lit(cutoff)).alias("offset"),
        )
        .where(f"target_id IS NOT NULL AND offset < {horizon_days}")
        .distinct()
        .groupBy(*TARGET_KEYS, "offset")
        .count()
    )
    return (
        counts.where("offset < 0")
        .groupBy(*TARGET_KEYS)
        .agg(F.min("offset").alias("first_offset"))
        .withColumn(
            "offset", F.expr(f"explode(sequence(first_offset, {horizon_days - 1}))")
        )
        .join(counts, [*TARGET_KEYS, "offset"], "left")
        .fillna(0, "count")
        .withColumn("weekday", F.pmod("offset", F.lit(DAYS_PER_WEEK)))
    )


def _fit_global_seasonality_and_trend(
    daily_counts: DataFrame,
) -> tuple[list[float], float]:
    """Fit seven positive weekday factors with a mean of one, and the daily growth factor, across all targets.

    Only complete weeks are used. Weeks with no sessions are treated as gaps in the exports and excluded.
    """
    totals = dict(
        daily_counts.where("offset < 0").groupBy("offset").sum("count").collect()
    )
    week_offsets = np.arange(-(len(totals) // DAYS_PER_WEEK), 0)
    counts = np.array(
        [totals[offset] for offset in range(-DAYS_PER_WEEK * len(week_offsets), 0)]
    ).reshape(-1, DAYS_PER_WEEK)
    week_offsets, counts = week_offsets[counts.any(axis=1)], counts[counts.any(axis=1)]
    decay_weights = 2.0 ** (
        (week_offsets - week_offsets[-1:]) * DAYS_PER_WEEK / PATTERN_HALF_LIFE_DAYS
    )
    weekday_totals = 1 + decay_weights @ counts
    weekly_totals = counts.sum(axis=1)
    weekly_growth = _fit_damped_slope(
        week_offsets, np.log(weekly_totals), decay_weights * weekly_totals
    )
    return (weekday_totals / weekday_totals.mean()).tolist(), float(
        np.exp(weekly_growth / DAYS_PER_WEEK)
    )


def _fit_damped_slope(
    times: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> float:
    """Return the weighted least-squares slope shrunk by residual variance, or 0 if effective sample size <= 2."""
    effective_n = weights.sum() ** 2 / (weights**2).sum() if len(weights) else 0
    if effective_n <= 2:
        return 0.0
    (time_variance, covariance), (_, value_variance) = np.cov(
        times, values, aweights=weights, bias=True
    )
    scaled_residual_variance = max(
        value_variance - covariance**2 / time_variance, 0
    ) / (effective_n - 2)
    return covariance / (
        time_variance + scaled_residual_variance / TYPICAL_WEEKLY_GROWTH**2
    )


def _with_weekday_factor(
    daily_counts: DataFrame, global_factors: list[float]
) -> DataFrame:
    """Add ``factor``: the target's weekday factor, shrunk toward the global one according to its noise.

    A low-volume target's weekday pattern is mostly noise, whereas a continuously monitored target
    deviates from the global pattern consistently every week.
    """
    target_window = Window.partitionBy(*TARGET_KEYS)
    week_window = Window.partitionBy(*TARGET_KEYS, F.expr("offset - weekday"))
    weekday_window = Window.partitionBy(*TARGET_KEYS, "weekday")
    weight = _decay_weight(PATTERN_HALF_LIFE_DAYS, "offset - weekday")

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return ratio(F.sum(weight * value).over(window), F.sum(weight).over(window))

    count, residual, bias = map(F.col, ("count", "residual", "bias"))
    global_factor = F.get(F.lit(global_factors), F.col("weekday"))
    effective_n = ratio(
        F.sum(weight).over(weekday_window), weighted_mean(weight, weekday_window)
    )
    noise_share = ratio(
        F.sum("noise").over(target_window), F.sum(bias**2).over(target_window)
    )
    target_adjustment = F.greatest(1 - noise_share, F.lit(0)) * ratio(
        bias, weighted_mean(count, target_window)
    )
    return (
        daily_counts.withColumn(
            "residual", count - global_factor * F.avg(count).over(week_window)
        )
        .withColumn("bias", weighted_mean(residual, weekday_window))
        .withColumn(
            "noise",
            ratio(
                weighted_mean((residual - bias) ** 2, weekday_window),
                F.round(effective_n - 1, 6),
            ),
        )
        .withColumn(
            "factor",
            F.greatest(
                global_factor + F.coalesce(target_adjustment, F.lit(0)), F.lit(0)
            ),
        )
    )


def _decay_weight(half_life_days: int, offset_expr: str) -> Column:
    """Return the exponential decay weight of a day, or null outside ``first_offset`` to -1."""
    return F.expr(
        f"if({offset_expr} BETWEEN first_offset AND -1, pow(2, ({offset_expr}) / {half_life_days}), NULL)"
    )
