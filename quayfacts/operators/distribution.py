"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.measures import sum_before, sum_per_key
from quayfacts.operators.timeline import Timeline
from quayfacts.scratch import materialize


def describe_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the count, mean, maximum and exact percentiles of the non-null values for each key.

    Output columns are named ``<value>_count``, ``<value>_mean``, ``<value>_max``, ``<value>_p50``
    and so on. Percentiles use linear interpolation. ``extra_aggs`` are additional counts or sums over
    ``rows``, computed in the same pass.

    Spark's built-in ``percentile`` holds all values of a group in one task's memory. This function
    instead computes a cumulative histogram of the values using a ``Timeline``.
    """
    histogram = materialize(
        rows.groupBy(*keys, value).agg(
            F.count(value).alias("_weight"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )
    ranked = Timeline.of(histogram, keys, [value]).scan(
        _below=sum_before("_weight"), _total=sum_per_key("_weight")
    )
    return ranked.rows.groupBy(*keys).agg(
        F.expr(f"sum(_weight) AS {value}_count"),
        F.expr(
            f"try_divide(sum(double(`{value}`) * _weight), sum(_weight)) AS {value}_mean"
        ),
        *(_percentile(value, percent) for percent in percentiles),
        F.max(value).alias(f"{value}_max"),
        *(F.sum(name).alias(name) for name in extra_aggs),
    )


def _percentile(value: str, percent: int) -> Column:
    rank = f"{percent / 100}D * (_total - 1)"
    lower = f"double(max(if(_below <= floor({rank}), `{value}`, NULL)))"
    upper = f"double(max(if(_below <= ceil({rank}), `{value}`, NULL)))"
    fraction = f"max({rank} - floor({rank}))"
    return F.expr(f"{lower} + ({upper} - {lower}) * {fraction} AS {value}_p{percent}")
