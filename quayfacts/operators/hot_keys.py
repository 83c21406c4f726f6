"""Detect hot keys that are too large for one task and range-partition them into ordered slices.

Slice boundaries come from a sample, as in ``repartitionByRange``. They affect only how work is
distributed: results are the same for any boundaries, and every row is processed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.joins import join_groups
from quayfacts.operators.unions import union_all
from quayfacts.settings import HOT_KEY_MAX_ROWS, HOT_KEY_MIN_ROWS

# Past this limit, slices get larger instead of more numerous. For any input size, this bounds the
# sorted sample (about two million rows) and the broadcast data (about one small row per slice).
MAX_SLICES = 2**18
SLICES_PER_SHARE = 4
SAMPLES_PER_SLICE = 8
SAMPLES_PER_SHARE = SLICES_PER_SHARE * SAMPLES_PER_SLICE

# The boundary sample is drawn from the sizing sample, so their seeds must be unrelated.
SIZING_SEED = 1
CUTTING_SEED = 1_000_000_007

HOT_KEY = "_hot_key"
SLICE = "_slice"


@dataclass(frozen=True)
class Sampled:
    """A DataFrame paired with a sample that is cheaper to compute than calling ``sample_rows`` on it.

    Row-wise transformations are applied to both, through methods that mirror the DataFrame API.
    """

    rows: DataFrame
    sample: DataFrame

    @classmethod
    def of(cls, rows: "Rows") -> "Sampled":
        """Pair ``rows`` with a new sample, or return it unchanged if it already has one."""
        return rows if isinstance(rows, cls) else cls(rows, sample_rows(rows))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sampled":
        """Apply ``func`` to both the rows and the sample."""
        return Sampled(func(self.rows), func(self.sample))

    def where(self, condition: Column) -> "Sampled":
        """Filter both the rows and the sample."""
        return self.transform(lambda df: df.where(condition))

    def plus(self, other: "Rows") -> "Sampled":
        """Union with ``other`` by column name."""
        other = Sampled.of(other)
        return Sampled(
            union_all(self.rows, other.rows), union_all(self.sample, other.sample)
        )


# Input types accepted by a timeline.
Rows = DataFrame | Sampled


@dataclass(frozen=True)
class HotKeys:
    """Slice boundaries for each hot key. ``has_piles`` is true if rows tied on the sort order fill a slice."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int
    has_piles: bool

    def assign_slices(self, df: DataFrame) -> DataFrame:
        """Add ``HOT_KEY`` (null for non-hot keys) and ``SLICE``, which increases with the sort order."""
        df = join_groups(df, F.broadcast(self.cuts), self.keys, "left")
        df = df.withColumns({"_position": F.struct(*self.order), SLICE: F.lit(0)})
        # Binary search for the number of boundaries before the row, using one projection per bit.
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            is_past_boundary = f"get(_cuts, {SLICE} + {step - 1}) < _position"
            df = df.withColumn(
                SLICE, F.expr(f"{SLICE} + if({is_past_boundary}, {step}, 0)")
            )
        return df.drop("_cuts", "_position")


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Prefer sampling before an expensive join rather than after."""
    return df.sample(_sampling_rate(df), SIZING_SEED)


def find_hot_keys(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> HotKeys | None:
    """Detect hot keys in one scan of the key and order columns of a sample from ``sample_rows``."""
    return profile_key_skew(sample, keys, order)[-1]


def profile_key_skew(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_key_rows: float = math.inf,
) -> tuple[float, int, HotKeys | None]:
    """Return the estimated row count, the largest key's ``hash`` and the ``find_hot_keys`` result from one scan.

    ``max_key_rows`` overrides ``HOT_KEY_MAX_ROWS`` if it is lower.
    """
    sample = sample.select(*keys, *order).persist()
    try:
        total, largest_key_hash, limit = _estimate_sizes(
            sample, keys, _sampling_rate(sample), max_key_rows
        )
        return (
            total,
            largest_key_hash,
            _compute_slice_boundaries(sample, keys, order, limit) if limit else None,
        )
    finally:
        sample.unpersist()


def _sampling_rate(df: DataFrame) -> float:
    return min(1.0, SAMPLES_PER_SHARE / HOT_KEY_MIN_ROWS.of(df.sparkSession))


def _estimate_sizes(
    sample: DataFrame, keys: Sequence[str], fraction: float, max_key_rows: float
) -> tuple[float, int, float | None]:
    """Estimate the row count, the largest key's hash and the sampled-row limit per key (``None`` unless exceeded)."""
    spark = sample.sparkSession
    key_counts = sample.rollup(F.xxhash64(*keys)).agg(
        F.count("*").alias("count"),
        F.max(F.hash(*keys)).alias("hash"),
        F.grouping_id().alias("is_total"),
    )
    top_counts = key_counts.orderBy(F.desc("is_total"), F.desc("count")).take(2)
    if len(top_counts) < 2:
        return 0, 0, None
    total, largest_key_rows = (row["count"] / fraction for row in top_counts)
    rows_per_core = min(
        total / spark.sparkContext.defaultParallelism,
        HOT_KEY_MAX_ROWS.of(spark),
        max_key_rows,
    )
    limit = max(
        rows_per_core, HOT_KEY_MIN_ROWS.of(spark), total * SLICES_PER_SHARE / MAX_SLICES
    )
    return (
        total,
        top_counts[1]["hash"],
        limit * fraction if largest_key_rows > limit else None,
    )


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str], limit: float
) -> HotKeys | None:
    """Downsample to a few rows per slice and pick evenly spaced boundaries for each hot key."""
    fraction = min(1.0, SAMPLES_PER_SHARE / limit)
    stride = max(1, round(limit * fraction / SLICES_PER_SHARE))
    boundaries = (
        sample.sample(fraction, CUTTING_SEED)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_sample"))
        .where(f"size(_sample) > {SLICES_PER_SHARE * stride}")
        .select(
            *keys,
            F.monotonically_increasing_id().alias(HOT_KEY),
            F.expr(f"filter(_sample, (cut, i) -> (i + 1) % {stride} = 0) AS _cuts"),
        )
        .selectExpr(
            "*",
            "size(_cuts) AS _cut_count",
            "size(filter(_cuts, (cut, i) -> cut <=> get(_cuts, i - 1))) > 0 AS _has_piles",
        )
    )
    # Collect the boundaries to the driver so that retried tasks assign the same slices.
    collected = boundaries.toArrow()
    if not collected.num_rows:
        return None
    fixed_boundaries = sample.sparkSession.createDataFrame(
        collected, boundaries.schema
    ).drop("_cut_count", "_has_piles")
    max_boundaries = max(collected["_cut_count"].to_pylist())
    return HotKeys(
        keys,
        order,
        fixed_boundaries,
        max_boundaries,
        any(collected["_has_piles"].to_pylist()),
    )
