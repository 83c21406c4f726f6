"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.operators.joins import join_groups

NUM_SALT_BUCKETS = 256


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_column``.

    Spark pushes a small row-number limit into each task before the shuffle, so no group is ever
    shuffled in full. Above the threshold for that optimization, a salted first pass has the same effect.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALT_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order, k, rank_column)
    return _rank_and_limit(df, keys, order, k, rank_column)


def with_group_size(
    top_df: DataFrame, source_df: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Add the per-key row count of ``source_df`` to ``top_df`` as ``size_column``."""
    return join_groups(
        top_df, source_df.groupBy(*keys).agg(F.count("*").alias(size_column)), keys
    )


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= k
    )
