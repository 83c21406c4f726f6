"""Explicit repartitioning for the few cases where Spark's default partitioning does not scale."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.settings import TASK_ROWS


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of a fan-out.

    Otherwise Spark would coalesce the partitions based on their small size before the fan-out.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def repartition_by_row_count(
    rows: DataFrame, row_count: float, *keys: str, largest_key: int = 0
) -> DataFrame:
    """Repartition for an estimated ``row_count``, so that more rows produce more tasks rather than larger ones.

    Spark sizes partitions by compressed bytes, but sorting or hashing them takes many times as
    much memory. If the rows fit in one task per core, Spark chooses the partition count.

    A skewed task that starts late and runs for several waves leaves all other cores idle. ``largest_key`` is
    the ``hash`` of the largest key; a few partitions are added if that moves its task into the first wave.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / TASK_ROWS.of(spark) / cores)
    if waves <= 1:
        return rows.repartition(*keys)
    partition_counts = range(waves * cores, 2 * waves * cores)
    return rows.repartition(
        min(partition_counts, key=lambda count: largest_key % count // cores), *keys
    )


def repartition_for_reuse(
    rows: DataFrame, *keys: str, row_count: float = 0
) -> DataFrame:
    """Repartition rows shared by several branches of a plan, so that they are computed only once.

    Spark reuses an exchange only if it is identical in every branch, which per-branch predicate
    pushdown and column pruning would prevent. An observation that reads all columns blocks
    both optimizations. For ``row_count``, see ``repartition_by_row_count``.
    """
    all_columns_metric = F.call_function("count", *rows.columns)
    return repartition_by_row_count(rows, row_count, *keys).observe(
        f"shuffle_{uuid4().hex}", all_columns_metric
    )
