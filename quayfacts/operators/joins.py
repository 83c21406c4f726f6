"""Skew-tolerant joins in which no key has to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.shuffles import get_shuffle_partitions, repartition_for_fanout

# Use several salts per partition so that hash partitioning is roughly balanced.
SALTS_PER_PARTITION = 16


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, using null-safe equality to match ``groupBy`` semantics.

    Spark splits a skewed join only when both sides come directly from a shuffle, which is not the case
    for an aggregate on the join keys. Null-safe keys are hashed differently, so ``groups`` is
    reshuffled and a hot key in ``df`` can be split.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(groups.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, using null-safe equality."""
    return join_groups(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``, using null-safe equality."""
    return join_groups(left, right.select(*keys).distinct(), keys, "left_anti")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, max_salts: int
) -> DataFrame:
    """Inner join with salting, spreading keys that are heavily skewed in ``right`` across all tasks.

    Each right row gets one salt, and each left row is replicated for every salt. The salt is a hash of
    the row's values and partition id, which also spreads duplicates and is stable across task retries.
    """
    num_salts = min(max_salts, SALTS_PER_PARTITION * get_shuffle_partitions(left))
    salt = F.pmod(F.hash(*right.columns, F.spark_partition_id()), F.lit(num_salts))
    replicated = left.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    joined = repartition_for_fanout(replicated, key, "_salt").join(
        right.withColumn("_salt", salt), [key, "_salt"]
    )
    return joined.drop("_salt")
