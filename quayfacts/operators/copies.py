"""Utilities for detecting and deduplicating rows that were exported more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.id_sets import find_duplicate_candidates
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize


def with_dedup_weights(
    df: DataFrame,
    dedup_keys: Sequence[str],
    may_have_duplicates: bool = True,
    id_column: str | None = None,
) -> DataFrame:
    """Add a ``weight`` column that sums to 1 for each distinct value of ``dedup_keys``.

    Every row gets weight 1, and duplicates are offset by a correction row with a negative weight and
    null non-key columns. Counting after ``distinct`` gives the same result, but spreads each group
    across all partitions and so needs a second shuffle. Here rows stay in file order, where adjacent
    rows share groups and are aggregated map-side. This costs a second scan, which is worthwhile when
    the number of groups grows with the data.

    Set ``may_have_duplicates`` to false if the rows are already distinct. If ``dedup_keys`` includes a
    numeric ``id_column``, only rows whose id is a duplicate candidate are shuffled to find duplicates.
    """
    weighted = df.withColumn("weight", F.lit(1))
    if not may_have_duplicates:
        return weighted
    candidates = (
        build_duplicate_id_filter(df, id_column, stored=False).inside(df)
        if id_column
        else df
    )
    corrections = (
        candidates.groupBy(*dedup_keys)
        .agg((1 - F.count("*")).alias("weight"))
        .where("weight < 0")
    )
    return union_all(weighted, corrections)


def build_duplicate_id_filter(
    df: DataFrame, id_column: str, stored: bool = True
) -> KeyFilter:
    """Build a Bloom filter of possibly duplicated numeric ids. Rows ``outside`` it have unique ids."""
    return KeyFilter.of(find_duplicate_candidates(df, id_column), [id_column], stored)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().where("count > 1").select(*keys)


def drop_sparse_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct()`` when few ``keys`` repeat. Non-candidate rows skip the shuffle and keep their order."""
    duplicate_filter = KeyFilter.of(find_duplicate_keys(df, keys), keys)
    return duplicate_filter.outside(df).union(
        materialize(duplicate_filter.inside(df).distinct())
    )


def cap_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each row, using an aggregation that combines map-side."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return replicate_rows(row_counts, F.least("_copies", F.lit(max_copies))).drop(
        "_copies"
    )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``row`` whose count differs between the inputs, with ``surplus`` as left minus right."""
    signed = left.selectExpr("struct(*) AS row", "1 AS sign").union(
        right.selectExpr("struct(*)", "-1")
    )
    return (
        signed.groupBy("row").agg(F.sum("sign").alias("surplus")).where("surplus != 0")
    )


def replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, dropping rows where ``count`` is not positive."""
    return (
        df.where(count > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), count)))
        .drop("_copy")
    )
