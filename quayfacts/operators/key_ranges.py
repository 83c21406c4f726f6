"""Range predicates that let a scan skip stored rows irrelevant to a small batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More ranges improve data skipping, but every scanned row is evaluated against all of them.
MAX_RANGES = 32


def build_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of an integer column in ``df``, with few false positives.

    The predicate is a few simple ranges, which Parquet can evaluate against file and page statistics. Ids
    increase over time, so most ids in a batch are recent, and long-lived ones get their own ranges.
    """
    values = df.select(F.col(column).alias("value")).persist()
    try:
        low, high = values.selectExpr(
            "double(min(value))", "double(max(value))"
        ).first()
        bucket = F.floor(
            F.try_divide(F.col("value") - F.lit(low), F.lit(high) - F.lit(low))
            * (MAX_RANGES - 1)
        )
        bucket_bounds = (
            values.groupBy(bucket, F.isnull("value"))
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
    finally:
        values.unpersist()
    predicates = [
        (
            f"`{column}` IS NULL"
            if lower is None
            else f"(`{column}` >= {lower}L AND `{column}` <= {upper}L)"
        )
        for *_, lower, upper in bucket_bounds
    ]
    return F.expr(" OR ".join(predicates) or "false")
