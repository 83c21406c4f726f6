"""Expand shipments to their member transactions through the bridge table."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.copies import cap_duplicates
from quayfacts.operators.joins import join_groups, null_safe_semi_join, salted_join
from quayfacts.operators.unions import union_all
from quayfacts.settings import LARGE_SHIPMENT_ROWS

# transaction_id takes precedence: a row is shipment-level only if it has no transaction.
IS_SHIPMENT_LEVEL = "transaction_id IS NULL AND shipment_id IS NOT NULL"

# Maximum number of shipments to salt. Any shipment beyond this limit accounts for under 0.1% of
# the bridge table and uses the regular join.
MAX_LARGE_SHIPMENTS = 1_000


def select_memberships(bridge: DataFrame) -> DataFrame:
    """Select ``shipment_id`` and ``transaction_id`` from the bridge table, keeping duplicates."""
    return bridge.selectExpr("shipment_id", "containertransaction_id AS transaction_id")


def expand_shipments(
    df: DataFrame, bridge: DataFrame, only: DataFrame | None = None, piles: bool = True
) -> DataFrame:
    """Fan out each shipment-level row to one row per matching bridge row.

    ``shipment_id`` is replaced by ``derived_from_shipment``, which is null on transaction-level
    rows. A shipment without members keeps one row with a null ``transaction_id``. If ``only`` is
    given, the inputs are filtered to its ``transaction_id`` values before the fan-out.
    ``piles=False`` applies ``cap_bridge_duplicates`` to the bridge table first.

    Only shipment-level rows are joined. The others would all have a null join key and be
    needlessly shuffled to a single task.
    """
    transaction_rows = df.where(f"NOT ({IS_SHIPMENT_LEVEL})").drop("shipment_id")
    shipment_rows = df.where(IS_SHIPMENT_LEVEL).drop("transaction_id")
    members = select_memberships(bridge if piles else cap_bridge_duplicates(bridge))
    if only is not None:
        transaction_rows, members = (
            null_safe_semi_join(table, only, ["transaction_id"])
            for table in (transaction_rows, members)
        )
    expanded = _join_members(
        shipment_rows,
        members,
        _get_large_shipment_ids(bridge),
        "left" if only is None else "inner",
    )
    return union_all(
        transaction_rows,
        expanded.withColumnRenamed("shipment_id", "derived_from_shipment"),
    )


def expand_sample(sample: DataFrame, bridge: DataFrame) -> DataFrame:
    """Expand a sample like ``expand_shipments``, in one pass since it is small enough to join in full.

    The sample only affects partitioning, so bridge duplicates are capped only if there are large
    shipments, which may contain heavily duplicated rows.
    """
    if _get_large_shipment_ids(bridge):
        bridge = cap_bridge_duplicates(bridge)
    members = bridge.selectExpr(
        "shipment_id AS derived_from_shipment", "containertransaction_id AS member"
    )
    return (
        sample.withColumn(
            "derived_from_shipment",
            F.expr(f"if({IS_SHIPMENT_LEVEL}, shipment_id, NULL)"),
        )
        .join(members, "derived_from_shipment", "left")
        .withColumn("transaction_id", F.coalesce("transaction_id", "member"))
        .drop("shipment_id", "member")
    )


def cap_bridge_duplicates(bridge: DataFrame) -> DataFrame:
    """Keep at most two copies of each bridge row, for rules that further copies cannot affect.

    Without the cap, a pair exported a million times would fan out its shipment's rows a million times.
    """
    return cap_duplicates(bridge, 2)


def with_member_count(df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add ``member_count``: the number of distinct members for shipment-level rows, otherwise null."""
    member_counts = (
        bridge.distinct().groupBy("shipment_id").agg(F.count("*").alias("member_count"))
    )
    shipment_rows = join_groups(
        df.where(IS_SHIPMENT_LEVEL), member_counts, ["shipment_id"], "left"
    )
    return union_all(
        df.where(f"NOT ({IS_SHIPMENT_LEVEL})"), shipment_rows.fillna(0, "member_count")
    )


def _join_members(
    df: DataFrame, members: DataFrame, large_shipment_ids: tuple[int, ...], how: str
) -> DataFrame:
    """Join rows to their shipment's members, using a salted join for large shipments.

    Spark can split a hot shipment key in ``df``, but not a shipment with many members.
    """
    if not large_shipment_ids:
        return df.join(members, "shipment_id", how)
    is_large = F.col("shipment_id").isin(*large_shipment_ids)
    unsalted = df.where(~is_large).join(members.where(~is_large), "shipment_id", how)
    max_salts = LARGE_SHIPMENT_ROWS.of(df.sparkSession)
    salted = salted_join(
        df.where(is_large), members.where(is_large), "shipment_id", max_salts
    )
    return unsalted.unionByName(salted)


@lru_cache(maxsize=16)
def _get_large_shipment_ids(bridge: DataFrame) -> tuple[int, ...]:
    """Return the ids of the largest shipments, cached so that repeated expansions compute them once."""
    row_counts = bridge.groupBy("shipment_id").count()
    large_shipments = row_counts.where(
        F.col("count") > LARGE_SHIPMENT_ROWS.of(bridge.sparkSession)
    )
    return tuple(
        row.shipment_id
        for row in large_shipments.orderBy(F.desc("count")).take(MAX_LARGE_SHIPMENTS)
    )
