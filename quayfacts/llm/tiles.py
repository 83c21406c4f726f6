"""Partition pairwise comparisons within groups into tiles, so that no group has to fit in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.joins import join_groups
from quayfacts.scratch import materialize

# The tile count is quadratic in group size. Above this many probe blocks, a more selective filter is cheaper.
HOT_GROUP_BLOCKS = 4


def split_hot_groups(
    members: DataFrame, key: str, block_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split members into groups small enough for ``assign_tiles`` and hot groups (``None`` if there are none)."""
    probe_weights = (
        members.where("probes").groupBy(key).agg(F.sum("weight").alias("weight"))
    )
    hot_groups = materialize(
        probe_weights.where(F.col("weight") > HOT_GROUP_BLOCKS * block_weight).select(
            key
        )
    )
    if hot_groups.isEmpty():
        return members, None
    return join_groups(members, hot_groups, [key], "left_anti"), join_groups(
        members, hot_groups, [key], "left_semi"
    )


def assign_tiles(members: DataFrame, key: str, block_weight: int) -> DataFrame:
    """Add a ``tile`` column so that each probe/indexed pair in a group shares exactly one tile.

    ``members`` must have a ``weight`` column and the flags ``probes`` and ``indexed``. Each side of a
    group is hash-partitioned into blocks of about ``block_weight``, and a tile is a pair of blocks.
    A member is replicated to each of its tiles, with its flags set for that tile. Most groups fit in
    a single tile. Groups with nothing to compare are dropped.
    """
    block_counts = {
        f"{side}_blocks": F.ceil(
            F.sum(F.when(F.col(side), F.col("weight"))) / block_weight
        )
        for side in ("probes", "indexed")
    }
    grids = (
        members.groupBy(key)
        .agg(
            F.count("*").alias("n_members"),
            *(count.alias(name) for name, count in block_counts.items()),
        )
        .where("n_members > 1 AND probes_blocks > 0 AND indexed_blocks > 0")
    )
    height = F.col("probes_blocks")
    width = F.col("indexed_blocks")
    member_hash = F.xxhash64(*members.columns)
    row = F.pmod(member_hash, height)
    column = F.pmod(member_hash, width)
    row_tiles = F.when(
        F.col("probes"), F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    column_tiles = F.when(
        F.col("indexed"), F.sequence(column, height * width - 1, width)
    ).otherwise(F.array())
    tile = F.col("tile")
    return (
        join_groups(members, grids, [key])
        .withColumn("tile", F.explode(F.array_union(row_tiles, column_tiles)))
        .withColumns(
            {
                "probes": F.col("probes") & (F.floor(tile / width) == row),
                "indexed": F.col("indexed") & (tile % width == column),
            }
        )
        .select(*members.columns, "tile")
        .drop("weight")
    )
