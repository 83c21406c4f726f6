"""Batch range minimum queries that avoid joining each range to every value it contains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.shuffles import repartition_by_row_count

# Values are pre-aggregated in chunks of this many positions, so no task receives all of a large block.
CHUNK_SIZE = 4096


def range_min(ranges: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``least`` to each distinct range: the minimum ``value`` for its key from ``low`` to ``high``.

    ``values`` has an integer ``position``. Bounds are inclusive and must be at least 1. The result
    is null for a range that is empty or has a null bound.

    Values are aggregated over aligned blocks of 1, 2, 4, ... positions. A range is covered by the first
    and last block of each size inside it, so the join grows logarithmically with range length.
    Every sort is partitioned by row count. Counting reads both inputs, so materialize expensive ones.
    """
    first_block = "shiftright(low - 1, _level) + 1"
    last_block = "shiftright(high + 1, _level) - 1"
    range_blocks = ranges.withColumn(
        "_level",
        F.expr(
            f"explode_outer(if(low <= high, {_levels_sql('high - low + 1')}, NULL))"
        ),
    ).withColumn(
        "_block",
        F.expr(
            f"explode_outer(if({first_block} <= {last_block}, array({first_block}, {last_block}), NULL))"
        ),
    )
    row_count = range_blocks.select().union(_explode_to_blocks(values).select()).count()

    block_keys = (*keys, "_level", "_block")
    chunks = repartition_by_row_count(
        values.withColumn("_chunk", F.expr(f"position DIV {CHUNK_SIZE}")),
        row_count,
        *keys,
        "_chunk",
    )
    partial_mins = _min_by_keys(_explode_to_blocks(chunks), (*block_keys, "_chunk"))
    block_mins = _min_by_keys(
        repartition_by_row_count(partial_mins, row_count, *block_keys), block_keys
    )
    joined = repartition_by_row_count(range_blocks, row_count, *block_keys).join(
        block_mins, list(block_keys), "left"
    )
    return _min_by_keys(
        repartition_by_row_count(joined, row_count, *ranges.columns), ranges.columns
    )


def _explode_to_blocks(values: DataFrame) -> DataFrame:
    """Emit each value once per block that contains it, as a candidate for that block's ``least``."""
    with_levels = values.withColumn(
        "_level", F.expr(f"explode({_levels_sql('position')})")
    )
    return with_levels.withColumns(
        {"_block": F.expr("shiftright(position, _level)"), "least": F.col("value")}
    )


def _min_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("least").alias("least"))


def _levels_sql(upper_bound: str) -> str:
    """Return SQL for the exponents of the powers of two up to ``upper_bound``."""
    return f"sequence(0, length(bin({upper_bound})) - 1)"
