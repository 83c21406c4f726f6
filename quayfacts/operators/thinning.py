"""History throttling that enforces a minimum interval (the pause) between retained rows.

Whether a row is retained depends on all earlier rows. Short histories are scanned sequentially. Long ones
are split into time blocks, which are scanned in parallel once each block's entry point is known.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.functions import time_literal
from quayfacts.operators.chains import find_reachable_nodes
from quayfacts.operators.joins import join_groups
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.measures import first_after
from quayfacts.operators.shuffles import repartition_by_row_count
from quayfacts.operators.timeline import Timeline
from quayfacts.scratch import materialize
from quayfacts.settings import HOT_KEY_MIN_ROWS

SHORT_HISTORY_ROWS = 1_000

# Block length as a multiple of the longest pause. Candidate entry points are limited to a block's first pause.
PAUSES_PER_BLOCK = 16

_MICROS_PER_HOUR = 3_600_000_000


def throttle_history(
    history: DataFrame, keys: Sequence[str], pause_hours: Sequence[int]
) -> DataFrame:
    """Return the keys, ``created_at`` and ``id`` of rows retained for any pause, with a ``kept_<pause>`` flag per pause.

    Ordered by time and id, a row is retained unless it occurs less than the pause after the last
    retained row. Keys must not be null. ``history`` is read several times.
    """
    epoch_seconds = (F.col("created_at") - time_literal(date(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )
    df = history.where("created_at IS NOT NULL").select(*keys, "created_at", "id")
    node = F.struct(
        (epoch_seconds * 1_000_000).cast("bigint").alias("micros"), "id", "created_at"
    )
    nodes = F.sort_array(F.collect_list(node)).alias("nodes")
    threshold = min(SHORT_HISTORY_ROWS, HOT_KEY_MIN_ROWS.of(df.sparkSession))
    row_count = df.count()
    large_keys = KeyFilter.of(
        df.groupBy(*keys).count().where(F.col("count") > threshold), keys
    )

    short_histories = (
        repartition_by_row_count(large_keys.outside(df), row_count, *keys)
        .groupBy(*keys)
        .agg(nodes)
    )
    initial_entries = {
        f"entry_{pause}": F.expr("nodes[0].micros") for pause in pause_hours
    }
    throttled = _throttle_blocks(
        short_histories.withColumns(initial_entries), keys, pause_hours
    )
    blocks = materialize(
        large_keys.inside(df)
        .groupBy(*keys, "created_at")
        .agg(F.min("id").alias("id"))
        .withColumn(
            "block",
            F.floor(
                epoch_seconds.cast("bigint")
                / (3600 * PAUSES_PER_BLOCK * max(pause_hours))
            ),
        )
        .transform(repartition_by_row_count, row_count, *keys, "block")
        .groupBy(*keys, "block")
        .agg(nodes)
    )
    if blocks.isEmpty():
        return throttled
    blocks_with_entries = join_groups(
        blocks, _resolve_block_entries(blocks, keys, pause_hours), [*keys, "block"]
    )
    return throttled.union(_throttle_blocks(blocks_with_entries, keys, pause_hours))


def _throttle_blocks(
    blocks: DataFrame, keys: Sequence[str], pause_hours: Sequence[int]
) -> DataFrame:
    """Return each block's retained rows, starting at time ``entry_<pause>``. Vectorized across a batch's blocks."""
    pause_micros = {pause: pause * _MICROS_PER_HOUR for pause in pause_hours}
    flags = [f"kept_{pause}" for pause in pause_hours]

    def throttle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            micros, *node_fields = batch["nodes"].flatten().flatten()
            times = micros.to_numpy()
            block_sizes = batch["nodes"].value_lengths().to_numpy()
            block_indices, block_ends = np.repeat(
                np.arange(len(batch)), block_sizes
            ), np.cumsum(block_sizes)
            block_starts = block_ends - block_sizes
            keep_masks = np.zeros((len(pause_micros), len(times)), bool)
            for keep_mask, (pause, duration) in zip(keep_masks, pause_micros.items()):
                # Clipping gaps to [0, pause] makes times monotonic across blocks, so one search covers them all.
                monotonic_times = np.cumsum(
                    np.diff(times, prepend=times[:1]).clip(0, duration)
                )
                entry_times = (
                    batch[f"entry_{pause}"].fill_null(np.iinfo(np.int64).max).to_numpy()
                )
                cursors = block_starts + np.add.reduceat(
                    times < entry_times[block_indices], block_starts, dtype=np.int64
                )
                ends = block_ends
                while (in_bounds := cursors < ends).any():
                    cursors = cursors[in_bounds]
                    ends = ends[in_bounds]
                    keep_mask[cursors] = True
                    cursors = np.searchsorted(
                        monotonic_times, monotonic_times[cursors] + duration
                    )
            selected = np.flatnonzero(keep_masks.any(axis=0))
            columns = [
                *(batch[key].take(block_indices[selected]) for key in keys),
                *(field.take(selected) for field in node_fields),
            ]
            yield pa.record_batch(
                [*columns, *keep_masks[:, selected]],
                names=[*keys, "id", "created_at", *flags],
            )

    schema_df = blocks.selectExpr(
        *keys, "inline_outer(nodes)", *(f"boolean(NULL) AS {flag}" for flag in flags)
    )
    return blocks.mapInArrow(throttle_batches, schema_df.drop("micros").schema)


def _resolve_block_entries(
    blocks: DataFrame, keys: Sequence[str], pause_hours: Sequence[int]
) -> DataFrame:
    """Return the time of the first retained row in each block, for each pause.

    An entry point determines when its block's last pause ends, and therefore the next entry point.
    The actual entry points are those reachable from the key's first row.
    """
    chain_keys = (*keys, "pause_hours")
    transitions = materialize(_compute_block_transitions(blocks, keys, pause_hours))
    transitions = transitions.withColumn("node", F.struct("block", "entry"))
    endpoints = transitions.selectExpr(
        *chain_keys,
        "node",
        "stack(2, entry, true, free_at, false) AS (micros, is_entry)",
    )
    timeline = Timeline.of(endpoints, chain_keys, ("micros", "is_entry", "node"))
    edges = timeline.scan(next=first_after("node").among(F.col("is_entry"))).rows
    start_nodes = transitions.groupBy(*chain_keys).agg(F.min("node").alias("node"))
    reachable_nodes = find_reachable_nodes(
        start_nodes, edges.where("NOT is_entry AND next IS NOT NULL"), chain_keys
    )
    entry_exprs = (
        F.expr(f"min(if(pause_hours = {pause}, node.entry, NULL)) AS entry_{pause}")
        for pause in pause_hours
    )
    return materialize(reachable_nodes.groupBy(*keys, "node.block").agg(*entry_exprs))


def _compute_block_transitions(
    blocks: DataFrame, keys: Sequence[str], pause_hours: Sequence[int]
) -> DataFrame:
    """Map each candidate ``entry`` of a block to ``free_at``, the time at which the block's last pause would end."""
    pause_micros = {pause: pause * _MICROS_PER_HOUR for pause in pause_hours}
    block_keys = [*keys, "block"]

    def compute_transitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            times = block["times"].flatten().to_numpy()
            previous_time = block["before"][0].as_py()
            for pause, duration in pause_micros.items():
                entry_times = times[
                    : (
                        1
                        if previous_time is None
                        else np.searchsorted(times, previous_time + duration) + 1
                    )
                ]
                next_indices = np.searchsorted(times, times + duration)
                last_indices = np.where(
                    next_indices < len(times), next_indices, np.arange(len(times))
                )
                while not np.array_equal(
                    last_indices, jumped_indices := last_indices[last_indices]
                ):
                    last_indices = jumped_indices
                columns = [
                    np.full(len(entry_times), pause, np.int32),
                    entry_times,
                    times[last_indices[: len(entry_times)]] + duration,
                ]
                repeated_keys = block.select(block_keys).take(
                    np.zeros(len(entry_times), np.int64)
                )
                yield pa.record_batch(
                    [*repeated_keys.columns, *columns],
                    names=[*block_keys, "pause_hours", "entry", "free_at"],
                )

    # The window input is small: one row per key and time block, holding only the block's last timestamp.
    last_times = blocks.selectExpr(*block_keys, "element_at(nodes, -1).micros AS last")
    previous_times = last_times.select(
        *block_keys,
        F.lag("last").over(Window.partitionBy(*keys).orderBy("block")).alias("before"),
    )
    schema_df = blocks.selectExpr(
        *block_keys,
        "int(NULL) AS pause_hours",
        "bigint(NULL) AS entry",
        "bigint(NULL) AS free_at",
    )
    return join_groups(
        blocks.selectExpr(*block_keys, "nodes.micros AS times"),
        previous_times,
        block_keys,
    ).mapInArrow(compute_transitions, schema_df.schema)
