"""Partition documents into evenly sized shards with a small edge cut, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
In each pass, a join finds the shard that holds the most neighbors of each linked document, and quotas
allow as many moves as shard capacity permits. Unlinked documents are then used to balance the shards.

Executors run only built-in expressions. Only totals per hash bucket or move batch are collected to the
driver, and their number depends only on the number of shards.
"""

import heapq
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quayfacts.llm.corpus import shuffle_cleanup_scope
from quayfacts.operators.joins import join_groups, null_safe_semi_join
from quayfacts.scratch import materialize

# Documents are assigned to shards by hash bucket, with roughly this many buckets per shard.
_BUCKETS_PER_SHARD = 64

# Proposed moves are accepted in batches (the ``lot`` column), ordered by descending log2 gain and then by hash.
_GAIN_LEVELS, _LOTS_PER_LEVEL = 8, 32

# Each shard's rows are split into this many buckets, which are numbered independently.
_ROW_NUMBER_BUCKETS = 1024


def build_group_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the smallest ``doc_id`` in its group, connecting the group without generating all pairs."""
    members = df.select("doc_id", F.col(group_col).alias("group")).dropna()
    id_bounds = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    linked_members = join_groups(members, id_bounds.where("first < last"), ["group"])
    return linked_members.where("doc_id != first").select("doc_id", "first")


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    num_shards: int = 16,
    slack: float = 0.01,
    max_passes: int = 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based row number within the shard.

    ``df`` must have a ``doc_id`` and a ``size``; a null size counts as 0. ``links`` is an undirected edge
    list with two id columns. Duplicate edges and edges to null or unknown ids are ignored.

    No move grows a shard beyond ``1 + slack`` times the mean size, so a group that is too large for one
    shard is split. Rows with the same id share a shard; rows with a null id have no edges.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    sized_rows = df.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col("doc_id").alias("node"), size
    )
    capacity = (
        (1 + slack) * (sized_rows.agg(F.sum("size")).first()[0] or 0) / num_shards
    )
    with shuffle_cleanup_scope(df.sparkSession):
        symmetric_edges = (
            links.toDF("a", "b")
            .where("a != b")
            .selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        )
        edges = materialize(symmetric_edges.distinct())
        nodes = materialize(
            null_safe_semi_join(sized_rows, edges, ["node"])
            .groupBy("node")
            .agg(F.sum("size").alias("size"))
        )
        initial_shard, loads = _assign_to_lightest_shards(
            nodes, F.xxhash64("node"), [0] * num_shards
        )
        assignments, loads = _propagate_labels(
            nodes.withColumn("shard", initial_shard), edges, loads, capacity, max_passes
        )
        sized_rows = materialize(
            sized_rows.join(assignments.drop("size"), "node", "left"), lasting=True
        )
    row_hash = F.xxhash64("node", F.when(F.isnull("node"), F.col("size")))
    fallback_shard, _ = _assign_to_lightest_shards(
        sized_rows.where("shard IS NULL"), row_hash, loads
    )
    return _assign_slots(
        sized_rows.select(
            "row",
            "node",
            F.coalesce("shard", fallback_shard).alias("shard"),
            row_hash.alias("draw"),
        )
    )


def _assign_to_lightest_shards(
    df: DataFrame, row_hash: Column, loads: Sequence[int]
) -> tuple[Column, list[int]]:
    """Return a shard assignment expression that balances ``loads``, along with the updated loads.

    Rows are hashed into buckets, which are greedily assigned, largest first, to the least loaded shard.
    The square root varies the bucket sizes, so the last buckets are small enough to even out the remainder.
    """
    num_buckets = _BUCKETS_PER_SHARD * len(loads)
    bucket = F.sqrt(F.pmod(row_hash, F.lit(num_buckets**2))).cast("int")
    bucket_sizes = (
        df.groupBy(bucket.alias("cell"))
        .agg(F.sum("size").alias("size"))
        .select("size", "cell")
        .collect()
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    loads, shard_by_bucket = list(loads), [0] * num_buckets
    for size, bucket_idx in sorted(bucket_sizes, reverse=True):
        shard = shard_by_bucket[bucket_idx] = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return _lookup(shard_by_bucket, bucket), loads


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Move nodes between shards until no proposed move can be accepted or ``max_passes`` is reached.

    Neighbors that move simultaneously would just swap shards. To prevent this, passes alternate between
    hubs (nodes with a smaller id than all their neighbors) and the remaining nodes.
    """
    hubs_moved = True
    for iteration in range(max_passes):
        proposals = materialize(
            _propose_moves(assignments, edges, len(loads), iteration)
        )
        grouped_moves = proposals.where("target != shard").groupBy(
            "is_hub", "shard", "target", "lot"
        )
        move_batches = grouped_moves.agg(F.sum("size").alias("size")).collect()
        for move_hubs in (not hubs_moved, hubs_moved):
            quotas, loads = _compute_move_quotas(
                (batch for batch in move_batches if batch.is_hub == move_hubs),
                loads,
                capacity,
            )
            if any(quotas):
                break
        else:
            break
        should_move = (F.col("is_hub") == move_hubs) & (
            F.col("lot") < _lookup(quotas, F.col("target"))
        )
        new_shard = F.when(should_move, F.col("target")).otherwise(F.col("shard"))
        assignments = proposals.select("node", "size", new_shard.alias("shard"))
        hubs_moved = move_hubs
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Choose each node's ``target`` shard by a vote of the node and its neighbors.

    ``lot`` is the node's move batch in the target's queue. Ties go to the shard with the smallest voter id.
    """
    votes = (
        edges.join(assignments.selectExpr("node AS neighbour", "shard"), "neighbour")
        .unionByName(
            assignments.withColumn("neighbour", F.col("node")), allowMissingColumns=True
        )
        .groupBy("node", "shard")
        .agg(
            F.count("*").alias("votes"),
            F.min("neighbour").alias("voter"),
            F.max("size").alias("size"),
        )
    )
    proposals = votes.groupBy("node").agg(
        F.max("size").alias("size"),
        F.expr("max(shard) FILTER (WHERE size IS NOT NULL) AS shard"),
        F.expr("min_by(shard, struct(-votes, voter)) AS target"),
        F.expr("max(votes) - max(votes) FILTER (WHERE size IS NOT NULL) + 1 AS gain"),
        F.expr("min(voter) = node AS is_hub"),
    )
    gain_level_sql = f"greatest({_GAIN_LEVELS - 1} - int(log2(gain)), 0)"
    rank_sql = f"{gain_level_sql} * {_LOTS_PER_LEVEL} + pmod(hash(node, {seed}), {_LOTS_PER_LEVEL})"
    return proposals.where("size IS NOT NULL").withColumn(
        "lot", F.expr(f"({rank_sql}) * {num_shards} + shard")
    )


def _compute_move_quotas(
    move_batches: Iterable[Row], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return each shard's exclusive upper bound on accepted ``lot`` values, and the loads after those moves.

    All batches are tentatively accepted, then each overloaded shard rejects its lowest-priority batches
    until it fits. Moves in opposite directions cancel out, so even full shards can exchange nodes.
    """
    limits = [max(capacity, load) for load in loads]
    loads, queues = list(loads), [[] for _ in loads]
    for batch in sorted(move_batches, key=lambda batch: batch.lot):
        queues[batch.target].append(batch)
        loads[batch.shard] -= batch.size
        loads[batch.target] += batch.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            batch = queues[shard].pop()
            loads[shard] -= batch.size
            loads[batch.shard] += batch.size
            pending_shards.append(batch.shard)
    return [queue[-1].lot + 1 if queue else 0 for queue in queues], loads


def _assign_slots(df: DataFrame) -> DataFrame:
    """Compute ``slot`` as the row number within a hash bucket plus that bucket's offset, from a small table of counts."""
    df = df.withColumn("stretch", F.pmod(F.hash("draw"), F.lit(_ROW_NUMBER_BUCKETS)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("count")
    bucket_offsets = (
        df.groupBy("shard", "stretch")
        .count()
        .select("shard", "stretch", preceding_count.alias("start"))
    )
    row_idx = (
        F.row_number().over(
            Window.partitionBy("shard", "stretch").orderBy("draw", "node")
        )
        - 1
    )
    numbered_rows = df.join(
        F.broadcast(bucket_offsets), ["shard", "stretch"]
    ).withColumn("slot", F.col("start") + row_idx)
    return numbered_rows.select("row.*", "shard", "slot")


def _lookup(values: Sequence[int], index: Column) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")[index]
