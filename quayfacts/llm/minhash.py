"""Near-duplicate detection with min-max hashing, verifying every match against the full shingle sets.

Based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Each permutation contributes two
signature values, its minimum and its maximum. Documents that match on a band share an LSH bucket.

Candidate pairs are never materialized. Identical sets are deduplicated, and each bucket member is first
compared only with the bucket's leader, which connects most groups. The remaining components are then
compared in size-bounded tiles, so no edge is dropped regardless of bucket size.

Documents generated from the same template create hot buckets without being near-duplicates. Their
*private* shingles, which occur in no other component among them, give an upper bound on Jaccard
similarity that prunes most comparisons up front.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.llm.arrays import (
    LOWER_CASE,
    SpanHashes,
    mix64,
    nonzero_runs,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from quayfacts.llm.batches import (
    flatten_bytes,
    group_start_mask,
    to_list_array,
    map_groups,
    make_text_udf,
)
from quayfacts.llm.corpus import (
    KEY_SCHEMA,
    doc_id_from_key,
    key_columns,
    select_one_row_per_key,
    shuffle_cleanup_scope,
)
from quayfacts.llm.tiles import split_hot_groups, assign_tiles
from quayfacts.operators.components import component_roots
from quayfacts.operators.joins import join_groups
from quayfacts.scratch import materialize

VALUES_PER_BAND = 6

_SHINGLES_PER_STEP = 1024
_NODE_TYPE = f"struct<{KEY_SCHEMA}>"
_TILE_KEY = ("pool", "tile")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
    block_bytes: int = 640_000,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter.
    Two documents match if their Jaccard similarity is at least ``min_percent`` percent. Null texts and
    texts without words match nothing. Each group is a connected component of the match graph. Its
    document with the smallest key provides the ``component_id`` and is kept. Duplicate rows count once.

    ``miss_rate`` is the false negative probability for a pair exactly at the threshold; more similar
    pairs are missed far less often. ``block_bytes`` limits how much data a task compares at once.
    """
    groups = _compute_duplicate_groups(
        docs, shingle_words, min_percent, miss_rate, block_bytes
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
    block_bytes: int = 640_000,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first document's row, unchanged, from each of the ``near_duplicate_groups``."""
    return select_one_row_per_key(
        docs,
        _compute_duplicate_groups(
            docs, shingle_words, min_percent, miss_rate, block_bytes
        ).where("kept"),
    )


def choose_num_bands(similarity: float, miss_rate: float) -> int:
    """Return an even number of bands that keeps the false negative rate at ``similarity`` within ``miss_rate``."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    band_mismatch_prob = 1 - similarity**VALUES_PER_BAND
    return (
        2 * math.ceil(math.log(miss_rate, band_mismatch_prob) / 2)
        if band_mismatch_prob
        else 2
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = flatten_bytes(texts)
    starts, ends = nonzero_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_hashes = SpanHashes(LOWER_CASE.take(data)).of(starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concat_ranges(word_offsets[:-1], counts)
    shingles = (
        SpanHashes(word_hashes)
        .of(shingle_starts, shingle_starts + np.repeat(widths, counts))
        .view(np.int64)
    )
    sorted_shingles = (
        np.sort(shingles[a:b]) for a, b in pairwise(lengths_to_offsets(counts))
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def min_max_signatures(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Compute each set's signature: its minimum under every permutation, followed by its maximum under each."""
    multipliers = mix64(np.arange(1, permutations + 1)).astype(np.uint32) | 1
    signatures = np.zeros((len(sets), 2, permutations), np.uint32)
    signatures[:, 0] = np.iinfo(np.uint32).max
    for shingles, (min_hashes, max_hashes) in zip(sets, signatures):
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = np.multiply.outer(
                multipliers, values[start : start + _SHINGLES_PER_STEP]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return signatures.reshape(len(sets), 2 * permutations)


def _compute_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    miss_rate: float,
    block_bytes: int,
) -> DataFrame:
    """Return one group assignment per ``KEY``. A *node* is a key packed into a single struct column."""
    spark = docs.sparkSession
    texts = docs.select(F.struct(*key_columns()).alias("node"), "text")
    sketch_fn = partial(
        _compute_sketches,
        shingle_words=shingle_words,
        bands=choose_num_bands(min_percent / 100, miss_rate),
    )
    sketch_udf = make_text_udf(
        spark, sketch_fn, "n_shingles long, digest binary, buckets array<long>"
    )
    with shuffle_cleanup_scope(spark):
        sketches = materialize(
            texts.select("node", sketch_udf("text").alias("sketch")).select(
                "node", "sketch.*"
            )
        )
        representatives = materialize(
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("original"), F.first("buckets").alias("buckets"))
        )
        candidates = materialize(
            _candidates(
                representatives.selectExpr(
                    "original AS node", "explode(buckets) AS bucket"
                )
            )
        )
        texts = materialize(_get_candidate_texts(candidates, texts))
        find_edges = partial(
            _find_edges_in_tiles, shingle_words=shingle_words, min_percent=min_percent
        )

        def with_weights(members: DataFrame) -> DataFrame:
            return materialize(members.join(texts.drop("text"), "node"))

        def find_verified_edges(members: DataFrame) -> DataFrame:
            tiles = assign_tiles(members, "pool", block_bytes).join(
                texts.drop("weight"), "node"
            )
            return map_groups(
                tiles,
                _TILE_KEY,
                [],
                "text",
                find_edges,
                f"node {_NODE_TYPE}, partner {_NODE_TYPE}",
            )

        roots = component_roots(
            find_verified_edges(with_weights(_build_leader_pools(candidates)))
        )
        unresolved, hot_pools = split_hot_groups(
            with_weights(
                _filter_multi_component_pools(
                    _build_candidate_pools(candidates, roots), roots
                )
            ),
            "pool",
            block_bytes,
        )
        if hot_pools is not None:
            hot_pools = materialize(
                _with_shingle_counts(hot_pools, texts, shingle_words)
            )
            roots = component_roots(
                roots.union(
                    find_verified_edges(
                        with_weights(
                            _build_leader_pools(_reassign_pool_leaders(hot_pools))
                        )
                    )
                )
            )
            unresolved = unresolved.unionByName(
                with_weights(
                    _prune_by_jaccard_bound(
                        _filter_multi_component_pools(hot_pools, roots), min_percent
                    )
                )
            )
        roots = component_roots(roots.union(find_verified_edges(unresolved))).toDF(
            "original", "root"
        )
        digest_roots = representatives.join(roots, "original", "left").select(
            "digest", "original", "root"
        )
        canonical_node = F.coalesce("root", "original", "node")
        groups = join_groups(sketches, digest_roots, ["digest"], "left").select(
            "node.*",
            doc_id_from_key(F.col("node")).alias("doc_id"),
            "n_shingles",
            doc_id_from_key(canonical_node).alias("component_id"),
            (canonical_node == F.col("node")).alias("kept"),
        )
        return materialize(groups.distinct(), lasting=True)


def _compute_sketches(texts: pa.Array, shingle_words: int, bands: int) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    signatures = min_max_signatures(sets, bands * VALUES_PER_BAND // 2)
    positional_hashes = mix64(signatures + (np.arange(signatures.shape[1]) << 32))
    buckets = (
        positional_hashes.reshape(len(sets), bands, VALUES_PER_BAND)
        .sum(axis=2)
        .view(np.int64)
    )
    columns = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "buckets": to_list_array(buckets.ravel(), np.full(len(sets), bands)),
    }
    return pa.record_batch(columns).to_struct_array()


def _candidates(node_buckets: DataFrame) -> DataFrame:
    """Pair each node with the ``leader`` of each of its buckets, flagging pairs from buckets of three or more nodes."""
    shared_buckets = node_buckets.groupBy("bucket").count().where("count > 1")
    members = materialize(join_groups(node_buckets, shared_buckets, ["bucket"]))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    return (
        join_groups(members, leaders, ["bucket"])
        .where("node != leader")
        .groupBy("leader", "node")
        .agg(F.expr("max(count) > 2 AS has_third"))
    )


def _get_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the candidates' texts, which are half the size of their shingle sets. A hash join avoids sorting the corpus."""
    nodes = candidates.selectExpr("explode(array(leader, node)) AS node").distinct()
    candidate_texts = texts.join(
        nodes.hint("shuffle_hash"), "node", "left_semi"
    ).dropDuplicates(["node"])
    return candidate_texts.withColumn("weight", F.octet_length("text"))


def _build_leader_pools(candidates: DataFrame) -> DataFrame:
    """Build one ``pool`` per leader, with only the leader on the probe side."""
    members = candidates.selectExpr(
        "xxhash64(leader) AS pool",
        "stack(2, leader, true, node, false) AS (node, probes)",
    )
    return members.distinct().selectExpr(
        "*", "NOT probes AS indexed", "xxhash64(node) AS component"
    )


def _build_candidate_pools(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Pool the nodes that share a bucket with a node other than its leader.

    Buckets whose leaders are in the same component overlap heavily, so they are merged into one ``pool``.
    """
    with_leader_roots = candidates.where("has_third").join(
        roots.toDF("leader", "root"), "leader", "left"
    )
    return with_leader_roots.selectExpr(
        "xxhash64(coalesce(root, leader)) AS pool", "node"
    )


def _filter_multi_component_pools(pools: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of pools that contain more than one ``component``.

    Only members outside a pool's largest component are probes, which keeps large near-duplicate groups cheap.
    """
    component = F.xxhash64(F.coalesce("root", "node")).alias("component")
    members = materialize(
        pools.join(roots, "node", "left").select(*pools.columns, component).distinct()
    )
    multi_component_pools = (
        members.groupBy("pool", "component")
        .count()
        .groupBy("pool")
        .agg(
            F.expr("max_by(component, struct(count, component)) AS largest"),
            F.expr("count(*) > 1 AS mixed"),
        )
        .where("mixed")
    )
    flags = ("component != largest AS probes", "true AS indexed")
    return join_groups(members, multi_component_pools, ["pool"]).selectExpr(
        *members.columns, *flags
    )


def _with_shingle_counts(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each ``pool`` and ``node`` with counts of its shingles that are shared with another component or private."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(shingle_sets(batch, shingle_words), pa.list_(pa.int64()))

    shingles = make_text_udf(texts.sparkSession, compute_shingles, "array<long>")(
        "text"
    ).alias("shingles")
    nodes = members.select("node", "component").distinct()
    sets = materialize(texts.join(nodes, "node").select("node", "component", shingles))
    node_shingles = sets.selectExpr("node", "component", "explode(shingles) AS shingle")
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.expr("min(component) != max(component) AS shared"))
        .where("shared")
    )
    counts = (
        node_shingles.join(materialize(shared_shingles), "shingle", "left")
        .groupBy("node")
        .agg(
            F.count("shared").alias("n_shared"),
            F.count_if(F.isnull("shared")).alias("n_private"),
        )
    )
    return members.select("pool", "node").join(counts, "node")


def _reassign_pool_leaders(members: DataFrame) -> DataFrame:
    """Pair each node with a new pool ``leader``: the member with the fewest private shingles, closest to the template."""
    leaders = members.groupBy("pool").agg(
        F.expr("min_by(node, struct(n_private, node)) AS leader")
    )
    return join_groups(members, leaders, ["pool"]).where("node != leader")


def _prune_by_jaccard_bound(members: DataFrame, min_percent: int) -> DataFrame:
    """Drop members that cannot reach the threshold, and split pools to skip pairs that cannot match.

    Both documents' private shingles count toward their union but not their intersection. The document
    with fewer must therefore be ``plain``: able to reach the threshold with its private count doubled.
    Plain probes are compared with the whole pool, and other probes only with the plain members of its
    largest component.
    """
    min_private_counts = members.groupBy("pool").agg(
        F.min("n_private").alias("fewest_private")
    )
    margin_sql = f"({100 - min_percent} * n_shared - {min_percent} * n_private)"
    stack_args = (
        "0, probes AND plain, true, 1, probes AND NOT plain, plain AND NOT probes"
    )
    return (
        join_groups(members, min_private_counts, ["pool"])
        .where(f"{margin_sql} >= {min_percent} * fewest_private")
        .withColumn("plain", F.expr(f"{margin_sql} >= {min_percent} * n_private"))
        .selectExpr(
            "pool",
            "node",
            "component",
            f"stack(2, {stack_args}) AS (part, probes, indexed)",
        )
        .selectExpr(
            "xxhash64(pool, part) AS pool", "node", "component", "probes", "indexed"
        )
    )


def _find_edges_in_tiles(
    members: pa.RecordBatch, shingle_words: int, min_percent: int
) -> pa.RecordBatch:
    """Match each tile's probes against its indexed members, emitting one edge per pair of components merged."""
    sets = shingle_sets(members["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    shingles = (
        pa.array(np.concatenate(sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    is_probe, is_indexed, component = (
        np.array(members[name]) for name in ("probes", "indexed", "component")
    )
    in_probe_set = np.zeros(len(shingles), bool)
    edges = []
    for start, stop in pairwise(
        [*np.flatnonzero(group_start_mask(members, _TILE_KEY)), len(members)]
    ):
        tile = slice(start, stop)
        tile_shingles = shingles[offsets[start] : offsets[stop]]
        labels = component[tile]
        for row in start + np.flatnonzero(is_probe[tile]):
            probe_shingles = shingles[offsets[row] : offsets[row + 1]]
            in_probe_set[probe_shingles] = True
            intersection_sizes = np.add.reduceat(
                in_probe_set.take(tile_shingles),
                offsets[tile] - offsets[start],
                dtype=np.int64,
            )
            in_probe_set[probe_shingles] = False
            is_similar = (100 + min_percent) * intersection_sizes >= min_percent * (
                sizes[tile] + sizes[row]
            )
            matches = np.flatnonzero(
                is_similar & is_indexed[tile] & (labels != component[row])
            )
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = component[row]
            edges.extend(
                (row, start + match_idx) for match_idx in matches[first_indices]
            )
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch(
        {
            "node": members["node"].take(endpoints[0]),
            "partner": members["node"].take(endpoints[1]),
        }
    )
