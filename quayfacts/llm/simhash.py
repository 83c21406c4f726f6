"""SimHash fingerprinting and near-duplicate search by Hamming distance.

Based on Charikar (2002) and Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
Uses only built-in expressions. Term weights are aggregated map-side, so words are never shuffled.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.llm.corpus import text_or_empty, split_words, shuffle_cleanup_scope
from quayfacts.llm.tiles import assign_tiles
from quayfacts.operators.components import component_roots
from quayfacts.operators.joins import join_groups
from quayfacts.scratch import materialize

BITS = 64

# A term is a word's hash with the word length packed into the low bits. These limits cap its weight.
_MAX_LENGTH = 15
_MAX_DOUBLINGS = 7

# The counters for bits ``i`` and ``i + 32`` are packed into two 32-bit lanes of one sum. A text's total
# weight never exceeds its length, so neither lane can overflow.
_LANE_BITS = BITS // 2
_BOTH_LANES = 1 << _LANE_BITS | 1


def fingerprints(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and 64-bit ``fingerprint`` of each document, collapsing duplicate rows.

    Each bit is a weighted majority vote over the hashes of the distinct words. A word's weight is its
    length (a proxy for rarity) times ``1 + floor(log2(count))``. No corpus statistics are used, so
    identical texts get the same fingerprint in any corpus. Ties resolve to 0. A text with no words
    is hashed as a single term, and null is treated as empty.
    """
    text = text_or_empty()
    words = F.when(text.rlike(r"[\p{L}\p{N}]"), split_words(text)).otherwise(
        F.array(text)
    )
    # Sorting makes equal terms adjacent. Keep the first occurrence and look ahead to get its frequency.
    terms = F.sort_array(F.transform(words, _hash_term))
    doublings = (
        f"int(get(terms, position + {2**n - 1}) <=> term)"
        for n in range(1, _MAX_DOUBLINGS + 1)
    )
    weight = f"(term & {_MAX_LENGTH}) * (1 + {' + '.join(doublings)})"
    weighted_terms = (
        docs.select("doc_id", F.xxhash64(text).alias("mark"), terms.alias("terms"))
        .select("*", F.posexplode_outer("terms").alias("position", "term"))
        .where("get(terms, position - 1) IS DISTINCT FROM term")
        .selectExpr("doc_id", "mark", "xxhash64(term) AS bits", f"{weight} AS weight")
    )
    lane_sums = [
        F.expr(f"sum((bits >> {i} & {_BOTH_LANES}) * weight) AS ayes_{i}")
        for i in range(_LANE_BITS)
    ]
    bit_sums = (
        f"(ayes_{bit % _LANE_BITS} >> {bit - bit % _LANE_BITS} & {2**_LANE_BITS - 1})"
        for bit in range(BITS)
    )
    majority_bits = (
        f"(bigint(2 * {bit_sum} > weight) << {bit})"
        for bit, bit_sum in enumerate(bit_sums)
    )
    doc_totals = weighted_terms.groupBy("doc_id", "mark").agg(
        F.sum("weight").alias("weight"), *lane_sums
    )
    return doc_totals.selectExpr(
        "doc_id", f"{' | '.join(majority_bits)} AS fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_pairs(
    fingerprint_df: DataFrame, radius: int = 3, blocks: int = 6, block_rows: int = 2048
) -> DataFrame:
    """Return each pair of distinct fingerprints within Hamming distance ``radius`` once, as ``low`` and ``high``.

    When split into ``blocks`` bit ranges, such a pair differs in at most ``radius`` of them. One table
    is built per combination of ``blocks - radius`` blocks, keyed on those bits (equivalent to permuting
    them to the front). A pair is emitted only by the first table in which its keys match. More blocks
    mean longer keys and more tables. Keys with more than ``block_rows`` fingerprints are split into
    tiles. Nulls are ignored.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {BITS}."
        )
    masks = _table_masks(radius, blocks)
    keys_sql = ", ".join(f"fingerprint & {mask}L" for mask in masks)
    entries = (
        fingerprint_df.select("fingerprint")
        .dropna()
        .distinct()
        .selectExpr("fingerprint", f"posexplode(array({keys_sql})) AS (table, key)")
        .selectExpr("fingerprint", "table", "xxhash64(table, key) AS key")
        .selectExpr("*", "true AS probes", "true AS indexed", "1 AS weight")
    )
    tiles = materialize(assign_tiles(entries, "key", block_rows))
    low = tiles.where("probes").selectExpr("table", "key", "tile", "fingerprint AS low")
    high = tiles.where("indexed").selectExpr(
        "table", "key", "tile", "fingerprint AS high"
    )
    first_table = " ".join(
        f"WHEN (low ^ high) & {mask}L = 0 THEN {table}"
        for table, mask in enumerate(masks)
    )
    return (
        low.join(high, ["key", "table", "tile"])
        .where(
            f"low < high AND bit_count(low ^ high) <= {radius} AND table = CASE {first_table} END"
        )
        .select("low", "high")
    )


def find_near_groups(
    fingerprint_df: DataFrame, radius: int = 3, blocks: int = 6, block_rows: int = 2048
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint``, ``group_id`` and ``n_near`` per row.

    ``n_near`` counts the other rows within ``radius``, including those with an identical fingerprint.
    ``group_id`` is the smallest ``doc_id`` in the row's connected component of the ``find_near_pairs``
    graph. Both are null for a null fingerprint.
    """
    fingerprint_df = fingerprint_df.select("doc_id", "fingerprint")
    with shuffle_cleanup_scope(fingerprint_df.sparkSession):
        exact_groups = materialize(
            fingerprint_df.dropna(subset="fingerprint")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        )
        pairs = materialize(find_near_pairs(exact_groups, radius, blocks, block_rows))
        neighbour_counts = (
            pairs.selectExpr("stack(2, low, high, high, low) AS (node, fingerprint)")
            .join(exact_groups, "fingerprint")
            .groupBy(F.col("node").alias("fingerprint"))
            .agg(F.sum("copies").alias("neighbours"))
        )
        components = materialize(
            exact_groups.join(
                component_roots(pairs).toDF("fingerprint", "root"),
                "fingerprint",
                "left",
            )
            .join(neighbour_counts, "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint"))
            .withColumn("n_near", F.expr("copies - 1 + coalesce(neighbours, 0)")),
            lasting=True,
        )
    labelled = join_groups(
        components,
        components.groupBy("root").agg(F.min("first").alias("group_id")),
        ["root"],
    )
    return fingerprint_df.join(labelled, "fingerprint", "left").select(
        "doc_id", "fingerprint", "group_id", "n_near"
    )


def _hash_term(word: Column) -> Column:
    length = F.least(F.greatest(F.length(word), F.lit(1)), F.lit(_MAX_LENGTH))
    return F.xxhash64(word).bitwiseAND(~_MAX_LENGTH).bitwiseOR(length.cast("long"))


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed 64-bit integer."""
    block_masks = [
        2 ** (BITS * (block + 1) // blocks) - 2 ** (BITS * block // blocks)
        for block in range(blocks)
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]
