"""Distinct counts and duplicate detection for integer columns, using bitmaps of 64 consecutive values.

``distinct`` shuffles one row per id. Sequential ids share bitmaps, which are merged map-side.
Sparse ids give the same results, but still shuffle one row each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Return the exact distinct ``count`` of ``column`` per key. Null counts as a value, as in ``distinct``."""
    word_index, bit_mask = _bitmap_position(column)
    bitmaps = df.groupBy(word_index, *keys).agg(F.bit_or(bit_mask).alias("_seen"))
    return bitmaps.groupBy(*keys).agg(
        F.expr("coalesce(sum(bit_count(_seen)), 0) AS count")
    )


def find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the duplicated values in ``column``, treating null as a value.

    False positives are limited to values that share a bitmap with one that occurs more than twice.
    """
    word_index, bit_mask = _bitmap_position(column)
    bitmaps = df.groupBy(word_index).agg(
        F.count("*").alias("_rows"),
        F.bit_or(bit_mask).alias("_seen"),
        F.bit_or(bit_mask).bitwiseXOR(F.bit_xor(bit_mask)).alias("_even"),
    )
    # If one duplicate per even-count value accounts for a bitmap's row count, no other value is duplicated.
    candidates = bitmaps.selectExpr(
        "_word",
        "if(_rows = bit_count(_seen) + bit_count(_even), _even, _seen) AS _bits",
    )
    bit_positions = candidates.where("_bits != 0").withColumn(
        "_place", F.expr("explode(sequence(0, 63))")
    )
    return bit_positions.where("getbit(_bits, _place) = 1").selectExpr(
        f"shiftleft(_word, 6) | _place AS `{column}`"
    )


def _bitmap_position(column: str) -> tuple[Column, Column]:
    """Return a value's word index and its bitmask within that word. Null maps to a separate word."""
    return F.shiftright(column, 6).alias("_word"), F.expr(
        f"shiftleft(1L, int(coalesce(`{column}`, 0) & 63))"
    )
