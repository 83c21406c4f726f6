"""A broadcast Bloom filter that separates out rows that cannot match a set of keys, without shuffling them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.scratch import materialize

# Maximum number of 64-bit words to broadcast, regardless of the number of keys.
NUM_WORDS = 2**20


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter that splits a table into possible matches (``inside``) and non-matches (``outside``).

    There are no false negatives, and all rows with the same key fall on the same side. Null is treated
    as a regular value. The false positive rate increases as the filter fills up.
    The key columns must have the same types in every table.
    """

    keys: tuple[str, ...]
    _words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], stored: bool = True) -> "KeyFilter":
        """Build a filter from the keys in ``df``. ``stored`` materializes it, which a single plan does not need."""
        word_index, mask = _bloom_position(keys)
        words = df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        return cls(tuple(keys), materialize(words) if stored else words)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._side(df, True)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._side(df, False)

    def _side(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        word_index, mask = _bloom_position(self.keys)
        joined = df.withColumn("_word", word_index).join(
            F.broadcast(self._words), "_word", "left"
        )
        return joined.where(
            F.col("_bits").bitwiseAND(mask).eqNullSafe(mask) == keep_matches
        ).select(*df.columns)


def _bloom_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and the mask of its two bits within that word."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (52, 58)
    )
    return F.expr(f"{hash_sql} & {NUM_WORDS - 1}"), F.expr(mask_sql)
