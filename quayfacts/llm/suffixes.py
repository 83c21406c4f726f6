"""Fixed-depth suffix sorting using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

import numpy as np

from quayfacts.llm.arrays import run_start_mask

# Initial buckets are keyed on q-grams that fit in one machine word.
_INITIAL_GRAM_BYTES = 8
_SINGLETON = -1


def repeated_starts(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return the sorted start positions of all ``depth``-byte substrings that occur more than once in the texts.

    Suffixes are bucketed by their leading bytes, and each position holds a pointer to its bucket. A
    bucket whose suffixes share a prefix is refined by sorting on the pointers at ``position + offset``.
    Those pointers are already refined, so each step doubles the sorted depth. A suffix is dropped once
    it is in a singleton bucket or reaches the end of its text.
    """
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.full(len(data) + 1, _SINGLETON)

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        pointers[suffixes] = np.where(
            is_singleton, _SINGLETON, np.cumsum(is_bucket_start)
        )
        suffixes = suffixes[~is_singleton]
        if sorted_depth == depth:
            return suffixes
        offset = min(sorted_depth, depth - sorted_depth)
        buckets = pointers[suffixes]
        offset_buckets = pointers[suffixes + offset]
        tied = (offset_buckets != _SINGLETON) & (
            remaining_bytes[suffixes] >= sorted_depth + offset
        )
        pointers[suffixes[~tied]] = _SINGLETON
        return refine_buckets(
            suffixes[tied],
            (buckets * len(pointers) + offset_buckets)[tied],
            sorted_depth + offset,
        )

    gram_size = min(_INITIAL_GRAM_BYTES, depth)
    padded = np.append(data, np.zeros(_INITIAL_GRAM_BYTES, np.uint8))
    grams = np.ndarray(len(data), ">u8", padded, strides=1) >> 8 * (
        _INITIAL_GRAM_BYTES - gram_size
    )
    valid_starts = np.flatnonzero(remaining_bytes >= gram_size)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[refine_buckets(valid_starts, grams[valid_starts], gram_size)] = True
    return np.flatnonzero(is_repeated)
