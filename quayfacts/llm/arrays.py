"""NumPy helpers for ragged arrays, stored as concatenated sequences and their start offsets."""

import numpy as np

# Byte lookup table that lowercases ASCII letters and leaves other bytes unchanged.
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS_PER_ROW = 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each flattened element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def nonzero_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of the same nonzero class. Runs are split at ``offsets``."""
    is_boundary = np.append(run_start_mask(classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_nonzero = classes[boundaries[:-1]] != 0
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def split_spans(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans every ``max_length`` elements. Return each chunk's span index, start and end."""
    chunk_counts = -((starts - ends) // max_length)
    span_indices = parent_indices(chunk_counts)
    chunk_starts = starts[span_indices] + concat_ranges(0, chunk_counts) * max_length
    return (
        span_indices,
        chunk_starts,
        np.minimum(chunk_starts + max_length, ends[span_indices]),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class SpanHashes:
    """Polynomial rolling hashes over a sequence, computed in constant time per span."""

    def __init__(self, symbols: np.ndarray):
        terms = _powers(_HASH_BASE, len(symbols) + 1)
        terms[1:] *= symbols
        self._sums = np.cumsum(terms, out=terms)
        self._rewind = _powers(pow(_HASH_BASE, -1, 2**64), len(terms))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span ``[start, end)``."""
        sums = (self._sums[ends] - self._sums[starts]) * self._rewind[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))

    def sliding(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` elements, in order. Only the high bits are well mixed."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._rewind[: len(hashes)]
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    column_powers = np.uint64(base) ** np.arange(_POWERS_PER_ROW, dtype=np.uint64)
    row_powers = np.uint64(base) ** np.arange(
        0, count, _POWERS_PER_ROW, dtype=np.uint64
    )
    return np.multiply.outer(row_powers, column_powers).ravel()[:count]
