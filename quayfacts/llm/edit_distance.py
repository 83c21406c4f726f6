"""Bounded Levenshtein distance check using a banded bit-parallel algorithm.

Implements Myers's bit-vector recurrence on a diagonal band, following Hyyrö, "A Bit-Vector Algorithm for
Computing Levenshtein and Damerau Edit Distances" (2003).
"""

import numpy as np


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two symbol arrays is at most ``max_edits``."""
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return False
    # Strip the common prefix, then reverse both arrays to strip the common suffix. Neither changes the distance.
    for _ in range(2):
        prefix_len = np.append(longer[: len(shorter)] != shorter, True).argmax()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]

    # In each column of the DP matrix, bit 0 is the cell ``max_edits`` rows above the diagonal.
    # Cells above the matrix have a vertical delta of -1.
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    final_diagonal = 1 << max_edits + length_diff
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    distance = length_diff
    padded = [None] * max_edits + longer.tolist()
    for column, symbol in enumerate(shorter.tolist()):
        match_mask = 0
        for bit, row_symbol in enumerate(padded[column : column + band_width]):
            match_mask |= (row_symbol == symbol) << bit
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance += not diag_zero & final_diagonal
        if distance > max_edits:
            return False
    return True
