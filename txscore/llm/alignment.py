"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

import numpy as np

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and exclusive end word index in the passage."""
    score, item_end, passage_end = _best_cell(item, passage)
    _, _, length = _best_cell(item[:item_end][::-1], passage[:passage_end][::-1])
    return score, passage_end - length, passage_end


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the score matrix with its row and column, holding only one row in memory."""
    gap_costs = EDIT * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        row[1:] = (
            np.maximum(row[:-1] + (passage == word) * (MATCH + EDIT), row[1:]) - EDIT
        )
        # The gap penalty is linear, so a cumulative maximum offset by the gap costs handles all gaps in the row.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best
