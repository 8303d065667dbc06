"""Byte-pair encoding (BPE) merges: the highest-scoring adjacent pair merges first, with ties going to the leftmost."""

import heapq

import numpy as np
import pandas as pd

from blotter.llm.arrays import counts_to_offsets

NO_SYMBOL = -1
_SYMBOL_BITS = 24
_LOCKSTEP_LENGTH = 32


class MergeTable:
    """A lookup table of BPE merge rules (symbol pair to piece id) and piece scores."""

    def __init__(self, merges: dict[tuple[int, int], int], scores: list[float]):
        self._pieces = {
            left << _SYMBOL_BITS | right: piece
            for (left, right), piece in merges.items()
        }
        self._index = pd.Index(list(self._pieces), dtype=np.int64)
        # A pair missing from the index maps to -1, which selects these trailing sentinel values.
        self._results = np.array([*self._pieces.values(), NO_SYMBOL], np.int32)
        self._scores = np.array([*scores, -np.inf], np.float32)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated sequences of the given ``lengths``, filling unused slots with ``NO_SYMBOL``."""
        starts = counts_to_offsets(lengths)[:-1]
        merged = np.full(len(symbols), NO_SYMBOL, np.int32)
        self._merge_short(symbols, starts, lengths, merged)
        is_long = lengths > _LOCKSTEP_LENGTH
        for start, stop in zip(starts[is_long], starts[is_long] + lengths[is_long]):
            merged[start:stop] = self._merge_long(symbols[start:stop].tolist())
        return merged

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << _SYMBOL_BITS | right
        return self._results[self._index.get_indexer(pair_keys.ravel())].reshape(
            left.shape
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Apply vectorized merges to all short sequences, as rows of a matrix that shrinks by one column per step.

        Rows are padded with ``NO_SYMBOL`` at both ends. ``candidates[row, i]`` is the piece that would result from
        merging symbols i and i + 1.
        """
        row_starts = np.empty(0, np.int64)
        rows = np.empty((0, _LOCKSTEP_LENGTH + 2), np.int32)
        candidates = np.empty((0, _LOCKSTEP_LENGTH + 1), np.int32)
        for width in range(_LOCKSTEP_LENGTH, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            new_rows = np.pad(
                symbols[new_starts[:, None] + columns],
                [(0, 0), (1, 1)],
                constant_values=NO_SYMBOL,
            )
            row_starts = np.concatenate([row_starts, new_starts])
            rows = np.vstack([rows, new_rows])
            candidates = np.vstack(
                [candidates, self._lookup(new_rows[:, :-1], new_rows[:, 1:])]
            )

            best_col = self._scores.take(candidates).argmax(axis=1)
            is_done = best_col == 0
            merged[row_starts[is_done, None] + columns] = rows[is_done, 1:-1]
            row_starts = row_starts[~is_done]
            rows = rows[~is_done]
            candidates = candidates[~is_done]
            best_col = best_col[~is_done]

            row_idx = np.arange(len(rows))
            prefix_mask = np.arange(width + 1) <= best_col[:, None]
            pieces = rows[row_idx, best_col] = candidates[row_idx, best_col]
            rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
            candidates = np.where(
                prefix_mask[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            candidates[row_idx, best_col - 1] = self._lookup(
                rows[row_idx, best_col - 1], pieces
            )
            candidates[row_idx, best_col] = self._lookup(
                pieces, rows[row_idx, best_col + 1]
            )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to one sequence using a priority queue over a doubly linked list, skipping stale entries."""
        symbols.append(NO_SYMBOL)
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def lookup_merge(left: int) -> int | None:
            return self._pieces.get(
                symbols[left] << _SYMBOL_BITS | symbols[next_idx[left]]
            )

        def push_candidate(left: int) -> None:
            if left >= 0 and (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (-self._scores.item(piece), left, piece))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece:
                right = next_idx[left]
                symbols[left], symbols[right] = piece, NO_SYMBOL
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[:-1]
