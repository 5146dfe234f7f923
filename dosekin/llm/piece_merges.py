"""Merge characters into pieces following the SentencePiece BPE algorithm.

Every pair of adjacent symbols that forms a piece is a merge candidate. The candidate whose piece has
the highest score is merged first, with ties going to the leftmost. The pairs that the new symbol forms
with its two neighbours then replace the old ones. This repeats until no candidates remain.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from dosekin.llm.batches import filter_values

# Segments up to this many characters are merged in one vectorized batch; longer ones each use a heap.
MAX_SHORT_SEGMENT = 48

NO_PIECE = NO_SYMBOL = -1


class MergeTable:
    """Lookup table from pairs of adjacent symbols to their merged piece.

    A symbol is a piece id, or ``n_ids`` plus the code point for an out-of-vocabulary character.
    """

    def __init__(self, piece_ids: Mapping[str, int], scores: np.ndarray):
        self.n_ids = len(scores)

        def to_symbol(text: str) -> int | None:
            return piece_ids.get(
                text, self.n_ids + ord(text) if len(text) == 1 else None
            )

        self._characters = {
            ord(piece): piece_id
            for piece, piece_id in piece_ids.items()
            if len(piece) == 1
        }
        splits = (
            (to_symbol(piece[:split_at]), to_symbol(piece[split_at:]), piece_id)
            for piece, piece_id in piece_ids.items()
            for split_at in range(1, len(piece))
        )
        self._pieces = {
            left << 32 | right: piece_id
            for left, right, piece_id in splits
            if None not in (left, right)
        }
        # Sorted copies for vectorized lookups, ending in a sentinel key larger than any pair.
        self._pair_keys = np.array([*sorted(self._pieces), np.iinfo(np.int64).max])
        self._pair_pieces = np.array(
            [self._pieces.get(key, NO_PIECE) for key in self._pair_keys.tolist()]
        )
        # NO_PIECE (-1) indexes the appended -inf score.
        self._scores = np.append(scores, -np.inf)

    def apply(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to each segment and return the resulting symbols as values and offsets."""
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        symbols = np.array(
            [
                self._characters.get(point, self.n_ids + point)
                for point in unique_points.tolist()
            ],
            np.int64,
        )
        symbols = symbols[inverse]
        merged = self._merge_short(symbols, offsets)
        for segment in np.flatnonzero(np.diff(offsets) > MAX_SHORT_SEGMENT):
            segment_slice = slice(offsets[segment], offsets[segment + 1])
            merged[segment_slice] = self._merge_long(symbols[segment_slice].tolist())
        return filter_values(merged, offsets, merged != NO_SYMBOL)

    def _merge_short(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge segments as matrix rows, one merge per step, adding shorter segments as the width shrinks."""
        merged = np.full(len(characters), NO_SYMBOL)
        sizes = np.diff(offsets)
        # NO_SYMBOL pads both ends of each row. ``candidates[row, n]`` is the piece that symbols n and n + 1 would form.
        starts = np.zeros(0, np.int64)
        symbols, candidates = np.zeros((0, MAX_SHORT_SEGMENT + 2), np.int64), np.zeros(
            (0, MAX_SHORT_SEGMENT + 1), np.int64
        )
        for width in range(MAX_SHORT_SEGMENT, 0, -1):
            new_starts = offsets[:-1][sizes == width]
            new_rows = np.full((len(new_starts), width + 2), NO_SYMBOL)
            new_rows[:, 1:-1] = characters[new_starts[:, None] + np.arange(width)]
            starts, symbols = np.concatenate([starts, new_starts]), np.vstack(
                [symbols, new_rows]
            )
            candidates = np.vstack(
                [candidates, self._join(new_rows[:, :-1], new_rows[:, 1:])]
            )

            best = self._scores[candidates].argmax(axis=1)
            is_done = best == 0
            merged[starts[is_done, None] + np.arange(width)] = symbols[is_done, 1:-1]
            starts, symbols, candidates, best = (
                array[~is_done] for array in (starts, symbols, candidates, best)
            )

            rows = np.arange(len(best))
            symbols = _drop_one_per_row(symbols, best)
            symbols[rows, best] = candidates[rows, best]
            candidates = _drop_one_per_row(candidates, best)
            for left in (best - 1, best):
                candidates[rows, left] = self._join(
                    symbols[rows, left], symbols[rows, left + 1]
                )
        return merged

    def _merge_long(self, characters: list[int]) -> list[int]:
        """Merge one segment using a linked list of symbols and a heap of candidates, skipping stale entries."""
        symbols = [NO_SYMBOL, *characters, NO_SYMBOL]
        prev_index = list(range(-1, len(symbols) - 1))
        next_index = list(range(1, len(symbols) + 1))
        heap = []

        def piece_at(left: int) -> int | None:
            return self._pieces.get(symbols[left] << 32 | symbols[next_index[left]])

        def push_candidate(left: int) -> None:
            if (piece := piece_at(left)) is not None:
                heapq.heappush(heap, (-self._scores.item(piece), left, piece))

        for position in range(1, len(characters)):
            push_candidate(position)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if piece_at(left) == piece:
                right = next_index[left]
                symbols[left], symbols[right] = piece, NO_SYMBOL
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols[1:-1]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_pieces[indices], NO_PIECE
        )


def _drop_one_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )
