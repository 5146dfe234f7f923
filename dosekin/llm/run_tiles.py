"""Find periodic runs in a batch of tiles using Z-functions at evenly spaced boundaries (Main and Lorentz 1984).

Tiles contain word ids and are searched for one *octave* of periods, ``[min_period, 2 * min_period)``.
A *match* is a span in which each word equals the word one period later; extending its end by one period
gives a periodic span. Boundaries are close enough that every match of a run extends at least one spacing
forward from some boundary, and likewise in the reversed tile. Together, the two passes cover the whole match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dosekin.llm.batches import concat_ranges

# Prefilter: compute the Z-function at a boundary only if this many of its leading words recur within the octave.
_PROBED_WORDS = 8


@dataclass(frozen=True)
class RepetitionRule:
    """Thresholds for a run: at least ``min_repeats`` periods and at least ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run needs at least two repeats")

    def spacing(self, min_period: int) -> int:
        """Return the boundary spacing: half the minimum match length of a run in this octave."""
        return (
            max(
                (self.min_repeats - 1) * min_period, self.min_words - 2 * min_period + 1
            )
            + 1
        ) // 2


def find_runs_in_tiles(
    words: np.ndarray, offsets: np.ndarray, min_period: int, rule: RepetitionRule
) -> tuple[np.ndarray, ...]:
    """Return the tile, period, start and end of each match that forms a run, treating each tile as a separate text."""
    n_words = len(words)
    forward_matches = _find_forward_matches(
        words, offsets, min_period, rule.spacing(min_period)
    )
    periods, starts, ends = _find_forward_matches(
        words[::-1], n_words - offsets[::-1], min_period, rule.spacing(min_period)
    )
    periods, starts, ends = np.hstack(
        [
            forward_matches,
            [periods, n_words - ends - periods, n_words - starts - periods],
        ]
    )

    # Offset the spans by period so that overlapping or adjacent spans merge only if their periods match.
    starts = np.sort(starts + periods * n_words)
    ends = np.sort(ends + periods * n_words)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    sizes = ends[is_gap[1:]] - starts[is_gap[:-1]]
    periods, starts = np.divmod(starts[is_gap[:-1]], max(n_words, 1))

    is_run = sizes + periods >= np.maximum(rule.min_words, rule.min_repeats * periods)
    tiles = np.searchsorted(offsets, starts[is_run], "right") - 1
    starts = starts[is_run] - offsets[tiles]
    return tiles, periods[is_run], starts, starts + sizes[is_run]


def z_function(words: list[int]) -> Iterator[tuple[int, int]]:
    """Yield each shift, starting at 1, with the longest common prefix length of ``words`` and ``words[shift:]``."""
    n_words = len(words)
    lengths = [len(words)]
    left = 0
    right = 0
    for shift in range(1, n_words):
        length = min(lengths[shift - left], right - shift) if shift < right else 0
        while shift + length < n_words and words[length] == words[shift + length]:
            length += 1
        if shift + length > right:
            left, right = shift, shift + length
        lengths.append(length)
        yield shift, length


def _find_forward_matches(
    words: np.ndarray, offsets: np.ndarray, min_period: int, spacing: int
) -> np.ndarray:
    """Return periods, starts and ends of matches extending at least one spacing past a boundary, scanning two ahead."""
    n_boundaries = np.maximum(np.diff(offsets) - min_period, 0) // spacing
    boundaries = np.repeat(offsets[:-1], n_boundaries) + spacing * concat_ranges(
        0, n_boundaries
    )
    limits = np.minimum(
        boundaries + 2 * (spacing + min_period), np.repeat(offsets[1:], n_boundaries)
    )

    padded = np.concatenate(
        [words, np.full(2 * min_period + _PROBED_WORDS, -1, words.dtype)]
    )
    rows, shifts = np.nonzero(
        sliding_window_view(padded, min_period)[boundaries + min_period]
        == padded[boundaries, None]
    )
    for step in range(1, min(spacing, _PROBED_WORDS)):
        positions = boundaries[rows] + step
        is_match = padded[positions] == padded[positions + min_period + shifts]
        rows, shifts = rows[is_match], shifts[is_match]

    rows, matches = np.unique(rows), []
    for start, limit in zip(boundaries[rows].tolist(), limits[rows].tolist()):
        first_shift_by_end = {}
        for shift, length in z_function(padded[start:limit].tolist()):
            if shift >= 2 * min_period:
                break
            if length >= spacing:
                # A span whose period is a multiple of a shorter one ends at the same position as that one's span.
                base_period = first_shift_by_end.setdefault(shift + length, shift)
                if shift >= min_period and (
                    base_period == shift or shift % base_period
                ):
                    matches.append((shift, start, start + length))
                # By the Fine-Wilf theorem, the periods of all remaining long matches are multiples of this one.
                if shift <= spacing and start + shift + length == limit:
                    break
    return np.array(matches, np.int64).reshape(-1, 3).T
