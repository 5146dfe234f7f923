"""Sort a subset of suffixes using a difference cover (Kärkkäinen, Fast BWT in Small Space, 2007).

Suffixes are compared directly on their first ``PERIOD`` bytes. For any two suffixes, some shift smaller
than the period moves both into the *sample*: the positions whose residues are in the cover. Sample
ranks are precomputed, so a tie on a long common prefix is resolved by comparing two ranks instead of
scanning, and memory use does not depend on the length of common prefixes.
"""

import numpy as np

from dosekin.llm.batches import sliding_byte_windows

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_SHIFT_IN_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# Smallest shift that moves two positions into the sample, indexed by their residues.
SHIFTS = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :]).argmax(axis=2)


def word_offsets(start: int, end: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover ``[start, end)`` without reading past ``end``."""
    return [*range(start, end - 8, 8), end - 8]


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes, which must be in bounds. ``depth`` must be at least 8.

    Returns the sorted positions and a mask of those whose prefix differs from the previous one.
    """
    words = sliding_byte_windows(data, ">u8", n_beyond=PERIOD).astype(np.uint64)
    suffixes, is_group_start = _sort_directly(words, suffixes, min(depth, PERIOD))
    # This many bytes remain within the sort depth after any shift.
    sample_depth = max(0, depth - PERIOD + 1) // PERIOD * PERIOD
    ranks = _rank_sample(words, len(data), sample_depth)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shifts = SHIFTS[left % PERIOD, right % PERIOD]
        signs = np.sign(ranks[left + shifts] - ranks[right + shifts])
        tied = np.flatnonzero((signs == 0) & (left != right))
        left, right = left[tied], right[tied]
        for offset in reversed(word_offsets(sample_depth, depth)):
            left_words = words[offset:][left]
            right_words = words[offset:][right]
            mismatches = np.flatnonzero(left_words != right_words)
            signs[tied[mismatches]] = np.where(
                left_words[mismatches] < right_words[mismatches], -1, 1
            )
        return signs

    # Run a three-way quicksort on all tied groups at once. Suffixes equal to their pivot need no further sorting.
    rng = np.random.default_rng(0)
    unresolved = np.flatnonzero(is_tied(is_group_start))
    while len(unresolved):
        tied_suffixes = suffixes[unresolved]
        start_mask = is_group_start[unresolved]
        group_starts = np.flatnonzero(start_mask)
        group_sizes = np.diff(group_starts, append=len(tied_suffixes))
        pivots = tied_suffixes[
            group_starts
            + (rng.random(len(group_starts)) * group_sizes).astype(np.int64)
        ]
        signs = compare(tied_suffixes, np.repeat(pivots, group_sizes))
        _break_ties(tied_suffixes, start_mask, signs)
        suffixes[unresolved], is_group_start[unresolved] = tied_suffixes, start_mask
        unresolved = unresolved[(signs != 0) & is_tied(start_mask)]
    return suffixes, is_group_start


def is_tied(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the items in a sorted sequence that equal an adjacent item."""
    tied = ~is_group_start
    tied[:-1] |= ~is_group_start[1:]
    return tied


def _sort_directly(
    words: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = positions[np.argsort(words[positions])]
    is_group_start = np.ones(len(positions), bool)
    is_group_start[1:] = np.diff(words[positions]) != 0
    for offset in word_offsets(0, depth)[1:]:
        _break_ties(positions, is_group_start, words[offset:][positions])
    return positions, is_group_start


def _rank_sample(words: np.ndarray, n_bytes: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling. Steps are multiples of the period, so they stay in the sample."""
    ranks = np.zeros(n_bytes + depth + PERIOD, np.int32)
    if not depth:
        return ranks
    sample = (np.arange(0, n_bytes, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    sample, is_group_start = _sort_directly(words, sample[sample < n_bytes], PERIOD)
    ranks[sample], sorted_depth = np.cumsum(is_group_start, dtype=np.int32), PERIOD
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        _break_ties(sample, is_group_start, ranks[step:][sample])
        ranks[sample], sorted_depth = (
            np.cumsum(is_group_start, dtype=np.int32),
            sorted_depth + step,
        )
    return ranks


def _break_ties(
    items: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each tied group by ``keys``, updating all three arrays in place. Skip groups whose keys are all equal."""
    group_ids = np.cumsum(is_group_start)
    needs_split = np.zeros(len(items) + 1, bool)
    needs_split[group_ids[1:][(keys[1:] != keys[:-1]) & ~is_group_start[1:]]] = True
    indices = np.flatnonzero(needs_split[group_ids])
    key_order = indices[np.argsort(keys[indices])]
    order = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    items[indices], keys[indices] = items[order], keys[order]
    is_group_start[indices[1:]] |= np.diff(keys[indices]) != 0
