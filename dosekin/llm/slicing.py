"""Nearest-neighbour search in a small codebook by intersecting one slice per dimension (Nene and Nayar 1997)."""

import numpy as np

_MASK_BITS = 64


class SliceIndex:
    """Index of integer entries, sorted per dimension, with a prefix bitmask of the entries before each position.

    In each dimension, the entries within a radius of a point form a contiguous range of the sort order,
    given by the XOR of two prefix masks. An entry outside any of these ranges cannot be within the radius.
    """

    def __init__(self, entries: np.ndarray):
        n_entries, n_dimensions = entries.shape
        self._entries = entries
        self._order = np.argsort(entries, axis=0, kind="stable").T
        self._coordinates = np.take_along_axis(entries.T, self._order, axis=1)
        entry_ids = np.arange(n_entries)
        entry_masks = np.zeros((n_entries, -(-n_entries // _MASK_BITS)), "<u8")
        entry_masks[entry_ids, entry_ids // _MASK_BITS] = np.uint64(1) << (
            entry_ids % _MASK_BITS
        ).astype(np.uint64)
        self._prefix_masks = np.zeros(
            (n_dimensions, n_entries + 1, entry_masks.shape[1]), "<u8"
        )
        self._prefix_masks[:, 1:] = np.bitwise_or.accumulate(
            entry_masks[self._order], axis=1
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry, breaking ties by lowest index."""
        point_ids, entry_ids = np.nonzero(self.candidates(points))
        distances = self._squared_distances(points[point_ids], entry_ids)
        starts = np.searchsorted(point_ids, np.arange(len(points)))
        minima = np.minimum.reduceat(distances, starts)
        return (
            np.minimum.reduceat(
                np.where(distances == minima[point_ids], entry_ids, len(self._entries)),
                starts,
            ),
            minima,
        )

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a (point, entry) mask of the entries within each point's initial radius in every dimension."""
        radii = self._initial_radii(points)
        masks = np.tile(self._prefix_masks[0, -1], (len(points), 1))
        for coordinates, prefix_masks, query in zip(
            self._coordinates, self._prefix_masks, points.T
        ):
            start = np.searchsorted(coordinates, query - radii)
            end = np.searchsorted(coordinates, query + radii, "right")
            masks &= prefix_masks[end] ^ prefix_masks[start]
        return np.unpackbits(
            masks.view(np.uint8), axis=1, count=len(self._entries), bitorder="little"
        )

    def _initial_radii(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to the closer of its two neighbours along the widest dimension, rounded up."""
        widest_dim = np.ptp(self._coordinates, axis=1).argmax()
        upper = np.searchsorted(self._coordinates[widest_dim], points[:, widest_dim])
        neighbours = (
            self._order[widest_dim].take(positions, mode="clip")
            for positions in (upper - 1, upper)
        )
        squared_radii = np.minimum(
            *(self._squared_distances(points, entry_ids) for entry_ids in neighbours)
        )
        return np.ceil(np.sqrt(squared_radii)).astype(np.int64)

    def _squared_distances(
        self, points: np.ndarray, entry_ids: np.ndarray
    ) -> np.ndarray:
        deltas = points - self._entries[entry_ids]
        return np.einsum("ij,ij->i", deltas, deltas)
