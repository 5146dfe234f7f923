"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel 2011)."""

from typing import NamedTuple

import numpy as np

from dosekin.llm.batches import offsets_to_row_indices, concat_ranges, row_ranges

BLOCK_SIZE = 128
_QUERY_TERMS_AT_ONCE, _QUERIES_AT_ONCE = 2048, 64

# A match is packed into one integer that sorts by cosine (quantized to 2^-36), with ties going to the lower vector id.
_COSINE_SCALE, _NUMBER_BITS = float(1 << 36), 24
_NUMBER_MASK = (1 << _NUMBER_BITS) - 1


class Vectors(NamedTuple):
    """Sparse vectors in CSR format with positive weights. Each row has unit length or is empty."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def rows(self, start: int, end: int) -> "Vectors":
        span = slice(self.offsets[start], self.offsets[end])
        return Vectors(
            self.terms[span],
            self.weights[span],
            self.offsets[start : end + 1] - span.start,
        )


class BlockMaxIndex:
    """Inverted index that splits each term's postings into one *cell* per block of vectors containing the term.

    Maximum weights are stored per cell, so the index grows with the postings, not with terms times blocks.
    They give an upper bound on a query's cosine with any vector in a block. Blocks are scored in descending
    bound order until no remaining block can reach the current top matches. ``layout`` is the order in which
    vectors are assigned to blocks. It does not affect results, but grouping similar vectors improves pruning.
    """

    def __init__(self, vectors: Vectors, n_terms: int, layout: np.ndarray):
        self._n_vectors = len(vectors.offsets) - 1
        if self._n_vectors > _NUMBER_MASK:
            raise ValueError(f"an index holds at most {_NUMBER_MASK} vectors")
        self._n_blocks = self._n_vectors // BLOCK_SIZE + 1
        vector_ids = offsets_to_row_indices(vectors.offsets).astype(np.int32)
        blocks = (np.argsort(layout) // BLOCK_SIZE).astype(np.int32)[vector_ids]
        order = np.lexsort((blocks, vectors.terms))
        self._numbers = vector_ids[order]
        self._weights = vectors.weights[order]
        terms = vectors.terms[order]
        blocks = blocks[order]
        cell_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._term_offsets = np.searchsorted(terms[cell_starts], np.arange(n_terms + 1))
        self._cell_offsets = np.append(cell_starts, len(order))
        self._cell_blocks, self._cell_max = blocks[cell_starts], np.maximum.reduceat(
            self._weights, cell_starts
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector ids and cosines of each query's top ``k`` matches, best first, padded with -1 and 0."""
        top_k = np.zeros((len(queries.offsets) - 1, k), np.int64)
        cumulative_cost = queries.offsets + np.arange(len(top_k) + 1) * (
            _QUERY_TERMS_AT_ONCE // _QUERIES_AT_ONCE
        )
        for start, end in row_ranges(cumulative_cost, _QUERY_TERMS_AT_ONCE):
            self._search(queries.rows(start, end), top_k[start:end])
        cosines = (top_k >> _NUMBER_BITS) / _COSINE_SCALE
        return np.where(cosines > 0, _NUMBER_MASK - (top_k & _NUMBER_MASK), -1), cosines

    def _search(self, queries: Vectors, top_k: np.ndarray) -> None:
        n_cells = (
            self._term_offsets[queries.terms + 1] - self._term_offsets[queries.terms]
        )
        cells = concat_ranges(self._term_offsets[queries.terms], n_cells)
        rows = np.repeat(offsets_to_row_indices(queries.offsets), n_cells)
        weights = np.repeat(queries.weights, n_cells)
        blocks = rows * self._n_blocks + self._cell_blocks[cells]
        bounds = np.bincount(
            blocks, weights * self._cell_max[cells], len(top_k) * self._n_blocks
        )
        bounds = np.ceil(bounds * _COSINE_SCALE).reshape(len(top_k), -1)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)

        # Score four times as many blocks each iteration, so queries that cannot stop early need few iterations.
        rank_limit = 1
        while (
            selected := (ranks < rank_limit)
            & (bounds >= np.maximum(top_k[:, -1:] >> _NUMBER_BITS, 1))
        ).any():
            indices = np.flatnonzero(selected.ravel()[blocks])
            self._keep_best(
                self._score(
                    cells[indices], rows[indices], weights[indices], len(top_k)
                ),
                top_k,
            )
            bounds[selected], rank_limit = 0, 4 * rank_limit + 1

    def _score(
        self, cells: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Accumulate query-by-vector dot products over ``cells``, given each cell's query row and weight."""
        n_postings = self._cell_offsets[cells + 1] - self._cell_offsets[cells]
        postings = concat_ranges(self._cell_offsets[cells], n_postings)
        flat_indices = np.repeat(rows * self._n_vectors, n_postings)
        products = np.repeat(weights, n_postings)
        flat_indices += self._numbers.take(postings)
        products *= self._weights.take(postings)
        return np.bincount(flat_indices, products, n_rows * self._n_vectors).reshape(
            n_rows, -1
        )

    @staticmethod
    def _keep_best(cosines: np.ndarray, top_k: np.ndarray) -> None:
        thresholds = np.maximum((top_k[:, -1:] >> _NUMBER_BITS) - 1, 0) / _COSINE_SCALE
        vector_ids = np.flatnonzero((cosines > thresholds).any(axis=0))
        quantized = np.rint(cosines[:, vector_ids] * _COSINE_SCALE).astype(np.int64)
        matches = np.sort(
            np.hstack([top_k, quantized << _NUMBER_BITS | (_NUMBER_MASK - vector_ids)]),
            axis=1,
        )
        top_k[:] = matches[:, ::-1][:, : top_k.shape[1]]
