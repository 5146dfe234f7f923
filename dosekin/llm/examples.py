"""Term weighting, nearest-neighbour search and calibrated k-NN scoring, fitted on a bounded labelled sample."""

from typing import NamedTuple

import numpy as np

from dosekin.llm.batches import (
    count_values,
    filter_values,
    offsets_of,
    offsets_to_row_indices,
)
from dosekin.llm.neighbours import BlockMaxIndex, Vectors
from dosekin.llm.words import shingle_hashes, shingle_starts

# Term relevance rises smoothly from 1 towards 1 + RELEVANCE_RANGE. The midpoint is at HALF_RELEVANCE_AT,
# a log-likelihood ratio that fewer than one term in a million reaches by chance.
RELEVANCE_RANGE, HALF_RELEVANCE_AT = 300, 13.0
# Shingle size for detecting shared passages. Matches are extended by this many words on each side to span edits.
PASSAGE_WORDS = 5
# Added to cosine distances so that no single example dominates the vote.
DISTANCE_FLOOR = 0.01
N_CALIBRATION_STEPS = 20


class Bags(NamedTuple):
    """Bag-of-words representation: the distinct term hashes of each text and their counts."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray, offsets: np.ndarray) -> "Bags":
        return cls(*count_values(word_hashes.astype(np.int64), offsets))


class ExampleIndex:
    """TF-IDF index of the labelled examples. ``term_weights`` is aligned with the sorted ``vocabulary``."""

    def __init__(
        self,
        bags: Bags,
        labels: np.ndarray,
        vocabulary: np.ndarray,
        term_weights: np.ndarray,
    ):
        self._vocabulary = vocabulary
        self._term_weights = term_weights
        # Cluster examples into blocks by label and most frequent term, which is a proxy for language.
        count_order = np.lexsort((bags.counts, offsets_to_row_indices(bags.offsets)))
        top_terms = np.append(bags.terms[count_order], 0)[bags.offsets[1:] - 1]
        layout = np.lexsort((np.diff(bags.offsets), top_terms, labels))
        self._index = BlockMaxIndex(self._project(bags)[0], len(vocabulary), layout)

    def search(self, bags: Bags, k: int) -> tuple[np.ndarray, ...]:
        """Return each text's nearest examples, their dot products, its squared norm and an out-of-vocabulary mask.

        Out-of-vocabulary terms affect neither the ranking nor the dot products, and are excluded from the norm.
        """
        vectors, squared_norms, is_oov = self._project(bags)
        neighbours, cosines = self._index.nearest(vectors, k)
        return (
            neighbours,
            cosines * np.sqrt(squared_norms)[:, None],
            squared_norms,
            is_oov,
        )

    def _project(self, bags: Bags) -> tuple[Vectors, np.ndarray, np.ndarray]:
        term_indices = np.searchsorted(self._vocabulary, bags.terms)
        in_vocab = term_indices < len(self._vocabulary)
        in_vocab[in_vocab] = (
            self._vocabulary[term_indices[in_vocab]] == bags.terms[in_vocab]
        )
        terms, offsets = filter_values(term_indices, bags.offsets, in_vocab)
        weights = (1 + np.log(bags.counts[in_vocab])) * self._term_weights[terms]
        row_indices = offsets_to_row_indices(offsets)
        squared_norms = np.bincount(row_indices, weights**2, len(offsets) - 1).astype(
            float
        )
        return (
            Vectors(terms, weights / np.sqrt(squared_norms)[row_indices], offsets),
            squared_norms,
            ~in_vocab,
        )


class KnnClassifier:
    """Estimates the probability that a text is toxic from the labels of its nearest neighbours.

    Votes are calibrated by isotonic regression of each example's label on the leave-one-out vote of its
    ``neighbours``. ``sample_weights`` gives the number of labelled documents each example represents.
    """

    def __init__(
        self,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        neighbours: np.ndarray,
        cosines: np.ndarray,
    ):
        # A missing neighbour has index -1, which selects the appended sentinel.
        self._toxic = np.append(labels, 0)
        self._prior = np.average(labels, weights=sample_weights) if len(labels) else 0.0
        is_not_self = neighbours != np.arange(len(labels))[:, None]
        cosines = np.where(
            is_not_self & (is_not_self.cumsum(axis=1) < neighbours.shape[1]), cosines, 0
        )
        self._curve = _calibrate(
            self._vote(neighbours, cosines),
            labels,
            sample_weights * cosines.any(axis=1),
        )

    def score(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return calibrated toxicity probabilities, falling back to the class prior for texts without neighbours."""
        scores = np.interp(
            self._vote(neighbours, cosines),
            np.linspace(0, 1, len(self._curve)),
            self._curve,
        )
        return np.where(cosines.any(axis=1), scores, self._prior)

    def _vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Compute the distance-weighted vote. The prior acts as a neighbour at cosine 0.5 to damp distant ones."""
        weights = (cosines / (1 - cosines + DISTANCE_FLOOR)) ** 2
        return ((weights * self._toxic[neighbours]).sum(axis=1) + self._prior) / (
            weights.sum(axis=1) + 1
        )


def compute_term_contributions(
    word_hashes: np.ndarray, offsets: np.ndarray, bags: Bags
) -> np.ndarray:
    """Return a weight for each term in ``bags``, given the examples' ``word_hashes`` in text order.

    A heavily duplicated toxic text, or boilerplate found in a few, must not make all its terms look toxic.
    A term that occurs in an example only within a passage shared by n examples therefore gets weight 1/n.
    """
    starts, shingle_offsets = shingle_starts(offsets, PASSAGE_WORDS)
    shingles = shingle_hashes(word_hashes.view(np.uint64), starts, PASSAGE_WORDS)
    unique_shingles, doc_freqs = np.unique(
        count_values(shingles.copy(), shingle_offsets)[0], return_counts=True
    )
    doc_freqs = doc_freqs[np.searchsorted(unique_shingles, shingles)].astype(np.int32)
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    next_rows = np.searchsorted(offsets, starts, "right")
    n_copies = np.ones(len(word_hashes), np.int32)
    for shift in range(-PASSAGE_WORDS, 2 * PASSAGE_WORDS):
        np.maximum.at(
            n_copies,
            np.clip(starts + shift, offsets[next_rows - 1], offsets[next_rows] - 1),
            doc_freqs,
        )
    copies_by_term = n_copies[
        np.lexsort((word_hashes, offsets_to_row_indices(offsets)))
    ]
    return 1 / np.minimum.reduceat(copies_by_term, offsets_of(bags.counts)[:-1])


def compute_term_relevance(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Return a relevance factor of at least 1 per term, given its weighted counts in toxic and clean examples.

    The factor grows with the log-likelihood ratio (Dunning 1993) for terms over-represented in toxic examples.
    """
    llr = np.zeros(len(n_toxic))
    if n_toxic.any() and n_clean.any():
        n_total = n_toxic + n_clean
        base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
        for observed, expected in (
            (n_toxic, n_total * base_rate),
            (n_clean, n_total * (1 - base_rate)),
        ):
            llr += (
                (n_toxic > n_total * base_rate)
                * observed
                * np.log(np.where(observed > 0, observed / expected, 1))
            )
    return 1 + RELEVANCE_RANGE * llr**4 / (llr**4 + HALF_RELEVANCE_AT**4)


def _calibrate(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit probabilities at evenly spaced votes, smoothing each bin with a pseudo-observation equal to its vote."""
    bins = np.rint(votes * N_CALIBRATION_STEPS).astype(np.int64)
    n_points = N_CALIBRATION_STEPS + 1
    total_cumsum = np.cumsum([0, *(np.bincount(bins, weights, n_points) + 1)])
    toxic_cumsum = np.cumsum(
        [
            0,
            *(
                np.bincount(bins, weights * labels, n_points)
                + np.linspace(0, 1, n_points)
            ),
        ]
    )

    def toxic_rate(first: int, last: int) -> float:
        return (toxic_cumsum[last + 1] - toxic_cumsum[first]) / (
            total_cumsum[last + 1] - total_cumsum[first]
        )

    # The max-min formula of isotonic regression.
    curve = [
        max(
            min(toxic_rate(first, last) for last in range(point, n_points))
            for first in range(point + 1)
        )
        for point in range(n_points)
    ]
    return np.clip(curve, 0, 1)
