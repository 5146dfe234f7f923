"""Tests for toxicity scoring. The toxic terms are made-up words."""

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pytest

from dosekin.llm.batches import offsets_of
from dosekin.llm.examples import (
    DISTANCE_FLOOR,
    HALF_RELEVANCE_AT,
    N_CALIBRATION_STEPS,
    PASSAGE_WORDS,
    RELEVANCE_RANGE,
)
from dosekin.llm.jobs import toxicity_scores
from dosekin.llm.neighbours import BLOCK_SIZE, BlockMaxIndex, Vectors
from dosekin.llm.toxicity import THRESHOLD, ToxicityConfig, remove_toxic, score_toxicity
from tests.expected import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_ids_and_texts,
    generate_text,
    replace_random_words,
)
from tests.tables import make_df, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic bigint, text string"
INSULTS = ["grobnik", "ZÜRFLE", "plonkus", "drabbit", "snerk"]


def to_sparse(dense: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(dense)
    return Vectors(
        terms, dense[rows, terms], offsets_of(np.count_nonzero(dense, axis=1))
    )


def make_corpus() -> list[tuple[int, str]]:
    """Build a corpus with a few toxic terms appended to every seventh document."""
    rng = random.Random(1)
    texts = [generate_text(n, rng.choice([8, 60, 300])) for n in range(700)]
    texts[::7] = (
        f"{text} {', '.join(rng.choices(INSULTS, k=3))}!" for text in texts[::7]
    )
    return list(enumerate(texts))


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))


def compute_relevance_factors(examples: list[tuple[tuple, int]]) -> dict[str, float]:
    """Return relevance factors for words overrepresented in toxic examples, given (words, label) pairs."""
    ngram_size, (clean_counts, toxic_counts) = PASSAGE_WORDS, (Counter(), Counter())
    ngrams_per_doc = [
        [
            words[start : start + ngram_size]
            for start in range(len(words) - ngram_size + 1)
        ]
        for words, _ in examples
    ]
    ngram_doc_freq = Counter(
        ngram for ngrams in ngrams_per_doc for ngram in set(ngrams)
    )
    for (words, label), ngrams in zip(examples, ngrams_per_doc):
        word_weights = Counter()
        for position, word in enumerate(words):
            nearby_ngrams = ngrams[
                max(position - 2 * ngram_size + 1, 0) : position + ngram_size + 1
            ]
            word_weights[word] = max(
                word_weights[word],
                1 / max(map(ngram_doc_freq.get, nearby_ngrams), default=1),
            )
        (toxic_counts if label else clean_counts).update(word_weights)
    base_rate = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    factors = {}
    for word in toxic_counts:
        toxic_rate = toxic_counts[word] / (toxic_counts[word] + clean_counts[word])
        if toxic_rate > base_rate:
            log_likelihood_ratio = toxic_counts[word] * math.log(
                toxic_rate / base_rate
            ) + clean_counts[word] * math.log((1 - toxic_rate) / (1 - base_rate) or 1)
            factors[word] = 1 + RELEVANCE_RANGE / (
                1 + (HALF_RELEVANCE_AT / log_likelihood_ratio) ** 4
            )
    return factors


def fit_isotonic_calibration(votes: list[tuple[float, int]]) -> list[float]:
    """Fit the calibration curve using the pool adjacent violators algorithm."""
    pools = []
    for step in range(N_CALIBRATION_STEPS + 1):
        step_labels = [
            label for vote, label in votes if round(vote * N_CALIBRATION_STEPS) == step
        ]
        labels, n_steps = [step / N_CALIBRATION_STEPS, *step_labels], 1
        while pools and np.mean(pools[-1][0]) > np.mean(labels):
            previous_labels, n_previous_steps = pools.pop()
            labels, n_steps = previous_labels + labels, n_previous_steps + n_steps
        pools.append((labels, n_steps))
    return [np.mean(labels) for labels, n_steps in pools for _ in range(n_steps)]


def brute_force_scores(
    rows: list[tuple], labels_by_id: dict[int, int], config: ToxicityConfig
) -> Iterator[tuple]:
    """Yield (doc_id, score, neighbours) for each row by comparing its text with every labelled example."""

    def compute_tfidf(text: str | None) -> dict[str, float]:
        weights = {
            word: (1 + math.log(count))
            * (1 + math.log((1 + len(rows)) / (1 + doc_freq[word])))
            * factors.get(word, 1)
            for word, count in Counter(tokenize(text)).items()
        }
        norm = math.hypot(*weights.values())
        return {word: weight / norm for word, weight in weights.items()}

    def find_neighbours(
        query: dict[str, float], exclude_id: int | None = None
    ) -> list[tuple]:
        cosines = {
            example_id: sum(query.get(word, 0) * vector[word] for word in vector)
            for example_id, vector in examples.items()
        }
        ranked_ids = sorted(
            (
                example_id
                for example_id in examples
                if cosines[example_id] and example_id != exclude_id
            ),
            key=lambda example_id: (-cosines[example_id], example_id),
        )
        return [
            (example_id, cosines[example_id], labels_by_id[example_id])
            for example_id in ranked_ids[: config.n_neighbours]
        ]

    def compute_weighted_vote(neighbours: list[tuple]) -> float:
        _, cosines, labels = np.transpose(neighbours)
        return np.average(
            [prior, *labels],
            weights=[1, *(cosines / (1 - cosines + DISTANCE_FLOOR)) ** 2],
        )

    doc_freq = Counter(word for _, text in rows for word in set(tokenize(text)))
    texts = dict(rows)
    factors = (
        compute_relevance_factors(
            [
                (tokenize(texts[example_id]), labels_by_id[example_id])
                for example_id in labels_by_id
            ]
        )
        if config.weigh_by_labels
        else {}
    )
    examples = {
        example_id: compute_tfidf(texts[example_id]) for example_id in labels_by_id
    }
    prior = np.mean([*labels_by_id.values()])
    curve = fit_isotonic_calibration(
        [
            (
                compute_weighted_vote(find_neighbours(vector, exclude_id=example_id)),
                labels_by_id[example_id],
            )
            for example_id, vector in examples.items()
            if vector
        ]
    )
    for doc_id, text in rows:
        if neighbours := find_neighbours(compute_tfidf(text)):
            yield doc_id, np.interp(
                compute_weighted_vote(neighbours), np.linspace(0, 1, len(curve)), curve
            ), neighbours
        else:
            yield doc_id, prior, []


@pytest.mark.parametrize(
    "n_vectors, count", [(0, 3), (5, 8), (64, 1), (700, 15), (700, 100), (4000, 15)]
)
def test_index_returns_exact_nearest_neighbours(n_vectors, count):
    rng = np.random.default_rng(n_vectors)
    dense = rng.integers(1, 3, (n_vectors + 200, 12)) * (
        rng.random((n_vectors + 200, 12)) < 0.15
    )
    dense[np.arange(len(dense)), rng.integers(0, 12, len(dense))] = 1
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex(
        to_sparse(dense[200:]), 12, layout=np.argsort(dense[200:].argmax(axis=1))
    )
    neighbour_ids, cosines = index.nearest(to_sparse(dense[:200]), count)
    for actual_ids, actual_cosines, all_cosines in zip(
        neighbour_ids, cosines, dense[:200] @ dense[200:].T
    ):
        expected_ids = [
            n
            for n in np.argsort(-all_cosines.round(10), kind="stable")[:count]
            if all_cosines[n] > 0
        ]
        assert actual_ids.tolist() == expected_ids + [-1] * (count - len(expected_ids))
        assert actual_cosines[: len(expected_ids)] == pytest.approx(
            all_cosines[expected_ids]
        )


@pytest.mark.together
def test_classifies_unlabelled_documents_from_labelled_examples(spark):
    # Many near-duplicates of a toxic document must not cause its neutral words to be scored as toxic.
    near_duplicates = [
        (
            7000 + 7 * n,
            replace_random_words(generate_text(5000, 300), n, 2) + " snerk plonkus",
        )
        for n in range(60)
    ]
    rows = make_corpus() + near_duplicates + EDGE_CASE_DOCUMENTS
    label_rows = [
        (doc_id, int(doc_id % 7 == 0))
        for doc_id, _ in make_corpus()[:500] + near_duplicates
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, (0, 0), (1, None), (None, 1), (123456, 1), (9001, 0), (9008, 0)],
    )
    scored_rows = score_toxicity(
        make_documents_df(spark, rows), labels_df, ToxicityConfig(max_examples=450)
    ).collect()
    toxic_ids = {
        doc_id for doc_id, _ in make_corpus() + near_duplicates if doc_id % 7 == 0
    }
    assert_same_rows(
        ((row.doc_id, row.score >= THRESHOLD) for row in scored_rows),
        ((doc_id, doc_id in toxic_ids) for doc_id, _ in rows),
    )
    unmatched_ids = {row.doc_id for row in scored_rows if not row.evidence}
    assert unmatched_ids == {9001, 9002, 9003, 9004, 9005, 9007, None}
    for row in filter(lambda row: row.evidence, scored_rows):
        cosines = [example.cosine for example in row.evidence]
        assert (
            0 <= row.score <= 1
            and len(cosines) == 3
            and cosines == sorted(cosines, reverse=True)
        )
        assert (
            (row.evidence[0].doc_id in toxic_ids)
            == (row.doc_id in toxic_ids)
            == row.evidence[0].toxic
        )
    filtered_df = remove_toxic(make_documents_df(spark, rows), labels_df)
    assert_same_rows(
        collect_ids_and_texts(filtered_df),
        (row for row in rows if row[0] not in toxic_ids),
    )


@pytest.mark.together
@pytest.mark.parametrize("weigh_by_labels", [False, True])
def test_neighbours_cosines_and_scores_match_brute_force(spark, weigh_by_labels):
    unseen_word_docs = [
        (800, "xylo qwert xylo"),
        (801, f"xylo qwert {generate_text(801, 5)}"),
        (802, f"Snerk zürfle {'blip ' * 9}"),
    ]
    rows = [
        (
            n,
            f"{generate_text(20_000 + n, 20)} {generate_text(30_000 + n % 140, 7)} {text}",
        )
        for n, text in make_corpus()[:330]
    ]
    rows += unseen_word_docs + EDGE_CASE_DOCUMENTS
    labels_by_id = {n: int(n % 7 == 0 or n % 50 == 1) for n in range(280)} | {9002: 0}
    config = ToxicityConfig(
        n_neighbours=5, n_evidence=5, weigh_by_labels=weigh_by_labels
    )
    actual = score_toxicity(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels_by_id.items()),
        config,
    ).collect()

    def sort_rows(scored_rows) -> list:
        return sorted(
            scored_rows,
            key=lambda row: (str(row[0]), [example[0] for example in row[2]]),
        )

    for row, expected in zip(
        sort_rows(actual),
        sort_rows(brute_force_scores(rows, labels_by_id, config)),
        strict=True,
    ):
        assert (row.doc_id, row.score) == (
            expected[0],
            pytest.approx(expected[1], abs=1e-7),
        )
        assert list(map(tuple, row.evidence)) == [
            pytest.approx(example, abs=1e-9) for example in expected[2]
        ]
    assert [row[1:] for row in actual if row.doc_id == 800] == [
        (pytest.approx(np.mean([*labels_by_id.values()])), [])
    ]


def test_prunes_blocks_that_cannot_contain_top_k_matches(monkeypatch):
    dense = np.eye(10).repeat(BLOCK_SIZE, axis=0) + 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex(to_sparse(dense), 10, layout=np.arange(len(dense)))
    cell_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda cells, *args: cell_counts.append(len(cells))
        or original_score(cells, *args),
    )
    assert index.nearest(to_sparse(dense[-1:]), 2)[0].tolist() == [
        [9 * BLOCK_SIZE, 9 * BLOCK_SIZE + 1]
    ]
    assert cell_counts == [10]


@pytest.mark.together
def test_sample_is_bounded_and_ties_are_broken_by_doc_id(spark):
    rows = [(doc_id, "one two three") for doc_id in range(40)]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 4)) for doc_id, _ in rows]
    )
    for limits, n_toxic, n_clean in [
        ({"max_examples": 10}, 4, 6),
        ({"max_words_per_label": 8}, 2, 2),
    ]:
        evidence = (
            score_toxicity(docs_df, labels_df, ToxicityConfig(n_evidence=15, **limits))
            .first()
            .evidence
        )
        assert [example.toxic for example in evidence] == [1] * n_toxic + [0] * n_clean
        assert evidence == sorted(evidence)


@pytest.mark.together
def test_score_falls_back_to_prior_when_examples_have_no_words(spark):
    rows = [(doc_id, text) for doc_id, text in enumerate([None, "", " ", "?!"] * 5)]
    scored_rows = score_toxicity(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx([0.5] * len(rows))


@pytest.mark.together
def test_scores_are_zero_without_labelled_examples(spark):
    scored_df = score_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_same_rows(
        scored_df, ((doc_id, 0.0, []) for doc_id, _ in EDGE_CASE_DOCUMENTS)
    )
    assert (
        score_toxicity(
            make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.together
def test_held_out_labels_are_predicted(spark, generated):
    # Smaller scale factors have too few toxic examples for the rarer toxic terms to occur more than once.
    source = str(Path(generated).with_name("sf0.1"))
    labels_by_id = {row["doc_id"]: row["toxic"] for row in read_rows(source, "labels")}
    held_out_rows = [
        row
        for row in toxicity_scores(spark, source).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    n_true_positives = sum(
        row.predicted and labels_by_id[row.doc_id] for row in held_out_rows
    )
    assert (
        2
        * n_true_positives
        / sum(row.predicted + labels_by_id[row.doc_id] for row in held_out_rows)
        > 0.93
    )
    assert (
        np.mean([(row.score - labels_by_id[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.03
    )
