import itertools

import pytest
from pyspark.sql import functions as F

from dosekin.llm import grids, jaccard, overlap_bounds
from dosekin.llm.jaccard import (
    SimilarityConfig,
    group_near_duplicates,
    remove_near_duplicates,
    find_similar_pairs,
)
from dosekin.llm.jobs import near_duplicate_groups
from dosekin.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_ids_and_texts,
    generate_text,
    replace_random_words,
)
from tests.tables import read_rows


def make_corpus() -> list[tuple[int, str]]:
    """Build chained near-duplicates above and below any threshold, prefixes of one text, and texts sharing a passage."""
    texts = [generate_text(1, 120)]
    for n in range(150):
        texts.append(replace_random_words(texts[n // 3], n, 1 + n % 4))
    texts += [
        generate_text(2, n_words) for n_words in (20, 23, 24, 33, 44, 54, 88, 103)
    ]
    texts += [f"{generate_text(3, 60)} {generate_text(n, 3 + n)}" for n in range(20)]
    texts += ["Hello World", "hello\t\nWORLD ", "hello", "É", "é"]
    return [(n * 89 % 1000, text) for n, text in enumerate(texts)]


def brute_force_clusters(
    rows: list[tuple], config: SimilarityConfig
) -> tuple[dict, list, dict]:
    """Return the shingle set per document, all similar pairs, and the connected component per document."""
    shingle_sets, width = {}, config.shingle_words
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
    pairs, components = [], {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if not left.isdisjoint(right) and 100 * len(
            left & right
        ) >= config.min_percent * len(left | right):
            pairs.append((left_id, right_id, len(left & right) / len(left | right)))
            min_root, max_root = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return shingle_sets, pairs, components


@pytest.mark.parametrize(
    "similarity, crowd",
    [
        (SimilarityConfig(4, 85), 64),
        (SimilarityConfig(4, 85), 0),
        (SimilarityConfig(2, 50), 2),
    ],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, crowd):
    monkeypatch.setattr(grids, "ROWS_PER_TILE", 4)
    monkeypatch.setattr(overlap_bounds, "CROWD", crowd)
    shingle_sets, _, components = brute_force_clusters(make_corpus(), similarity)
    actual = group_near_duplicates(
        make_documents_df(
            spark, [*make_corpus(), (1, None), (2, " "), (None, "hello")]
        ),
        similarity,
    )
    expected_edge_cases = [
        (1, 0, 1),
        (2, 0, 2),
        (None, 1, next(doc_id for doc_id, text in make_corpus() if text == "hello")),
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(shingle_sets[doc_id]), components[doc_id])
            for doc_id in shingle_sets
        ]
        + expected_edge_cases,
    )


@pytest.mark.parametrize("crowd, tightness", [(64, 32), (0, 32), (0, 1)])
def test_similarity_join_finds_all_pairs(spark, monkeypatch, crowd, tightness):
    monkeypatch.setattr(overlap_bounds, "TIGHTNESS", tightness)
    monkeypatch.setattr(grids, "ROWS_PER_TILE", 4)
    monkeypatch.setattr(overlap_bounds, "CROWD", crowd)
    shingle_sets, pairs, _ = brute_force_clusters(make_corpus(), SimilarityConfig())
    canonical_ids = {
        doc_id: min(
            other
            for other in shingle_sets
            if shingle_sets[other] == shingle_sets[doc_id]
        )
        for doc_id in shingle_sets
    }
    actual_pairs, members = find_similar_pairs(
        make_documents_df(spark, [*make_corpus(), (1, "")])
    )
    assert_same_rows(
        actual_pairs,
        (
            pair
            for pair in pairs
            if all(canonical_ids[doc_id] == doc_id for doc_id in pair[:2])
        ),
    )
    assert_same_rows(members, [*canonical_ids.items(), (1, None)])


@pytest.mark.together
def test_keeps_one_document_per_group(spark):
    _, _, components = brute_force_clusters(make_corpus(), SimilarityConfig())
    deduplicated_df = remove_near_duplicates(
        make_documents_df(spark, make_corpus() + EDGE_CASE_DOCUMENTS)
    )
    representatives = [row for row in make_corpus() if row[0] in components.values()]
    assert_same_rows(
        collect_ids_and_texts(deduplicated_df),
        [*representatives, *set(EDGE_CASE_DOCUMENTS)],
    )


@pytest.mark.together
def test_removes_fragments_whose_originals_are_near_duplicates(spark):
    prefix = generate_text(1, 200)
    suffixes = [generate_text(n, 9) for n in range(2, 6)]
    originals = make_documents_df(
        spark,
        [(n, f"{prefix}\n{suffix}") for n, suffix in enumerate(suffixes)]
        + EDGE_CASE_DOCUMENTS,
    )
    rows = [
        (1, f"{prefix}\n{suffixes[1]}"),
        (2, suffixes[2]),
        (3, "not from the original"),
    ]
    deduplicated_df = remove_near_duplicates(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS), originals=originals
    )
    assert_same_rows(
        collect_ids_and_texts(deduplicated_df),
        [rows[0], rows[2], *set(EDGE_CASE_DOCUMENTS)],
    )


def test_documents_just_below_threshold_produce_few_candidate_pairs(spark, monkeypatch):
    """With prefix filtering alone, each of 4,000 such documents would produce about 75,000 candidate pairs."""
    base_text = generate_text(1, 300)
    candidates_per_doc = []

    def count_and_assign_tiles(sides, salt):
        candidates_per_doc.append(
            sides["n_hosts"].agg(F.sum("n_guests")).first()[0] / len(rows)
        )
        return grids.deal_into_tiles(sides, salt)

    monkeypatch.setattr(jaccard, "deal_into_tiles", count_and_assign_tiles)
    for n_documents in (1000, 4000):
        rows = [(n, replace_random_words(base_text, n, 6)) for n in range(n_documents)]
        group_near_duplicates(make_documents_df(spark, rows), SimilarityConfig(4, 85))
    assert max(candidates_per_doc) < overlap_bounds.CROWD


@pytest.mark.together
def test_empty_corpus_has_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.together
def test_job_matches_sql_and_brute_force(spark, generated):
    actual = near_duplicate_groups(spark, generated)
    assert_matches_sql(actual, NEAR_DUPLICATE_GROUPS_SQL, generated)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(generated, "documents")]
    shingle_sets, _, components = brute_force_clusters(
        [row for row in rows if row[1].encode().split()], SimilarityConfig(4, 85)
    )
    assert_same_rows(
        actual,
        (
            (doc_id, len(shingle_sets.get(doc_id, ())), components.get(doc_id, doc_id))
            for doc_id, _ in rows
        ),
    )
