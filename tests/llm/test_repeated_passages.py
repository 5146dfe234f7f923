import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from dosekin.llm.jobs import repeated_passage_report
from dosekin.llm.repeated_passages import remove_repeated_passages
from dosekin.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, sort_suffixes
from tests.expected import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    runs,
)
from tests.tables import read_rows


def brute_force_repeated_passages(rows: list[tuple], min_bytes: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        body[start : start + min_bytes]
        for _, body in encoded_docs
        for start in range(len(body) - min_bytes + 1)
    )
    results = []
    for doc_id, body in encoded_docs:
        match_start_ranges = runs(
            start
            for start in range(len(body) - min_bytes + 1)
            if counts[body[start : start + min_bytes]] > 1
        )
        removed_offsets = {
            offset
            for start, end in match_start_ranges
            for offset in range(start, end + min_bytes - 1)
        }
        results.append(
            (
                doc_id,
                len(body),
                runs(removed_offsets),
                bytes(
                    b for offset, b in enumerate(body) if offset not in removed_offsets
                ),
            )
        )
    return results


def find_repeated_word_indices(rows: list[tuple], ngram_size: int) -> list[set[int]]:
    """For each row, return the indices of words covered by an n-gram that occurs more than once in the corpus."""
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_per_doc = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        for ngrams in ngrams_per_doc
    ]


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), min_bytes, **options
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert_same_rows(actual, brute_force_repeated_passages(rows, min_bytes))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [8, 13, 32, 62, 63, 100, 400])
def test_suffixes_are_sorted_by_prefix(depth):
    base = generate_text(1, 200)
    text = "".join(
        [
            *(replace_random_words(base, n, 1) for n in range(6)),
            "ab" * 300,
            "\0" * 500,
            "ÿ",
            "\0" * 450,
        ]
    ).encode()
    sampled_starts = np.random.default_rng(1).permutation(len(text) - depth + 1)[
        : len(text) * 3 // 4
    ]
    suffixes, is_first = sort_suffixes(
        np.frombuffer(text, np.uint8), sampled_starts, depth
    )
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == sorted(sampled_starts) and prefixes == sorted(prefixes)
    assert is_first.tolist() == [
        prefix != previous for previous, prefix in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.together
def test_edge_case_documents_and_passages_near_min_length(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    base = generate_text(2, 500)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [
                f"A{passage[:400]}B",
                f"C{passage[:400]}D",
                f"E{passage[500:899]}F",
                f"G{passage[500:899]}H",
            ]
        ),
        (5, generate_text(5, 100) + "!" + generate_text(5, 100)),
        (6, "b" * 400),
        (7, "c" * 401),
        (8, "<" + "xyz" * 134 + "xy>"),
        (9, generate_text(9, 40) * 3),
        (10, dict(EDGE_CASE_DOCUMENTS)[9006][55_000:70_000]),
        *((20 + n, replace_random_words(base, n, 3)) for n in range(5)),
    ]
    assert_matches_brute_force(spark, rows, 400)
    assert_matches_brute_force(spark, [], 400)


@pytest.mark.together
def test_splits_oversized_buckets_without_losing_matches(spark):
    passage = generate_text(1, 9)
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {passage[n % 7 :]} {generate_text(n % 50, 3)}{'-' * (n % 60)}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 40, max_bucket_bytes=500)


@pytest.mark.together
def test_detects_repeated_passages_by_word_count(spark):
    long_passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("a", 51), ("b", 50))
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"x {long_passage} y {short_passage}"),
        (2, long_passage.replace(" ", "\n\t")),
        (3, f"{short_passage} {long_passage.upper()}"),
    ]
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=51
    ).collect()
    expected = [
        (doc_id, runs(word_indices))
        for (doc_id, _), word_indices in zip(rows, find_repeated_word_indices(rows, 51))
    ]
    assert_same_rows(
        ((row.doc_id, list(map(tuple, row.word_spans))) for row in actual), expected
    )
    assert expected[-3:] == [(1, [(1, 52)]), (2, [(0, 51)]), (3, [])]
    assert not any(row.spans for row in actual if row.doc_id in (1, 2, 3))


@pytest.mark.together
def test_report_matches_brute_force(spark, generated):
    source = str(Path(generated).with_name("sf0.001"))
    rows = [(row["doc_id"], row["text"]) for row in read_rows(source, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            len(word_indices),
        )
        for (doc_id, n_bytes, spans, retained_bytes), word_indices in zip(
            brute_force_repeated_passages(rows, 400),
            find_repeated_word_indices(rows, 51),
        )
    ]
    assert_same_rows(repeated_passage_report(spark, source), expected)
