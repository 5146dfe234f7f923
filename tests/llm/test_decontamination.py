import hashlib
import re
from collections import defaultdict

import pytest

from dosekin.llm import decontamination
from dosekin.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
)
from dosekin.llm.jobs import contamination_report
from dosekin.llm.statements import CONTAMINATION_SQL
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_ids_and_texts,
    generate_text,
    replace_random_words,
    runs,
)
from tests.tables import make_df, read_rows

ITEMS_SCHEMA = "item_id bigint, text string, window string"
QUESTION_WORDS = generate_text(1, 25).split()

BENCHMARK = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[10:22])),
    (9, "Ä 7 Zebras?"),
    (3, "one two three four five six"),
    (4, "solo"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
CORPUS = EDGE_CASE_DOCUMENTS + list(
    enumerate(
        [
            " ".join(QUESTION_WORDS),
            " ".join(QUESTION_WORDS[:9]),
            " ".join(QUESTION_WORDS[9:18]),
            f"{generate_text(2, 9)} {', '.join(QUESTION_WORDS[2:12])}\n{'_'.join(QUESTION_WORDS[15:])} gap {' '.join(QUESTION_WORDS[:10])}",
            replace_random_words(" ".join(QUESTION_WORDS), 1, 3),
            "Ä-7-ZEBRAS but not ä 7 zebras; solo, SOLO, solos, a nameless item",
            "zero one two three four five",
            "six one two three four five six",
        ]
    )
)


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(config: MatchConfig) -> list[tuple]:
    results = []
    for doc_id, text in CORPUS:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text))
            for item_id, item_text in BENCHMARK
            if tokenize(item_text)
        ):
            size, width = min(len(item_words), config.window_words), min(
                len(item_words), config.shingle_words
            )
            for item_window in (
                item_words[offset : offset + size]
                for offset in range(len(item_words) - size + 1)
            ):
                for start in range(len(words) - size + 1):
                    doc_window = words[start : start + size]
                    shingle_matches = [
                        item_window[n : n + width] == doc_window[n : n + width]
                        for n in range(size - width + 1)
                    ]
                    if 100 * sum(shingle_matches) >= config.min_percent * len(
                        shingle_matches
                    ):
                        matched_positions.update(range(start, start + size))
                        item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                runs(matched_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


@pytest.mark.parametrize(
    "matching, filter_bits", [(MatchConfig(), 1 << 20), (MatchConfig(8, 2, 70), 64)]
)
def test_contamination_matches_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, matching, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    actual = find_contamination(
        make_documents_df(spark, CORPUS),
        make_df(spark, ITEMS_SCHEMA, BENCHMARK),
        matching,
    ).collect()
    assert_same_rows(
        ((*row[:2], list(map(tuple, row.spans)), row.item_ids) for row in actual),
        brute_force_contamination(matching),
    )


@pytest.mark.together
def test_removes_only_contaminated_documents(spark):
    clean_df = remove_contaminated(
        make_documents_df(spark, CORPUS), make_df(spark, ITEMS_SCHEMA, BENCHMARK)
    )
    assert_same_rows(
        collect_ids_and_texts(clean_df),
        (
            row
            for row, result in zip(CORPUS, brute_force_contamination(MatchConfig()))
            if not result[2]
        ),
    )


@pytest.mark.together
def test_handles_empty_corpus_or_benchmark(spark):
    assert_same_rows(
        collect_ids_and_texts(
            remove_contaminated(
                make_documents_df(spark, CORPUS), make_df(spark, ITEMS_SCHEMA, [])
            )
        ),
        CORPUS,
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )


@pytest.mark.together
def test_report_matches_sql_and_reference_search(spark, generated):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item in read_rows(generated, "benchmark"):
        words = tokenize(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(str(item["item_id"]))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for row in read_rows(generated, "documents"):
        words = tokenize(row["text"])
        ngrams = (
            (start, words[start : start + size])
            for start in range(len(words))
            for size in ngram_sizes
        )
        matches = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = sorted(
            {item_id for _, ngram in matches for item_id in item_ids_by_ngram[ngram]}
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    report = contamination_report(spark, generated)
    assert_same_rows(report, expected)
    assert_matches_sql(report, CONTAMINATION_SQL, generated)
