import hashlib
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from dosekin.llm import key_filters, periodic_runs
from dosekin.llm.batches import offsets_of
from dosekin.llm.jobs import describe_runs
from dosekin.llm.periodic_runs import collapse_runs
from dosekin.llm.run_tiles import RepetitionRule, find_runs_in_tiles, z_function
from tests.expected import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

RULES = [RepetitionRule(4, 6), RepetitionRule(2, 1), RepetitionRule(3, 40)]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate randomly truncated, nested repetitions over a tiny vocabulary."""
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(1, 3))
    segments = (
        generate_nested_repeats(rng, depth - 1) * rng.choice([1, 2, 5])
        for _ in range(rng.randint(1, 2))
    )
    return [
        word
        for segment in segments
        for word in segment[: len(segment) - rng.randint(0, len(segment) // 4)]
    ]


def find_all_runs(words: list, rule: RepetitionRule) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, using a brute-force search over periods."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def expected_summary(doc_id: int, words: list[str]) -> tuple:
    runs = find_all_runs(words, RepetitionRule())
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_repeats(words, runs)
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice([" ", " ", "\n\t"]) + word
            for word in generate_nested_repeats(rng)
        )
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(1, 9)} {f'{generate_text(2, period)} ' * 4}end"
        for period in (1, 2, 63, 64, 300)
    ] + ["ha " * 3000]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_z_function_returns_common_prefix_lengths():
    for words in (
        generate_nested_repeats(random.Random(seed), 2) for seed in range(200)
    ):
        expected = [
            (shift, len(os.path.commonprefix([words, words[shift:]])))
            for shift in range(1, len(words))
        ]
        assert list(z_function(words)) == expected


@pytest.mark.parametrize("rule", RULES)
def test_tiles_are_processed_independently(rule):
    tiles = [
        [ord(word) for word in generate_nested_repeats(random.Random(seed))]
        for seed in range(600)
    ] + [[], [7] * 9, [7] * 50]
    words = np.concatenate(tiles).astype(np.int32)
    offsets = offsets_of(np.array(list(map(len, tiles))))
    matches = (
        match
        for exponent in range(11)
        for match in zip(*find_runs_in_tiles(words, offsets, 1 << exponent, rule))
    )
    actual = sorted(
        (tile_id, start, end + period - start, period)
        for tile_id, period, start, end in matches
    )
    assert actual == sorted(
        (tile_id, *run)
        for tile_id, tile in enumerate(tiles)
        for run in find_all_runs(tile, rule)
    )


@pytest.mark.parametrize("rule", RULES)
def test_merges_run_fragments_across_small_tiles(spark, monkeypatch, rule):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 5)
    monkeypatch.setattr(periodic_runs, "SPREAD_BYTES", 200)
    expected = []
    for doc_id, text in make_corpus():
        runs = find_all_runs(tokenize(text), rule)
        words_with_whitespace = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        expected.append(
            (
                doc_id,
                runs,
                text and "".join(remove_repeats(words_with_whitespace, runs)),
            )
        )
    actual = collapse_runs(make_documents_df(spark, make_corpus()), rule).collect()
    assert_same_rows(
        ((row.doc_id, list(map(tuple, row.runs)), row.text) for row in actual), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr(
        "id < 2000 AS is_listed", "xxhash64(id) AS doc_hash"
    )
    matched_df = keys_df.filter(
        key_filters.bloom_might_contain(keys_df.filter("is_listed"), 2000)
    )
    counts = dict(matched_df.groupBy("is_listed").count().collect())
    assert counts[True] == 2000 and counts[False] < 600


@pytest.mark.parametrize("max_slots", [1, key_filters.MAX_SLOTS])
def test_summary_reports_first_most_repeated_run_regardless_of_filter_saturation(
    spark, monkeypatch, max_slots
):
    monkeypatch.setattr(key_filters, "MAX_SLOTS", max_slots)
    rows = [*make_corpus(), (500, "x y x y x y x y z p q p q p q p q")]
    assert_same_rows(
        describe_runs(make_documents_df(spark, rows)),
        (expected_summary(doc_id, tokenize(text)) for doc_id, text in rows),
    )


def test_empty_corpus_has_no_runs(spark):
    assert describe_runs(make_documents_df(spark, [])).collect() == []
