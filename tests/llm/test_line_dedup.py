import random

import pytest
from pyspark.sql import functions as F

from dosekin.llm import grids, line_dedup, line_groups
from dosekin.llm.edit_distance import within_edits
from dosekin.llm.jobs import deduplicated_lines
from dosekin.llm.line_dedup import deduplicate_lines, remove_duplicate_lines
from dosekin.llm.statements import DEDUPLICATED_LINES_SQL
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_ids_and_texts,
    generate_text,
)
from tests.tables import make_df


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and left[0] == right[:1]:
        left, right = left[1:], right[1:]
    if left == right or not max_edits:
        return left == right
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_chars: int
) -> list[tuple]:
    def is_duplicate(line: str, other: str) -> bool:
        return (
            line == other
            or min(len(line), len(other)) >= min_chars
            and is_within_edit_distance(line, other, max_edits)
        )

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            if line.strip():
                removed_indices += [index] * any(
                    is_duplicate(line, other) for other in seen
                )
                seen.add(line)
        remaining_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(lines) if text else 0,
                removed_indices,
                "\n".join(remaining_lines),
            )
        )
    return results


@pytest.mark.together
def test_banded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(2000)
    ]
    pairs = make_df(
        spark,
        "a string, b string",
        [(text, apply_random_edits(text, rng, rng.randrange(9))) for text in texts],
    )
    limits = [0, 1, 2, 5]
    for distance, *within_limits in pairs.select(
        F.levenshtein("a", "b"),
        *(
            within_edits(F.col("a"), F.col("b"), limit).alias(f"_{limit}")
            for limit in limits
        ),
    ).collect():
        assert within_limits == [distance <= limit for limit in limits]


@pytest.mark.together
@pytest.mark.parametrize("max_edits, min_chars", [(1, 3), (2, 20), (3, 7), (2, 1)])
def test_near_duplicate_lines_match_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    # Generate a few variants for every line length, plus many variants of a single line.
    base_lines = [
        generate_text(length, 30)[:length] for length in range(1, 110)
    ] * 3 + [generate_text(0, 10)] * 200
    rng.shuffle(base_lines)
    lines = [
        apply_random_edits(base_line, rng, rng.randrange(max_edits + 2))
        for base_line in base_lines
    ]
    rows = [
        (1000 - start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    actual = deduplicate_lines(make_documents_df(spark, rows), max_edits, min_chars)
    assert_same_rows(actual, brute_force_line_dedup(rows, max_edits, min_chars))


def fill_template(rng: random.Random, template: str) -> str:
    """Replace each ``#`` with a random digit and each ``*`` with a random variable-length word."""
    placeholders = {
        "#": lambda: str(rng.randrange(10)),
        "*": lambda: generate_text(rng.getrandbits(32), 1),
    }
    return "".join(
        placeholders[character]() if character in placeholders else character
        for character in template
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_recursively_split_large_groups_match_brute_force(
    spark, monkeypatch, max_edits
):
    for name, value in {
        "CROWD": 4,
        "SMALL_CROWD": 4,
        "ROW_COST": 0,
        "MAX_SHARE_LEFT": 0.9,
    }.items():
        monkeypatch.setattr(line_groups, name, value)
    monkeypatch.setattr(grids, "ROWS_PER_TILE", 3)
    rng = random.Random(max_edits)
    templates = [
        "Your order number is #####",
        "Your order has * items",
        "## by * on the forum, post ###",
        "####",
        "*",
    ]
    lines = [fill_template(rng, rng.choice(templates)) for _ in range(450)]
    lines += [
        apply_random_edits(line, rng, rng.randint(1, max_edits + 1))
        for line in lines[:250]
    ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    assert_same_rows(
        deduplicate_lines(make_documents_df(spark, rows), max_edits),
        brute_force_line_dedup(rows, max_edits, 1),
    )


def test_templated_line_comparisons_scale_linearly(spark, monkeypatch):
    templates = [
        f"{generate_text(1, 12)} {'#' * 12}",
        f"###### {generate_text(2, 30)} ######",
        f"{generate_text(3, 9)} *: {'#' * 12}, thanks",
    ]
    rng = random.Random(1)
    original_compare = line_dedup._near_copies
    comparisons_per_line = []

    def count_and_compare(groups, max_edits):
        comparisons_per_line.append(
            groups.agg(F.zeroifnull(F.sum("n_indexed"))).first()[0] / len(rows)
        )
        return original_compare(groups, max_edits)

    monkeypatch.setattr(line_dedup, "_near_copies", count_and_compare)
    for n_lines in (3000, 24_000):
        rows = [(n, fill_template(rng, templates[n % 3])) for n in range(n_lines)]
        deduplicate_lines(make_documents_df(spark, rows))
    assert max(comparisons_per_line) < 12


@pytest.mark.together
def test_keeps_edge_case_documents_and_drops_emptied_documents(spark):
    long_line = dict(EDGE_CASE_DOCUMENTS)[9006]
    line = generate_text(1, 10)
    rows = [(1, f"{line}\n\nYes\n\n{line}\nYes\nYea\nNope\n"), (2, f"{line}!\n \n")]
    rows.append((9100, f"fresh\nX{long_line[1:-1]}Y"))
    deduplicated_df = remove_duplicate_lines(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + rows)
    )
    assert_same_rows(
        collect_ids_and_texts(deduplicated_df),
        [*EDGE_CASE_DOCUMENTS, (1, f"{line}\n\nYes\n\nNope\n"), (9100, "fresh")],
    )


@pytest.mark.together
def test_handles_null_and_empty_input(spark):
    assert_same_rows(
        deduplicate_lines(make_documents_df(spark, [(1, None), (2, "")])),
        [(1, 0, [], None), (2, 0, [], "")],
    )
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []


@pytest.mark.together
def test_job_matches_sql(spark, generated):
    assert_matches_sql(
        deduplicated_lines(spark, generated), DEDUPLICATED_LINES_SQL, generated
    )
