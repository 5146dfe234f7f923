"""Test the generic operators against brute-force implementations, with rows spread across many partitions."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest

from dosekin.operators.graphs import group_by_shared_keys, shortest_paths
from dosekin.operators.ordered import exact_median, add_running_total, add_next_row
from dosekin.operators.similarity import find_similar_owners, tiled_join
from tests.expected import assert_same_rows
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def grouped_values() -> dict[str | None, list[float]]:
    rng = random.Random(5)
    sizes = {"hot": 600, None: 101, "pair": 2, "single": 1}
    return {
        group: [float(rng.randrange(300)) for _ in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture
def grouped_rows(spark, grouped_values):
    rows = [
        (group, value) for group, values in grouped_values.items() for value in values
    ]
    return make_df(spark, "group string, value double", rows)


def test_running_totals_carry_across_range_partitions(grouped_rows, grouped_values):
    totals_df = add_running_total(
        grouped_rows.distinct(), ["group"], ["value"], "value"
    )
    expected = [
        (
            group,
            value,
            float(sum(other for other in set(values) if other < value)),
            sum(set(values)),
        )
        for group, values in grouped_values.items()
        for value in set(values)
    ]
    assert_same_rows(
        totals_df.select("group", "value", "total_before", "group_total"), expected
    )


def test_next_row_is_found_across_range_partitions(grouped_rows, grouped_values):
    with_next_df = add_next_row(grouped_rows.distinct(), ["group"], "value")
    expected = [
        (group, *pair)
        for group, values in grouped_values.items()
        for pair in itertools.pairwise([*sorted(set(values)), None])
    ]
    assert_same_rows(with_next_df.select("group", "value", "next.value"), expected)


def test_medians_are_exact(grouped_rows, grouped_values):
    expected = [
        (group, len(values), min(values), statistics.median(values), max(values))
        for group, values in grouped_values.items()
    ]
    assert_same_rows(exact_median(grouped_rows, ["group"], "value"), expected)


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(6)
    edges = [*itertools.pairwise(range(34)), (20, 10), (5, 5)]
    edges += [(rng.randrange(40, 90), rng.randrange(40, 90)) for _ in range(80)]
    expected = []
    for source in range(90):
        visited, frontier, distance = {source}, {source}, 0
        while frontier := {end for start, end in edges if start in frontier} - visited:
            visited, distance = visited | frontier, distance + 1
            expected += [
                (source, target, distance) for target in frontier if target % 11 == 0
            ]
    edges_df = make_df(
        spark,
        "source bigint, target bigint, wanted boolean",
        [(a, b, b % 11 == 0) for a, b in edges],
    )
    assert_same_rows(shortest_paths(edges_df), expected)


def test_group_by_shared_keys_matches_brute_force_connected_components(spark):
    rng = random.Random(7)
    chain = rng.sample(range(40), 40)
    rows = [
        (member, key)
        for key, pair in enumerate(itertools.pairwise(chain))
        for member in pair
    ]
    rows += [(member, 1000) for member in range(100, 160)]
    rows += [(rng.randrange(150, 260), rng.randrange(2000, 2090)) for _ in range(130)]
    groups: list[tuple[set, set]] = []
    for member, key in rows:
        connected = [group for group in groups if member in group[0] or key in group[1]]
        groups = [group for group in groups if group not in connected]
        groups.append(
            (
                {member}.union(*(group[0] for group in connected)),
                {key}.union(*(group[1] for group in connected)),
            )
        )
    assert_same_rows(
        group_by_shared_keys(
            make_df(spark, "member bigint, key bigint", rows), "member", "key"
        ),
        [
            (member, min(members), len(members), len(keys))
            for members, keys in groups
            for member in members
        ],
    )


def test_tiled_join_does_not_drop_or_duplicate_pairs(spark):
    left = [("hot", number) for number in range(50)] + [
        ("cold", 1),
        ("alone", 1),
        (None, 1),
    ]
    right = [("hot", number) for number in range(20)] + [
        ("cold", 1),
        ("cold", 1),
        (None, 1),
    ]
    input_dfs = make_df(spark, "key string, a bigint", left), make_df(
        spark, "key string, b bigint", right
    )
    joined_df = tiled_join(*input_dfs, ["key"], rows_per_tile=7)
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_similarity_search_finds_every_pair(spark, threshold):
    rng = random.Random(8)
    texts = [
        "aaa",
        "aaaa",
        "ab",
        "",
        None,
        "abcdefghijkl",
        "abcdefghijk",
        "abcdefghi",
        "💊💊💊a",
        "💊💊💊💊a",
    ]
    for _ in range(40):
        base = "".join(rng.choices("abcde\n", k=rng.choice([4, 12, 40, 150])))
        texts += [
            base[:i] + rng.choice("axy") + base[i:]
            for i in rng.choices(range(len(base)), k=5)
        ]
    rows = [(rng.randrange(150), text) for text in texts + texts[-20:]]
    # Prefixes of one long string give Jaccard scores at and around each threshold across all lengths.
    long_text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=900))
    rows += [
        (1000 + length, long_text[:length])
        for length in [*range(3, 120), *range(120, 900, 9)]
    ]

    trigrams = [
        (owner, {text[i : i + 3] for i in range(len(text) - 2)})
        for owner, text in rows
        if len(text or "") > 2
    ]
    max_scores = defaultdict(float)
    for (a, left), (b, right) in itertools.product(trigrams, trigrams):
        if a < b:
            max_scores[a, b] = max(
                max_scores[a, b], len(left & right) / len(left | right)
            )
    assert_same_rows(
        find_similar_owners(
            make_df(spark, "owner bigint, text string", rows), threshold
        ),
        [(*pair, score) for pair, score in max_scores.items() if score >= threshold],
    )
