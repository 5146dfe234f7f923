import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dosekin.llm.jobs import source_mix
from dosekin.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.expected import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tests.tables import make_df, read_rows

WEIGHTS = [
    ("web", 1.0),
    ("books", 0.5),
    ("books", 0.25),
    ("tiny", 9.0),
    (None, 0.5),
    ("blank", 1.0),
    ("off", -1.0),
]
CLASHING_COLUMNS = ["size", "rate", "copies", "row", "weight", "n_rows"]


def make_corpus() -> list[tuple]:
    """Build a large source with many equal-length texts, plus small, empty, unweighted and null sources."""
    rng = random.Random(1)
    sizes = {
        "web": [40] * 300 + [rng.randint(0, 900) for _ in range(100)],
        "tiny": [3, 0, 8],
        "blank": [0, 0],
    }
    sizes |= {
        "books": [rng.randint(50, 1500) for _ in range(30)],
        "off": [70],
        "unknown": [9],
    }
    texts = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)] + [
        (*row, None) for row in EDGE_CASE_DOCUMENTS
    ]


def make_input_dfs(spark, rows, weights=WEIGHTS):
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    return docs_df.withColumns(extra_columns), make_df(
        spark, "source string, weight double", weights
    )


def expected_targets(sizes: dict, weights: dict, config: MixConfig) -> dict:
    caps, capped_targets = {
        source: config.max_copies * sum(doc_sizes)
        for source, doc_sizes in sizes.items()
    }, {}
    while True:
        remaining_budget = config.share * sum(map(sum, sizes.values())) - sum(
            capped_targets.values()
        )
        active_weights = {
            source: weights[source]
            for source in sizes
            if weights.get(source, 0) > 0 and source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        newly_capped = {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped_targets | targets
        capped_targets |= newly_capped


def expected_rates(
    sizes: list[int], target: float, max_copies: int
) -> dict[int, float]:
    """Compute the exponentially tilted sampling rate for each document size by bisection."""
    low, high = -60.0, 60.0
    for _ in range(80):
        tilt = (low + high) / 2
        rates = {size: min(max_copies, math.exp(min(tilt * size, 9))) for size in sizes}
        low, high = (
            (tilt, high)
            if sum(size * rates[size] for size in sizes) < target
            else (low, tilt)
        )
    return rates if target else dict.fromkeys(sizes, 0)


def assert_is_balanced(
    plan_rows: list[tuple], weights: dict, config: MixConfig
) -> None:
    """Check (source, plan row) pairs against the pure-Python reference targets and sampling rates."""
    rows_by_source = defaultdict(list)
    for source, row in plan_rows:
        rows_by_source[source].append(row)
    sizes = {
        source: [row.size for row in rows] for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes, weights, config).items():
        rates = expected_rates(sizes[source], target, config.max_copies)
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                sum(sizes[source]),
                pytest.approx(target, rel=1e-12),
            )
            assert row.rate == pytest.approx(rates[row.size], abs=1e-4)
            assert (
                math.floor(row.rate)
                <= row.copies
                <= math.ceil(row.rate)
                <= config.max_copies
            )
        assert (
            abs(sum(row.copies * row.size for row in rows_by_source[source]) - target)
            <= max(sizes[source]) / 2
        )


@pytest.mark.together
@pytest.mark.parametrize(
    "mixture",
    [MixConfig(), MixConfig(0.05, 1), MixConfig(2.9, 3), MixConfig(9, 2), MixConfig(0)],
)
def test_sampling_rates_and_rounded_copies_meet_targets(spark, mixture):
    plan_rows = plan_mix(*make_input_dfs(spark, make_corpus()), mixture).collect()
    expected = (
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in make_corpus()
    )
    assert_same_rows((row[:3] for row in plan_rows), expected)
    assert_is_balanced(
        [(row.source, row) for row in plan_rows],
        dict(WEIGHTS) | {"books": 0.75},
        mixture,
    )


def test_mix_replicates_whole_rows_regardless_of_partitioning(spark, as_if_large):
    docs_df, weights_df = make_input_dfs(spark, make_corpus())
    expected_copies = Counter()
    for row in plan_mix(docs_df.repartition(7), weights_df).collect():
        expected_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs_df.coalesce(1), weights_df)
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


@pytest.mark.together
def test_empty_inputs_produce_no_rows(spark):
    assert plan_mix(*make_input_dfs(spark, [])).collect() == []
    assert (
        mix_sources(*make_input_dfs(spark, make_corpus(), weights=[])).collect() == []
    )


@pytest.mark.together
def test_job_meets_every_target_within_tolerance(spark, generated):
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in read_rows(generated, "documents")
    }
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(set(source_by_doc_id.values())))
    }
    plan_rows = source_mix(spark, generated).collect()
    target_fractions = Counter()
    assert_is_balanced(
        [(source_by_doc_id[row.doc_id], row) for row in plan_rows], weights, MixConfig()
    )
    for row in plan_rows:
        target_fractions[source_by_doc_id.pop(row.doc_id)] += row.taken / row.target
    assert not source_by_doc_id and list(target_fractions.values()) == pytest.approx(
        [1] * len(weights), abs=0.02
    )
