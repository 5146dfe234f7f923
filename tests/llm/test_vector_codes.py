import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from dosekin.errors import InputError
from dosekin.llm.jobs import compressed_embeddings
from dosekin.llm.slicing import SliceIndex
from dosekin.llm.statements import VECTOR_CODES_SQL
from dosekin.llm.vector_codes import (
    QuantizationConfig,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.expected import assert_matches_sql, assert_same_rows
from tests.tables import read_rows


def make_embeddings_df(spark, rows):
    """Build a DataFrame of IDs and vectors, with extra columns to catch column name collisions."""
    schema = "vec_id long, embedding array<double>, code string, error string"
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], schema
    ).coalesce(3)


def brute_force_quantization(
    vectors: list[list[float]], config: QuantizationConfig
) -> tuple[list, list[bytes], list[int]]:
    """Compute reference codebooks, codes and quantization errors for equal-length vectors sorted by ID."""
    subvector_dim = len(vectors[0]) // config.n_parts
    scaled = [[math.floor(config.scale * x) for x in vector] for vector in vectors]
    codebooks, assignments = [], []
    for offset in range(0, len(vectors[0]), subvector_dim):
        subvectors = [vector[offset : offset + subvector_dim] for vector in scaled]
        codebook = subvectors[: config.n_entries]
        for iteration in range(config.n_rounds + 1):
            distances = (
                [
                    sum((a - b) ** 2 for a, b in zip(subvector, entry))
                    for entry in codebook
                ]
                for subvector in subvectors
            )
            nearest = [min(zip(row, range(len(codebook)))) for row in distances]
            for index in range(len(codebook) if iteration < config.n_rounds else 0):
                members = [
                    subvector
                    for subvector, (_, assigned) in zip(subvectors, nearest)
                    if assigned == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ] or codebook[index]
        codebooks.append(codebook)
        assignments.append(nearest)
    by_vector = list(zip(*assignments))
    return (
        codebooks,
        [bytes(n for _, n in row) for row in by_vector],
        [sum(d for d, _ in row) for row in by_vector],
    )


@pytest.mark.parametrize(
    "n_entries, n_dimensions, spread",
    [(1, 3, 5), (16, 8, 2), (64, 2, 9), (200, 3, 10**8)],
)
def test_slice_index_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    n_entries, n_dimensions, spread
):
    rng = np.random.default_rng(n_entries)
    entries, points = (
        rng.integers(-spread, spread, (count, n_dimensions))
        for count in (n_entries, 1000)
    )
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    indices, min_distances = SliceIndex(entries).nearest(points)
    assert (indices == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_slice_index_prunes_most_candidates_for_clustered_points():
    rng = np.random.default_rng(0)
    entries = rng.integers(-(10**6), 10**6, (256, 8))
    assert (
        SliceIndex(entries)
        .candidates(entries + rng.integers(-99, 99, entries.shape))
        .mean()
        < 0.05
    )


@pytest.mark.together
@pytest.mark.parametrize(
    "settings",
    [
        QuantizationConfig(2, 3, 4, 4),
        QuantizationConfig(3, 70, 2, 4096),
        QuantizationConfig(6, 256, 1),
    ],
)
def test_edge_case_vectors_match_brute_force(spark, settings):
    vectors = (np.random.default_rng(1).integers(-9, 9, (120, 6)) / 7).tolist()
    vectors[1] = vectors[0]
    valid_rows = [
        (-3, [0.5, -0.25]),
        (-2, []),
        *enumerate(vectors),
        (119, vectors[-1]),
        (None, vectors[5]),
    ]
    invalid_rows = [
        (-9, None),
        (-8, [1.0, None]),
        (-7, [math.nan]),
        (-6, [0.0, math.inf]),
        (-5, [-math.inf, 1.0]),
    ]
    embeddings_df = make_embeddings_df(spark, valid_rows[::-1] + invalid_rows)
    expected_codebooks, codes, errors = brute_force_quantization(
        [(vector + [0.0] * 6)[:6] for _, vector in valid_rows], settings
    )
    codebooks = train_codebooks(embeddings_df, settings)
    assert codebooks.entries.tolist() == expected_codebooks
    assert_same_rows(
        encode_vectors(embeddings_df, codebooks),
        zip((vec_id for vec_id, _ in valid_rows), codes, errors),
    )


@pytest.mark.together
def test_codes_round_trip_and_incompatible_vectors_encode_to_null(spark):
    rows = [(1, [0.1, -0.2, 0.3]), (2, [-0.7, 0.0, 0.9])]
    codebooks = train_codebooks(
        make_embeddings_df(spark, rows), QuantizationConfig(n_parts=2)
    )
    codes_df = encode_vectors(
        make_embeddings_df(spark, [*rows, (3, [0.0] * 5), (4, [1e30])]), codebooks
    )
    assert_same_rows(
        codes_df, [(1, b"\0\0", 0), (2, b"\1\1", 0), (3, None, None), (4, None, None)]
    )
    decoded = dict(decode_vectors(codes_df, codebooks).collect())
    assert decoded == {
        vec_id: pytest.approx(vector, abs=0.5 / 4096) for vec_id, vector in rows
    }


@pytest.mark.together
def test_empty_input_yields_no_codes_and_oversized_components_raise(spark):
    codebooks = train_codebooks(make_embeddings_df(spark, [(1, None)]))
    assert encode_vectors(make_embeddings_df(spark, []), codebooks).collect() == []
    assert_same_rows(
        encode_vectors(make_embeddings_df(spark, [(1, [0.5])]), codebooks),
        [(1, None, None)],
    )
    with pytest.raises(InputError, match="too large"):
        train_codebooks(make_embeddings_df(spark, [(1, [-1e9])]))


@pytest.mark.together
def test_compressed_embeddings_matches_brute_force_and_sql(spark, generated):
    rows = sorted(read_rows(generated, "embeddings"), key=lambda row: row["vec_id"])
    codebooks, codes, errors = brute_force_quantization(
        [row["embedding"] for row in rows], QuantizationConfig()
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    expected = [
        (row["vec_id"], c.hex(), e, error_by_label[row["label"]], digest)
        for row, c, e in zip(rows, codes, errors)
    ]
    actual_df = compressed_embeddings(spark, generated)
    assert_same_rows(actual_df, expected)
    assert_matches_sql(actual_df, VECTOR_CODES_SQL, generated)
