import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosekin.llm.batches import GOLDEN_RATIO_64, flatten_bytes
from dosekin.llm.fingerprints import (
    Level,
    compare_texts,
    fingerprint_documents,
    compute_fingerprints,
    estimate_similarity,
    phrase_signatures,
)
from tests.expected import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.tables import make_df


def find_first_level_boundaries(text: bytes) -> list[int]:
    """Find first-level phrase boundaries using unvectorized deterministic coin tossing."""
    starts = [pos for pos in range(len(text)) if not pos or text[pos] != text[pos - 1]]
    ends = [*starts[1:], len(text)]
    colours = [
        text[start] + 1 + (end - start - 1) * int(GOLDEN_RATIO_64)
        for start, end in zip(starts, ends)
    ]
    for _ in range(4):
        bits = [0] + [
            min(bit for bit in range(64) if (a ^ b) >> bit & 1)
            for a, b in zip(colours, colours[1:])
        ]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    assert all(colour < 6 for colour in colours)
    return starts[:1] + [
        starts[n]
        for n in range(1, len(starts) - 1)
        if colours[n - 1] < colours[n] > colours[n + 1]
    ]


def mix_hash(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def compute_next_level(signatures: list[int]) -> list[int]:
    signatures = [
        (sig + (len(list(run)) - 1) * int(GOLDEN_RATIO_64)) % 2**64
        for sig, run in itertools.groupby(signatures)
    ]
    colours = signatures
    for _ in range(4):
        bits = [0] + [
            f"{a ^ b:b}"[::-1].index("1") for a, b in itertools.pairwise(colours)
        ]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    local_maxima = [
        n
        for n in range(1, len(signatures) - 1)
        if colours[n - 1] < colours[n] > colours[n + 1]
    ]
    phrases = filter(
        None,
        (
            signatures[start:end]
            for start, end in itertools.pairwise([0, *local_maxima, len(signatures)])
        ),
    )
    sums = (
        (
            phrase,
            sum(sig * (mix_hash(n) | 1) for n, sig in enumerate(phrase, 1)) % 2**64,
        )
        for phrase in phrases
    )
    return [
        phrase[0] if len(phrase) == 1 else mix_hash(total) for phrase, total in sums
    ]


def reference_fingerprint(text: str | None) -> tuple[str, list[int]]:
    """Compute the fingerprint and its bins from the signatures at every level, without vectorization."""
    levels = [
        compute_next_level(
            compute_next_level([byte + 1 for byte in (text or "").encode()])
        )
    ]
    while len(levels[-1]) > 1:
        levels.append(compute_next_level(levels[-1]))
    bins = [0] * 128
    for value in sorted(
        (sig * int(GOLDEN_RATIO_64) % 2**64 for level in levels for sig in level),
        reverse=True,
    ):
        bins[value >> 57] = value % 0xFFFF + 1
    return f"{sum(levels[-1]):016x}" + "".join(f"{value:04x}" for value in bins), bins


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=200) | st.text("ab ", max_size=200).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_batch_parsing_matches_per_text_parsing(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    expected = [
        offset + boundary
        for offset, text in zip(offsets, texts)
        for boundary in find_first_level_boundaries(text)
    ]
    assert Level.of_bytes(data, offsets).parent().starts.tolist() == expected
    batch_fingerprints = compute_fingerprints(pa.array(texts))
    assert batch_fingerprints.tobytes() == b"".join(
        compute_fingerprints(pa.array([text])).tobytes() for text in texts
    )
    assert len(np.unique(batch_fingerprints["root"])) == len(set(texts))


def test_interior_signatures_are_shift_invariant(spark):
    passage = generate_text(1, 600)
    rows = [
        (
            shift,
            "x" * shift
            + generate_text(shift, shift)
            + passage
            + generate_text(shift + 50, 40),
        )
        for shift in range(8)
    ]
    phrases = phrase_signatures(
        make_documents_df(spark, [*rows, (99, None)]), level=3
    ).collect()
    interior = []
    for doc_id, text in rows:
        doc_phrases, offset = sorted(
            row[1:] for row in phrases if row.doc_id == doc_id
        ), text.encode().find(passage.encode())
        assert [start for start, _, _ in doc_phrases] + [len(text.encode())] == [0] + [
            end for _, end, _ in doc_phrases
        ]
        interior.append(
            {
                (start - offset, sig)
                for start, _, sig in doc_phrases
                if 300 < start - offset < len(passage) - 300
            }
        )
    assert len(interior[0]) > 100 and all(
        signatures == interior[0] for signatures in interior
    )


def test_similarity_reflects_text_overlap(spark):
    rows = []
    for n in range(20):
        text = generate_text(n, 400)
        other = generate_text(n + 100, 400)
        rows.append(
            (
                n,
                text,
                "New. " + text,
                text[: len(text) // 2] + other[: len(text) // 2],
                other.upper(),
            )
        )
    df = make_df(
        spark,
        "n bigint, text string, moved string, half string, other string, near_half string",
        rows,
    )
    similarity_df = compare_texts(df, "text", ["moved", "half", "other"])
    for row in similarity_df.withColumn(
        "again", estimate_similarity("text_fingerprint", "half_fingerprint")
    ).collect():
        assert (
            row.near_moved > 0.9
            and 0.2 < row.near_half < 0.55
            and row.near_other < 0.05
        )
        (text_fingerprint, text_bins), (half_fingerprint, half_bins) = (
            reference_fingerprint(rows[row.n][column]) for column in (1, 3)
        )
        bin_matches = [a == b for a, b in zip(text_bins, half_bins) if a or b]
        assert (row.text_fingerprint, row.half_fingerprint) == (
            text_fingerprint,
            half_fingerprint,
        )
        assert row.again == row.near_half == pytest.approx(np.mean(bin_matches))


def test_handles_edge_case_documents(spark):
    actual = fingerprint_documents(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    assert_same_rows(
        actual,
        (
            (doc_id, reference_fingerprint(text)[0])
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ),
    )
    with_null_df = actual.selectExpr("fingerprint", "string(NULL) AS missing")
    similarity_df = with_null_df.select(
        estimate_similarity("fingerprint", "fingerprint"),
        estimate_similarity("fingerprint", "missing"),
    )
    assert set(similarity_df.collect()) == {(1, None)}
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
