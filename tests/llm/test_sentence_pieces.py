import hashlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from dosekin.llm.batches import offsets_of
from dosekin.llm.jobs import PIECE_VOCABULARY, piece_round_trip, vocabulary_file
from dosekin.llm.piece_merges import MergeTable
from dosekin.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.expected import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.tables import read_rows

TEXT_FRAGMENTS = [
    *" \n\t.,=1é日😀𒀀\x00\xa0▁�",
    "  ",
    " " * 21,
    "the",
    "ing",
    "a" * 30,
    "==" * 20,
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_file(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return PieceModel(vocabulary_file(PIECE_VOCABULARY))


@pytest.mark.parametrize("n_repeats", [1, 20])
def test_merges_highest_score_first_with_leftmost_tiebreak(n_repeats):
    pieces = {"a": 0, "b": 1, "ab": 2, "bc": 3, "aa": 4}
    code_points = np.array([ord(character) for character in "abcaaa?" * n_repeats])
    symbols, _ = MergeTable(pieces, np.array([0.0, 0, -2, -1, -3])).apply(
        code_points, np.array([0, len(code_points)])
    )
    assert symbols.tolist() == [0, 3, 4, 0, len(pieces) + ord("?")] * n_repeats


def test_encode_and_decode_match_sentencepiece_on_edge_cases(model, library):
    rng = np.random.default_rng(1)
    texts = [
        "".join(
            TEXT_FRAGMENTS[n] for n in rng.integers(len(TEXT_FRAGMENTS), size=k % 12)
        )
        for k in range(5000)
    ]
    ((_, ids, offsets),) = model.encode([pa.record_batch({"text": texts})])
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected
    assert model.decode(ids, offsets).to_pylist() == library.decode(expected)


def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library):
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "<0xC3>",
        "<0xA9>",
        "<0x20>",
        "<0xF0>",
        "▁",
        "▁▁",
        "▁the",
        "x",
    ]
    offsets = offsets_of(np.arange(3000) % 7)
    ids = np.random.default_rng(1).choice(library.piece_to_id(pieces), offsets[-1])
    expected = [
        library.decode(row.tolist()) or "" for row in np.split(ids, offsets[1:-1])
    ]
    assert model.decode(ids, offsets).to_pylist() == expected
    with pytest.raises(ValueError, match="no id 32000"):
        model.decode(np.array([32000]), np.array([0, 1]))


def test_encode_raises_on_sentencepiece_mismatch(model, monkeypatch):
    monkeypatch.setattr(
        MergeTable,
        "apply",
        lambda _, code_points, offsets: (code_points.astype(np.int64), offsets),
    )
    with pytest.raises(ValueError, match="library differs"):
        list(model.encode([pa.record_batch({"text": ["hello"]})]))


def test_handles_edge_case_documents(spark, library):
    model_file = vocabulary_file(PIECE_VOCABULARY)
    encoded_df = encode_pieces(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model_file
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        encoded_df,
        (
            (doc_id, len(ids), np.array(ids, "<u4").tobytes())
            for doc_id, ids in expected
        ),
    )
    assert_same_rows(
        decode_pieces(encoded_df, model_file),
        ((doc_id, library.decode(ids)) for doc_id, ids in expected),
    )
    assert encode_pieces(make_documents_df(spark, []), model_file).collect() == []


def test_malformed_bytes_are_encoded_as_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_pieces(docs_df, vocabulary_file(PIECE_VOCABULARY), with_decoded=True)
        .first()
        .decoded
        == "a\ufffdb"
    )


def test_round_trip_report_matches_sentencepiece(spark, library, generated):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), library.decode(ids).encode())
        )
        return doc_id, len(ids), *digests

    expected = (
        build_expected_row(row["doc_id"], row["text"])
        for row in read_rows(generated, "documents")
    )
    assert_same_rows(piece_round_trip(spark, generated), expected)
