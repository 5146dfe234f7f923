import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dosekin.llm.batches import offsets_of
from dosekin.llm.byte_tokenizer import TextEncoder
from dosekin.llm.huffman import HuffmanCode, compute_code_lengths
from dosekin.llm.jobs import BYTE_VOCABULARY, export_token_ids, vocabulary_file
from dosekin.llm.token_files import read_token_files, write_token_files
from tests.expected import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.tables import read_rows

TEXT_FRAGMENTS = [
    *" \n\t\r'.,1é日😀\x85\xa0\x1c 　 ",
    "  ",
    "the",
    "s",
    "'ll",
    "It",
    "<|endoftext|>",
    "<",
]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(vocabulary_file(request.param)), Tokenizer.from_file(
        vocabulary_file(request.param)
    )


def test_token_ids_match_reference_tokenizer(encoders):
    encoder, reference_tokenizer = encoders
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(TEXT_FRAGMENTS, rng.integers(12))) for _ in range(20_000)
    ]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [None, ""])
    ]
    actual = [
        row.tolist()
        for _, ids, offsets in encoder.encode(batches)
        for row in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            [*texts, "", ""], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=8), st.integers(3, 5))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    def satisfies_kraft_inequality(lengths) -> bool:
        return sum(0.5**length for length in lengths) <= 1

    lengths = compute_code_lengths(np.array(counts), max_bits).tolist()
    candidates = filter(
        satisfies_kraft_inequality,
        itertools.combinations_with_replacement(range(1, max_bits + 1), len(counts)),
    )
    assert max(lengths) <= max_bits and satisfies_kraft_inequality(lengths)
    assert np.dot(lengths, counts) == min(
        np.dot(candidate, sorted(counts, reverse=True)) for candidate in candidates
    )


def test_codes_are_canonical():
    (data, _), _ = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([1, 0, 3, 4]), np.array([0, 4]), 9
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize("counts", [[0, 5], [2**n for n in range(40)], [1] * 1000])
def test_blocks_decode_independently_from_their_checkpoints(counts):
    code = HuffmanCode(compute_code_lengths(np.array(counts), 24))
    offsets = offsets_of([0, 1, 7, 8, 0, 50])
    symbols = np.random.default_rng(1).choice(np.flatnonzero(counts), offsets[-1])
    (data, byte_offsets), (checkpoints, block_offsets) = code.encode(
        symbols, offsets, block_size=7
    )
    for row, row_symbols in enumerate(np.split(symbols, offsets[1:-1])):
        blocks = [
            row_symbols[start : start + 7] for start in range(0, len(row_symbols), 7)
        ]
        for block, bit_offset in zip(
            blocks,
            checkpoints[block_offsets[row] : block_offsets[row + 1]],
            strict=True,
        ):
            assert code.decode(
                data[byte_offsets[row] :],
                np.array([bit_offset]),
                np.array([len(block)]),
            ).tolist() == [*block]


def test_shards_round_trip_in_order_and_corruption_is_detected(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + [
        (n * 37 % 101, generate_text(n, 100)) for n in range(101)
    ]
    shard_dir = tmp_path / "shards"
    vocabulary_path = vocabulary_file(BYTE_VOCABULARY)
    write_token_files(
        make_documents_df(spark, rows),
        str(shard_dir),
        vocabulary_path,
        70_000,
        max_code_bits=12,
        tokens_per_shard=9000,
    )
    shards = sorted(shard_dir.glob("*.tok"))
    assert len(shards) > 5
    (shard_dir / "shard-of-a-lost-task.tok").write_bytes(shards[0].read_bytes()[:100])

    actual = sorted(
        read_token_files(spark, str(shard_dir)).collect(), key=lambda row: row.start
    )
    reference_tokenizer = Tokenizer.from_file(vocabulary_path)
    assert_same_rows(
        ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual),
        (
            (
                doc_id,
                reference_tokenizer.encode(text or "", add_special_tokens=False).ids
                + [70_000],
            )
            for doc_id, text in rows
        ),
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual] == offsets_of(
        [len(row.ids) // 4 for row in actual]
    )[:-1].tolist()

    corrupted = bytearray(shards[0].read_bytes())
    corrupted[20] ^= 1
    shards[0].write_bytes(corrupted)
    with pytest.raises(Exception, match=f"{shards[0].name}: .*checksum"):
        read_token_files(spark, str(shard_dir)).collect()


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "shards"),
        vocabulary_file(BYTE_VOCABULARY),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "shards")).collect() == []


def test_export_report_matches_reference_tokenizer(spark, generated):
    docs = sorted(
        (row["doc_id"], row["text"] or "") for row in read_rows(generated, "documents")
    )
    reference_tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))
    ids = [
        np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        for _, text in docs
    ]
    expected = zip(
        (doc_id for doc_id, _ in docs),
        offsets_of(list(map(len, ids))).tolist(),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(export_token_ids(spark, generated), expected)
