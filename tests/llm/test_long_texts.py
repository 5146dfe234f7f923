"""Verify that multi-megabyte texts, far larger than any batch, strip or tile, are processed without truncation."""

import hashlib
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dosekin.llm import jobs
from dosekin.llm.fingerprints import fingerprint_documents
from tests.expected import assert_same_rows
from tests.llm.corpora import generate_text, write_corpus

pytestmark = pytest.mark.together

N_WORDS, PERIOD = 400_000, 40_000
BODY = generate_text(1, N_WORDS)
ENDING = "and only here does the second text differ from the first"
TEXTS = [BODY, f"X{BODY[1:]}\n{ENDING}", ENDING]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    tables = {
        "documents": enumerate(TEXTS),
        "labels": [(0, 0), (2, 1)],
        "benchmark": [(7, ENDING)],
    }
    return write_corpus(tmp_path_factory.mktemp("long_texts"), **tables)


def collect_sorted(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in sorted(df.select("doc_id", *columns).collect())]


def test_fingerprints(spark, source):
    docs_df = jobs.read_corpus_table(spark, source, "documents")
    (first,), (second,), _ = collect_sorted(
        fingerprint_documents(docs_df), "fingerprint"
    )
    assert (
        first[:16] != second[:16]
        and np.mean([a == b for a, b in zip(first[16:], second[16:])]) > 0.95
    )


def test_toxicity(spark, source):
    assert collect_sorted(jobs.toxicity_scores(spark, source), "evidence.doc_id") == [
        ([0],),
        ([0, 2],),
        ([2],),
    ]


def test_token_files(spark, source):
    tokenizer = Tokenizer.from_file(jobs.vocabulary_file(jobs.BYTE_VOCABULARY))
    ids_per_doc = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch_fast(TEXTS, add_special_tokens=False)
    ]
    expected = [(len(token_ids), zlib.crc32(token_ids)) for token_ids in ids_per_doc]
    assert (
        collect_sorted(jobs.export_token_ids(spark, source), "n_tokens", "ids_crc32")
        == expected
    )


def test_repeated_passages(spark, source):
    actual = collect_sorted(
        jobs.repeated_passage_report(spark, source),
        "n_removed",
        "n_spans",
        "n_repeated_words",
    )
    assert actual == [(len(BODY[1:].encode()), 1, N_WORDS - 1)] * 2 + [(0, 0, 0)]


def test_line_dedup(spark, source):
    assert collect_sorted(jobs.deduplicated_lines(spark, source), "text") == [
        (BODY,),
        (ENDING,),
        ("",),
    ]


def test_sentence_pieces(spark, source):
    reference_tokenizer = SentencePieceProcessor(
        model_file=jobs.vocabulary_file(jobs.PIECE_VOCABULARY)
    )
    ids_per_doc = reference_tokenizer.encode(TEXTS, add_bos=True, add_eos=True)
    expected = [
        (hashlib.sha256(np.array(token_ids, "<u4")).hexdigest(),)
        for token_ids in ids_per_doc
    ]
    assert (
        collect_sorted(jobs.piece_round_trip(spark, source), "ids_sha256") == expected
    )


def test_decontamination(spark, source):
    actual = collect_sorted(
        jobs.contamination_report(spark, source), "n_words", "n_hit"
    )
    assert actual == [(N_WORDS, 0), (N_WORDS + 11, 11), (11, 11)]


def test_near_duplicates(spark, source):
    assert collect_sorted(
        jobs.near_duplicate_groups(spark, source), "component_id"
    ) == [(0,), (0,), (2,)]


def test_mixing(spark, source):
    assert collect_sorted(jobs.source_mix(spark, source), "taken") == [
        (N_WORDS,),
        (N_WORDS + 11,),
        (11,),
    ]


def test_periodic_runs(spark, tmp_path):
    pattern = " ".join(map(str, range(PERIOD)))
    source = write_corpus(
        tmp_path, documents=[(1, f"start {f'{pattern} ' * 10}{'ha ' * 100_000}end")]
    )
    runs = f"1,{10 * PERIOD},{PERIOD}\n{10 * PERIOD + 1},100000,1\n"
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (runs, f"start {pattern} ha end")
    )
    actual_df = jobs.describe_runs(jobs.read_corpus_table(spark, source, "documents"))
    assert_same_rows(
        actual_df, [(1, 2, 10 * PERIOD + 1, 100_000, 1, 100_000_000, *digests)]
    )
