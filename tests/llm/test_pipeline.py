"""End-to-end tests for the corpus pipeline. The toxic terms are made-up words."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dosekin.llm.jobs import PIECE_VOCABULARY, read_corpus_table, vocabulary_file
from dosekin.sources.workspace import materialize
from tests.expected import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, write_corpus


@pytest.mark.together
def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean = [(n, generate_text(n, 100 + n)) for n in range(100)]
    toxic = [(n, f"{generate_text(n, n)} grobnik plonkus") for n in range(100, 120)]
    with_footer = (200, f"{generate_text(200, 50)}\n{clean[0][1]}.")
    duplicate = (201, clean[1][1])
    near_duplicate = (202, f"{clean[2][1]} with more words")
    contaminated = (203, f"{generate_text(203, 50)} {generate_text(1000, 12)}")
    lines = [generate_text(n, 40) for n in range(300, 306)]
    clean.append((204, "\n".join(lines)))
    edited = (
        205,
        "\n".join([*lines[:4], *(f"{line} and a changed end" for line in lines[4:])]),
    )
    source = write_corpus(
        tmp_path,
        documents=[
            *clean,
            *toxic,
            with_footer,
            duplicate,
            near_duplicate,
            contaminated,
            edited,
            *EDGE_CASE_DOCUMENTS,
        ],
        labels=[(n, int(n >= 100)) for n in range(115)],
        benchmark=[(1, generate_text(1000, 30))],
    )
    docs_df, dropped_ids = read_corpus_table(spark, source, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, source), name)
        assert docs_df.dtypes == previous_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in docs_df.collect()}
        )
    assert dropped_ids == [set(range(100, 120)), {201}, {202, 205}, {203}]
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    reference_tokenizer = SentencePieceProcessor(
        model_file=vocabulary_file(PIECE_VOCABULARY)
    )
    expected_docs = [*clean, (200, generate_text(200, 50)), *set(EDGE_CASE_DOCUMENTS)]
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, source).collect()
    assert_same_rows(
        ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in encoded_rows),
        (
            (doc_id, reference_tokenizer.encode(text or "", add_bos=True, add_eos=True))
            for doc_id, text in expected_docs
        ),
    )


@pytest.mark.together
def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).collect() == []
