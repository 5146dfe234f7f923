"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns,
regardless of name. Texts are never truncated, and empty input produces empty output. Null and empty texts
pass through, unless 30% or more of all labels are toxic. Ties are broken by the smaller id, and
duplicate rows are retained until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.llm.decontamination import remove_contaminated
from dosekin.llm.jaccard import SimilarityConfig, remove_near_duplicates
from dosekin.llm.jobs import encode_with_digests, is_held_out, read_corpus_table
from dosekin.llm.line_dedup import remove_duplicate_lines
from dosekin.llm.toxicity import remove_toxic
from dosekin.sources.workspace import release_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Held-out labels are excluded from training."""
    return remove_toxic(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines (keeping the first), drop emptied documents, and recompute ``n_chars``."""
    deduplicated_df = remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component, using 80% Jaccard similarity over five-word shingles.

    Line deduplication reduces a near duplicate to only the lines that differ, so documents are
    clustered on both their current text and their original text.
    """
    original_df = read_corpus_table(spark, sf_dir, "documents")
    return remove_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, min_percent=80), original_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if previous_df is not source_df:
            release_materialized(previous_df)
    return docs
