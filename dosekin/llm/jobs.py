"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` and, where a job needs them, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Each job returns one row per document, usually with digests in place of large values, so
that two runs or two implementations can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.llm.archive_reader import read_index, read_records
from dosekin.llm.archive_writer import PAGE_ID_HEADER, write_packages
from dosekin.llm.decontamination import find_contamination
from dosekin.llm.documents import total_length
from dosekin.llm.jaccard import SimilarityConfig, group_near_duplicates
from dosekin.llm.line_dedup import deduplicate_lines
from dosekin.llm.mixing import MixConfig, plan_mix
from dosekin.llm.periodic_runs import RepetitionRule, collapse_runs
from dosekin.llm.repeated_passages import remove_repeated_passages
from dosekin.llm.sentence_pieces import encode_pieces
from dosekin.llm.token_files import read_token_files, write_token_files
from dosekin.llm.toxicity import THRESHOLD, score_toxicity
from dosekin.llm.vector_codes import QuantizationConfig, encode_vectors, train_codebooks
from dosekin.operators.keyed import lookup
from dosekin.operators.ordered import number_rows
from dosekin.sources.workspace import materialize, new_scratch_location

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def archive_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged WARC files, read them back and summarize each record.

    ``error`` is null unless the record is corrupt.
    """
    pages = read_corpus_table(spark, source, "pages")
    page_id_header = PAGE_ID_HEADER.lower()
    packages = write_packages(pages, output or new_scratch_location(spark, "packages"))
    return read_records(read_index(packages)).select(
        F.col("headers")[page_id_header].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.col("original_headers")[page_id_header].cast("long").alias("refers_to"),
        "error",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. A quarter are ``held_out`` from training for evaluation."""
    train_labels = read_corpus_table(spark, source, "labels").filter(~is_held_out())
    return score_toxicity(
        read_corpus_table(spark, source, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def export_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, read them back and summarize each document."""
    output = output or new_scratch_location(spark, "token_shards")
    vocabulary_path = vocabulary_file(BYTE_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, source, "documents"),
        output,
        vocabulary_path,
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document statistics for the removal of all repeated passages of at least 400 bytes.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, regardless of byte length.
    """
    return remove_repeated_passages(
        read_corpus_table(spark, source, "documents"), min_bytes=400, min_words=51
    ).select(
        "doc_id",
        "n_bytes",
        total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_length("word_spans").alias("n_repeated_words"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, source, "documents"))


def piece_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and decode it again."""
    return encode_with_digests(
        read_corpus_table(spark, source, "documents"), tokenizer_dir
    ).drop("ids")


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard threshold of 85% over four-word shingles."""
    docs = read_corpus_table(spark, source, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, min_percent=85)
    )


def compressed_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Product-quantize each valid vector over eight subspaces, reporting its error and the total for its ``label``."""
    vectors = read_corpus_table(spark, source, "embeddings")
    codebooks = train_codebooks(
        vectors, QuantizationConfig(n_parts=8, n_entries=16, n_rounds=6, scale=4096)
    )
    codes = materialize(encode_vectors(vectors, codebooks, "label"), "codes")
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup(codes, label_errors, ["label"], match_nulls=True).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the words ``taken`` from each document for a corpus-sized mix. Source weights cycle through 1, 2, 3."""
    docs = read_corpus_table(spark, source, "documents")
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    weights = number_rows(sources, ["is_null", "source"], "place", first=0).withColumn(
        "weight", F.col("place") % 3 + 1
    )
    return plan_mix(docs, weights, MixConfig(share=1.0, max_copies=3)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "rate",
        "copies",
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of all runs and of the collapsed text.

    Ties on repeat count are broken by smallest start, then smallest period.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return (
        collapse_runs(docs, RepetitionRule(min_repeats=4, min_words=6))
        .withColumn("best", F.aggregate("runs", F.get("runs", 0), max_by_repeats))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.*",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, with digests of the ids and of the decoded text."""
    return encode_pieces(
        docs, vocabulary_file(PIECE_VOCABULARY, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout of document ids, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def vocabulary_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)
