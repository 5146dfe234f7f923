"""Score toxicity with a k-nearest-neighbour vote over labelled examples, using TF-IDF cosine similarity.

Each word is a separate term, and inverse document frequencies are computed over the whole corpus.
A few insults barely affect the vector of a long document, so each term is also weighted by a smoothed
measure of its association with the labels (supervised term weighting, Debole and Sebastiani 2003).

Only the examples are sent to every task, and the config bounds their size. The vocabulary stays
distributed. Terms that appear in no example cannot change a document's nearest neighbours, so they are
joined with the vocabulary after the search to complete the document's vector norm.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosekin.llm.batches import (
    Batches,
    Columns,
    chunks,
    flatten_lists,
    filter_values,
    list_array,
    map_batches,
    offsets_of,
    shared_with_tasks,
)
from dosekin.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    drop_documents,
    id_and_text,
    select_with_doc_key,
)
from dosekin.llm.examples import (
    Bags,
    ExampleIndex,
    KnnClassifier,
    compute_term_relevance,
    compute_term_contributions,
)
from dosekin.llm.words import ALPHANUMERIC, split_words
from dosekin.operators.keyed import lookup, top_per_key
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# Documents scoring at or above this threshold are rejected.
THRESHOLD = 0.3

_TERM_COUNT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class ToxicityConfig:
    """Configuration for example sampling and k-NN scoring.

    Sampling alternates between toxic and clean rows, up to ``max_examples``. To bound memory use on long
    documents, sampling for a label stops early once its total word count reaches ``max_words_per_label``.
    The ``n_neighbours`` nearest examples vote, and ``n_evidence`` are returned as evidence. If
    ``weigh_by_labels`` is false, the vectors use plain TF-IDF weights.
    """

    max_examples: int = 4000
    max_words_per_label: int = 2_000_000
    n_neighbours: int = 15
    n_evidence: int = 3
    weigh_by_labels: bool = True


def score_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Fit on ``labels_df`` (``doc_id``, ``toxic``) and return each document's ``doc_id``, ``score`` and ``evidence``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. The score estimates
    the probability of label 1 and depends only on the text. The evidence lists the nearest examples
    (``doc_id``, ``cosine``, ``toxic``), with ties broken by ascending id. A document that shares no
    words with any example, including null or empty text, has no evidence and scores the fraction of
    toxic labels, or 0 if there are no labels. Null labels are ignored, and conflicting labels resolve
    to toxic. Each task uses about 30 bytes of memory per byte of the longest text it reads.
    """
    return _score(docs_df, labels_df, config).drop(*DOC_KEY)


def remove_toxic(
    docs_df: DataFrame,
    labels_df: DataFrame,
    threshold: float = THRESHOLD,
    config: ToxicityConfig = ToxicityConfig(),
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""

    def find_toxic() -> DataFrame:
        return (
            _score(docs_df, labels_df, config)
            .filter(F.col("score") >= threshold)
            .select(DOC_KEY)
        )

    return drop_documents(docs_df, materialize_result(find_toxic, "toxic_documents"))


def _score(
    docs_df: DataFrame, labels_df: DataFrame, config: ToxicityConfig
) -> DataFrame:
    texts_df = select_with_doc_key(docs_df, *id_and_text())
    k = config.n_neighbours
    vocab_df = _count_vocabulary(texts_df)
    index, classifier, doc_ids, labels = _fit_classifier(
        _sample_examples(texts_df, labels_df, config), vocab_df, config
    )
    pa.default_memory_pool().release_unused()

    def find_neighbours(batches: Batches) -> Columns:
        task_index = get_index()
        for chunk in chunks(batches, "text"):
            bags = Bags.of(*_hash_words(chunk["text"]))
            neighbours, dot_products, squared_norms, is_unseen = task_index.search(
                bags, k
            )
            terms, offsets = filter_values(bags.terms, bags.offsets, is_unseen)
            unseen_terms = list_array(
                pa.StructArray.from_arrays(
                    [terms, bags.counts[is_unseen]], ["term", "count"]
                ),
                offsets,
            )
            knn_columns = (
                list_array(values.ravel(), np.arange(len(chunk) + 1) * k)
                for values in (neighbours, dot_products)
            )
            yield *chunk.drop_columns(
                "text"
            ).columns, *knn_columns, squared_norms, unseen_terms

    def score_batches(batches: Batches) -> Columns:
        for batch in batches:
            neighbours, dot_products = (
                flatten_lists(batch[name])[0].reshape(-1, k)
                for name in ("numbers", "products")
            )
            cosines = _cosine_similarities(dot_products, batch["square"].to_numpy())
            is_evidence = (neighbours >= 0) & (np.arange(k) < config.n_evidence)
            evidence_fields = [
                doc_ids[neighbours[is_evidence]],
                cosines[is_evidence],
                labels[neighbours[is_evidence]],
            ]
            evidence = pa.StructArray.from_arrays(
                evidence_fields, ["doc_id", "cosine", "toxic"]
            )
            evidence_lists = list_array(evidence, offsets_of(is_evidence.sum(axis=1)))
            yield *batch.select([*DOC_KEY, "doc_id"]).columns, classifier.score(
                neighbours, cosines
            ), evidence_lists

    neighbours_schema = "numbers array<int>, products array<double>, square double, unseen array<struct<term: long, count: long>>"
    with shared_with_tasks(docs_df.sparkSession, index) as get_index:
        neighbours_df = map_batches(
            texts_df,
            find_neighbours,
            f"{DOC_KEY_SCHEMA}, doc_id long, {neighbours_schema}",
        )
        neighbours_df = materialize(
            neighbours_df.withColumn("row_id", F.monotonically_increasing_id()),
            "neighbours",
        )
    # Sum as decimals so the norm does not depend on aggregation order.
    squared_weight = F.pow((1 + F.log("count")) * F.col("idf"), 2).cast(
        "decimal(28, 12)"
    )
    unseen_df = lookup(
        neighbours_df.select("row_id", F.inline("unseen")), vocab_df, ["term"], "inner"
    )
    unseen_norms_df = materialize(
        unseen_df.groupBy("row_id").agg(
            F.sum(squared_weight).cast("double").alias("rest")
        ),
        "unseen_lengths",
    )
    release_materialized(vocab_df)
    with_norms_df = neighbours_df.join(unseen_norms_df, "row_id", "left").withColumn(
        "square", F.col("square") + F.zeroifnull("rest")
    )
    score_schema = (
        "score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"
    )
    return map_batches(
        with_norms_df.drop("unseen"),
        score_batches,
        f"{DOC_KEY_SCHEMA}, doc_id long, {score_schema}",
    )


def _count_vocabulary(texts_df: DataFrame) -> DataFrame:
    """Return every ``term`` in the corpus with its smoothed ``idf``."""

    def count_doc_frequencies(batches: Batches) -> Columns:
        term_buffer = []
        for chunk in chunks(batches, "text"):
            if sum(map(len, term_buffer)) > _TERM_COUNT_BATCH_SIZE:
                yield np.unique(np.concatenate(term_buffer), return_counts=True)
                term_buffer.clear()
            term_buffer.append(Bags.of(*_hash_words(chunk["text"])).terms)
        if term_buffer:
            yield np.unique(np.concatenate(term_buffer), return_counts=True)

    idf = 1 + F.log((1 + texts_df.count()) / (1 + F.sum("n_docs")))
    partial_counts_df = map_batches(
        texts_df.select("text"), count_doc_frequencies, "term long, n_docs long"
    )
    return materialize(
        partial_counts_df.groupBy("term").agg(idf.alias("idf")), "vocabulary"
    )


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Sample labelled documents by id hash, deduplicated to one text per id.

    Each row includes its hashed ``words`` and ``n_labelled``, the number of documents with its label.
    """

    def tokenize(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text"):
            yield chunk["doc_id"], chunk["toxic"], list_array(
                *_hash_words(chunk["text"])
            )

    labelled_df, label_counts = materialize_with_metrics(
        labels_df.select(
            F.col("doc_id").cast("long"),
            F.col("toxic").cast("boolean").cast("int").alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id").distinct(), "doc_id"),
        "labelled",
        *(F.count_if(F.col("toxic") == label) for label in (0, 1)),
    )
    sample_key = F.xxhash64("doc_id")
    label_window = Window.partitionBy("toxic").orderBy(sample_key)
    clean_df, toxic_df = (
        labelled_df.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(config.max_examples)
        for label in (0, 1)
    )
    ranked_df = clean_df.union(toxic_df).withColumn(
        "turn", F.row_number().over(label_window)
    )
    sampled_df = ranked_df.orderBy("turn", "toxic").limit(config.max_examples)
    deduplicated_df = top_per_key(
        texts_df.join(F.broadcast(sampled_df), "doc_id"), ["doc_id"], "doc_hash", 1
    )
    examples_df = materialize(
        map_batches(
            deduplicated_df, tokenize, "doc_id long, toxic int, words array<long>"
        ),
        "examples",
    )
    release_materialized(labelled_df)

    cumulative_words = F.sum(F.size("words")).over(label_window).alias("n_words")
    within_limit_df = examples_df.select("doc_id", cumulative_words).filter(
        F.col("n_words") <= config.max_words_per_label
    )
    return examples_df.join(within_limit_df, "doc_id", "left_semi").withColumn(
        "n_labelled", F.lit(label_counts)[F.col("toxic")]
    )


def _fit_classifier(
    examples_df: DataFrame, vocab_df: DataFrame, config: ToxicityConfig
) -> tuple:
    """Return the example index, the fitted k-NN classifier, and the example ids and labels sorted by id."""
    table = examples_df.toArrow().sort_by("doc_id")
    terms_df = examples_df.select(F.explode("words").alias("term")).distinct()
    terms, term_weights = (
        column.to_numpy()
        for column in vocab_df.join(terms_df, "term").toArrow().sort_by("term")
    )

    words, offsets = flatten_lists(table["words"].combine_chunks())
    bags = Bags.of(words, offsets)
    labels = table["toxic"].to_numpy()
    if config.weigh_by_labels:
        contributions = compute_term_contributions(words, offsets, bags)
        term_labels = np.repeat(labels, np.diff(bags.offsets))
        term_indices = np.searchsorted(terms, bags.terms)
        term_weights = term_weights * compute_term_relevance(
            *(
                np.bincount(term_indices, contributions * (term_labels == label))
                for label in (1, 0)
            )
        )

    index = ExampleIndex(bags, labels, terms, term_weights)
    neighbours, dot_products, squared_norms, _ = index.search(
        bags, config.n_neighbours + 1
    )
    sample_weights = table["n_labelled"].to_numpy() / np.bincount(labels)[labels]
    return (
        index,
        KnnClassifier(
            labels,
            sample_weights,
            neighbours,
            _cosine_similarities(dot_products, squared_norms),
        ),
        table["doc_id"].to_numpy(),
        labels,
    )


def _cosine_similarities(
    dot_products: np.ndarray, squared_norms: np.ndarray
) -> np.ndarray:
    return np.minimum(
        dot_products
        / np.sqrt(np.maximum(squared_norms, np.finfo(float).tiny))[:, None],
        1,
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's lowercased words and return the flattened hashes and row offsets."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return words.hashes().view(np.int64), words.offsets
