"""Document key helpers that let operators work on narrow rows and join the results back to the full documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize_with_metrics

# Non-null composite key, equal only for rows with the same id and text. Sorts by id, with null ids last.
DOC_KEY = ["doc_order", "doc_hash"]
DOC_KEY_SCHEMA = "doc_order long, doc_hash long"


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns followed by ``columns``."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc_order"),
        F.xxhash64(doc_id, F.col("text").cast("string")).alias("doc_hash"),
        *columns,
    )


def id_and_text() -> list[Column]:
    """Return the ``doc_id`` and ``text`` columns, cast to the types that operators expect."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    ]


def attach_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a DataFrame with one row per ``DOC_KEY``."""
    return lookup(
        select_with_doc_key(docs, *id_and_text()).drop("doc_id"),
        doc_keys,
        DOC_KEY,
        "inner",
    ).dropDuplicates(DOC_KEY)


def drop_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``DOC_KEY`` is in ``excluded_keys``, preserving all columns."""
    keyed_docs = select_with_doc_key(docs, F.struct("*").alias("row"))
    return lookup(
        keyed_docs, excluded_keys.select(*DOC_KEY), DOC_KEY, "left_anti"
    ).select("row.*")


def attach_document_rows(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Join ``row``, a struct of all document columns, onto a DataFrame with one row per ``DOC_KEY``.

    The ``n_rows`` column of ``doc_keys`` gives the number of documents with each key. Duplicates are
    resolved by keeping the row whose JSON representation sorts first.
    """
    doc_keys, (has_duplicates,) = materialize_with_metrics(
        doc_keys, "wanted", F.bool_or(F.col("n_rows") > 1)
    )
    keyed_docs = select_with_doc_key(docs, F.struct("*").alias("row"))
    unique = lookup(keyed_docs, doc_keys.filter("n_rows = 1"), DOC_KEY, "inner")
    if not has_duplicates:
        return unique
    duplicates = lookup(
        keyed_docs, doc_keys.filter("n_rows > 1"), DOC_KEY, "inner"
    ).groupBy(doc_keys.columns)
    return unique.unionByName(
        duplicates.agg(
            F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
        )
    )


def match_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``originals`` that share a document's id and contain all of its lines.

    The ``shortened`` column holds the matching document's ``DOC_KEY``.
    """
    doc_id, text = id_and_text()
    line_hashes = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))
    doc_lines = select_with_doc_key(docs, doc_id, line_hashes.alias("kept")).select(
        "doc_id", "kept", F.struct(DOC_KEY).alias("shortened")
    )
    joined = lookup(
        originals.select(doc_id, text), doc_lines.distinct(), ["doc_id"], "inner"
    )
    return joined.filter(F.size(F.array_except("kept", line_hashes)) == 0).drop("kept")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (``start``, ``end``) into a sorted array per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(window_spec))
        .groupBy(*keys, "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
