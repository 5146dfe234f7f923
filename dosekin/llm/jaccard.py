"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., FS-Join, 2017).

Shingles are range-partitioned by hash into ``N_FRAGMENTS`` fragments. Two documents can share
shingles only within the same fragment, so their overlap is computed per fragment and summed.
Four exact filters prune the candidate pairs:

1. The leading fragments alone show that most documents have too many unique shingles to match any
   other. Only the remaining *candidates* are shingled a second time.
2. Prefix filtering: two similar sets must share a shingle in their *prefixes*, the rarest shingles of each.
3. Clustering can skip pairs that are already connected. Each set is first compared with one *hub*
   per prefix shingle, which connects a large cluster of near-duplicates in linear time.
4. The remaining sets are joined only where the bounds in :mod:`dosekin.llm.overlap_bounds` allow a match.

Documents with identical sets are treated as one throughout. Shingles and sets are identified by 64-bit hashes.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosekin.llm.batches import (
    Batches,
    Columns,
    chunks,
    filter_values,
    list_array,
    map_batches,
    offsets_of,
    offsets_to_row_indices,
)
from dosekin.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    attach_texts,
    id_and_text,
    select_with_doc_key,
    match_originals,
    attach_document_rows,
)
from dosekin.llm.grids import deal_into_tiles
from dosekin.llm.overlap_bounds import SimilarityConfig, assign_join_buckets
from dosekin.llm.words import NOT_SPACE, row_sums, shingle_sets, split_words
from dosekin.operators.graphs import connected_components
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_result,
)

FRAGMENT_BITS = 4
N_FRAGMENTS = 1 << FRAGMENT_BITS

# Each shingle flips one bit of its set's bitmap, so Hamming distance is a lower bound on the symmetric difference.
BITMAP_WORDS = 32


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
    forms a single shingle. A text without words matches nothing and is its own component. Rows are
    clustered by text, so rows with the same id may be in different components. ``component_id`` is null
    only if the component has no non-null id. A task uses about 30 bytes per byte of its longest text.
    """
    documents, representatives = _cluster_documents(docs, similarity)
    component_id = F.when(F.col("n_shingles") > 0, F.col("leader.doc_id")).otherwise(
        F.col("doc_id")
    )
    members = lookup(
        documents.select("doc_id", "n_shingles", "set_id"), representatives, ["set_id"]
    )
    return members.select("doc_id", "n_shingles", component_id.alias("component_id"))


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON.

    Line deduplication strips the lines that near-duplicates share, so they no longer look similar. If the
    ``originals`` from before that step are given, a document must also be first in its component among those.
    A document that is not an original with some lines removed is evaluated on its own text only.
    """

    def select_representatives(texts: DataFrame) -> DataFrame:
        documents, representatives = _cluster_documents(texts, similarity)
        keys = representatives.select("leader.*").unionByName(
            documents.filter("n_shingles = 0").select(*DOC_KEY, "doc_id")
        )
        return (
            documents.groupBy(DOC_KEY)
            .agg(F.count("*").alias("n_rows"))
            .join(keys.distinct(), DOC_KEY, "semi")
        )

    def find_duplicates_by_original() -> DataFrame:
        matched = materialize(match_originals(docs, originals), "originals")
        joined = lookup(
            select_with_doc_key(matched, "shortened"),
            select_representatives(matched),
            DOC_KEY,
        )
        return (
            joined.groupBy("shortened")
            .agg(F.count("n_rows").alias("n"))
            .filter("n = 0")
            .select("shortened.*")
        )

    retained = materialize_result(lambda: select_representatives(docs), "staying")
    if originals is not None:
        retained = retained.join(
            materialize_result(find_duplicates_by_original, "remnants"),
            DOC_KEY,
            "left_anti",
        )
    return attach_document_rows(docs, retained).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is represented by its smallest ``doc_id``. The pairs have ``left_id``, ``right_id`` and
    ``jaccard``; the mapping has ``doc_id`` and ``representative_id``, which is null for texts without words.
    A cluster of n near-duplicates yields O(n^2) pairs, which :func:`group_near_duplicates` avoids generating.
    """
    documents, sets, candidates, prefixes = _prepare_join_inputs(docs, similarity)
    edges = _find_cross_component_edges(
        prefixes.withColumn("component", F.col("set_id")), candidates, similarity
    )
    release_materialized(candidates, prefixes)
    for side in ("high", "low"):
        edges = lookup(
            edges,
            sets.selectExpr(f"set_id AS {side}", f"first.doc_id AS {side}_id"),
            [side],
        )
    sorted_ids = F.sort_array(F.array("high_id", "low_id"))
    members = lookup(documents, sets, ["set_id"]).selectExpr(
        "doc_id", "first.doc_id AS representative_id"
    )
    return (
        edges.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        members,
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``set_id``, and each set's ``leader``: the first document in its component."""
    documents, sets, candidates, prefixes = _prepare_join_inputs(docs, similarity)

    def relabel(df: DataFrame, component_roots: DataFrame) -> DataFrame:
        joined = lookup(
            df, component_roots.withColumnRenamed("node", "component"), ["component"]
        )
        return joined.withColumn("component", F.coalesce("root", "component")).drop(
            "root"
        )

    hub_edges = _verify_candidate_pairs(
        _pairs_with_hubs(prefixes, similarity), candidates, similarity
    )
    hub_components = connected_components(hub_edges)
    cross_edges = _find_cross_component_edges(
        relabel(prefixes.withColumn("component", F.col("set_id")), hub_components),
        candidates,
        similarity,
    )
    merged_components = connected_components(
        cross_edges.selectExpr("high_component AS high", "low_component AS low")
    )
    members = sets.select("set_id", "first", F.col("set_id").alias("component"))
    members = materialize(
        relabel(relabel(members, hub_components), merged_components), "components"
    )
    release_materialized(sets, candidates, prefixes, hub_edges, cross_edges)
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return documents, lookup(members, representatives, ["component"]).select(
        "set_id", "leader"
    )


def _prepare_join_inputs(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Materialize the documents, their distinct shingle sets, and the candidate sets' fragments and prefixes."""
    documents = materialize(
        _extract_leading_fragments(docs, similarity), "leading_fragments"
    )
    unshared_counts = (
        documents.select("set_id", F.explode("leading").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set_id"))
        .filter("set_id = last_set_id")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_private"))
    )
    sets = materialize(
        documents.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
            F.min("n_shingles").alias("size"),
        )
        .join(unshared_counts, "set_id", "left")
        .fillna(0, "n_private"),
        "shingle_sets",
    )
    eligible_sets = sets.filter(
        similarity.is_reachable(F.col("size") - F.col("n_private"), F.col("size"))
    )
    texts = attach_texts(eligible_sets.select("first.*").drop("doc_id"), docs)
    candidates = materialize(_extract_all_fragments(texts, similarity), "suspect_sets")
    prefixes = _rank_shingles(candidates).filter(
        similarity.is_reachable(F.col("max_overlap"), F.col("size"))
    )
    return documents, sets, candidates, materialize(prefixes, "prefixes")


def _rank_shingles(candidates: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Rank each set's shared shingles by descending frequency, optionally only for the sets in ``wanted``.

    The rank, ``max_overlap``, is an upper bound on the overlap with any set that shares no rarer shingle.
    """

    def to_postings(sets: DataFrame) -> DataFrame:
        return sets.select(
            "set_id", "size", F.explode(F.flatten("fragments")).alias("shingle")
        )

    shared = to_postings(candidates).groupBy("shingle").count().filter("count > 1")
    postings = to_postings(
        candidates if wanted is None else candidates.join(wanted, "set_id", "left_semi")
    )
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    )
    return (
        lookup(postings, shared, ["shingle"], "inner")
        .withColumn("max_overlap", rank.cast("long"))
        .drop("count")
    )


def _extract_leading_fragments(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Use enough fragments to cover 1.75 times the maximum fraction of unshared shingles in a matching set.
    n_leading = 7 * N_FRAGMENTS * (100 - similarity.min_percent) // 400 + 1

    def shingle_batches(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text"):
            hashes, offsets = shingle_sets(
                split_words(chunk["text"], NOT_SPACE), similarity.shingle_words
            )
            is_leading = hashes >> (64 - FRAGMENT_BITS) < n_leading
            leading = list_array(
                *filter_values(hashes.view(np.int64), offsets, is_leading)
            )
            set_ids = row_sums(hashes, offsets).view(np.int64)
            yield *chunk.drop_columns("text").columns, np.diff(
                offsets
            ), set_ids, leading

    schema = f"{DOC_KEY_SCHEMA}, doc_id long, n_shingles long, set_id long, leading array<long>"
    return map_batches(
        select_with_doc_key(docs, *id_and_text()), shingle_batches, schema
    )


def _extract_all_fragments(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text"):
            hashes, offsets = shingle_sets(
                split_words(chunk["text"], NOT_SPACE), similarity.shingle_words
            )
            row_indices = offsets_to_row_indices(offsets)
            row_offsets = np.arange(len(chunk) + 1)
            fragment_ids = row_indices * N_FRAGMENTS + (
                hashes >> (64 - FRAGMENT_BITS)
            ).view(np.int64)
            fragment_sizes = np.bincount(
                fragment_ids, minlength=len(chunk) * N_FRAGMENTS
            )
            fragments = list_array(
                list_array(hashes.view(np.int64), offsets_of(fragment_sizes)),
                row_offsets * N_FRAGMENTS,
            )
            bitmap_words = np.zeros(len(chunk) * BITMAP_WORDS, np.uint64)
            word_indices = row_indices * BITMAP_WORDS + (
                (hashes >> 6) % BITMAP_WORDS
            ).view(np.int64)
            np.bitwise_xor.at(bitmap_words, word_indices, np.uint64(1) << (hashes & 63))
            bitmaps = list_array(
                bitmap_words.view(np.int64), row_offsets * BITMAP_WORDS
            )
            yield row_sums(hashes, offsets).view(np.int64), np.diff(
                offsets
            ), fragments, bitmaps

    schema = "set_id long, size long, fragments array<array<long>>, bitmap array<long>"
    return map_batches(texts.select("text"), shingle_batches, schema)


def _pairs_with_hubs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair the sets sharing a prefix shingle with its hub, the set with the smallest fraction of rarer shingles."""
    hub_priority = F.struct(
        (F.col("max_overlap") / F.col("size")).alias("share"),
        "set_id",
        "size",
        "max_overlap",
    )
    hubs = prefixes.groupBy("shingle").agg(F.max(hub_priority).alias("hub"))
    return (
        lookup(prefixes, hubs, ["shingle"], "inner")
        .filter("set_id != hub.set_id")
        .filter(
            similarity.is_reached(
                F.least("max_overlap", "hub.max_overlap"), F.expr("size + hub.size")
            )
        )
        .select(
            F.greatest("set_id", "hub.set_id").alias("high"),
            F.least("set_id", "hub.set_id").alias("low"),
        )
        .distinct()
    )


def _find_cross_component_edges(
    prefixes: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all edges between similar sets with different ``component`` values.

    Both join sides are split into tiles to limit skew. The remaining bounds are part of the join
    condition, so the join emits only pairs that could reach the threshold.
    """

    def bucket_with_bitmaps() -> DataFrame:
        assignments = assign_join_buckets(
            prefixes, lambda subset: _rank_shingles(candidates, subset), similarity
        )
        return assignments.join(candidates.select("set_id", "bitmap"), "set_id")

    bucketed = materialize_result(bucket_with_bitmaps, "seats")
    sides = {
        "n_hosts": bucketed.filter("is_host"),
        "n_guests": bucketed.filter("NOT is_host"),
    }
    left, right = deal_into_tiles(sides, F.col("set_id"))

    total_size = F.expr("a.size + b.size")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(a.bitmap[{n}] ^ b.bitmap[{n}])" for n in range(BITMAP_WORDS)
        )
    )
    join_condition = (
        F.expr("a.key = b.key AND a.tile = b.tile AND a.component != b.component")
        & similarity.is_reached(F.least("a.max_overlap", "b.max_overlap"), total_size)
        & similarity.is_reached(
            F.shiftright(total_size - hamming_distance, 1), total_size
        )
    )
    endpoint_cols = (
        select_fn(f"a.{column}", f"b.{column}").alias(f"{side}{suffix}")
        for column, suffix in (("set_id", ""), ("component", "_component"))
        for side, select_fn in (("high", F.greatest), ("low", F.least))
    )
    candidate_pairs = (
        left.alias("a")
        .join(right.alias("b"), join_condition)
        .select(*endpoint_cols)
        .distinct()
    )
    edges = _verify_candidate_pairs(candidate_pairs, candidates, similarity)
    release_materialized(bucketed)
    return edges


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the set pairs (``high``, ``low``) that meet the threshold, with their exact ``jaccard`` similarity."""

    def explode_fragments(side: str) -> DataFrame:
        exploded = F.posexplode("fragments").alias("fragment", f"{side}_shingles")
        return candidates.select(
            F.col("set_id").alias(side), F.col("size").alias(f"{side}_size"), exploded
        )

    high_fragments = lookup(
        pairs,
        explode_fragments("high").filter(F.size("high_shingles") > 0),
        ["high"],
        "inner",
    )
    overlap = F.col("overlap")
    total_size = F.col("total_size")
    edges = (
        lookup(high_fragments, explode_fragments("low"), ["low", "fragment"], "inner")
        .groupBy(
            *pairs.columns, (F.col("high_size") + F.col("low_size")).alias("total_size")
        )
        .agg(
            F.sum(F.size(F.array_intersect("high_shingles", "low_shingles"))).alias(
                "overlap"
            )
        )
        .filter(similarity.is_reached(overlap, total_size))
    )
    return materialize(
        edges.select(
            *pairs.columns, (overlap / (total_size - overlap)).alias("jaccard")
        ),
        "links",
    )
