"""Fuzzy text matching for records with no shared identifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.text import words
from dosekin.operators.concepts import deduplicate_candidates
from dosekin.operators.keyed import first_per_key, lookup
from dosekin.operators.similarity import jaccard, find_similar_owners, tiled_join
from dosekin.operators.terminology import select_concepts
from dosekin.sources.workspace import release_materialized, materialize

# A word is common for a substance if it appears in more than this many of that substance's names.
MAX_NAMES_PER_RARE_WORD = 20
# A text is indexed by every subset of up to this many of its common words. Both limits affect only performance.
MAX_INDEXED_WORDS = 7

PROFILE_COLUMNS = ["substance_words", "product_words"]
NAME_COLUMNS = ["name_words", "rxaui", "rxcui", "concept_text"]


def find_similar_suppliers(products: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of similar supplier names, ignoring case, whitespace and punctuation."""
    normalized_name = F.regexp_replace(F.lower("owner"), r"[^\p{L}\p{N}]+", "")
    names = (
        products.select(F.col("labelername").alias("owner"))
        .distinct()
        .withColumn("text", normalized_name)
    )
    return find_similar_owners(names, threshold).toDF(
        "supplier_a", "supplier_b", "similarity"
    )


def find_similar_classes(catalog: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find pairs of distinct codes with near-duplicate descriptions, ignoring case."""
    descriptions = catalog.filter(F.isnotnull("equivalence_code")).selectExpr(
        "equivalence_code AS owner", "lower(description) AS text"
    )
    return find_similar_owners(descriptions, threshold).toDF(
        "code_a", "code_b", "similarity"
    )


def suggest_concepts(
    listings: DataFrame, ndc_map: DataFrame, names: DataFrame
) -> DataFrame:
    """Suggest the best-matching generic concept for each product with no mapped listing.

    A candidate's name must contain every word of the product's substance. It is scored by Jaccard similarity
    to the substance, strength, route and form words. Word sets are deduplicated on both sides before scoring.
    """
    unmapped_products = materialize(
        _find_unmapped_products(listings, ndc_map), "targets"
    )
    generics = select_concepts(names, "SCD").select(
        words("str").alias("name_words"),
        "rxaui",
        "rxcui",
        F.col("str").alias("concept_text"),
    )
    deduped_names = materialize(
        first_per_key(generics, ["name_words"], "rxaui", n_candidates=F.count("*")),
        "wordings",
    )
    candidates = _match_names_by_substance(
        unmapped_products.select("substance_words").distinct(), deduped_names
    )
    candidates = materialize(candidates, "candidates")
    release_materialized(deduped_names)
    counts = candidates.groupBy("substance_words").agg(
        F.sum("n_candidates").alias("n_candidates")
    )
    best_matches = _select_best_match(
        generate_candidate_pairs(
            unmapped_products.select(PROFILE_COLUMNS).distinct(),
            candidates.drop("n_candidates"),
        )
    )
    return lookup(
        unmapped_products,
        lookup(best_matches, counts, ["substance_words"]),
        PROFILE_COLUMNS,
        how="inner",
    ).select("product_row", "rxcui", "concept_text", "score", "n_candidates")


def generate_candidate_pairs(products: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each product with only those names of its substance that could be the best match.

    Names that share a rare word with the product are found through an inverted index. Other names share
    only a set of common words, and the shortest name containing that set scores at least as high, so the
    product looks up the shortest name for each subset of its common words. Texts with too many common
    words to enumerate their subsets fall back to a per-word join, pruned by the best score so far.
    """
    word_keys = ["substance_words", "word"]

    def build_postings(texts: DataFrame, words_column: str) -> DataFrame:
        return texts.withColumn(
            "word", F.explode_outer(F.array_except(words_column, "substance_words"))
        )

    def split_words_by_frequency(texts: DataFrame, words_column: str) -> DataFrame:
        is_common = F.col("count") > MAX_NAMES_PER_RARE_WORD
        common_words = F.sort_array(
            F.collect_list(F.when(is_common, F.struct("count", "word")))
        )["word"]
        return (
            lookup(build_postings(texts, words_column), frequencies, word_keys)
            .groupBy(texts.columns)
            .agg(
                F.collect_list(F.when(~is_common, F.col("word"))).alias("rare"),
                common_words.alias("common"),
            )
            .transform(materialize, words_column)
        )

    def explode_index_keys(texts: DataFrame, keys: Column) -> DataFrame:
        return texts.withColumn("key", F.explode_outer(keys)).drop("rare", "common")

    frequencies = build_postings(names, "name_words").groupBy(word_keys).count()
    products = split_words_by_frequency(products, "product_words")
    names = split_words_by_frequency(names, "name_words")
    join_keys = ["substance_words", "key"]
    rare_words = F.col("rare")
    subset_keys = _build_subset_keys(F.slice("common", 1, MAX_INDEXED_WORDS))
    length_order = F.struct(F.array_size("name_words"), "rxaui")
    shortest_names = first_per_key(names, ["substance_words", "common"], length_order)
    index = explode_index_keys(names, rare_words).unionByName(
        first_per_key(
            explode_index_keys(shortest_names, subset_keys), join_keys, length_order
        )
    )
    pairs = lookup(
        explode_index_keys(products, F.concat(rare_words, subset_keys)),
        index,
        join_keys,
        how="inner",
    )
    pairs = materialize(pairs.select(*PROFILE_COLUMNS, *NAME_COLUMNS), "contenders")
    scored_products = products.join(
        _select_best_match(pairs).select(*PROFILE_COLUMNS, "score"), PROFILE_COLUMNS
    )
    return pairs.unionByName(_generate_long_text_pairs(scored_products, shortest_names))


def _generate_long_text_pairs(products: DataFrame, names: DataFrame) -> DataFrame:
    """Generate pairs that could reach the product's ``score`` where either text exceeds ``MAX_INDEXED_WORDS``.

    Uses positional filtering: two texts share no more common words than remain in either from their rarest
    shared word onward. Names are bucketed by word, length and remaining word count, and each product is
    joined only to the buckets whose upper bound reaches its score.
    """

    def explode_common_words(texts: DataFrame, prefix: str) -> DataFrame:
        return (
            texts.select("*", F.posexplode("common").alias("place", "word"))
            .withColumn(f"{prefix}_size", F.array_size(f"{prefix}_words"))
            .withColumn(f"{prefix}_left", F.array_size("common") - F.col("place"))
            .withColumn(
                f"{prefix}_is_wordy", F.array_size("common") > MAX_INDEXED_WORDS
            )
            .drop("rare", "common", "place")
        )

    bucket_keys = ["substance_words", "word", "name_size", "name_left", "name_is_wordy"]
    name_postings = explode_common_words(names, "name")
    max_overlap = F.array_size("substance_words") + F.least("product_left", "name_left")
    return (
        lookup(
            explode_common_words(products, "product"),
            name_postings.select(bucket_keys).distinct(),
            bucket_keys[:2],
            how="inner",
        )
        .filter("product_is_wordy OR name_is_wordy")
        .filter(
            max_overlap / (F.col("product_size") + F.col("name_size") - max_overlap)
            >= F.col("score")
        )
        .transform(materialize, "shelves")
        .transform(tiled_join, name_postings, bucket_keys)
        .select(*PROFILE_COLUMNS, *NAME_COLUMNS)
    )


def _select_best_match(pairs: DataFrame) -> DataFrame:
    scored = pairs.withColumn("score", jaccard("product_words", "name_words"))
    return first_per_key(scored, PROFILE_COLUMNS, F.struct(-F.col("score"), "rxaui"))


def _build_subset_keys(word_array: Column) -> Column:
    """Encode every subset as a string, prefixing each word with a space to avoid collisions with single-word keys."""

    def extend_subsets(subsets: Column, word: Column) -> Column:
        return F.concat(
            subsets,
            F.transform(subsets, lambda subset: F.concat(subset, F.lit(" "), word)),
        )

    return F.aggregate(word_array, F.array(F.lit("")), extend_subsets)


def _find_unmapped_products(listings: DataFrame, ndc_map: DataFrame) -> DataFrame:
    text_columns = ("substance", "strength", "route", "form")
    mapped_ndcs = (
        deduplicate_candidates(ndc_map)
        .select("ndc", F.lit(True).alias("mapped"))
        .distinct()
    )
    return (
        listings.join(mapped_ndcs, "ndc", "left")
        .groupBy("product_row", *text_columns)
        .agg(F.count("mapped").alias("n_mapped"))
        .filter("n_mapped = 0")
        .select(
            "product_row",
            words("substance").alias("substance_words"),
            words(F.concat_ws(" ", *text_columns)).alias("product_words"),
        )
    )


def _match_names_by_substance(substances: DataFrame, names: DataFrame) -> DataFrame:
    """Match each substance to the names containing all its words, using its rarest word as the join key."""
    postings = names.withColumn("word", F.explode("name_words"))
    rarest_words = (
        substances.withColumn("word", F.explode("substance_words"))
        .transform(lookup, postings.groupBy("word").count(), ["word"])
        .transform(first_per_key, ["substance_words"], F.struct("count", "word"))
        .drop("count")
    )
    contains_all_words = (
        F.array_size(F.array_except("substance_words", "name_words")) == 0
    )
    return (
        lookup(postings, rarest_words, ["word"], how="inner")
        .filter(contains_all_words)
        .drop("word")
    )
