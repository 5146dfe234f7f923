"""Data quality checks for catalog inputs: rejected rows, conflicting duplicates and unmatched references."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.functions.ndc import is_valid_ndc, normalize_ndc
from dosekin.functions.text import trim_unicode
from dosekin.operators.directory import PRODUCT_COLUMNS, conform_directory
from dosekin.operators.keyed import lookup, total
from dosekin.operators.strengths import strength_signature
from dosekin.operators.terminology import VOCABULARY, select_relations

# Relation types that the catalog build traverses.
BUILD_RELATIONS = ("dose_form_of", "inverse_isa", "tradename_of")


def directory_rejects(
    packages: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return package rows that produce no coded catalog row, with the first ``reason`` that applies."""
    known_products = products.select(
        "productndc", F.lit(True).alias("has_product")
    ).distinct()
    listings = strength_signature(conform_directory(packages, products), rules).select(
        "ndc",
        F.col("package_row").alias("kept_row"),
        F.isnull("unit_text").alias("unmeasured"),
    )
    reason = (
        F.when(F.isnull("ndc"), "bad_ndc")
        .when(F.isnull("has_product"), "no_product")
        .when(F.col("kept_row") != F.col("package_row"), "duplicate")
        .when(F.isnull("packagedescription"), "no_packaging")
        .when(F.col("unmeasured"), "bad_strength")
    )
    kept_row = F.when(F.col("reason") == "duplicate", F.col("kept_row"))
    return (
        packages.withColumn("ndc", normalize_ndc("ndcpackagecode"))
        .transform(lookup, known_products, ["productndc"])
        .transform(lookup, listings, ["ndc"])
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .select(*packages.columns, "ndc", "reason", kept_row.alias("kept_row"))
    )


def find_product_conflicts(products: DataFrame) -> DataFrame:
    """Find product codes with conflicting values in a column that the catalog uses."""
    compared_columns = sorted(PRODUCT_COLUMNS)
    # Wrap values in a struct so that min and max do not skip nulls.
    differing_columns = (
        F.expr(f"if(min(struct({name})) != max(struct({name})), '{name}', NULL)")
        for name in compared_columns
    )
    return (
        products.dropna(subset="productndc")
        .groupBy("productndc", *compared_columns)
        .agg(F.count("*").alias("n_rows"), F.min("product_row").alias("kept_row"))
        .groupBy("productndc")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("kept_row").alias("kept_row"),
            F.array_compact(F.array(*differing_columns)).alias("differing_columns"),
        )
        .filter(F.col("n_versions") > 1)
    )


def check_terminology(relations: DataFrame, names: DataFrame) -> DataFrame:
    """Count incomplete, ambiguous and unnamed edges for each relation type that the build traverses."""
    named_concepts = (
        names.filter((F.col("sab") == VOCABULARY) & F.isnotnull("str"))
        .selectExpr("rxcui AS rxcui2", "true AS named")
        .distinct()
    )
    is_complete = F.isnotnull("rxcui1") & F.isnotnull("rxcui2")
    counts = {
        "n_rows": F.sum("count"),
        "n_incomplete": total("count", ~is_complete),
        "n_edges": F.count_if(is_complete),
        "n_ambiguous": (F.count_if(is_complete) > 1).cast("bigint"),
        "n_unnamed": F.count_if(is_complete & F.isnull("named")),
    }
    return (
        select_relations(relations, *BUILD_RELATIONS)
        .groupBy("rela", "rxcui1", "rxcui2")
        .count()
        .transform(lookup, named_concepts, ["rxcui2"])
        .groupBy("rela", "rxcui1")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("rela")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def count_ndc_source_overlap(
    packages: DataFrame, ndc_map: DataFrame, catalog: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Count valid NDCs by the combination of sources they appear in."""
    sources = {
        "in_directory": packages.select(F.col("ndcpackagecode").alias("raw")),
        "in_terminology": ndc_map.select(F.col("ndc").alias("raw")),
        "in_catalog": catalog.select(F.col("ndc").alias("raw")),
        "in_crosswalk": crosswalk.select(trim_unicode("ndc2").alias("raw")),
    }
    tagged = (
        codes.withColumn("source", F.lit(name)) for name, codes in sources.items()
    )
    return (
        functools.reduce(DataFrame.unionByName, tagged)
        .withColumn("ndc", normalize_ndc("raw"))
        .groupBy("ndc")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
        .groupBy(*sources)
        .agg(F.count_if(is_valid_ndc(F.col("ndc"))).alias("n_ndcs"))
        .filter("n_ndcs > 0")
    )


def find_frequent_packaging_patterns(
    packages: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find packaging patterns, ignoring codes and numbers, that cover at least ``min_share`` of non-null descriptions."""
    pattern = F.regexp_replace(
        F.regexp_replace("packagedescription", r" *\([^)]*\)", ""), "[0-9.]+", "#"
    )
    with_description = packages.dropna(subset="packagedescription")
    return (
        with_description.groupBy(pattern.alias("shape"))
        .agg(F.count("*").alias("est_rows"))
        .filter(
            F.col("est_rows") / with_description.agg(F.count("*")).scalar() >= min_share
        )
    )
