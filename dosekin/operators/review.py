"""Measure the quality of equivalence classes and flag cases for pharmacist review.

Most operators take the output of :func:`dosekin.operators.catalog.build_keyed_listings`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.codes import CODE_LENGTH
from dosekin.functions.strength import LIST_SEPARATOR, get_applied_rule_ids
from dosekin.operators.catalog import assign_codes
from dosekin.operators.keyed import (
    first_per_key,
    lookup,
    most_frequent,
    top_per_key,
    total,
)
from dosekin.operators.ordered import add_next_row
from dosekin.operators.strengths import measure_containers
from dosekin.sources.workspace import materialize

MIN_CODE_LENGTH = 3


def filter_coded_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that belong to an equivalence class."""
    return listings.filter(F.isnotnull("strength_key"))


def concept_code_spread(listings: DataFrame) -> DataFrame:
    """Return the concepts whose listings span multiple classes."""
    listing_counts = materialize(
        filter_coded_listings(listings)
        .dropna(subset="rxcui")
        .groupBy("rxcui", "equivalence_key", "strength_key", "dosage_form")
        .count(),
        "concept_cells",
    )
    multi_class_concepts = (
        listing_counts.groupBy("rxcui", "equivalence_key")
        .agg(F.sum("count").alias("count"))
        .groupBy("rxcui")
        .agg(
            F.sum("count").alias("n_packages"),
            F.count("*").alias("n_classes"),
            most_frequent("equivalence_key", "count").alias("main_key"),
            (F.max("count") / F.sum("count")).alias("main_share"),
        )
        .filter(F.col("n_classes") > 1)
    )
    distinct_counts = listing_counts.groupBy("rxcui").agg(
        F.count_distinct("strength_key").alias("n_strengths"),
        F.count_distinct("dosage_form").alias("n_dosage_forms"),
    )
    return multi_class_concepts.join(distinct_counts, "rxcui").select(
        "rxcui",
        "n_packages",
        "n_classes",
        "n_strengths",
        "n_dosage_forms",
        "main_key",
        "main_share",
    )


def count_pairs(listings: DataFrame, other_col: str) -> DataFrame:
    """Per route, count the pairs of listings that share a class, a non-null ``other_col``, or both.

    A group of n listings has n(n-1)/2 pairs, so no self-join is needed.
    """
    route, key = "dosage_route", "equivalence_key"
    group_sizes = (
        filter_coded_listings(listings)
        .groupBy(route, key, other_col)
        .count()
        .groupingSets(
            [[route, key], [route, other_col], [route, key, other_col]],
            route,
            key,
            other_col,
        )
        .agg(F.sum("count").alias("size"), F.grouping_id().alias("grouping"))
    )
    # A set bit in grouping_id marks a column that is excluded from the grouping set.
    by_both, by_key, by_other = (
        F.col("grouping") == bitmask for bitmask in (0b00, 0b01, 0b10)
    )
    n_pairs = F.expr("size * (size - 1) DIV 2")
    return group_sizes.groupBy(route).agg(
        total("size", by_key).alias("n_packages"),
        total(n_pairs, by_key).alias("class_pairs"),
        total(n_pairs, by_other & F.isnotnull(other_col)).alias("other_pairs"),
        total(n_pairs, by_both & F.isnotnull(other_col)).alias("both_pairs"),
    )


def concept_match_rate(listings: DataFrame) -> DataFrame:
    """Per route, compute the recall and precision of finding interchangeable pairs by concept."""
    return (
        count_pairs(listings, "rxcui")
        .withColumnRenamed("other_pairs", "concept_pairs")
        .withColumn("coverage", F.try_divide("both_pairs", "class_pairs"))
        .withColumn("correct_share", F.try_divide("both_pairs", "concept_pairs"))
    )


def class_agreement(listings: DataFrame, published: DataFrame) -> DataFrame:
    """Per route, compute pairwise agreement between the classes and a published catalog with one row per NDC."""
    return (
        count_pairs(
            listings.join(published.select("ndc", "equivalence_code"), "ndc"),
            "equivalence_code",
        )
        .withColumnsRenamed(
            {"class_pairs": "built_pairs", "other_pairs": "published_pairs"}
        )
        .withColumn("kept_share", F.try_divide("both_pairs", "published_pairs"))
        .withColumn("confirmed_share", F.try_divide("both_pairs", "built_pairs"))
    )


def explain_recodes(old_listings: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Return the listings whose key changed between two builds with the same rules and terminology.

    Both inputs need ``package_row``. The ``cause`` column names the earliest build stage that differs.
    """

    def select_stages(listings: DataFrame, alias: str) -> DataFrame:
        stages = F.struct("package_row", "rxcui", "resolved_rxcui", "equivalence_key")
        return filter_coded_listings(listings).select("ndc", stages.alias(alias))

    def has_changed(field: str) -> Column:
        return ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))

    cause = (
        F.when(has_changed("package_row"), "relisted")
        .when(has_changed("rxcui"), "vote")
        .otherwise("consensus")
    )
    return (
        select_stages(old_listings, "old")
        .join(select_stages(new_listings, "new"), "ndc")
        .filter(has_changed("equivalence_key"))
        .withColumn("cause", cause)
        .selectExpr(
            "ndc",
            "cause",
            "old.resolved_rxcui AS old_rxcui",
            "new.resolved_rxcui AS new_rxcui",
            "old.equivalence_key AS old_key",
            "new.equivalence_key AS new_key",
        )
    )


def compute_class_sizes(listings: DataFrame) -> DataFrame:
    """Return each class's key, ``n_packages`` and code."""
    return assign_codes(
        filter_coded_listings(listings)
        .groupBy("equivalence_key")
        .agg(F.count("*").alias("n_packages"))
    )


def find_colliding_keys(classes: DataFrame) -> DataFrame:
    """Return the classes that share their published code with another class."""
    colliding_codes = (
        classes.groupBy("equivalence_code").count().filter(F.col("count") > 1)
    )
    return classes.join(colliding_codes, "equivalence_code", "left_semi")


def code_collisions(classes: DataFrame) -> DataFrame:
    """Count code collisions between classes at the published code length and at shorter lengths."""
    code_lengths = F.explode(
        F.sequence(F.lit(MIN_CODE_LENGTH), F.lit(CODE_LENGTH))
    ).alias("code_length")
    is_collision = F.col("n_keys") > 1
    collision_stats = (
        classes.select("*", code_lengths)
        .groupBy("code_length", F.left("equivalence_code", "code_length"))
        .agg(F.count("*").alias("n_keys"), F.sum("n_packages").alias("n_packages"))
        .groupBy("code_length")
        .agg(
            F.sum("n_keys").alias("n_keys"),
            F.count("*").alias("n_codes"),
            F.count_if(is_collision).alias("n_colliding_codes"),
            total("n_packages", is_collision).alias("n_packages_affected"),
        )
    )
    return (
        classes.sparkSession.range(1)
        .select(code_lengths)
        .join(collision_stats, "code_length", "left")
        .fillna(0)
    )


def class_conflicts(listings: DataFrame) -> DataFrame:
    """Return the classes whose members differ in a non-key attribute or have a zero amount."""
    count_aliases = {
        "substance": "n_substances",
        "unit_text": "n_units",
        "dea_schedule": "n_schedules",
    }
    has_zero_amount = F.arrays_overlap(
        F.split("strength_key", LIST_SEPARATOR), F.lit(["0", "0.0"])
    )
    return (
        filter_coded_listings(listings)
        .groupBy("equivalence_key", *count_aliases)
        .agg(
            F.count("*").alias("n_packages"),
            F.bool_or(has_zero_amount).alias("has_zero_amount"),
        )
        .groupBy("equivalence_key")
        .agg(
            F.sum("n_packages").alias("n_packages"),
            *(
                F.count_distinct(column).alias(name)
                for column, name in count_aliases.items()
            ),
            F.bool_or("has_zero_amount").alias("has_zero_amount"),
        )
        .filter((F.greatest(*count_aliases.values()) > 1) | F.col("has_zero_amount"))
    )


def rule_usage(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the conformed listings and distinct products affected by each manually maintained rule."""
    brand_rules = (
        rules.filter(F.col("rule_kind") == "brand")
        .groupBy(F.col("applies_to").alias("brand_key"))
        .agg(F.collect_list("rule_id").alias("brand_rules"))
    )
    applied_rule_ids = F.concat(
        get_applied_rule_ids("amounts"), F.coalesce("brand_rules", F.array())
    )
    usage = (
        listings.withColumn("brand_key", F.lower("brand"))
        .transform(lookup, brand_rules, ["brand_key"])
        .transform(measure_containers, rules)
        .select("product_row", F.explode(applied_rule_ids).alias("rule_id"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("n_packages"),
            F.count_distinct("product_row").alias("n_products"),
        )
    )
    return rules.select("rule_id", "rule_kind").join(usage, "rule_id", "left").fillna(0)


def override_candidates(listings: DataFrame, max_ratio: float = 1.05) -> DataFrame:
    """Find adjacent amounts of a single-ingredient drug that are within ``max_ratio`` and may be equivalent.

    Expects profiled listings.
    """
    drug_cols = ["substance", "form_class", "unit_text"]
    # Materialize first, since Spark would otherwise re-parse the strengths for each filter on them.
    strengths = materialize(
        listings.dropna(subset="substance").groupBy(*drug_cols, "strength_key").count(),
        "strengths",
    )
    amounts = (
        strengths.filter(~F.col("strength_key").contains(LIST_SEPARATOR))
        .groupBy(*drug_cols, F.col("strength_key").try_cast("double").alias("amount"))
        .agg(F.sum("count").alias("n_packages"))
        .filter(F.col("amount") > 0)
    )
    return (
        add_next_row(amounts, drug_cols, "amount")
        .filter(F.col("next.amount") <= F.col("amount") * max_ratio)
        .selectExpr(
            *drug_cols,
            "amount AS lower_amount",
            "next.amount AS upper_amount",
            "n_packages AS lower_packages",
            "next.n_packages AS upper_packages",
            "if(next.n_packages > n_packages, next.amount, amount) AS suggested_amount",
        )
    )


def review_sample(listings: DataFrame, per_route: int = 50) -> DataFrame:
    """Draw a deterministic sample of matched pairs, stratified by route, with weights for an overall estimate.

    Listings are sampled by NDC hash. Each is paired with the next NDC in its class, wrapping around at the end.
    """
    key, route = "equivalence_key", "dosage_route"
    members = materialize(
        filter_coded_listings(listings).select("ndc", key, route), "members"
    )
    multi_member_keys = (
        members.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    matched = lookup(members, multi_member_keys, [key], how="left_semi")
    samples_by_class = (
        top_per_key(matched, [route], F.sha2("ndc", 256), per_route)
        .groupBy(key)
        .agg(F.collect_list(F.struct("ndc", route)).alias("draws"))
    )
    weights = matched.groupBy(route).agg(
        F.greatest(F.count("*") / per_route, F.lit(1.0)).alias("weight")
    )

    # Assign each member to the preceding sampled NDC (wrapping around), then keep the nearest member for each.
    preceding_samples = F.filter(
        "draws", lambda sample: sample["ndc"] < F.col("partner_ndc")
    )
    partner_order = F.struct(F.col("partner_ndc") <= F.col("ndc"), "partner_ndc")
    return (
        lookup(
            members.selectExpr(key, "ndc AS partner_ndc"),
            samples_by_class,
            [key],
            how="inner",
        )
        .withColumn(
            "draw", F.coalesce(F.array_max(preceding_samples), F.array_max("draws"))
        )
        .select("draw.*", key, "partner_ndc")
        .transform(first_per_key, ["ndc"], partner_order)
        .transform(lookup, weights, [route], match_nulls=True)
        .select("ndc", "partner_ndc", key, route, "weight")
    )


def estimate_match_accuracy(
    sample: DataFrame, verdicts: DataFrame, z: float = 1.96
) -> DataFrame:
    """Estimate the share of confirmed pairs, per route and weighted overall, with a Wilson lower bound.

    Uses each pair's latest verdict, regardless of NDC order. A rejection takes precedence on the same date.
    """

    def add_pair_key(df: DataFrame) -> DataFrame:
        return df.withColumn("pair", F.sort_array(F.array("ndc", "partner_ndc")))

    latest_verdicts = (
        add_pair_key(verdicts.dropna(subset=["ndc", "partner_ndc", "interchangeable"]))
        .groupBy("pair")
        .agg(
            F.max_by(
                "interchangeable", F.struct("verdict_date", ~F.col("interchangeable"))
            ).alias("confirmed")
        )
    )
    counts = {
        "n_sampled": F.count("*"),
        "n_reviewed": F.count("confirmed"),
        "n_confirmed": F.count_if("confirmed"),
    }
    route_stats = materialize(
        lookup(add_pair_key(sample), latest_verdicts, ["pair"])
        .groupBy(F.lit("route").alias("scope"), "dosage_route")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum("weight").alias("weight"),
        )
        .withColumns(
            {
                "accuracy": F.try_divide("n_confirmed", "n_reviewed"),
                "n": F.nullifzero("n_reviewed"),
            }
        ),
        "route_accuracy",
    )
    accuracy, n = F.col("accuracy"), F.col("n")
    weight = F.when(n.isNotNull(), F.col("weight"))
    overall_stats = route_stats.agg(
        F.lit("all").alias("scope"),
        *(total(name).alias(name) for name in counts),
        F.try_divide(F.sum(weight * accuracy), F.sum(weight)).alias("accuracy"),
        # Kish's effective sample size.
        F.try_divide(F.sum(weight) ** 2, F.sum(weight**2 / n)).alias("n"),
    )
    margin = z * F.sqrt(accuracy * (1 - accuracy) / n + z**2 / (4 * n * n))
    wilson = (accuracy + z**2 / (2 * n) - margin) / (1 + z**2 / n)
    return route_stats.unionByName(overall_stats, allowMissingColumns=True).select(
        "scope",
        "dosage_route",
        *counts,
        accuracy,
        F.when(accuracy == 0, 0.0).otherwise(wilson).alias("lower_bound"),
    )
