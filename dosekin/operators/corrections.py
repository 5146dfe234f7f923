"""Propose correction rules for values that are likely variants of a more common value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.numbers import is_positive
from dosekin.operators.concepts import deduplicate_candidates
from dosekin.operators.keyed import first_per_key, lookup, total
from dosekin.operators.ordered import add_next_row
from dosekin.operators.strengths import measure_containers, strength_signature
from dosekin.sources.workspace import materialize

# Maximum correction ratio and odds of dropping significant digits, for rule kinds with no manual rules to learn from.
DEFAULT_RATIO = 1.05
DEFAULT_ROUNDING_ODDS = 2

# Manual rules above this ratio fix something other than rounding, so they are excluded from learning.
PRECEDENT_RATIO = 1.1

# Values are only compared within the same rule kind, substance and unit.
SCOPE_COLUMNS = ["rule_kind", "applies_to", "unit"]
RULE_KEY = ["rule_kind", "applies_to", "from_value"]
EVIDENCE_COLUMNS = [
    "n_packages",
    "n_target_packages",
    "n_shared_concepts",
    "confidence",
]


def learn_correction_rules(
    listings: DataFrame, rules: DataFrame, ndc_map: DataFrame
) -> DataFrame:
    """Propose strength, denominator and fill rules, with supporting evidence, for pharmacist review.

    The tolerance and rounding odds of each rule kind are learned from the manual rules. Two adjacent
    values within the tolerance are merged in the direction favoured by their significant digits and
    package counts. If the terminology maps packages of both values, they must share a concept bucket.
    Values that are the source or target of a manual rule are left unchanged. Rules do not chain, so a
    proposal is dropped if its target is the source of another proposal.
    """
    usages = materialize(_extract_value_usages(listings, rules), "value_usages")
    value_counts = usages.groupBy(*SCOPE_COLUMNS, "value").agg(
        F.count("*").alias("n_packages"), F.bool_or("by_rule").alias("by_rule")
    )
    confidence = F.expr(
        "odds / (1 + odds) * (n_shared_concepts + 1) / (n_shared_concepts + 2)"
    )
    proposals = (
        _find_candidate_corrections(value_counts, _summarize_manual_rules(rules))
        .transform(_filter_by_shared_concepts, usages, ndc_map)
        .transform(lookup, rules.select(RULE_KEY), RULE_KEY, how="left_anti")
        .withColumn("confidence", confidence)
        .transform(
            first_per_key, RULE_KEY, F.struct(-F.col("confidence"), "to_value", "unit")
        )
        .select(*RULE_KEY, "to_value", *EVIDENCE_COLUMNS)
        .transform(materialize, "proposals")
    )
    source_values = proposals.selectExpr(
        "rule_kind", "applies_to", "from_value AS to_value"
    )
    return proposals.join(source_values, source_values.columns, "left_anti").select(
        proposals.columns
    )


def preview_rules(
    listings: DataFrame, rules: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Count, per affected substance, the listings that would change strength and the strengths before and after.

    ``proposals`` holds each rule's kind, substance, source value and target value. Manual rules take precedence.
    """
    fallback_rules = proposals.select(
        *RULE_KEY, "to_value", F.lit(2**63 - 1).alias("rule_id")
    )
    affected = lookup(
        listings,
        proposals.selectExpr("applies_to AS substance").distinct(),
        ["substance"],
        "left_semi",
    )
    # Materialize so that later joins on substance do not reuse this shuffle and can split skewed partitions.
    affected = materialize(affected, "affected")
    return (
        strength_signature(affected, rules)
        .selectExpr(*listings.columns, "strength_key AS old_key")
        .transform(
            strength_signature,
            rules.unionByName(fallback_rules, allowMissingColumns=True),
        )
        .groupBy("substance", "old_key", "strength_key")
        .count()
        .groupBy("substance")
        .agg(
            F.sum("count").alias("n_packages"),
            total("count", ~F.col("old_key").eqNullSafe(F.col("strength_key"))).alias(
                "n_recoded"
            ),
            F.count_distinct("old_key").alias("n_strengths_before"),
            F.count_distinct("strength_key").alias("n_strengths_after"),
        )
    )


def _extract_value_usages(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Extract each listing's strength, denominator and fill values as the build uses them, after applying the rules."""

    def build_usage(kind: str, unit: Column, value: Column, rule: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("rule_kind"),
            unit.alias("unit"),
            value.alias("value"),
            rule.isNotNull().alias("by_rule"),
        )

    def build_amount_usages(amount: Column) -> Column:
        converted = amount["converted"]
        filed = converted["filed"]
        denominator = converted["corrected_denominator"]
        strength_unit = F.concat(
            F.concat_ws(
                "",
                filed["numerator_count"],
                filed["numerator_unit"],
                F.lit("/"),
                denominator,
            ),
            filed["denominator_unit"],
        )
        return F.array(
            build_usage(
                "strength",
                strength_unit,
                converted["corrected_value"],
                converted["strength_rule"],
            ),
            build_usage(
                "denominator",
                filed["denominator_unit"],
                denominator,
                converted["denominator_rule"],
            ),
            build_usage(
                "fill",
                filed["denominator_unit"],
                amount["corrected_fill"],
                amount["fill_rule"],
            ),
        )

    all_usages = F.array_distinct(
        F.flatten(F.transform("amounts", build_amount_usages))
    )
    return (
        measure_containers(listings.filter(F.isnotnull("substance")), rules)
        .select("ndc", F.col("substance").alias("applies_to"), F.inline(all_usages))
        .filter(F.isnotnull("unit") & is_positive("value"))
    )


def _summarize_manual_rules(rules: DataFrame) -> DataFrame:
    """Compute each rule kind's tolerance (maximum log distance plus a small margin) and rounding odds."""
    n_rounding = F.count_if(_count_digits_lost() > 0)
    n_refining = F.count_if(_count_digits_lost() < 0)
    return (
        rules.filter(_compute_log_distance() <= math.log(PRECEDENT_RATIO))
        .groupBy("rule_kind")
        .agg(
            (F.max(_compute_log_distance()) + 0.001).alias("tolerance"),
            ((n_rounding + DEFAULT_ROUNDING_ODDS) / (n_refining + 1)).alias(
                "rounding_odds"
            ),
        )
    )


def _find_candidate_corrections(
    value_counts: DataFrame, rule_stats: DataFrame
) -> DataFrame:
    """Find corrections between adjacent values within tolerance whose ``odds`` over the reverse direction exceed 1."""

    def build_correction(source_prefix: str, target_prefix: str) -> Column:
        return F.struct(
            F.col(f"{source_prefix}value").alias("from_value"),
            F.col(f"{target_prefix}value").alias("to_value"),
            F.col(f"{source_prefix}n_packages").alias("n_packages"),
            F.col(f"{target_prefix}n_packages").alias("n_target_packages"),
            F.col(f"{source_prefix}by_rule").alias("undoes_rule"),
        )

    odds = (
        F.col("n_target_packages")
        / F.col("n_packages")
        * F.pow("rounding_odds", F.signum(_count_digits_lost()))
    )
    return (
        add_next_row(value_counts, SCOPE_COLUMNS, "value")
        .select(
            *SCOPE_COLUMNS,
            F.inline(
                F.array(build_correction("", "next."), build_correction("next.", ""))
            ),
        )
        .transform(lookup, rule_stats, ["rule_kind"])
        .fillna(
            {
                "tolerance": math.log(DEFAULT_RATIO),
                "rounding_odds": DEFAULT_ROUNDING_ODDS,
            }
        )
        .withColumn("odds", odds)
        .filter(
            (_compute_log_distance() <= F.col("tolerance"))
            & (F.col("odds") > 1)
            & ~F.col("undoes_rule")
        )
    )


def _compute_log_distance() -> Column:
    return F.abs(F.log("to_value") - F.log("from_value"))


def _count_digits_lost() -> Column:
    """Return how many fewer significant digits ``to_value`` has than ``from_value``."""
    before, after = (
        F.length(F.regexp_replace(F.format_string("%.11e", value), "0*e.*", ""))
        for value in ("from_value", "to_value")
    )
    return before - after


def _filter_by_shared_concepts(
    moves: DataFrame, usages: DataFrame, ndc_map: DataFrame
) -> DataFrame:
    """Add ``n_shared_concepts`` and drop corrections whose values are both mapped but share no concept bucket."""
    buckets = (
        lookup(deduplicate_candidates(ndc_map), usages, ["ndc"], how="inner")
        .selectExpr(*SCOPE_COLUMNS, "value", "rxcui DIV 10 AS bucket")
        .distinct()
    )
    is_mapped = F.isnotnull("bucket")
    return (
        moves.withColumn("value", F.explode(F.array("from_value", "to_value")))
        .transform(lookup, buckets, [*SCOPE_COLUMNS, "value"])
        .groupBy(*moves.columns, "bucket")
        .agg(
            F.bool_or(is_mapped & (F.col("value") == F.col("from_value"))).alias(
                "at_source"
            ),
            F.bool_or(is_mapped & (F.col("value") == F.col("to_value"))).alias(
                "at_target"
            ),
        )
        .groupBy(moves.columns)
        .agg(
            F.expr("count_if(at_source AND at_target) AS n_shared_concepts"),
            F.expr("bool_or(at_source) AND bool_or(at_target) AS both_mapped"),
        )
        .filter("n_shared_concepts > 0 OR NOT both_mapped")
    )
