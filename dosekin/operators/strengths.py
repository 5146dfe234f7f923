"""Compute ingredient amounts per product or container, applying manually maintained correction rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.functions import strength
from dosekin.operators.directory import (
    classify_form,
    clean_products,
    conform_directory,
    extract_fill,
)
from dosekin.operators.keyed import lookup

CORRECTION_KINDS = ("strength", "denominator", "fill", "unit")


def attach_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rules``: the corrections matching the row's full ``substance`` value, sorted by rule id."""
    rule = F.struct(
        "rule_id", "rule_kind", "from_value", "from_unit", "to_value", "to_unit"
    )
    rules_by_substance = (
        rules.filter(
            F.col("rule_kind").isin(*CORRECTION_KINDS) & F.col("to_value").isNotNull()
        )
        .groupBy(F.col("applies_to").alias("substance"))
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    )
    return lookup(df, rules_by_substance, ["substance"])


def parse_ingredients(df: DataFrame) -> DataFrame:
    """Add ``ingredients``: the row's ``strength`` and ``unit`` lists, zipped and parsed."""
    return df.withColumn("ingredients", strength.parse_ingredients("strength", "unit"))


def correct_values(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``converted``: the ingredients corrected by the substance's rules, with unit conversion factors."""
    parsed = parse_ingredients(attach_rules(df, rules))
    return parsed.withColumn(
        "converted", strength.convert_units("ingredients", "rules")
    )


def measure_containers(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``fill`` and ``amounts``: the amount of each ingredient per container."""
    with_fill = extract_fill(correct_values(listings, rules))
    return with_fill.withColumn(
        "amounts", strength.scale_to_container("converted", "fill", "rules")
    )


def explode_ingredient_strengths(products: DataFrame) -> DataFrame:
    """Return one row per product row and ingredient, with its uncorrected strength and unit."""
    return _explode_ingredients(
        parse_ingredients(clean_products(products)), "product_row", "ingredients"
    )


def convert_strength_units(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per product row and ingredient, with corrected values and the factor to a common unit."""
    corrected = correct_values(clean_products(products), rules)
    return _explode_ingredients(corrected, "product_row", "converted").select(
        "product_row",
        "ingredient_no",
        "corrected_value",
        "corrected_denominator",
        "factor",
        "converted_unit",
    )


def amount_per_container(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per listing and ingredient, with the unrounded amount per container."""
    exploded = _explode_ingredients(
        measure_containers(listings, rules), "ndc", "amounts"
    )
    return exploded.select("ndc", "ingredient_no", "scaled", "amount", "amount_unit")


def strength_signature(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``strength_key`` and ``unit_text`` along with the columns from :func:`measure_containers`.

    Both are null if any amount is unknown, since a partial list could match a different drug.
    """
    is_complete = F.isnotnull("packaging") & F.forall("amounts.amount", F.isnotnull)
    unit_text = F.array_join("amounts.amount_unit", strength.LIST_SEPARATOR)
    return measure_containers(listings, rules).withColumns(
        {
            "strength_key": F.when(is_complete, strength.strength_text("amounts")),
            "unit_text": F.when(is_complete, unit_text),
        }
    )


def profile_listings(
    packages: DataFrame, products: DataFrame, rules: DataFrame, **options
) -> DataFrame:
    """Conform the listings using ``options`` and add the strength and form attributes derived from the directory."""
    return classify_form(
        strength_signature(conform_directory(packages, products, **options), rules)
    )


def _explode_ingredients(
    df: DataFrame, key_col: str, ingredients_col: str
) -> DataFrame:
    # The array is never empty. posexplode_outer stops Spark from recomputing it for an inferred non-empty filter.
    exploded = df.select(
        key_col, F.posexplode_outer(ingredients_col).alias("index", "ingredient")
    )
    return exploded.select(
        key_col, (F.col("index") + 1).alias("ingredient_no"), "ingredient.*"
    )
