"""Compute the amount of each ingredient per container from a product's strength and unit lists.

Each step enriches an array with one struct per ingredient, so a product's ingredients
stay in a single row and no shuffle is needed to regroup them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.numbers import (
    format_decimal,
    ends_in_nine,
    is_finite,
    parse_decimal,
    increment_last_nonzero_digit,
)
from dosekin.functions.reuse import built_once, let
from dosekin.functions.text import match_groups, trim_ascii

# A product with no listed strength, such as a diluent, is treated as 100% active ingredient.
DEFAULT_STRENGTH = "1"
DEFAULT_UNIT = "mL/mL"

# "[count]numerator/[count]denominator", as in "mg/5mL".
UNIT_PATTERN = r"(\d*\.?\d*)([^/]*)/(\d*\.?\d*)([^/]*)"

MILLIGRAMS_PER_UNIT = {"g": 1000.0, "ug": 0.001}

LIST_SEPARATOR = "; "


@built_once
def parse_ingredients(strength: str, unit: str) -> Column:
    """Zip the two ``;``-delimited lists, truncating to the shorter one, and parse each pair.

    A unit without a slash is kept as is in ``numerator_unit`` and has a null ``denominator_unit``.
    """

    def split_unit(text: Column) -> Column:
        numerator_only = F.array(F.lit(None), text, F.lit(None), F.lit(None))
        ratio_parts = match_groups(trim_ascii(text), UNIT_PATTERN, separator="/")
        return F.when(text.contains("/"), ratio_parts).otherwise(numerator_only)

    def build_ingredient(value: Column, unit_parts: Column) -> Column:
        ingredient = F.struct(
            parse_decimal(value).alias("strength_value"),
            parse_decimal(unit_parts[0]).alias("numerator_count"),
            unit_parts[1].alias("numerator_unit"),
            parse_decimal(unit_parts[2]).alias("denominator_count"),
            unit_parts[3].alias("denominator_unit"),
        )
        return F.when(value.isNotNull() & unit_parts.isNotNull(), ingredient)

    units = F.transform(F.split(unit, ";"), split_unit)
    return F.array_compact(F.zip_with(F.split(strength, ";"), units, build_ingredient))


@built_once
def convert_units(ingredients: str, rules: str) -> Column:
    """Correct strengths and denominators, and look up the conversion factor to a common unit.

    ``rules`` is the substance's rule list in ascending ``rule_id`` order, or null. Each rule matches
    the raw value, so rules never chain. The ids of applied rules are kept for auditing.
    """

    def find_rules(raw: Column) -> Column:
        applicable_rules = F.when(raw["denominator_unit"].isNotNull(), F.col(rules))
        unit = F.when(raw["denominator_unit"].isNotNull(), raw["numerator_unit"])
        mg_per_unit = F.coalesce(
            *(F.when(unit == name, mg) for name, mg in MILLIGRAMS_PER_UNIT.items())
        )
        return F.struct(
            raw.alias("filed"),
            mg_per_unit.alias("milligrams"),
            _find_matching_rule(
                applicable_rules, "strength", raw["strength_value"]
            ).alias("strength"),
            _find_matching_rule(
                applicable_rules, "denominator", raw["denominator_count"]
            ).alias("denominator"),
            F.when(
                mg_per_unit.isNull(),
                _find_matching_rule(applicable_rules, "unit", unit),
            ).alias("unit"),
        )

    def apply_rules(matches: Column) -> Column:
        raw = matches["filed"]
        mg_per_unit = matches["milligrams"]
        strength_rule = matches["strength"]
        denominator_rule = matches["denominator"]
        unit_rule = matches["unit"]
        target_unit = F.when(mg_per_unit.isNotNull(), "mg").otherwise(
            unit_rule["to_unit"]
        )
        return F.struct(
            raw.alias("filed"),
            F.coalesce(strength_rule["to_value"], raw["strength_value"]).alias(
                "corrected_value"
            ),
            F.coalesce(denominator_rule["to_value"], raw["denominator_count"]).alias(
                "corrected_denominator"
            ),
            F.coalesce(mg_per_unit, unit_rule["to_value"], F.lit(1.0)).alias("factor"),
            F.coalesce(target_unit, raw["numerator_unit"]).alias("converted_unit"),
            strength_rule["rule_id"].alias("strength_rule"),
            denominator_rule["rule_id"].alias("denominator_rule"),
            unit_rule["rule_id"].alias("unit_rule"),
        )

    return F.transform(F.transform(ingredients, find_rules), apply_rules)


@built_once
def scale_to_container(converted: str, fill: str, rules: str) -> Column:
    """Multiply each concentration by the fill amount when the fill unit matches the denominator unit.

    Published codes depend on the order of the floating-point operations, which determines on which
    side of a rounding boundary an amount falls.
    """
    fill_amount = F.col(f"{fill}.fill_amount")
    fill_unit = F.col(f"{fill}.fill_unit")
    fill_rule = _find_matching_rule(F.col(rules), "fill", fill_amount)

    def scale_ingredient(ingredient: Column) -> Column:
        raw = ingredient["filed"]
        denominator_unit = raw["denominator_unit"]
        is_scaled = F.coalesce(
            (denominator_unit == fill_unit) & (fill_amount != 0), F.lit(False)
        )
        one = F.lit(1.0)
        corrected_fill = F.when(
            is_scaled, F.coalesce(fill_rule["to_value"], fill_amount)
        )
        ratio = F.coalesce(raw["numerator_count"], one) * F.try_divide(
            one, F.coalesce(ingredient["corrected_denominator"], one)
        )
        amount = (
            ingredient["corrected_value"] * (ingredient["factor"] * ratio)
        ) * F.coalesce(corrected_fill, one)
        unit = F.concat_ws(
            "/",
            ingredient["converted_unit"],
            F.when(is_scaled, "").otherwise(denominator_unit),
        )
        return F.struct(
            ingredient.alias("converted"),
            is_scaled.alias("scaled"),
            corrected_fill.alias("corrected_fill"),
            let(amount, lambda value: F.when(is_finite(value), value)).alias("amount"),
            unit.alias("amount_unit"),
            F.when(is_scaled, fill_rule["rule_id"]).alias("fill_rule"),
        )

    return F.transform(converted, scale_ingredient)


@built_once
def strength_text(amounts: str) -> Column:
    """Format the amounts so that near-equal strengths match: 499 and 500 both give ``500.0``."""
    return F.array_join(F.transform(amounts, _format_amount), LIST_SEPARATOR)


def get_applied_rule_ids(amounts: str) -> Column:
    """Return the distinct ids of the rules applied to a container's amounts."""
    rule_id_cols = [
        f"{amounts}.converted.{kind}_rule"
        for kind in ("strength", "denominator", "unit")
    ]
    return F.array_compact(
        F.array_distinct(F.concat(*rule_id_cols, f"{amounts}.fill_rule"))
    )


def _format_amount(ingredient: Column) -> Column:
    converted = ingredient["converted"]
    raw = converted["filed"]
    # Published codes omit the ".0" for amounts taken directly from an integer-valued rule.
    is_integer_override = (
        converted["strength_rule"].isNotNull()
        & (converted["corrected_value"] % 1 == 0)
        & ~ingredient["scaled"]
        & raw["numerator_count"].isNull()
        & raw["denominator_count"].isNull()
        & converted["factor"].isin(1.0, 1000.0)
    )

    def normalize_amount(text: Column) -> Column:
        return (
            F.when(
                ends_in_nine(text),
                let(
                    increment_last_nonzero_digit(text),
                    lambda value: format_decimal(value),
                ),
            )
            .when(is_integer_override, F.substring_index(text, ".", 1))
            .otherwise(text)
        )

    amount = ingredient["amount"]
    return F.when(raw["denominator_unit"].isNull(), format_decimal(amount)).otherwise(
        let(format_decimal(amount, places=2), normalize_amount)
    )


def _find_matching_rule(rules: Column, kind: str, raw_value: Column) -> Column:
    field = "from_unit" if kind == "unit" else "from_value"
    return F.get(
        F.filter(
            rules, lambda rule: (rule["rule_kind"] == kind) & (rule[field] == raw_value)
        ),
        0,
    )
