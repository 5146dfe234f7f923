"""Formatting rules for published text fields. They do not affect equivalence codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import built_once, let
from dosekin.functions.strength import LIST_SEPARATOR
from dosekin.functions.text import join_words, replace_each, title_case, upper_first

# Spelling variants that are normalized to "HCl".
SALT_SPELLINGS = ("HYDROCHLORIDE", "Hydrochloride", "hydrochloride", "Hcl")

UNIT_SPELLINGS = {"ML": "mL", "MG": "mg", "MCG": "mcg", "MEQ": "mEq"}

SCHEDULE_NUMBERS = {"CII": "2", "CIII": "3", "CIV": "4", "CV": "5", "CVI": "6"}

# Capture a leading size ("10 mL") or duration ("24 HR"), the text through the last strength, and the rest.
LEADING_SIZE = r"^(\d+(?:\.\d+)?\s+\w+)\s+(.*\d+\s+\w+/\w+)(.*)"
LEADING_DURATION = r"^((?:3-Bead\s)?\d+\s+HR)\s+(.*mg)(.*)"

# Delimiters between ingredients in a generic name.
NAME_SEPARATORS = (", and", " and", ", ")


def abbreviate_salt(text: str) -> Column:
    return F.regexp_replace(text, "|".join(SALT_SPELLINGS), "HCl")


@built_once
def standardize_description(description: str) -> Column:
    """``24 HR zolamine 500 MG Oral Tablet`` becomes ``Zolamine 500 mg 24 HR Oral Tablet``."""
    text = replace_each(let(abbreviate_salt(description), upper_first), {".0 ": " "})
    for upper_unit, canonical_unit in UNIT_SPELLINGS.items():
        text = F.regexp_replace(
            text, f"{upper_unit}(?<=[ /]{upper_unit})(?=[ /;])", canonical_unit
        )
    for pattern in (LEADING_SIZE, LEADING_DURATION):
        unicode_pattern = "(?sU)" + pattern.replace(r"\w", r"[\p{L}\p{N}_]")
        text = F.regexp_replace(text, unicode_pattern, "$2 $1$3")
    ingredients = F.split(replace_each(text, {" / ": LIST_SEPARATOR}), LIST_SEPARATOR)
    return F.array_join(F.transform(ingredients, upper_first), LIST_SEPARATOR)


@built_once
def compose_description(
    generic_name: str,
    substance: str,
    strength_key: str,
    unit_text: str,
    dosage_form: str,
    brand: str,
) -> Column:
    """Build a package description from directory fields: ``Alphamine 325.0 MG Tablet [Duotab]``.

    Amounts follow the alphabetical order of the substances. They are labelled with the generic name's
    components if those appear to sort the same way, otherwise with the substances. If neither list has
    one name per amount, the amounts are left unlabelled and prefixed with the generic name.
    """
    generic_names = F.split(
        replace_each(F.lower(generic_name), dict.fromkeys(NAME_SEPARATORS, ",")), ","
    )
    ingredient_arrays = F.struct(
        generic_names.alias("generics"),
        F.split(F.lower(substance), LIST_SEPARATOR).alias("substances"),
        F.split(strength_key, LIST_SEPARATOR).alias("amounts"),
        F.split(_uppercase_units(unit_text), LIST_SEPARATOR).alias("units"),
    )

    def add_labels(parts: Column) -> Column:
        num_amounts = F.array_size(parts["amounts"])
        same_order = F.array_min(parts["generics"]).startswith(
            F.substring(F.lower(substance), 1, 2)
        )
        use_generics = (F.array_size(parts["generics"]) == num_amounts) & (
            (num_amounts == 1) | same_order
        )
        labels = F.when(use_generics, F.sort_array(parts["generics"])).when(
            F.array_size(parts["substances"]) == num_amounts, parts["substances"]
        )
        return parts.withField("labels", labels)

    def format_description(parts: Column) -> Column:
        ingredients = F.transform(
            parts["amounts"],
            lambda amount, index: join_words(
                upper_first(F.get(parts["labels"], index)),
                amount,
                F.get(parts["units"], index),
            ),
        )
        is_branded = (F.col(brand) != "") & ~F.lower(brand).eqNullSafe(
            F.lower(generic_name)
        )
        return join_words(
            F.when(parts["labels"].isNull(), F.array_join(parts["generics"], ", ")),
            F.array_join(ingredients, LIST_SEPARATOR),
            dosage_form,
            F.when(is_branded, F.concat(F.lit("["), title_case(brand), F.lit("]"))),
        )

    return F.when(
        F.isnotnull(strength_key),
        let(let(ingredient_arrays, add_labels), format_description),
    )


def format_published_strength(strength_key: str) -> Column:
    """Strip the trailing ``.0`` from each amount: ``325.0; 0.5`` becomes ``325; 0.5``."""
    return F.regexp_replace(strength_key, r"\.0(?=; |\z)", "")


@built_once
def published_measure(unit_text: str) -> Column:
    """Normalize units for publication: ``mg/; meq/mL`` becomes ``mg; mEq/mL``."""
    return replace_each(_uppercase_units(unit_text), UNIT_SPELLINGS)


@built_once
def published_schedule(schedule: str) -> Column:
    """Map a controlled substance schedule to its digit. Unknown values pass through unchanged."""
    digits = (
        F.when(F.col(schedule) == roman, digit)
        for roman, digit in SCHEDULE_NUMBERS.items()
    )
    return F.coalesce(*digits, schedule)


def _uppercase_units(unit_text: str) -> Column:
    return F.regexp_replace(F.upper(unit_text), r"/(?=;|\z)", "")
