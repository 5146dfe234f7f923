"""Feature extraction for published package descriptions, such as ``ZOLAMINE SODIUM 10MG/5ML INJ 2ML (BRANDO)``.

The features are designed to be robust to differences in how suppliers describe the same product.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import built_once
from dosekin.functions.strength import MILLIGRAMS_PER_UNIT

# Words that follow a comma in a name without starting another ingredient.
NAME_QUALIFIERS = ("AND", "ANHYDROUS", "DIBASIC", "MONOBASIC", "UNSPECIFIED")

# Description keywords for presentations that have separate equivalence classes.
PRESENTATION_KEYWORDS = ("AMP", "AMPULE", "AUTO-INJECTOR", "PFS", "SYRINGE")


@built_once
def text_features(description: str) -> Column:
    """Extract a struct of ``names``, ``form``, ``fill``, ``presentation`` and ``brand`` from uppercase text."""
    names = F.regexp_extract(description, r"(?s)\A(.*?)(?= [\d.]|\z)", 1)
    first_words = F.regexp_extract_all(names, F.lit(r"(?:\A|,? AND |, )(\p{L}+)"), 1)
    after_strength = F.regexp_extract(description, r"(?s) [\d.]\S*(.*)", 1)
    return F.struct(
        F.sort_array(F.array_except(first_words, F.lit(list(NAME_QUALIFIERS)))).alias(
            "names"
        ),
        # Use a three-letter prefix so that "TAB" matches "TABLET, COATED".
        F.regexp_extract(after_strength, r"\b\p{L}{3}", 0).alias("form"),
        F.regexp_extract(after_strength, r" ([\d.]+ ?(?:G|H|L|MG|ML))\b", 1).alias(
            "fill"
        ),
        after_strength.rlike(rf"\b(?:{'|'.join(PRESENTATION_KEYWORDS)})\b").alias(
            "presentation"
        ),
        F.regexp_extract(after_strength, r"[(\[]([^)\]]+)", 1).alias("brand"),
    )


@built_once
def concentrations(ingredients: str, digits: int) -> Column:
    """Format each ingredient's amount per denominator unit to ``digits`` significant digits, with masses in mg."""

    def format_concentration(ingredient: Column) -> Column:
        unit = ingredient["numerator_unit"]
        factor = F.coalesce(
            *(
                F.when(unit == name, milligrams)
                for name, milligrams in MILLIGRAMS_PER_UNIT.items()
            ),
            F.lit(1.0),
        )
        amount = (
            ingredient["strength_value"]
            * factor
            * F.coalesce(ingredient["numerator_count"], F.lit(1.0))
        )
        denominator = F.coalesce(ingredient["denominator_count"], F.lit(1.0))
        return F.format_string(f"%.{digits - 1}e", F.try_divide(amount, denominator))

    return F.transform(ingredients, format_concentration)
