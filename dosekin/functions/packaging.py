"""Parse packaging descriptions, listed outermost level first: ``6 VIAL in 1 TRAY (code) / 5 mL in 1 VIAL``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import built_once, let
from dosekin.functions.text import match_groups, trim_ascii

# Both patterns match "<quantity> <item> in <count> <container>". The innermost level may match
# anywhere and have a leading decimal point; a counted level must start its section with a digit.
FILL_PATTERN = r"(\d*\.\d+|\d+)\s*([^\d()\s][^()]*?)\s*in\s*(\d+)\s*([^\d()\s][^()]*)"
LEVEL_PATTERN = r"(\d+(?:\.\d+)?)\s*([^\d()]*)\s*in\s*(\d+)\s*([^\d()]*)"

# Units for a container's fill amount. Patch fills are expressed in hours.
FILL_UNITS = ("g", "h", "L", "mg", "mL")

# Units of measure excluded from unit counts. Hours are treated as countable.
MEASURED_UNITS = ("g", "L", "mg", "mL")


def flatten_kit(description: str) -> Column:
    """Convert kit contents, listed after ``*``, into additional packaging levels."""
    return F.replace(description, F.lit("*"), F.lit("/"))


@built_once
def innermost_fill(packaging: str) -> Column:
    """Parse the last level into a struct of ``container``, ``fill_amount`` and ``fill_unit``.

    ``5 mL in 1 VIAL`` is a vial with a fill. In ``100 TABLET in 1 BOTTLE`` the tablet is the
    container of the drug, and the fill is null.
    """

    def build_fill(groups: Column) -> Column:
        item = trim_ascii(groups[1])
        is_fill_unit = item.isin(*FILL_UNITS)
        return F.struct(
            F.when(is_fill_unit, trim_ascii(groups[3]))
            .when(item != "", item)
            .alias("container"),
            F.when(is_fill_unit, groups[0].cast("double")).alias("fill_amount"),
            F.when(is_fill_unit, item).alias("fill_unit"),
        )

    last_level = F.substring_index(packaging, "/", -1)
    return let(
        match_groups(last_level, f".*?{FILL_PATTERN}", separator="/"), build_fill
    )


@built_once
def levels(packaging: str) -> Column:
    """Parse packaging levels into an array of structs, outermost first, skipping unparseable ones."""

    def match_level(section: Column) -> Column:
        return match_groups(
            F.regexp_replace(section, r"\([^)]*\)", ""), LEVEL_PATTERN, separator="("
        )

    matches = F.filter(
        F.transform(F.split(packaging, " / "), match_level),
        lambda groups: groups[0] != "",
    )
    return F.transform(
        matches,
        lambda groups: F.struct(
            groups[0].alias("quantity_text"),
            groups[0].cast("double").alias("quantity"),
            trim_ascii(groups[1]).alias("item"),
            groups[2].cast("double").alias("per_count"),
            trim_ascii(groups[3]).alias("container"),
        ),
    )


@built_once
def unit_count(
    packaging: str, measured_units: tuple[str, ...] = MEASURED_UNITS
) -> Column:
    """Count the units in a package by multiplying the quantities of its nested levels.

    Stops at the first level that has a measured unit, is fractional or is not nested in the previous
    level's item. Returns null for null input or on 64-bit overflow.
    """

    def build_state(count: Column, parent_item: Column, is_active: bool) -> Column:
        return F.struct(
            count.alias("count"),
            parent_item.alias("inside"),
            F.lit(is_active).alias("open"),
        )

    def merge_level(state: Column, level: Column) -> Column:
        should_continue = (
            state["open"]
            & (state["inside"].isNull() | (state["inside"] == level["container"]))
            & ~level["item"].isin(*measured_units)
            & ~level["quantity_text"].contains(".")
        )
        # A zero factor yields zero even if the other factor has overflowed.
        product = F.when((state["count"] == 0) | (level["quantity"] == 0), 0).otherwise(
            F.try_multiply(state["count"], level["quantity_text"].try_cast("bigint"))
        )
        return F.when(
            should_continue, build_state(product, level["item"], True)
        ).otherwise(build_state(state["count"], state["inside"], False))

    initial_state = build_state(
        F.lit(1).cast("bigint"), F.lit(None).cast("string"), True
    )
    return F.aggregate(
        levels(packaging), initial_state, merge_level, lambda state: state["count"]
    )
