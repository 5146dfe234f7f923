"""Number parsing and formatting. Formatted amounts determine equivalence codes, so output must be exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import let

_UNSIGNED = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

# Enough decimal places for the smallest double.
MAX_DECIMAL_PLACES = 340


def parse_decimal(text: Column, signed: bool = False) -> Column:
    """Parse a decimal such as ``.5`` or ``8.00E+07`` as a double, ignoring outer whitespace; null if invalid.

    ``try_cast`` would also accept ``NaN``, ``0x1p3`` and ``5d``, and incurs exception overhead for
    every unparseable value.
    """
    sign = "[+-]?" if signed else ""
    return F.when(text.rlike(rf"\A\s*{sign}{_UNSIGNED}\s*\z"), text.cast("double"))


def parse_id(text: Column) -> Column:
    """Parse an integer id, allowing a trailing ``.0`` from exports that format it as a float."""
    return F.regexp_replace(text, r"\.0*\s*\z", "").try_cast("bigint")


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_positive(value: str) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (F.col(value) > 0) & (F.col(value) < float("inf"))


def format_decimal(value: Column, places: int = MAX_DECIMAL_PLACES) -> Column:
    """Format ``value`` as the shortest plain decimal with a digit on both sides of the point.

    Beyond ``places``, the exact binary value is rounded half to even, so 2.675 gives ``2.67``;
    ``round`` and ``bround`` would start from the decimal representation and give 2.68.
    """
    formatted = F.call_function(
        "format_number", value, F.lit("0.0".ljust(places + 2, "#"))
    )
    return F.when(F.abs(value) < 2.0**53, formatted).when(
        is_finite(value), _format_large_integer(value)
    )


def _format_large_integer(value: Column) -> Column:
    """Format a whole number of 16 or more digits, avoiding the extra digits that older JVMs emit."""
    candidates = F.array(
        *(F.format_string(f"%.{places}e", value) for places in (14, 15, 16))
    )
    shortest = F.get(F.filter(candidates, lambda text: text.cast("double") == value), 0)

    def expand_exponent(parts: Column) -> Column:
        width = parts[1].cast("int") + F.when(value < 0, 2).otherwise(1)
        return F.concat(F.rpad(parts[0], width, "0"), F.lit(".0"))

    return let(F.split(F.replace(shortest, F.lit(".")), "e"), expand_exponent)


def ends_in_nine(text: Column) -> Column:
    """Check whether a formatted number's last non-zero digit is 9 and is not its first character."""
    return text.rlike(r".9[0.]*\z")


def increment_last_nonzero_digit(text: Column) -> Column:
    """Increment a formatted number's last non-zero digit, with carry: ``2.49`` gives 2.5."""
    digits = F.rtrim(F.replace(text, F.lit(".")), F.lit("0"))
    exponent = F.instr(text, ".") - 1 - F.length(digits)
    incremented = digits.cast("bigint") + F.when(text.startswith("-"), -1).otherwise(1)
    return F.concat_ws("E", incremented, exponent).cast("double")
