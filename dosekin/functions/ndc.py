"""National Drug Codes: labeler, product and package, canonically 5-4-2 digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import built_once

# Maps each ten-digit layout to the 1-based position where a padding zero is inserted.
SHORT_LAYOUTS = {(4, 4, 2): 1, (5, 3, 2): 6, (5, 4, 1): 10}


@built_once
def normalize_ndc(raw: str) -> Column:
    """Normalize package codes from the directory and terminology formats to 5-4-2.

    Unhyphenated codes are hyphenated, after dropping the leading pad of a 12-digit code. Hyphenated
    4-4-2, 5-3-2 or 5-4-1 codes have their short segment zero-padded. Values that are too short become
    null; other malformed values are left for :func:`is_valid_ndc` to detect.
    """
    length = F.length(raw)
    start = F.when(length == 12, 2).otherwise(1)
    hyphenated = F.concat_ws(
        "-",
        F.substring(raw, start, 5),
        F.substring(raw, start + 5, 4),
        F.substr(raw, start + 9),
    )
    pad_position = (
        F.when(F.substring(raw, 6, 1) != "-", 1)
        .when(F.substring(raw, 10, 1) == "-", 7)
        .otherwise(12)
    )
    return (
        F.when(length < 10, None)
        .when(~F.col(raw).contains("-"), hyphenated)
        .when(length == 13, F.col(raw))
        .otherwise(F.overlay(raw, F.lit("0"), pad_position, 0))
    )


def is_valid_ndc(ndc: Column) -> Column:
    """Check whether the entire string is 5-4-2 ASCII digits. Never returns null."""
    return F.coalesce(ndc.rlike(r"\A\d{5}-\d{4}-\d{2}\z"), F.lit(False))


def normalize_ndc_or_null(raw: str) -> Column:
    """Return the normalized code, or null if it is invalid."""
    ndc = normalize_ndc(raw)
    return F.when(is_valid_ndc(ndc), ndc)


@built_once
def possible_ndcs(raw: str) -> Column:
    """Generate candidate 5-4-2 codes from the digits of a malformed code; null if there are none."""
    segments = F.regexp_extract_all(raw, F.lit("[0-9]+"), 0)
    digits = F.array_join(segments, "")
    layout = F.transform(segments, lambda segment: F.length(segment))
    padded = {
        lengths: F.overlay(digits, F.lit("0"), position, 0)
        for lengths, position in SHORT_LAYOUTS.items()
    }
    candidates = F.when(
        F.length(digits).isin(11, 12), F.array(F.right(digits, F.lit(11)))
    )
    for lengths, candidate in padded.items():
        candidates = candidates.when(layout == F.lit(list(lengths)), F.array(candidate))
    candidates = candidates.when(F.length(digits) == 10, F.array(*padded.values()))
    return F.transform(
        candidates,
        lambda candidate: F.regexp_replace(candidate, "(.{5})(.{4})(..)", "$1-$2-$3"),
    )
