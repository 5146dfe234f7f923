"""String helpers that supplement Spark's built-in functions."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"

# The characters with Unicode's White_Space property.
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trim_ascii(text: Column | str) -> Column:
    return F.btrim(text, F.lit(ASCII_SPACE))


def trim_unicode(text: Column | str) -> Column:
    return F.btrim(text, F.lit(UNICODE_SPACE))


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def upper_first(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters: ``AUTO-INJECTOR`` becomes ``Auto-Injector``."""
    return F.array_join(
        F.transform(F.split(text, r"(?<=\P{L})"), lambda token: F.initcap(token)), ""
    )


def join_words(*parts: Column) -> Column:
    """Join with single spaces, skipping nulls and empty strings."""
    return F.array_join(F.array_remove(F.array(*parts), ""), " ")


def match_groups(text: Column, pattern: str, separator: str) -> Column:
    """Extract all capture groups of ``pattern`` at the start of ``text`` in a single regex pass.

    If there is no match, every group is empty. ``separator`` must be a character that no group can contain.
    """
    template = separator.join(
        f"${group + 1}" for group in range(re.compile(pattern).groups)
    )
    return F.split(
        F.regexp_replace(text, rf"(?s)\A(?:{pattern})?.*", template),
        re.escape(separator),
    )


def words(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased and sorted."""
    normalized = F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return F.sort_array(F.array_distinct(F.array_remove(F.split(normalized, " "), "")))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
