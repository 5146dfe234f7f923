"""Parse CSV stored in a string column. Spark's readers cannot read from a column or skip a preamble."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in spreadsheet exports.
NULL_MARKERS = ("", "N/A", "NA", "NULL")

# A quote is special only at the start of a field. The patterns never backtrack, so matching takes linear time.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving line breaks in quoted fields."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def get_nth_record(text: Column, n: int) -> Column:
    """Return the nth record (1-based) without scanning further, or an empty string if out of range."""
    return F.regexp_extract(
        text, rf"\A(?:[\r\n]*+{_RECORD}){{{n - 1}}}+[\r\n]*+({_RECORD})", 1
    )


def is_complete_record(line: Column) -> Column:
    """Check that a line has no unterminated quoted field."""
    field_pattern = rf'(?:"{_QUOTED}"|(?!"))[^,]*+'
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    return F.when(
        record.contains('"'), F.transform(split_raw_fields(record), unquote)
    ).otherwise(F.split(record, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and empty fields, including trailing ones."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f',((?:"{_QUOTED}"?)?+[^,]*+)'), 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'\A"({_QUOTED})"?(?s)(.*)', group) for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
