"""Lossless CSV reading and writing.

Spark's CSV reader requires the same line ending and column order in all files, truncates records with too
many fields, and applies different parsing rules in multiline mode. This module therefore reads files as
text lines and uses a single grammar to count and split every record's fields. The lines are materialized,
so each file is read once and record positions stay stable when a job reuses them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.functions.csv_text import (
    NULL_MARKERS,
    fields,
    is_complete_record,
    unquote,
    split_raw_fields,
)
from dosekin.operators.keyed import lookup
from dosekin.sources.origins import FILE, PLACE, NewFiles, with_offsets, with_origin
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quote state is tracked across line breaks in blocks of at most 2^16 lines.
_BLOCK_BITS = 16
_MAX_ERROR_EXCERPT_LENGTH = 300


class ScreenedCsv(NamedTuple):
    """The parsed ``rows`` and all raw ``records`` after the headers, including rejected ones.

    Each raw record has its source file and position, its full text in ``record``, its ``n_fields``, and its
    file's lowercase ``headings`` and their count, ``n_expected``.
    """

    rows: DataFrame
    records: DataFrame
    has_refused: bool

    @property
    def misfits(self) -> DataFrame:
        """Malformed records, with an ``outcome`` of ``padded`` (missing fields are null) or ``refused`` (extra fields)."""
        outcome = F.expr("if(n_fields > n_expected, 'refused', 'padded')")
        return self.records.filter("n_fields != n_expected").withColumn(
            "outcome", outcome
        )

    def require_none_refused(self) -> DataFrame:
        """Return the parsed rows, or raise ``InputError`` if any record was rejected."""
        if self.has_refused:
            rejected = (
                self.misfits.filter("outcome = 'refused'").orderBy(FILE, PLACE).first()
            )
            raise InputError(
                f"{rejected[FILE]} has a record with {rejected.n_fields} fields under a header with {rejected.n_expected}: "
                f"{rejected.record[:_MAX_ERROR_EXCERPT_LENGTH]}"
            )
        return self.rows


def read_csv_table(
    spark: SparkSession,
    location: str | list[str],
    null_markers: Sequence[str] = NULL_MARKERS,
    position: str | None = None,
    only: NewFiles | None = None,
) -> DataFrame:
    """Read rows with :func:`screen_csv_table`. Extra fields raise an error identifying the record and its file."""
    result = screen_csv_table(
        spark, location, null_markers, position, only, renumber=bool(position or only)
    )
    return result.require_none_refused()


def screen_csv_table(
    spark: SparkSession,
    location: str | list[str],
    null_markers: Sequence[str] = NULL_MARKERS,
    position: str | None = None,
    only: NewFiles | None = None,
    renumber: bool = True,
) -> ScreenedCsv:
    """Read UTF-8 CSV files as string columns and validate each record's field count against its header.

    Columns are resolved from each file's own header, ignoring order and case; a file whose columns differ
    from the first file's raises an error. Unnamed columns and blank lines are skipped. All other records
    after the header are data, including repeated headers. Empty fields and ``null_markers`` become null;
    without markers, a quoted empty field stays an empty string. If the ``position`` column is missing, it
    is generated in file name and record order. ``only`` restricts the read to the given files and retains
    the source file and position columns. For ``renumber``, see :func:`read_csv_records`.
    """
    records = read_csv_records(spark, location, "UTF-8", only, renumber).filter(
        "n_fields > 0"
    )
    layouts, column_names, has_rejected = _read_headers(records)
    extra_columns = [FILE, PLACE] if only else []
    if position and position not in column_names:
        layouts = materialize(
            with_offsets(layouts, only.n_earlier if only else 0), "csv_layouts"
        )
        extra_columns.append((F.col("file_offset") + F.col(PLACE)).alias(position))
    # Add the partition ID to the join key so a large file does not cause skew if the layouts are too big to broadcast.
    partition_layouts = layouts.withColumn("part", F.explode("parts")).drop("parts")
    data_records = lookup(records, partition_layouts, [FILE, "part"], "inner").filter(
        F.col(PLACE) > F.col("header_place")
    )

    # The generator blocks predicate pushdown, so filters on the values do not make Spark split a record again.
    raw_fields = F.explode_outer(F.array(split_raw_fields(F.col("record")))).alias(
        "written"
    )
    accepted_df = data_records.filter("n_fields <= n_expected").select("*", raw_fields)
    value_columns = (
        _parse_field(F.get("written", F.col("slots")[index]), null_markers).alias(
            column_name
        )
        for index, column_name in enumerate(column_names.values())
    )
    raw_records = data_records.select(
        FILE, PLACE, "record", "n_fields", "n_expected", "headings"
    )
    return ScreenedCsv(
        accepted_df.select(*value_columns, *extra_columns), raw_records, has_rejected
    )


def read_csv_records(
    spark: SparkSession,
    location: str | list[str],
    encoding: str,
    only: NewFiles | None = None,
    renumber: bool = True,
) -> DataFrame:
    """Read each raw ``record`` with its source file, position and ``n_fields`` (0 if whitespace-only).

    Lines end in LF or CRLF, and empty lines are skipped. A file that ends inside quotes raises an error.
    ``part`` is the ID of the partition in which the record was materialized.

    When values contain line breaks, ``renumber`` replaces positions with record numbers, at the cost of shuffling
    every line. Otherwise, a record keeps its first line's position and only the text of multiline records is shuffled.
    """

    def materialize_lines(lines: DataFrame) -> tuple[DataFrame, list]:
        n_fields = F.when(
            F.col("line").rlike(r"\S"), F.size(split_raw_fields(F.col("line")))
        ).otherwise(0)
        first_open_quote_file = F.min(F.when(F.col("opens"), F.col(FILE)))
        annotated_lines = lines.withColumns(
            {"n_fields": n_fields, "part": F.spark_partition_id()}
        )
        return materialize_with_metrics(
            annotated_lines, "csv_lines", first_open_quote_file
        )

    text = (
        F.col("value")
        if encoding == "UTF-8"
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    raw_df = with_origin(
        spark.read.text(location, lineSep="\n", recursiveFileLookup=bool(only)), only
    )
    raw_df = raw_df.select(FILE, PLACE, text.alias("line"))
    line = F.col("line")
    if not renumber:
        raw_df = raw_df.withColumn("line_id", F.monotonically_increasing_id())
    records, (open_quote_file,) = materialize_lines(
        raw_df.withColumn("opens", line.contains('"') & ~is_complete_record(line))
    )
    if open_quote_file and renumber:
        lines = records
        records, (open_quote_file,) = materialize_lines(
            _join_continued_lines(_number_records(lines), F.col("number"))
        )
        release_materialized(lines)
    elif open_quote_file:
        multiline_df = (
            _number_records(records)
            .filter("is_continued")
            .select("line_id", "number", "is_open")
        )
        multiline_df = materialize(multiline_df, "csv_continued")
        merged_df, (open_quote_file,) = materialize_lines(
            _join_continued_lines(records.join(multiline_df, "line_id"), F.col(PLACE))
        )
        records = (
            records.join(multiline_df, "line_id", "left_anti")
            .drop("line_id")
            .unionByName(merged_df)
        )
    if open_quote_file:
        raise InputError(f"{open_quote_file} ends inside a quoted value")
    record = (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("record")
    )
    return records.filter((F.col("n_fields") > 0) | ~line.isin("", "\r")).select(
        FILE, PLACE, record, "n_fields", "part"
    )


def _read_headers(records: DataFrame) -> tuple[DataFrame, dict[str, str], bool]:
    """Return each file's layout, the first file's column names, and whether any record has too many fields.

    Column names are keyed by their lowercase form. A layout includes ``slots``, the index of each column in that file.
    """
    aggregates = F.min(PLACE).alias(PLACE), F.max("n_fields").alias("n_fields")
    files = (
        records.groupBy(FILE, "part")
        .agg(*aggregates)
        .groupBy(FILE)
        .agg(*aggregates, F.collect_list("part"))
    )
    file_stats = materialize(
        files.toDF(FILE, PLACE, "most_fields", "parts"), "csv_files"
    )
    headers, (first_header, has_rejected) = materialize_with_metrics(
        records.join(file_stats, [FILE, PLACE])
        .withColumn("headings", fields(F.col("record")))
        .withColumn("names", F.transform("headings", lambda name: F.lower(name))),
        "csv_headers",
        F.min(F.struct(FILE, "names", "headings")),
        F.bool_or(F.col("most_fields") > F.col("n_fields")),
    )
    column_names = (
        {
            name: first_header.headings[first_header.names.index(name)]
            for name in first_header.names
            if name
        }
        if first_header
        else {}
    )

    actual = F.array_remove("names", "")
    expected = F.lit(list(column_names)).cast("array<string>")
    mismatched = F.array_sort(
        F.concat(F.array_except(actual, expected), F.array_except(expected, actual))
    )
    error_message = F.when(
        F.col("record").rlike(r"\r(?!\n)"),
        "does not start with a header that ends in LF or CRLF",
    ).when(
        F.size(mismatched) > 0,
        F.format_string(
            "differs from the files before it in column %s",
            F.array_join(mismatched, ", "),
        ),
    )
    if (
        first_error := headers.select(FILE, error_message.alias("fault"))
        .dropna()
        .orderBy(FILE)
        .first()
    ):
        raise InputError(" ".join(first_error))
    column_indices = F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in column_names)
    )
    layouts = headers.select(FILE, PLACE, "n_fields", "names", column_indices, "parts")
    return (
        layouts.toDF(FILE, "header_place", "n_expected", "headings", "slots", "parts"),
        column_names,
        bool(has_rejected),
    )


def _parse_field(field: Column, null_markers: Sequence[str]) -> Column:
    quoted_markers = (
        '"{}"'.format(marker.replace('"', '""')) for marker in null_markers
    )
    return F.when(~field.isin("", *null_markers, *quoted_markers), unquote(field))


def _join_continued_lines(numbered_lines: DataFrame, position: Column) -> DataFrame:
    """Concatenate each record's lines in order, using their minimum ``position`` as the record's position."""
    sorted_lines = F.sort_array(F.collect_list(F.struct(PLACE, "line")))["line"]
    text = F.array_join(sorted_lines, "\n").alias("line")
    has_open_quote = F.bool_and("is_open").alias("opens")
    return (
        numbered_lines.groupBy(FILE, "number")
        .agg(F.min(position).alias(PLACE), text, has_open_quote)
        .drop("number")
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Add each line's record ``number``, ``is_open`` (ends inside quotes) and ``is_continued`` (multiline record).

    A line's initial quote state depends on all preceding lines in its file. Each block of lines is therefore
    evaluated for both possible initial states, so the file-wide window only processes one row per block.
    """
    block_window = (
        Window.partitionBy(FILE, "block")
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_states = lines.withColumns(
        {
            "block": F.shiftright(PLACE, _BLOCK_BITS),
            "keeps_open": ~is_complete_record(F.concat(F.lit('"'), "line")),
        }
    ).transform(_accumulate_quote_state, block_window)
    is_open = F.when(F.col("starts_open"), F.col("keeps_open")).otherwise(
        F.col("opens")
    )
    record_number = (
        F.col("n_before")
        + F.count_if(~is_open).over(block_window)
        - (~is_open).cast("int")
    )
    was_open = F.coalesce(
        F.lag(is_open).over(Window.partitionBy(FILE, "block").orderBy(PLACE)),
        "starts_open",
    )
    return line_states.join(
        _compute_block_start_states(line_states), [FILE, "block"]
    ).withColumns(
        {
            "number": record_number,
            "is_open": is_open,
            "is_continued": was_open | is_open,
        }
    )


def _compute_block_start_states(line_states: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``starts_open``) and prior record count in its file (``n_before``)."""
    file_window = Window.partitionBy(FILE).orderBy("block")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    n_record_ends = F.when(F.col("starts_open"), F.col("n_ends_if_open")).otherwise(
        F.col("n_ends_if_closed")
    )
    return (
        line_states.groupBy(FILE, "block")
        .agg(
            F.count_if(~F.col("opens")).alias("n_ends_if_closed"),
            F.count_if(~F.col("keeps_open")).alias("n_ends_if_open"),
            *(F.max_by(state, PLACE).alias(state) for state in ("opens", "keeps_open")),
        )
        .transform(_accumulate_quote_state, running_window)
        .withColumn("starts_open", F.lag("opens", default=False).over(file_window))
        .select(
            FILE,
            "block",
            "starts_open",
            (F.sum(n_record_ends).over(running_window) - n_record_ends).alias(
                "n_before"
            ),
        )
    )


def _accumulate_quote_state(parts: DataFrame, so_far: WindowSpec) -> DataFrame:
    """Accumulate the quote state flags of text segments over the running window ``so_far``.

    The flags indicate whether the text ends inside quotes when it starts outside (``opens``) or inside (``keeps_open``).
    """
    opens = F.col("opens")
    keeps_open = F.col("keeps_open")
    n_flips = F.col("n_flips")
    # A segment either preserves the quote state, toggles it, or resets it to a fixed value.
    correction = F.last(
        F.when(opens == keeps_open, n_flips + opens.cast("int")), ignorenulls=True
    )
    ends_open = [
        (n_flips + F.coalesce("correction", F.lit(initial_state))) % 2 == 1
        for initial_state in (0, 1)
    ]
    return (
        parts.withColumn("n_flips", F.count_if(opens & ~keeps_open).over(so_far))
        .withColumn("correction", correction.over(so_far))
        .withColumns({"opens": ends_open[0], "keeps_open": ends_open[1]})
        .drop("n_flips", "correction")
    )
