"""Parse raw pricing reports: spreadsheet exports with a fixed-length preamble before the header.

Each delivery row holds the full contents of three files. Files are validated and parsed in parallel
on the executors, and columns are resolved from each file's own header.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions import csv_text
from dosekin.functions.numbers import parse_decimal
from dosekin.functions.reuse import built_once, let

ENCODING = "ISO-8859-1"

# Replaced in header names with the year of the delivery's effective date.
YEAR_PLACEHOLDER = "YYYY"


@dataclass(frozen=True, eq=False)
class ReportLayout:
    """The layout of one report type. ``headings`` and ``optional`` map output columns to source header names."""

    name: str
    header_record: int
    headings: dict[str, str]
    numbers: tuple[str, ...] = ()
    optional: dict[str, str] = field(default_factory=dict)

    @property
    def all_headings(self) -> dict[str, str]:
        return self.headings | self.optional

    @property
    def file_column(self) -> str:
        return f"{self.name}_csv"

    @property
    def layout_column(self) -> str:
        return f"{self.name}_layout"


CROSSWALK = ReportLayout(
    "crosswalk",
    header_record=9,
    headings={
        "hcpcs_code": "_YYYY_CODE",
        "short_description": "Short Description",
        "ndc2": "NDC2",
        "drug_name": "Drug Name",
        "pkg_size": "PKG SIZE",
        "pkg_qty": "PKG QTY",
        "billunitspkg": "BILLUNITSPKG",
    },
    numbers=("pkg_size", "pkg_qty", "billunitspkg"),
    optional={"labeler_name": "LABELER NAME"},
)
LIMIT = ReportLayout(
    "limit",
    header_record=9,
    headings={"hcpcs_code": "HCPCS Code", "payment_limit": "Payment Limit"},
    numbers=("payment_limit",),
)
STATUS = ReportLayout(
    "status", header_record=5, headings={"hcpcs_code": "HCPCS Code", "si": "SI"}
)

REPORTS = (CROSSWALK, LIMIT, STATUS)


def check_layouts(deliveries: DataFrame) -> DataFrame:
    """Parse each report's header once and add its column positions, which the functions below require."""
    layouts = F.struct(
        *(
            _get_header_positions(report).alias(report.layout_column)
            for report in REPORTS
        )
    )
    # The generator blocks predicate pushdown, so filters on the layouts do not recompute them.
    return deliveries.select("*", F.inline_outer(F.array(layouts)))


def check_reports(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and report, with its ``outcome``: ``ok``, ``absent`` or ``bad_header``."""

    def validate_report(report: ReportLayout) -> Column:
        n_records = (
            F.array_size(_split_records(report)).cast("bigint") - report.header_record
        )
        return F.struct(
            F.lit(report.name).alias("report"),
            F.coalesce(_get_reject_reason(report), F.lit("ok")).alias("outcome"),
            _count_missing_headings(report).alias("n_missing"),
            F.when(_get_reject_reason(report).isNull(), n_records).alias("n_records"),
        )

    return deliveries.select(
        "delivery_id", F.inline(F.array(*map(validate_report, REPORTS)))
    )


def find_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that cannot be merged, with a ``reason`` such as ``limit: absent``."""
    reasons = (
        F.concat(F.lit(f"{report.name}: "), _get_reject_reason(report))
        for report in REPORTS
    )
    return deliveries.filter(~all_ok()).withColumn(
        "reason", F.concat_ws(", ", *reasons)
    )


@built_once
def all_ok() -> Column:
    """Return whether all three reports in a delivery have their required columns."""
    return F.coalesce(*map(_get_reject_reason, REPORTS)).isNull()


def read_report(
    deliveries: DataFrame, report: ReportLayout, *passthrough_cols: str
) -> DataFrame:
    """Parse one report's data records into typed rows, for each delivery in which it is ``ok``."""
    delivery_cols = ("delivery_id", "effective_date", *passthrough_cols)
    return (
        deliveries.filter(_get_reject_reason(report).isNull())
        .select(
            *delivery_cols,
            F.posexplode(_extract_data_cells(report)).alias("index", "cells"),
        )
        .select(
            *delivery_cols,
            F.expr("index + 1 AS record_no"),
            *build_typed_columns(report),
        )
    )


def build_typed_columns(report: ReportLayout) -> list[Column]:
    """Build a report's typed columns from ``cells``, a record's fields in ``all_headings`` order."""
    return [_parse_cell(report, name) for name in report.all_headings]


def _decode_report(report: ReportLayout) -> Column:
    return F.decode(report.file_column, ENCODING)


@built_once
def _split_records(report: ReportLayout) -> Column:
    return csv_text.records(_decode_report(report))


@built_once
def _get_header_positions(report: ReportLayout) -> Column:
    """Return each expected column's 1-based position in the header, or 0 if it is missing."""
    year = F.year("effective_date").cast("string")
    expected = F.array(
        *(
            F.replace(F.lit(name), F.lit(YEAR_PLACEHOLDER), year)
            for name in report.all_headings.values()
        )
    )
    header_record = F.coalesce(
        csv_text.get_nth_record(_decode_report(report), report.header_record), F.lit("")
    )
    positions = let(
        let(header_record, csv_text.fields),
        lambda header: F.transform(
            expected, lambda heading: F.array_position(header, heading)
        ),
    )
    return F.when(F.isnotnull(report.file_column), positions)


@built_once
def _count_missing_headings(report: ReportLayout) -> Column:
    required_positions = F.slice(report.layout_column, 1, len(report.headings))
    n_missing = F.array_size(
        F.filter(required_positions, lambda position: position == 0)
    )
    return F.coalesce(n_missing, F.lit(len(report.headings)))


@built_once
def _get_reject_reason(report: ReportLayout) -> Column:
    return F.when(F.isnull(report.layout_column), "absent").when(
        _count_missing_headings(report) > 0, "bad_header"
    )


@built_once
def _extract_data_cells(report: ReportLayout) -> Column:
    """Return the fields of each record after the header, in ``all_headings`` order."""
    data_records = F.filter(
        _split_records(report), lambda _, index: index >= report.header_record
    )
    return F.transform(
        F.transform(data_records, csv_text.fields),
        lambda fields: F.transform(
            report.layout_column,
            lambda position: F.get(fields, (position - 1).cast("int")),
        ),
    )


@built_once
def _parse_cell(report: ReportLayout, name: str) -> Column:
    cell = F.get("cells", list(report.all_headings).index(name))
    if name in report.numbers:
        return parse_decimal(cell, signed=True).alias(name)
    return F.when(~cell.isin(*csv_text.NULL_MARKERS), cell).alias(name)
