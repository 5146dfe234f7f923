"""Read pricing reports from standalone files."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.functions.csv_text import fields
from dosekin.operators.reports import (
    ENCODING,
    REPORTS,
    YEAR_PLACEHOLDER,
    ReportLayout,
    build_typed_columns,
)
from dosekin.sources.csv_files import read_csv_records
from dosekin.sources.files import SharedPath
from dosekin.sources.origins import PLACE
from dosekin.sources.tables import register_input_location


def read_report_files(
    spark: SparkSession, files: Sequence[str], effective_date: datetime.date
) -> list[DataFrame]:
    """Read a quarter's crosswalk, limit and status files, given in that order, as typed DataFrames."""
    paths = [SharedPath(spark, file) for file in files]
    missing = [str(path) for path in paths if not path.exists() or path.is_folder()]
    if missing:
        raise InputError(f"no such report file: {', '.join(missing)}")
    return [
        read_report_file(spark, str(path), report, effective_date)
        for path, report in zip(paths, REPORTS)
    ]


def read_report_file(
    spark: SparkSession, file: str, report: ReportLayout, effective_date: datetime.date
) -> DataFrame:
    """Parse the records after a report's header into typed rows. Only the preamble and header are collected."""
    records = read_csv_records(spark, file, ENCODING)
    leading_records = (
        records.orderBy(PLACE)
        .limit(report.header_record)
        .select(PLACE, fields(F.col("record")))
        .collect()
    )
    header_position, header = (
        leading_records[-1]
        if len(leading_records) == report.header_record
        else (None, [])
    )
    expected_columns = [
        name.replace(YEAR_PLACEHOLDER, str(effective_date.year))
        for name in report.headings.values()
    ]
    if missing := [name for name in expected_columns if name not in header]:
        raise InputError(
            f"{report.name}: bad_header, as record {report.header_record} of {file} lacks {missing}"
        )
    report_df = (
        records.filter(F.col(PLACE) > header_position)
        .select(fields(F.col("record")).alias("fields"))
        .select(
            F.array(
                *(F.get("fields", header.index(name)) for name in expected_columns)
            ).alias("cells")
        )
        .select(
            F.lit(effective_date).alias("effective_date"), *build_typed_columns(report)
        )
    )
    return register_input_location(report_df, file)
