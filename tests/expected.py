"""Helpers for computing expected results outside Spark and comparing against them."""

import csv
import hashlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def short_code(key: str) -> str:
    """Return the class code for a key by base32-encoding its digest."""
    bits = format(int.from_bytes(hashlib.shake_256(key.encode()).digest(5)), "040b")
    digits = (int(bits[start : start + 5], 2) for start in range(0, 40, 5))
    return "".join(
        "0123456789abcdefghjkmnpqrstvwxyz"[digit] for digit in digits
    ).lstrip("0")[:7]


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    connection.create_function("short_code", short_code, ["VARCHAR"], "VARCHAR")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def read_csv_parts(folder: Path) -> list[dict[str, str]]:
    """Read the records from a published CSV folder in part-file order."""
    records = []
    for part in sorted(folder.glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert [len(row) for row in actual] == [
        len(row) for row in expected
    ], "row counts or widths differ"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB on the same tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.9g}" if isinstance(value, float) else value for value in row]
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
