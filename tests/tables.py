"""Build small input tables from plain tuples. Omitted trailing columns default to null."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dosekin.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}

CROSSWALK_HEADER = "_2026_CODE,Short Description,LABELER NAME,NDC2,Drug Name,PKG SIZE,PKG QTY,BILLUNITSPKG"
LIMIT_HEADER = "HCPCS Code,Short Description,Payment Limit,Notes"
STATUS_HEADER = "HCPCS Code,Short Descriptor,SI,Payment Rate"


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Dates and timestamps may be ISO strings."""
    rows, columns = list(rows), {}
    for index, (name, data_type) in enumerate(
        field.split() for field in ddl.replace("`", "").split(",")
    ):
        values = [row[index] if index < len(row) else None for row in rows]
        columns[name] = pa.array(values).cast(ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write each input table as a single Parquet file. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            make_arrow_table(table.ddl, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_product(
    row_id: int,
    product_ndc: str | None,
    substance: str | None = "ZOLAMINE",
    strength: str | None = "5",
    unit: str | None = "mg/mL",
    form: str | None = "INJECTION",
    route: str | None = "INTRAVENOUS",
    brand: str | None = "Zolex",
    generic: str | None = "zolamine",
    supplier: str | None = "Acme",
    schedule: str | None = None,
    application: str | None = "NDA1",
) -> tuple:
    return (
        row_id,
        product_ndc,
        None,
        brand,
        generic,
        form,
        route,
        application,
        supplier,
        substance,
        strength,
        unit,
        schedule,
    )


def make_directory_tables(*products: tuple[dict, str, int]) -> dict[str, list[tuple]]:
    """Build product and package rows from (fields, packaging, package count) tuples, assigning sequential NDCs."""
    product_ndcs = [f"11111-{number:04d}" for number in range(len(products))]
    packages = [
        (product_ndc, f"{product_ndc}-{number:02d}", packaging)
        for product_ndc, (_, packaging, count) in zip(product_ndcs, products)
        for number in range(count)
    ]
    return {
        "drug_product": [
            make_product(row_id, product_ndcs[row_id], **fields)
            for row_id, (fields, _, _) in enumerate(products)
        ],
        "drug_package": [(row_id, *package) for row_id, package in enumerate(packages)],
    }


def make_report_file(header_index: int, *lines: str, newline: str = "\n") -> bytes:
    """Build a Latin-1 report file: a preamble of CSV edge cases, followed by ``lines`` (header first)."""
    preamble = [
        "Prix révisés,,,",
        "",
        ",,,",
        '"Two\nlines, with ""quotes""",,',
        *["Note"] * (header_index - 4),
    ]
    return newline.join([*preamble, *lines, ""]).encode("ISO-8859-1")
