"""Tests for CSV field count mismatches and values easily lost in parsing. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from dosekin.errors import InputError, OutputError
from dosekin.plans.directory.jobs import (
    load_directory,
    mend_refused_records,
    screen_directory,
)
from dosekin.sources.csv_files import read_csv_table, screen_csv_table
from dosekin.sources.schemas import PACKAGES, PRODUCTS
from dosekin.sources.tables import read_table
from tests.expected import assert_same_rows
from tests.tables import read_rows

TOO_LONG = '2,"a,\r\nb",c,1 VIAL, GLASS'
TOO_SHORT = "3,a"
TRAILING_COMMA = "4,a,b,c,"


@pytest.fixture
def exports(tmp_path) -> list[str]:
    header = "PACKAGE_ROW,PRODUCTNDC,NDCPACKAGECODE,PACKAGEDESCRIPTION"
    records = [
        header,
        '1,a,b,"1 VIAL, GLASS"',
        TOO_LONG,
        TOO_SHORT,
        TRAILING_COMMA,
        "5,,,",
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/drug_package.csv").write_text("\r\n".join(records), newline="")
    (tmp_path / "files/drug_product.csv").write_text(
        f"{','.join(PRODUCTS.columns)}\nx,a\n"
    )
    return [
        str(tmp_path / f"files/{name}.csv") for name in ("drug_package", "drug_product")
    ]


def test_every_record_is_loaded_or_quarantined_intact(spark, exports, tmp_path):
    output = str(tmp_path / "tables")
    assert_same_rows(
        screen_directory(spark, *exports, output),
        [
            ("drug_package", 2, 5, 4, "refused", TOO_LONG),
            ("drug_package", 3, 2, 4, "padded", TOO_SHORT),
            ("drug_package", 4, 5, 4, "refused", TRAILING_COMMA),
            ("drug_product", None, 2, 13, "padded", "x,a"),
        ],
    )
    loaded_rows = (row[:4] for row in read_table(spark, output, PACKAGES).collect())
    assert_same_rows(
        loaded_rows,
        [(1, "a", "b", "1 VIAL, GLASS"), (3, "a", None, None), (5, None, None, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("record"),
        [(TOO_LONG,), (TRAILING_COMMA,)],
    )
    with pytest.raises(OutputError, match="holds the input"):
        screen_directory(spark, *exports, str(tmp_path))


def test_strict_load_reports_malformed_file_and_record_without_writing(
    spark, exports, tmp_path
):
    expected_error = (
        f"drug_package.csv has a record with 5 fields under a header with 4: {TOO_LONG}"
    )
    with pytest.raises(InputError, match=expected_error):
        screen_directory(spark, *exports, str(tmp_path / "tables"), strict=True)
    with pytest.raises(InputError, match=expected_error):
        load_directory(spark, str(tmp_path / "files"), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_repair_realigns_shifted_fields_to_columns_with_similar_values(spark, exports):
    repaired = (
        mend_refused_records(spark, *exports)
        .filter("source_row = 2")
        .select("values", "joined", "n_unfamiliar")
    )
    assert_same_rows(
        repaired, [(["2", "a,\r\nb", "c", "1 VIAL, GLASS"], ["packagedescription"], 1)]
    )
    skipped = mend_refused_records(spark, *exports, max_surplus=0).drop(
        "source", "headings"
    )
    assert_same_rows(skipped, [(2, None, None, None), (4, None, None, None)])


@pytest.mark.together
def test_repairs_records_with_unquoted_commas(spark, generated, tmp_path):
    unquoted = {}
    for name in (PACKAGES.name, PRODUCTS.name):
        rows = read_rows(generated, name)
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerow(rows[0])
            for index, row in enumerate(rows):
                values = ["" if value is None else str(value) for value in row.values()]
                if (
                    index % 5
                    or set("".join(values)) & set('"\r\n')
                    or "," not in "".join(values)
                ):
                    csv.writer(file).writerow(values)
                else:
                    file.write(",".join(values) + "\n")
                    unquoted[name, int(values[0])] = values
    repaired = mend_refused_records(
        spark, *sorted(map(str, tmp_path.iterdir()))
    ).collect()
    assert len(repaired) == len(unquoted) > 200
    assert sum(
        row["values"] == unquoted[row.source, row.source_row] for row in repaired
    ) > 0.98 * len(repaired)


@pytest.mark.parametrize("last", ["x", "two\nlines"])
def test_preserves_control_characters_and_rows_matching_header(
    spark, tmp_path, configure, last
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "1.csv").write_text(
        f'\nA,B\nA,B\n\0,"\0"\nA,B\na\rb,\0x\n#,"{last}"', newline=""
    )
    rows = sorted(
        read_csv_table(spark, str(tmp_path), position="n").collect(),
        key=lambda row: row.n,
    )
    assert [row[:2] for row in rows] == [
        ("A", "B"),
        ("\0", "\0"),
        ("A", "B"),
        ("a\rb", "\0x"),
        ("#", last),
    ]


@pytest.mark.together
def test_parsing_random_text_matches_python_csv_reader(spark, tmp_path):
    rng = random.Random(1)
    text = (
        "a,b,c\n"
        + "".join(
            rng.choices(["x", "é ", '"', '""', ",", ",", "\n", "\r\n", "\0"], k=20_000)
        )
        + 'x"x'
    )
    (tmp_path / "noise.csv").write_text(text, newline="")
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    result = screen_csv_table(spark, str(tmp_path), null_markers=[""])
    padded_records = ([*record, "", ""][:3] for record in records if len(record) <= 3)
    assert_same_rows(
        result.rows, ([field or None for field in record] for record in padded_records)
    )
    assert_same_rows(
        result.misfits.select("n_fields"),
        ((len(record),) for record in records if len(record) != 3),
    )


def test_multi_file_read_numbers_rows_in_order_with_bounded_plan_size(
    spark, tmp_path, capsys
):
    def measure_plan_size(n_files: int) -> int:
        folder = tmp_path / f"{n_files:03d}"
        folder.mkdir()
        for n in range(n_files):
            (folder / f"{n:03d}.csv").write_text(
                f"A,b\n{n},0\n{n},1\n" if n % 2 else f"B,,a\n0,,{n}\n1,,{n}\n"
            )
        df = read_csv_table(spark, str(folder), position="place")
        sorted_rows = (
            df.orderBy("place")
            .select(F.col("a").cast("int") * 2 + F.col("b").cast("int"))
            .collect()
        )
        assert [index for (index,) in sorted_rows] == list(range(2 * n_files))
        df.explain("extended")
        return len(capsys.readouterr().out)

    assert measure_plan_size(300) < 1.2 * measure_plan_size(3)
