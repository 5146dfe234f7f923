"""Tests for table readers, writers and storage."""

import csv
import datetime
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dosekin.cli import main
from dosekin.errors import InputError, JobError, OutputError
from dosekin.plans.directory.jobs import load_directory
from dosekin.plans.terminology.jobs import load_terminology
from dosekin.sources import csv_files, workspace
from dosekin.sources.csv_files import read_csv_table
from dosekin.sources.files import SharedPath
from dosekin.sources.outputs import (
    resolve_output_location,
    write_csv_table,
    write_table,
)
from dosekin.sources.schemas import (
    CONCEPT_NAMES,
    CONCEPT_RELATIONS,
    NDC_MAP,
    PACKAGES,
    PRODUCTS,
)
from dosekin.sources.store import StoredTable
from dosekin.sources.tables import read_location, read_table
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    get_shared_folder,
)
from tests.expected import assert_same_rows
from tests.tables import make_df, make_product

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    "007",
    ".5",
    " padded ",
    'a "quote", a comma',
    "a\nb",
    "a\r\nb",
    "é💊",
    "back\\",
    "#1",
    '""',
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, text) for text in [*EDGE_CASE_STRINGS, "", "NA", "cr\r"]] + [
        (None, "x"),
        ("x", None),
    ]
    assert write_csv_table(
        make_df(spark, "a string, b string", rows), str(tmp_path)
    ) == len(rows)
    assert_same_rows(read_csv_table(spark, str(tmp_path), null_markers=()), rows)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_load_directory_preserves_special_characters(spark, tmp_path, newline):
    texts = [*EDGE_CASE_STRINGS, "", "N/A", "NA", "NULL"]
    exports = {
        "drug_package": [
            [
                "Unused",
                "PACKAGEDESCRIPTION",
                "PRODUCTNDC",
                "STARTMARKETINGDATE",
                "NDCPACKAGECODE",
            ]
        ]
        + [["x", text, "0001-01", "20240229", text] for text in texts],
        "drug_product": [list(PRODUCTS.columns), make_product(7, "0001-01")],
    }
    for name, rows in exports.items():
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=newline).writerows(rows)

    loaded_df = load_directory(spark, str(tmp_path), str(tmp_path / "tables"))
    expected_texts = [*EDGE_CASE_STRINGS, None, None, None, None]
    assert_same_rows(
        loaded_df.select("package_row", "product_row", "raw_ndc", "packaging"),
        [
            (row_number, 7, text, text)
            for row_number, text in enumerate(expected_texts, 1)
        ],
    )
    stored_df = read_table(spark, str(tmp_path / "tables"), PACKAGES)
    assert stored_df.first().startmarketingdate == datetime.date(2024, 2, 29)


def test_row_ids_preserve_file_order_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "RXNREL.RRF").write_text(
        "".join(f"{rxcui}||||1|||isa|||RXNORM||||||\n" for rxcui in range(300))
    )
    edges = sorted(read_table(spark, str(tmp_path), CONCEPT_RELATIONS).collect())
    assert [edge.rxcui1 for edge in edges] == list(range(300))
    assert len({edge.relation_row for edge in edges}) == 300


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("spans_lines", [False, True])
def test_large_csv_is_read_in_multiple_partitions(
    spark, tmp_path, configure, as_if_large, spans_lines, newline
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = [text for text in EDGE_CASE_STRINGS if spans_lines or "\n" not in text] * 20
    with open(
        tmp_path / "drug_package.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        header = ["PRODUCTNDC", "NDCPACKAGECODE", "PACKAGEDESCRIPTION"]
        csv.writer(file, lineterminator=newline).writerows(
            [header, *([text, "", text] for text in texts)]
        )
    packages_df = read_table(spark, str(tmp_path), PACKAGES)
    assert [row[1:4] for row in sorted(packages_df.collect())] == [
        (text, None, text) for text in texts
    ]
    assert packages_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("block_bits", [0, 2, 16])
def test_multiline_quoted_fields_are_parsed_across_blocks(
    spark, tmp_path, configure, monkeypatch, block_bits
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv_files, "_BLOCK_BITS", block_bits)
    # Synthetic fields whose lines preserve, toggle or reset the quote state, plus one spanning several blocks.
    fields = [
        "x",
        '5" long',
        '"a"',
        '"\n"',
        '"a\n""\nb,"',
        '"\n,""x"",\n"',
        '"' + "line\n" * 11 + '"',
    ]
    rng = random.Random(block_bits)
    files = [
        [",".join([f"{name}{n}", *rng.choices(fields, k=3)]) for n in range(150)]
        for name in "ab"
    ]
    for file_index, records in enumerate(files):
        (tmp_path / f"{file_index}.csv").write_text("\n".join(records))
    actual_rows = sorted(
        csv_files.read_csv_records(spark, str(tmp_path), "UTF-8").collect()
    )
    assert [row.record for row in actual_rows] == files[0] + files[1]


@pytest.mark.parametrize("last_value", ["z", "two\r\nlines\n\nand\r"])
@pytest.mark.parametrize("split_bytes", ["300", "1m"])
def test_reads_mixed_newlines_and_blank_lines_at_any_split_size(
    spark, tmp_path, configure, split_bytes, last_value
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_endings = ["\n", "\r\n", "\n \t\n", "\r\n\r\n"]
    rows = [(str(i), f'{i}" long') for i in range(200)]
    body = "".join(f"{a},{b}{line_endings[int(a) % 4]}" for a, b in rows)
    (tmp_path / "1.csv").write_text(f'a,b\r\n{body}"x""","{last_value}"', newline="")
    (tmp_path / "2.csv").write_text(f"a,b\n{body}", newline="")
    assert_same_rows(
        read_csv_table(spark, str(tmp_path)), [*rows, *rows, ('x"', last_value)]
    )


def test_csv_reader_uses_per_file_headers_and_reports_malformed_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text(",ndc,rxcui\n0,001,10\n")
    (tmp_path / "2.csv").write_text(",RXCUI,NDC\n0,20,002\n")
    assert_same_rows(
        read_location(spark, str(tmp_path), NDC_MAP), [("001", 10), ("002", 20)]
    )
    for content in (
        "ndc,concept\n003,30\n",
        "ndc,rxcui\r003,30\r",
        'ndc,rxcui\n"003,30\n004,40\n',
    ):
        (tmp_path / "3.csv").write_text(content, newline="")
        with pytest.raises(Exception, match="3.csv"):
            read_location(spark, str(tmp_path), NDC_MAP).collect()


def test_load_terminology_quarantines_malformed_lines(spark, tmp_path):
    # These lines are intentionally malformed.
    truncated = "5||||6|||isa|"
    bad_id = "x||||6|||isa|||RXNORM||||||"
    (tmp_path / "RXNREL.RRF").write_text(
        f"1||||2|||isa|||RXNORM||||||\r\n{truncated}\n{bad_id}\n||||4|||isa|||S||||||\n"
    )
    (tmp_path / "RXNCONSO.RRF").write_text('1|ENG||||||7||||RXNORM|IN|| "zol" ||N||\n')
    output = tmp_path / "tables"
    with pytest.raises(InputError, match="RXNSAT.RRF"):
        load_terminology(spark, str(tmp_path), str(output))
    assert not output.exists()

    (tmp_path / "RXNSAT.RRF").write_text(
        "1||||||||NDC|RXNORM|007|N||\n1||||||||TTY|RXNORM|IN|N||\n"
    )
    assert load_terminology(spark, str(tmp_path), str(output)).count() == 4
    assert_same_rows(
        read_table(spark, str(output), CONCEPT_NAMES),
        [(7, 1, "RXNORM", "IN", ' "zol" ')],
    )
    assert_same_rows(
        read_table(spark, str(output), CONCEPT_RELATIONS).drop("rela", "sab"),
        [(1, 1, 2), (4, None, 4)],
    )
    assert_same_rows(read_table(spark, str(output), NDC_MAP), [("007", 1)])
    quarantine_df = spark.read.parquet(str(output / "quarantine")).drop("target")
    assert_same_rows(quarantine_df, [(truncated, "field_count"), (bad_id, "bad_id")])


def test_reads_orc_and_temp_views_with_float_formatted_ids(spark, tmp_path):
    links_df = make_df(
        spark, "RXCUI string, NDC string", [("1010.0", "001"), ("nan", "002")]
    )
    links_df.write.orc(str(tmp_path / "links"))
    links_df.createOrReplaceTempView("links")
    for location in (str(tmp_path / "links"), "table:links"):
        assert_same_rows(
            read_location(spark, location, NDC_MAP), [("001", 1010), ("002", None)]
        )


def test_missing_or_empty_input_error_includes_table_name(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "file.csv").touch()
    for location in ("table:nothing", tmp_path / "folder", tmp_path / "file.csv"):
        with pytest.raises(InputError, match="ndc_map"):
            read_location(spark, location, NDC_MAP)


def test_output_does_not_overwrite_inputs_or_unrelated_files(spark, tmp_path):
    input_df = write_table(spark.range(3), str(tmp_path / "input"))
    with pytest.raises(OutputError, match="holds the input"):
        resolve_output_location(spark, str(tmp_path / "input"), "unused", [input_df])
    notes_file = tmp_path / "drafts [2025]" / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("keep me")
    for location in (tmp_path, notes_file.parent, notes_file):
        with pytest.raises(OutputError, match="not an earlier output"):
            write_csv_table(input_df, str(location))
    assert notes_file.read_text() == "keep me"


def test_rejects_output_inside_partitioned_input(spark, tmp_path):
    root = str(tmp_path / "ndc_map")
    make_df(spark, NDC_MAP.ddl, [("001", 1), ("002", 2)]).write.partitionBy(
        "rxcui"
    ).parquet(root)
    for input_df in (read_location(spark, root, NDC_MAP), spark.read.parquet(root)):
        for subfolder in ("rxcui=1", "rxcui=2", "rxcui=3", "results"):
            with pytest.raises(OutputError, match="the input"):
                resolve_output_location(
                    spark, f"{root}/{subfolder}", "unused", [input_df]
                )
        assert resolve_output_location(spark, f"{root}_checked", "unused", [input_df])


def test_shared_folder_must_be_configured_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=context
        )

    for master in ("local-cluster[2,1,1024]", "yarn"):
        with pytest.raises(JobError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master))
    assert get_shared_folder(make_stub_session("local[8]")) == "/warehouse"


def test_materialize_result_releases_only_its_own_intermediates(spark):
    existing_df = materialize(spark.range(2), "earlier")
    intermediates = []

    def build_result():
        intermediates.append(materialize(existing_df.filter("id > 0"), "step"))
        return intermediates[0].union(existing_df)

    assert workspace.materialize_result(build_result, "result").count() == 3
    assert (
        existing_df.count() == 2
        and not SharedPath(spark, intermediates[0].inputFiles()[0]).exists()
    )


def test_stored_table_compacts_appends_and_prunes_partitions(spark, tmp_path):
    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), "id bigint", partition=F.col("id") % 3)

    table = open_table()
    for batch_id in range(50):
        table.merge(str(batch_id), spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_same_rows(open_table().read(), [(i,) for i in range(50)])
    assert len(list(tmp_path.glob("0*"))) == 5 and not open_table().obsolete_folders()
    pruned_df = open_table().read_near(spark.range(100, 101))
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {"part=1"}
    assert_same_rows(pruned_df, [(i,) for i in range(1, 50, 3)])


def test_materialized_tables_stay_in_shared_folder_until_released(spark):
    df, other_df = (materialize(spark.range(1), "test") for _ in range(2))
    file = SharedPath(spark, df.inputFiles()[0])
    assert file.uri().startswith(SharedPath(spark, get_shared_folder(spark)).uri())
    release_materialized(df)
    assert not file.exists() and other_df.count() == 1


def test_stored_table_merge_is_atomic_idempotent_and_retains_previous_run_folders(
    spark, tmp_path
):
    def open_table() -> StoredTable:
        return StoredTable(
            spark,
            str(tmp_path),
            "n bigint",
            lambda df: df.agg(F.sum("n").alias("n")),
            2,
        )

    def list_folders() -> set[Path]:
        return set(tmp_path.glob("0*"))

    batch_df = spark.range(1, 2, numPartitions=1).toDF("n")
    open_table().merge("a", batch_df)
    with pytest.raises(Exception, match="stopped for the test"):
        open_table().merge(
            "b",
            batch_df.withColumn(
                "n", F.raise_error("stopped for the test").cast("bigint")
            ),
        )
    previous_run_folders = list_folders()

    table = open_table()
    for batch_id in "abbcdefg":
        table.merge(batch_id, batch_df)
    assert open_table().batches == list("abcdefg")
    assert_same_rows(open_table().read(), [(7,)])
    assert (
        previous_run_folders <= list_folders()
        and len(list_folders() - previous_run_folders) == 3
    )
    assert set(map(Path, table.obsolete_folders())) == list_folders() - {
        max(list_folders())
    }


def test_cli_runs_job_and_reports_missing_inputs(spark, odd, tmp_path, capsys):
    crosswalk_arg = f"billing_crosswalk={odd}/billing_crosswalk.parquet"
    job_args = ["merge_pricing", "--output", str(tmp_path / "prices")]
    assert (
        main(
            [
                *job_args,
                "--source",
                odd,
                crosswalk_arg,
                "--markup",
                "1",
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "saved")).filter("asp = 5.3").count() > 0
    assert main([*job_args, "--source", crosswalk_arg]) == 1
    assert "billing_limit: no location given" in capsys.readouterr().err


def test_cli_requires_output_for_publishing_job(odd, capsys):
    with pytest.raises(SystemExit):
        main(["build_catalog", "--source", odd])
    assert "required: --output" in capsys.readouterr().err
