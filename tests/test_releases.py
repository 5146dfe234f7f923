"""Tests for catalog diffs and master table upserts."""

import datetime

import pytest

from dosekin.cli import main
from dosekin.errors import InputError, OutputError
from dosekin.operators import releases
from dosekin.plans.releases.jobs import (
    ArchivedCatalog,
    add_release,
    add_releases,
    approx_catalog_growth,
    diff_archive,
    diff_catalogs,
    diff_releases,
    upsert_catalog_master,
)
from dosekin.plans.statements import build_statement
from dosekin.sources.schemas import RELEASES
from dosekin.sources.store import StoredTable
from dosekin.streaming.alerts import stream_recode_alerts
from tests import odd_tables
from tests.expected import assert_matches_sql, assert_same_rows, read_csv_parts
from tests.tables import make_df, read_rows, write_tables


@pytest.mark.together
def test_compares_csv_catalog_values_as_strings(spark, tmp_path):
    old = tmp_path / "old.csv"
    new = tmp_path / "new.csv"
    common_header = "Description,Strength,Measure"
    old.write_text(
        f"NDC,Short Code,{common_header}\n01,007,X,1,mg\n02,1e3,X,1,mg\n03,a,X,1,mg\n04,a,X,1,mg\n06,,X,,\n"
    )
    new.write_text(
        f"Pkg. No,Class,{common_header}\n01,007,X,2,g\n02,1000,X,2,g\n03,a,NA,2,g\n05,c,Z,2,g\n06,,Y,,\n"
    )
    old_columns = {releases.CODE: "Short Code"}
    new_columns = {"ndc": "Pkg. No", releases.CODE: "Class"}
    paths = map(str, (old, new, tmp_path / "changes"))
    changes_df = diff_catalogs(
        spark, *paths, old_columns, new_columns, keep_markers=True
    )
    assert_same_rows(
        changes_df,
        [
            ("02", "recoded", "1e3", "1000", "X", "2", "g"),
            ("03", "redescribed", "X", "NA", "NA", "2", "g"),
            ("04", "deprecated", "a", None, "X", "1", "mg"),
            ("04", "redescribed", "X", None, None, None, None),
            ("05", "added", None, "c", "Z", "2", "g"),
            ("05", "redescribed", None, "Z", "Z", "2", "g"),
        ],
    )
    assert len(read_csv_parts(tmp_path / "changes")) == 6


def write_archive(folder, *csv_bodies: str) -> list[ArchivedCatalog]:
    """Write one CSV catalog per month and return the catalogs, latest first."""
    for month, body in enumerate(csv_bodies, 1):
        (folder / f"{month}.csv").write_text(
            f"NDC,Class,Supplier,Description,Strength,Measure\n{body}"
        )
    months = range(len(csv_bodies), 0, -1)
    columns = {releases.CODE: "Class"}
    return [
        ArchivedCatalog(
            str(folder / f"{month}.csv"), datetime.date(2026, month, 1), columns
        )
        for month in months
    ]


@pytest.mark.together
def test_diff_handles_null_markers_consistently_before_and_after_ingestion(
    spark, tmp_path
):
    new, old = write_archive(
        tmp_path,
        '01,a,,X,1,mg\n02,b,,N/A,NA,\n03,N/A,,X,,\nN/A,c,,X,,\n04,"NA",,X,,\n04,d,,X,,\n',
        "01,NULL,,X,2,g\n01,NULL,,X,2,g\n02,b,,NULL,,\n03,NULL,,Y,,\nNULL,e,,X,,\n04,d,,X,,\n",
    )
    expected = [("01", "deprecated", "a", None, "X", "1", "mg")]
    assert_same_rows(
        diff_catalogs(
            spark, old.location, new.location, None, old.columns, new.columns
        ),
        expected,
    )
    assert_same_rows(diff_archive(spark, [new, old]).drop("release_date"), expected)
    add_releases(spark, [new, old], str(tmp_path / "catalog_release"))
    assert_same_rows(diff_releases(spark, str(tmp_path)), expected)


@pytest.mark.together
def test_change_log_diffs_consecutive_files_including_empty_ones(spark, tmp_path):
    catalogs = write_archive(tmp_path, "01,a,,,,\n", "01,b,,,,\n", "", "01,a,,,,\n")
    changes_df = diff_archive(spark, catalogs, str(tmp_path / "log"))
    assert_same_rows(
        changes_df.selectExpr(
            "month(release_date)", "change_type", "old_value", "new_value"
        ),
        [
            (2, "recoded", "a", "b"),
            (3, "deprecated", "b", None),
            (4, "added", None, "a"),
        ],
    )
    assert len(read_csv_parts(tmp_path / "log")) == 3
    assert (
        diff_archive(spark, catalogs[:1]).isEmpty()
        and diff_archive(spark, []).isEmpty()
    )


@pytest.mark.together
def test_reports_all_invalid_archive_files_before_writing(spark, tmp_path):
    malformed, unmapped, valid = write_archive(
        tmp_path, "01,a,,,,\n", "", "01,a,Acme, Inc.,X,1,mg\n"
    )
    missing = ArchivedCatalog(str(tmp_path / "4.csv"), datetime.date(2026, 4, 1))
    pattern = "2.csv lacks column equivalence_code.*3.csv has a record with 7 fields.*Acme, Inc.*4.csv does not exist"
    with pytest.raises(InputError, match=pattern):
        diff_archive(
            spark,
            [malformed, unmapped._replace(columns=None), valid, missing],
            str(tmp_path / "log"),
        )
    with pytest.raises(InputError, match="both dated"):
        diff_archive(spark, [valid, valid], str(tmp_path / "log"))
    assert not (tmp_path / "log").exists()


@pytest.mark.together
def test_error_identifies_missing_catalog(spark, odd, tmp_path):
    with pytest.raises(InputError, match="new_catalog"):
        diff_catalogs(
            spark, f"{odd}/catalog_release.parquet", str(tmp_path / "new.csv")
        )


@pytest.mark.together
def test_diff_of_identical_catalogs_is_empty(spark):
    catalog_df = make_df(spark, RELEASES.ddl, odd_tables.RELEASES)
    assert releases.diff_catalogs(catalog_df, catalog_df).isEmpty()


@pytest.mark.together
def test_first_release_marks_all_rows_as_added(spark, tmp_path):
    folder = write_tables(tmp_path, catalog_release=[("01", "2025-01-01", "a")])
    assert_same_rows(
        diff_releases(spark, folder), [("01", "added", None, "a", None, None, None)]
    )


def test_cli_ingests_catalog_with_column_mapping(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "NDC,Short Code,Maker,Description,Strength,Measure\n01,a,Acme,X,1,mg\n"
    )
    args = [
        "add_release",
        "--catalog",
        str(tmp_path / "old.csv"),
        "--output",
        str(tmp_path / "releases"),
    ]
    column_args = ["--columns", "equivalence_code=Short Code", "supplier=Maker"]
    assert main([*args, "--release-date", "2026-01-01", *column_args]) == 0
    ingested_df = spark.read.parquet(str(tmp_path / "releases")).select(
        "ndc", releases.CODE, "supplier"
    )
    assert_same_rows(ingested_df, [("01", "a", "Acme")])
    assert (
        main([*args, "--release-date", "2026-02-01", "--columns", "code=Short Code"])
        == 1
    )


def test_archive_ingestion_validates_first_and_is_idempotent(spark, tmp_path, capsys):
    (tmp_path / "1.csv").write_text(
        "NDC,Class,Supplier,Description,Strength,Measure\r\n01,a,NA,X,1,g\r\n,z,,,,\r\n"
    )
    header = ",measure,strength,description,supplier,equivalence_code,ndc\n"
    (tmp_path / "2.csv").write_text(header + "0,g,1,X,,b,01\n" * 2)
    output = tmp_path / "catalog_release"
    args = [
        "add_releases",
        "--output",
        str(output),
        "--catalogs",
        str(tmp_path / "2.csv"),
        "2026-02-01",
    ]
    args += ["--catalogs", str(tmp_path / "1.csv"), "2026-01-01"]
    assert main(args) == 1 and not output.exists()
    assert "1.csv lacks column equivalence_code" in capsys.readouterr().err
    assert [main([*args, "equivalence_code=Class"]) for _ in range(2)] == [0, 0]
    assert_same_rows(
        spark.read.parquet(str(output)).select(releases.CODE, "supplier"),
        [("a", None), ("b", None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/_quarantine/*").select(releases.CODE), [("z",)]
    )
    assert_same_rows(
        diff_releases(spark, str(tmp_path)),
        [("01", "recoded", "a", "b", "X", "1", "g")],
    )


@pytest.mark.together
def test_master_upsert_applies_same_size_partial_releases_and_corrections(
    spark, tmp_path
):
    def upsert_row(ndc: str, code: str) -> list[tuple]:
        source = write_tables(
            tmp_path / "source", catalog_release=[(ndc, "2025-01-01", code)]
        )
        master_df = upsert_catalog_master(spark, source, str(tmp_path / "master"))
        return sorted(master_df.select("ndc", releases.CODE).collect())

    upsert_row("01", "a")
    assert upsert_row("02", "b") == [("01", "a"), ("02", "b")]
    assert upsert_row("02", "c") == [("01", "a"), ("02", "c")]
    assert upsert_row("02", "b") == [("01", "a"), ("02", "b")]


@pytest.mark.together
def test_ingested_releases_are_immutable_and_feed_batch_and_streaming_jobs(
    spark, tmp_path
):
    def ingest_release(month: int, code: str) -> None:
        catalog_path = tmp_path / "catalog.csv"
        catalog_path.write_text(
            f"ndc,equivalence_code,supplier,description,strength,measure\n01,{code},Acme,X,1,mg\n"
        )
        add_release(
            spark,
            str(catalog_path),
            datetime.date(2026, month, 1),
            str(tmp_path / "catalog_release"),
        )

    for month, code in [(1, "a"), (2, "b"), (2, "b")]:
        ingest_release(month, code)
    with pytest.raises(OutputError, match="another release is filed under 2026-02-01"):
        ingest_release(2, "c")
    assert_same_rows(
        diff_releases(spark, str(tmp_path)),
        [("01", "recoded", "a", "b", "X", "1", "mg")],
    )
    assert_same_rows(
        stream_recode_alerts(spark, str(tmp_path)),
        [("01", datetime.date(2026, 2, 1), "a", "b", 1)],
    )


@pytest.mark.together
def test_master_upsert_merges_late_data_and_skips_processed_batches(
    spark, odd, tmp_path
):
    initial_rows = [
        row
        for row in odd_tables.RELEASES[:-1]
        if row[1] in (odd_tables.R3, odd_tables.R4)
    ]
    master_path = str(tmp_path / "master")
    upsert_catalog_master(
        spark,
        write_tables(tmp_path / "early", catalog_release=initial_rows),
        master_path,
    )
    upsert_catalog_master(spark, odd, master_path)
    assert_matches_sql(
        upsert_catalog_master(spark, odd, master_path),
        build_statement("upsert_catalog_master"),
        odd,
    )
    merged_dates = [
        batch.split("_")[0]
        for batch in StoredTable(spark, master_path, releases.MASTER_SCHEMA).batches
    ]
    assert merged_dates == [
        odd_tables.R3,
        odd_tables.R4,
        odd_tables.R1,
        odd_tables.R2,
        odd_tables.R3,
    ]


@pytest.mark.parametrize("tables", ["generated", "odd"])
def test_growth_estimates_are_close_to_exact_counts(request, spark, tables):
    folder = request.getfixturevalue(tables)
    rows = read_rows(folder, "catalog_release")
    estimates = approx_catalog_growth(spark, folder).collect()
    assert sorted(row.release_date for row in estimates) == sorted(
        {row["release_date"] for row in rows}
    )
    for release_date, n_rows, *approx_counts in estimates:
        current = [row for row in rows if row["release_date"] == release_date]
        to_date = [row for row in rows if row["release_date"] <= release_date]
        exact_counts = [
            len({row[col] for row in group} - {None})
            for group in (current, to_date)
            for col in ("ndc", releases.CODE)
        ]
        assert n_rows == len(current)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
