"""End-to-end tests for the catalog build. All drugs and companies are synthetic."""

import csv
import random

import pytest

from dosekin.errors import InputError
from dosekin.plans.catalog.jobs import assign_codes, build_catalog, rebuild_and_diff
from dosekin.plans.review.jobs import explain_recodes
from dosekin.plans.statements import build_statement
from tests.expected import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_csv_parts,
)
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import TABLES, make_product, write_tables

PRODUCT_FILE = [
    "PRODUCTNDC PROPRIETARYNAME NONPROPRIETARYNAME DOSAGEFORMNAME ROUTENAME SUBSTANCENAME ACTIVE_NUMERATOR_STRENGTH "
    "ACTIVE_INGRED_UNIT DEASCHEDULE LABELERNAME APPLICATIONNUMBER".split(),
    *(
        [
            code,
            brand,
            "examplamine hydrochloride",
            form,
            route,
            "EXAMPLAMINE HYDROCHLORIDE",
            *rest,
            "Acme",
            "NDA1",
        ]
        for code, brand, form, route, *rest in [
            (
                "1111-0001",
                "Examplex",
                "INJECTION, SOLUTION",
                "INTRAVENOUS",
                "50",
                "mg/mL",
                "CII",
            ),
            (
                "22222-002",
                "EXAMPLEX",
                "INJECTION, SOLUTION",
                "INTRAMUSCULAR; INTRAVENOUS",
                ".5",
                "g/10mL",
                "CII",
            ),
            (
                "33333-0003",
                "Otherbrand",
                "INJECTION",
                "INTRAVENOUS",
                "49.9",
                "mg/mL",
                "",
            ),
            (
                "1111-0001",
                "Second listing",
                "INJECTION",
                "INTRAVENOUS",
                "1",
                "mg/mL",
                "",
            ),
        ]
    ),
    [
        "44444-004",
        "Duotab",
        "betazol and alphamine",
        "TABLET",
        "ORAL",
        "ALPHAMINE; BETAZOL",
        "325; 500",
    ]
    + ["mg/1; ug/1", "CIV", "Bolt", "N/A"],
]

PACKAGE_FILE = [
    ["PRODUCTNDC", "NDCPACKAGECODE", "PACKAGEDESCRIPTION"],
    [
        "1111-0001",
        "1111-0001-01",
        "25 VIAL in 1 CARTON (1111-0001-01) / 10 mL in 1 VIAL",
    ],
    ["1111-0001", "1111-0001-02", "10 mL in 1 SYRINGE, PLASTIC (1111-0001-02)"],
    ["22222-002", "22222-002-01", "10 mL in 1 VIAL, SINGLE-DOSE (22222-002-01)"],
    ["33333-0003", "33333-0003-1", "10 mL in 1 VIAL (33333-0003-1)"],
    [
        "44444-004",
        "44444-004-30",
        "3 BLISTER PACK in 1 CARTON (44444-004-30) / 10 TABLET in 1 BLISTER PACK",
    ],
    ["99999-999", "99999-999-01", "1 KIT in 1 BOX"],
    ["1111-0001", "01111-0001-01", "1 mL in 1 AMPULE"],
]

RXNORM_FILES = {
    "RXNSAT.RRF": [
        "1000555||||||||NDC|RXNORM|01111000101|N||",
        "1000010||||||||NDC|RXNORM|01111000101|N||",
        "1000010||||||||NDC|OTHER|001111000102|N||",
        "1000009||||||||NDC|RXNORM|22222000201|N||",
        "7777777||||||||NOT_NDC|RXNORM|33333000301|N||",
    ],
    "RXNREL.RRF": [
        "1000010||CUI|RO|500||CUI|dose_form_of|1||RXNORM||||||",
        "1000010||CUI|RO|400||CUI|dose_form_of|2||RXNORM||||||",
        "1000009||CUI|RO|500||CUI|dose_form_of|3||RXNORM||||||",
        "500||CUI|RB|600||CUI|inverse_isa|4||RXNORM||||||",
        "1000010||CUI|RN|1000020||CUI|tradename_of|5||RXNORM||||||",
        "1000009||CUI|RN|1000020||CUI|tradename_of|6||OTHER||||||",
    ],
    "RXNCONSO.RRF": [
        "500|ENG||||||1||||RXNORM|DF|500|Injection||N||",
        "600|ENG||||||2||||RXNORM|DFG|600|Injectable Product||N||",
        "1000020|ENG||||||3||||RXNORM|SBD||10 ML examplamine hydrochloride 50 MG/ML Injection [Examplex]||N||",
        "1000009|ENG||||||4||||RXNORM|SCD||examplamine hydrochloride 50 MG/ML Injection||N||",
    ],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Build a catalog from raw source files, overwriting stale output from an interrupted run."""
    input_dir = tmp_path_factory.mktemp("downloads")
    output_dir = tmp_path_factory.mktemp("catalog")
    for name, rows in {
        "package.csv": PACKAGE_FILE,
        "product.csv": PRODUCT_FILE,
    }.items():
        with open(input_dir / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows(rows)
    for name, lines in RXNORM_FILES.items():
        (input_dir / name).write_text("\n".join(lines))
    (output_dir / "part-99999-stale.csv").write_text("ndc\nstale\n")
    source = {
        "drug_package": input_dir / "package.csv",
        "drug_product": input_dir / "product.csv",
        "substance_rule": "standard",
        "*": input_dir,
    }
    return build_catalog(spark, source, str(output_dir), debug=True), output_dir


def test_interchangeable_packages_share_a_code(published):
    catalog_df, _ = published
    assert_same_rows(
        catalog_df.select(
            "ndc", "rxcui", "equivalence_key", "equivalence_code", "package_count"
        ),
        [
            ("01111-0001-01", 1000010, "100001INJECTABLE500.0", "5j4qywz", 25),
            ("01111-0001-02", 1000010, "100001INJECTABLE500.0SYRINGE", "5tzkwy9", 1),
            ("22222-0002-01", 1000009, "100001INJECTABLE500.0", "5j4qywz", 1),
            ("33333-0003-01", None, "100001INJECTABLE500.0", "5j4qywz", 1),
            (
                "44444-0004-30",
                None,
                "ALPHAMINE; BETAZOLTABLET325.0; 0.5",
                "xem8c66",
                30,
            ),
        ],
    )


def test_package_descriptions_use_standard_format(published):
    catalog_df, _ = published
    assert_same_rows(
        catalog_df.select(
            "description",
            "dosage_form",
            "dosage_route",
            "strength",
            "measure",
            "dea_schedule",
        ),
        [
            (
                "Examplamine HCl 50 mg/mL 10 mL Vial [Examplex]",
                "Vial",
                "INJECTABLE",
                "500",
                "mg",
                "2",
            ),
            (
                "Examplamine HCl 50 mg/mL 10 mL Syringe [Examplex]",
                "Syringe",
                "INJECTABLE",
                "500",
                "mg",
                "2",
            ),
            ("Examplamine HCl 50 mg/mL Vial", "Vial", "INJECTABLE", "500", "mg", "2"),
            (
                "Examplamine HCl 500 mg Vial [Otherbrand]",
                "Vial",
                "INJECTABLE",
                "500",
                "mg",
                None,
            ),
            (
                "Alphamine 325 mg; Betazol 0.5 mg Tablet [Duotab]",
                "Tablet",
                "TABLET",
                "325; 0.5",
                "mg; mg",
                "4",
            ),
        ],
    )


def test_output_overwrites_stale_files_and_is_sorted(published):
    catalog_df, output_dir = published
    sorted_rows = sorted(
        catalog_df.collect(),
        key=lambda row: (row.dosage_route, row.equivalence_code, row.ndc),
    )
    expected = [
        {
            name: "" if value is None else str(value)
            for name, value in row.asDict().items()
        }
        for row in sorted_rows
    ]
    assert read_csv_parts(output_dir) == expected
    assert catalog_df.columns[2:4] == ["equivalence_key", "equivalence_code"]


@pytest.mark.together
def test_reports_all_missing_inputs_before_writing(spark, odd, tmp_path):
    (tmp_path / "packages.csv").write_text("PRODUCTNDC,PACKAGEDESCRIPTION\n")
    source = {
        "drug_package": tmp_path / "packages.csv",
        "ndc_map": tmp_path / "nowhere",
        "*": odd,
    }
    with pytest.raises(
        InputError, match="drug_package.*ndcpackagecode.*ndc_map.*nowhere"
    ):
        build_catalog(spark, source, str(tmp_path / "catalog"))
    assert not (tmp_path / "catalog").exists()


def test_codes_ignore_row_order_duplicate_mappings_and_suppliers(
    spark, odd, tmp_path, as_if_large
):
    labeler_index = list(TABLES["drug_product"].columns).index("labelername")
    modified_tables = {
        **EDGE_CASE_TABLES,
        "drug_product": [
            (*row[:labeler_index], "Someone else", *row[labeler_index + 1 :])
            for row in EDGE_CASE_TABLES["drug_product"]
        ],
        "ndc_map": EDGE_CASE_TABLES["ndc_map"] + EDGE_CASE_TABLES["ndc_map"][:1] * 9,
    }
    shuffled = {
        name: random.Random(4).sample(rows, len(rows))
        for name, rows in modified_tables.items()
    }
    assert_matches_sql(
        assign_codes(spark, write_tables(tmp_path, **shuffled)),
        build_statement("assign_codes"),
        odd,
    )


@pytest.mark.parametrize("tables", ["generated", "odd"])
def test_rebuild_and_diff_matches_diff_of_two_full_builds(
    request, spark, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    build_sql = build_statement("build_catalog")
    with connect_duckdb(input_dir) as conn:
        conn.sql(
            f"CREATE TABLE built AS SELECT *, DATE '2000-02-01' AS release_date FROM ({build_sql})"
        )
        conn.sql(
            """CREATE TABLE earlier AS FROM drug_package
               WHERE listed_at IS NULL OR listed_at < (SELECT date_trunc('month', max(listed_at)) FROM drug_package)"""
        )
        conn.sql("CREATE OR REPLACE VIEW drug_package AS FROM earlier")
        conn.sql(f"INSERT INTO built SELECT *, DATE '2000-01-01' FROM ({build_sql})")
        conn.sql("CREATE OR REPLACE VIEW catalog_release AS FROM built")
        expected = conn.sql(build_statement("diff_releases")).fetchall()
        [(n_published,)] = conn.sql("SELECT count(*) FROM built").fetchall()

    assert_same_rows(rebuild_and_diff(spark, input_dir, str(tmp_path)), expected)
    assert len(read_csv_parts(tmp_path / "changes")) == len(expected) > 0
    assert (
        len(read_csv_parts(tmp_path / "old") + read_csv_parts(tmp_path / "new"))
        == n_published
    )


@pytest.mark.together
def test_explain_recodes_identifies_each_cause(spark, tmp_path):
    def make_package(
        row_id: int,
        ndc_suffix: int,
        listed_at: str | None,
        packaging: str | None = "1 mL in 1 VIAL",
    ) -> tuple:
        return (
            row_id,
            "11111-001",
            f"11111-0001-0{ndc_suffix}",
            packaging,
            None,
            None,
            None,
            listed_at,
        )

    january = "2025-01-31 23:59:59"
    february = "2025-02-01 00:00:00"
    packages = [
        make_package(1, 1, january),
        make_package(2, 2, None),
        make_package(3, 3, february, "3 mL in 1 VIAL"),
        make_package(4, 3, january, "2 mL in 1 VIAL"),
        make_package(5, 4, february),
        make_package(6, 5, january, "4 mL in 1 VIAL"),
        make_package(7, 6, january, None),
    ]
    ndc_map = [("11111-0001-01", 100), ("11111-0001-01", 200), ("11111-0001-04", 200)]
    input_dir = write_tables(
        tmp_path,
        drug_package=packages,
        drug_product=[make_product(1, "11111-001")],
        ndc_map=ndc_map,
    )
    assert_same_rows(
        explain_recodes(spark, input_dir),
        [
            ("11111-0001-01", "vote", 100, 200, "10INJECTABLE5.0", "20INJECTABLE5.0"),
            (
                "11111-0001-02",
                "consensus",
                100,
                200,
                "10INJECTABLE5.0",
                "20INJECTABLE5.0",
            ),
            (
                "11111-0001-03",
                "relisted",
                None,
                None,
                "ZOLAMINEINJECTABLE10.0",
                "ZOLAMINEINJECTABLE15.0",
            ),
        ],
    )
