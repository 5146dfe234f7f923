"""Tests for row-level functions, using worked examples and plain Python reference implementations."""

import csv
import io
import random
import struct
from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions import (
    codes,
    csv_text,
    descriptions,
    forms,
    ndc,
    numbers,
    packaging,
    text,
)
from dosekin.operators.strengths import strength_signature
from dosekin.sources.standard_rules import build_standard_rules
from tests.expected import short_code
from tests.tables import make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over string columns against ``(*inputs, expected)`` cases."""

    def assert_cases(build_expr: Callable[..., Column], cases: list[tuple]) -> None:
        input_cols = [f"input_{index}" for index in range(len(cases[0]) - 1)]
        df = make_df(spark, ", ".join(f"{name} string" for name in input_cols), cases)
        assert [
            tuple(row)
            for row in df.select(*input_cols, build_expr(*input_cols)).collect()
        ] == cases

    return assert_cases


def collect_signatures(spark, listings: list[tuple]) -> list[tuple]:
    listings_df = make_df(
        spark,
        "id bigint, substance string, strength string, unit string, packaging string",
        [(index, *listing) for index, listing in enumerate(listings)],
    )
    result_df = strength_signature(listings_df, build_standard_rules(spark)).select(
        "id", "strength_key", "unit_text"
    )
    return [row[1:] for row in sorted(result_df.collect())]


def format_plain_decimal(value: float) -> str:
    digits = format(Decimal(repr(value)), "f")
    return digits if "." in digits else f"{digits}.0"


def test_normalizes_ndc_formats(check):
    check(
        ndc.normalize_ndc,
        [
            ("1234-5678-90", "01234-5678-90"),
            ("12345-678-90", "12345-0678-90"),
            ("12345-6789-0", "12345-6789-00"),
            ("12345-6789-01", "12345-6789-01"),
            ("12345678901", "12345-6789-01"),
            ("012345678901", "12345-6789-01"),
            ("1234567890", "12345-6789-0"),
            ("12345-6789", "12345-67890"),
            ("123456789", None),
            (None, None),
        ],
    )


def test_ndc_validation_requires_full_ascii_match(check):
    check(
        lambda name: ndc.is_valid_ndc(F.col(name)),
        [
            ("12345-6789-01", True),
            ("12345-6789-01\n", False),
            ("12345-6789-0٣", False),
            (None, False),
        ],
    )


def test_parses_container_and_fill_from_innermost_packaging_level(check):
    check(
        packaging.innermost_fill,
        [
            ("2 BOX in 1 CASE / .5 mL in 1 SYRINGE (1-2-3)", ("SYRINGE", 0.5, "mL")),
            ("100 TABLET, COATED in 1 BOTTLE", ("TABLET, COATED", None, None)),
            ("about\n72h in 1 PATCH ", ("PATCH", 72.0, "h")),
            ("5 ML in 1 VIAL", ("ML", None, None)),
            ("5 mL IN 1 VIAL", (None, None, None)),
            (None, (None, None, None)),
        ],
    )


def test_unit_count_multiplies_nested_packaging_levels(check):
    huge_count = "9" * 30
    check(
        packaging.unit_count,
        [
            ("5 PATCH in 1 BOX / 72 h in 1 PATCH", 360),
            ("2 TRAY in 1 CASE / 5 VIAL in 1 BOX / 3 BOX in 1 TRAY", 2),
            (
                "2 BOX in 1 CASE / unreadable / 3 VIAL in 1 BOX (1-2-3) / 5 mL in 1 VIAL",
                6,
            ),
            ("2.5 VIAL in 1 BOX", 1),
            ("AS DIRECTED", 1),
            (f"{2**63 - 1} VIAL in 1 BOX", 2**63 - 1),
            (f"{2**62} BOX in 1 CASE / 2 VIAL in 1 BOX", None),
            (f"{huge_count} BOX in 1 CASE / 0 VIAL in 1 BOX", 0),
            (None, None),
        ],
    )


def test_converts_strengths_to_amounts_per_container(spark):
    cases = {
        ("HYDROCORTISONE", "10", "mg/g", "28.35 g in 1 TUBE"): ("300.0", "mg/"),
        ("POTASSIUM CHLORIDE", "2", "meq/mL", "10 mL in 1 VIAL"): ("1500.0", "mg/"),
        ("ACETIC ACID", "20.65", "mg/mL", "1 BOTTLE in 1 BOX"): ("20", "mg/mL"),
        ("ACETIC ACID; UREA", "20.65", "mg/mL", "1 BOTTLE in 1 BOX"): (
            "20.65",
            "mg/mL",
        ),
        ("X", "9", "mg/mL", "1 L in 1 BAG"): ("9.0", "mg/mL"),
        ("X", "2", "ug/1", "1 TABLET in 1 BOX"): ("0.0", "mg/"),
        ("X", "1; 2", "mg/1", ""): ("1.0", "mg/"),
        ("X", "2.675;.125;.9;90;99;1e7", ";".join(["mg/1"] * 6), ""): (
            "2.67; 0.12; 1.0; 90.0; 100.0; 10000000.0",
            "; ".join(["mg/"] * 6),
        ),
        ("X", "1; .000019", "mg/1; g", ""): ("1.0; 0.000019", "mg/;  g"),
        ("X", "1; NaN", "mg/1; mg/1", ""): (None, None),
        ("X", "1e308", "g/1", ""): (None, None),
        ("X", "1", "mg/0mL", ""): (None, None),
        ("X", "1", "mg/1", None): (None, None),
    }
    assert collect_signatures(spark, list(cases)) == list(cases.values())


def test_amount_rounding_matches_exact_decimal_arithmetic(spark):
    def compute_expected_key(value: float) -> str:
        rounded = Decimal(repr(round(value, 2))).normalize()
        _, digits, exponent = rounded.as_tuple()
        should_round_up = digits[-1] == 9 and (len(digits) > 1 or rounded < 1)
        return format_plain_decimal(
            float(rounded + Decimal(10) ** exponent if should_round_up else rounded)
        )

    rng = random.Random(1)
    values = [
        float(f"{rng.randrange(100_000)}e{rng.choice([-4, -3, -3, -2, 0, 6, 12, 20])}")
        for _ in range(20_000)
    ]
    signatures = collect_signatures(
        spark, [("X", repr(value), "mg/1", "") for value in values]
    )
    assert [key for key, _ in signatures] == [
        compute_expected_key(value) for value in values
    ]


def test_formats_doubles_as_shortest_plain_decimal(spark):
    rng = random.Random(2)
    values = [0.0, 2e23, 1e23, 2.0**53, -2e23, 0.002, 2.82879384806159e17]
    values += [
        struct.unpack("d", struct.pack("Q", rng.randrange(0x7FF << 52)))[0]
        for _ in range(3000)
    ]
    formatted_df = make_df(spark, "value double", zip(values)).select(
        numbers.format_decimal(F.col("value"))
    )
    for value, (actual,) in zip(values, formatted_df.collect()):
        assert float(actual) == value
        assert len(actual.strip("-0.")) == len(
            format_plain_decimal(value).strip("-0.")
        ), value


def test_classifies_forms_and_routes(check):
    check(
        forms.form_class,
        [
            ("SOLUTION", "INTRADERMAL; SUBCUTANEOUS", "VIAL", "SOLUTION"),
            ("INJECTABLE", "OPHTHALMIC", None, "OPHTHALMIC"),
            ("KIT", None, "INJECTION", "INJECTABLE"),
            (None, "RESPIRATORY (INHALATION)", None, "INHALANT"),
            (None, None, None, None),
        ],
    )
    check(
        forms.resolve_route,
        [
            ("TABLET", "Oral Product", "ORAL"),
            (None, "Pill", "PILL"),
            ("PASTE", "Topical Product", "PASTE"),
            ("TABLET", None, "TABLET"),
        ],
    )


def test_standardizes_descriptions(check):
    check(
        descriptions.standardize_description,
        [
            ("24 HR zolamine 500 MG Oral Tablet", "Zolamine 500 mg 24 HR Oral Tablet"),
            (
                "0.5 ML éther hydrochloride 2.0 MCG/ML\nVial",
                "Éther HCl 2 mcg/ML 0.5 mL\nVial",
            ),
            ("alpha 1 MEQ/ML / beta 2 MG", "Alpha 1 mEq/mL; Beta 2 MG"),
            ("x MG MG MG;", "X mg mg mg;"),
            ("a; ; b", "A; ; B"),
            ("", ""),
            (None, None),
        ],
    )


def test_title_case_and_trim_match_python(check):
    samples = [
        "o'duo-2go",
        "ÉTHER à la CARTE",
        "a1b  c",
        "",
        "\N{NO-BREAK SPACE}\t x y\N{EM SPACE}\n",
    ]
    check(text.title_case, [(sample, sample.title()) for sample in samples])
    check(text.trim_unicode, [(sample, sample.strip()) for sample in samples])


def test_maps_schedules_by_exact_match(check):
    check(
        descriptions.published_schedule,
        [("CII", "2"), ("CIII", "3"), ("CVI", "6"), ("CI", "CI"), (None, None)],
    )


def test_equivalence_codes_are_unpadded_base32_digests(check):
    cases = [
        ("abc", "90spcr0"),
        ("nanKIT1.0", "nsccf7f"),
        ("k13", "6b3jt0y"),
        ("k701", "r9dvam"),
        (None, None),
    ]
    check(
        codes.equivalence_code,
        cases + [(f"é{number}", short_code(f"é{number}")) for number in range(2000)],
    )


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = random.Random(3)
    files = [
        "".join(
            rng.choices(['"', '"', ",", "a", " ", "\n", "\r\n"], k=rng.randrange(25))
        )
        for _ in range(3000)
    ]
    files.append('"' + 'long ""field"", ' * 20_000 + '"' + ",x" * 20_000)
    records = csv_text.records(F.col("file"))
    parsed_df = make_df(spark, "file string", zip(files)).select(
        F.transform(records, csv_text.fields),
        F.get(records, 2),
        csv_text.get_nth_record(F.col("file"), 3),
    )
    csv.field_size_limit(1_000_000)
    for content, (actual, third_record, nth_record) in zip(files, parsed_df.collect()):
        assert actual == [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ], content
        assert nth_record == (third_record or "")
