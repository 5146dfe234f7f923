"""Tests for purchases, orders and deliveries against hand-computed results and reference SQL."""

import math
import random
from datetime import date, timedelta

import pytest

from dosekin.plans.statements import build_statement
from dosekin.plans.supply.jobs import check_deliveries, fill_orders, purchase_spend
from tests.expected import assert_matches_sql, assert_same_rows
from tests.tables import make_directory_tables, make_product, write_tables

A, B, C, D, E, F = (f"11111-0001-0{number}" for number in range(1, 7))


def make_package(
    row_id: int,
    ndc: str,
    count: int,
    start: str | date | None,
    end: str | date | None,
    sample="N",
) -> tuple:
    return (
        row_id,
        ndc[:10],
        ndc,
        f"{count} VIAL in 1 BOX / 10 mL in 1 VIAL",
        start,
        end,
        sample,
    )


@pytest.mark.together
def test_compares_spend_to_cheapest_package_and_quarantines_invalid_lines(
    spark, tmp_path
):
    catalog = [
        (A, "x", 10),
        (B, "x", 2),
        ("11111-001-01", "y", 1),
        (C, None, 1),
        (D, "x", 0),
    ]
    accepted = [
        (A, "2024-12-31", 1, 50),
        ("11111000101", "2024-01-01", 3, 70),
        (B, "2024-06-01", 5, 20),
    ]
    accepted += [
        (A, "2025-01-01", 1, 10),
        (A, "2025-01-01", 1, 10),
        ("11111-001-01", "2024-01-01", 2, 9),
    ]
    rejected = {
        "bad_line": [
            (A, None, 1, 1),
            (A, "2024-01-01", 0, 1),
            (A, "2024-01-01", 1, math.nan),
        ],
        "unknown_ndc": [(E, "2024-01-01", 1, 1), (None, "2024-01-01", 1, 1)],
        "no_code": [(C, "2024-01-01", 1, 1)],
        "no_package_count": [(D, "2024-01-01", 1, 1)],
    }
    source = write_tables(
        tmp_path / "in", catalog=catalog, purchases=sum(rejected.values(), accepted)
    )
    assert_same_rows(
        purchase_spend(
            spark,
            f"{source}/purchases.parquet",
            f"{source}/catalog.parquet",
            str(tmp_path / "out"),
        ),
        [
            ("x", 2024, 3, 2, 140.0, 50.0, B, 100.0),
            ("x", 2025, 2, 1, 20.0, 20.0, A, 20.0),
            ("y", 2024, 1, 1, 9.0, 2.0, "11111-001-01", 9.0),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "out/lines")).count() == len(accepted)
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "ndc", "reason"
    )
    assert_same_rows(
        quarantine_df,
        [(line[0], reason) for reason, lines in rejected.items() for line in lines],
    )


@pytest.mark.together
def test_fills_orders_with_marketed_package_of_nearest_count(spark, tmp_path):
    packages = [
        make_package(1, A, 10, "2024-01-01", "2024-01-31"),
        make_package(2, "11111-001-01", 10, "2024-09-01", None),
        make_package(3, B, 14, "2024-02-01", "2024-02-29"),
        make_package(4, C, 6, "2024-02-01", "2024-03-31"),
        make_package(5, D, 10, "2024-01-01", None, sample="Y"),
        make_package(6, E, 0, "2024-04-01", "2024-04-30"),
    ]
    cases = [
        (("2024-01-31", A, 2.5), ("as_ordered", A, 2.5)),
        (("2024-02-01", A, 3.0), ("substituted", B, 3.0)),
        (("2024-02-01", A, 3.0), ("substituted", B, 3.0)),
        (("2024-03-01", "11111000101", 3.0), ("substituted", C, 5.0)),
        (("2024-03-31", D, 3e300), ("substituted", C, 5e300)),
        (("2024-04-01", A, 1.0), ("unfilled", None, None)),
        (("2024-09-01", A, 1.0), ("as_ordered", A, 1.0)),
        (("2024-09-01", E, 1.0), ("unfilled", None, None)),
        (("2024-09-01", F, 1.0), ("unfilled", None, None)),
    ]
    rejected = [
        ("no_ndc", "2024-01-01", None, 1.0),
        ("no_date", None, A, 1.0),
        ("bad_quantity", "2024-01-01", A, 0.0),
    ]
    orders = [(f"PO-{n}", *order) for n, (order, _) in enumerate(cases)] + rejected
    tables = {
        "drug_package": packages,
        "drug_product": [make_product(1, A[:10])],
        "package_orders": orders,
    }
    source = write_tables(tmp_path / "in", **tables)
    lines_df = fill_orders(
        spark, f"{source}/package_orders.parquet", source, str(tmp_path / "out")
    )
    outcomes_df = lines_df.select(
        "order_id", "outcome", "supplied_ndc", "supplied_packages"
    )
    assert_same_rows(
        outcomes_df, [(f"PO-{n}", *outcome) for n, (_, outcome) in enumerate(cases)]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "order_id", "reason"
    )
    assert_same_rows(quarantine_df, [(line[0], line[0]) for line in rejected])


def test_daily_orders_match_reference_sql(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(150)]
    ndcs = [f"11111-0001-{number:02d}" for number in range(30)]
    start_dates = [rng.choice(days) for _ in range(45)]
    packages = [
        make_package(
            row_id,
            rng.choice(ndcs),
            rng.randint(1, 9),
            start,
            start + timedelta(rng.randint(-1, 12)),
        )
        for row_id, start in enumerate(start_dates)
    ]
    orders = [("", day, ndc, 7.0) for day in days[20:117] for ndc in ndcs]
    source = write_tables(
        tmp_path,
        drug_package=packages,
        drug_product=[make_product(1, A[:10])],
        package_orders=orders,
    )
    lines_df = fill_orders(spark, f"{source}/package_orders.parquet", source)
    assert_matches_sql(lines_df, build_statement("filled_orders"), source)


@pytest.mark.together
def test_classifies_deliveries_by_equivalence_key_components(spark, tmp_path):
    vial = "10 mL in 1 VIAL"
    ndcs = [f"11111-000{number}-00" for number in range(5)]
    tables = make_directory_tables(
        ({}, vial, 1),
        ({"supplier": "Best", "strength": "50", "unit": "mg/10mL"}, vial, 1),
        ({"strength": "6", "brand": "Apart"}, "10 mL in 1 SYRINGE", 1),
        ({"substance": "KETRAL", "form": "SOLUTION", "route": "OPHTHALMIC"}, vial, 1),
        ({"strength": "some"}, vial, 1),
    )
    cases = [
        (ndcs[0], ndcs[0], 1, "same", []),
        (ndcs[0], ndcs[1], 2, "interchangeable", []),
        (ndcs[0], ndcs[2], 1, "different", ["strength", "container", "brand"]),
        (ndcs[2], ndcs[0], 1, "different", ["strength", "container", "brand"]),
        (ndcs[3], ndcs[1], 1, "different", ["drug", "route"]),
        (ndcs[4], ndcs[0], 1, "unknown", []),
        (ndcs[0], "unlisted", 1, "unknown", []),
        ("unlisted", "unlisted", 1, "same", []),
        (None, None, 1, "unknown", []),
    ]
    ndc_format_cases = [
        ("11111000000", ndcs[0], 1, "same", []),
        ("11111-001-00", ndcs[0], 1, "interchangeable", []),
    ]
    pairs = [row[:2] for row in cases + ndc_format_cases for _ in range(row[2])]
    source = write_tables(
        tmp_path, **tables, substance_rule=[(1, "brand", "apart")], substitutions=pairs
    )
    checked_df = check_deliveries(spark, f"{source}/substitutions.parquet", source)
    assert_same_rows(checked_df, cases + ndc_format_cases)
    format_filter = "coalesce(ordered_ndc, '') NOT IN ('11111000000', '11111-001-00')"
    assert_matches_sql(
        checked_df.filter(format_filter),
        f"{build_statement('checked_pairs')} WHERE {format_filter}",
        source,
    )


@pytest.mark.together
def test_empty_orders_and_deliveries_return_empty_results(spark, empty):
    assert fill_orders(spark, f"{empty}/package_orders.parquet", empty).isEmpty()
    assert check_deliveries(spark, f"{empty}/substitutions.parquet", empty).isEmpty()
