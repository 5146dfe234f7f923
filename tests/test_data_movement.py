"""Tests for how often jobs materialize and shuffle rows. All drugs, companies and orders are synthetic."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from dosekin.operators import catalog, directory, purchases, substitutions
from dosekin.plans.catalog.jobs import rebuild_and_diff
from dosekin.plans.review.jobs import explain_recodes
from dosekin.plans.supply.jobs import purchase_spend
from dosekin.plans.terminology.jobs import apply_link_repairs
from dosekin.sources import schemas
from tests.expected import assert_same_rows
from tests.tables import make_df, make_product, write_tables

CODES = [f"11111-0001-{number:02d}" for number in range(20)]


@pytest.fixture
def count_stored(monkeypatch):
    """Return a function that counts the rows written so far to Parquet tables containing the given columns."""
    written_tables: list[pa.Table] = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer: DataFrameWriter, path: str, *args, **options) -> None:
        original_write(writer, path, *args, **options)
        written_tables.append(pq.read_table(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return lambda *columns: sum(
        len(table)
        for table in written_tables
        if set(columns) <= set(table.column_names)
    )


@pytest.fixture
def source(tmp_path) -> str:
    """Write inputs for one product. Only its last package is listed in the latest month or mapped to an RxCUI."""
    listed_at = ["2025-01-01 00:00:00"] * (len(CODES) - 1) + ["2025-02-01 00:00:00"]
    packages = [
        (n, ndc[:10], ndc, "1 mL in 1 VIAL", None, None, None, listed_at[n])
        for n, ndc in enumerate(CODES)
    ]
    tables = {
        "drug_package": packages,
        "drug_product": [make_product(1, CODES[0][:10], supplier="Acme\nLabs")],
        "ndc_map": [(CODES[-1], 100)],
        "concept_relation": [(1, 100, 200, "reformulation_of", "RXNORM")],
    }
    return write_tables(tmp_path / "in", **tables)


def test_rebuild_and_diff_materializes_listings_once_for_both_catalogs(
    spark, source, count_stored
):
    changes_df = (
        rebuild_and_diff(spark, source)
        .filter("change_type != 'redescribed'")
        .select("ndc", "change_type")
    )
    assert_same_rows(
        changes_df, [(ndc, "recoded") for ndc in CODES[:-1]] + [(CODES[-1], "added")]
    )
    assert count_stored("ndc", "strength_key") == len(CODES)


def test_fill_orders_looks_up_offers_only_on_dates_they_can_change(spark, monkeypatch):
    lookup_counts = []
    original_lookup = substitutions._nearest_offers

    def spy_nearest_offers(lookups_df: DataFrame, *args) -> DataFrame:
        lookup_counts.append(lookups_df.count())
        return original_lookup(lookups_df, *args)

    monkeypatch.setattr(substitutions, "_nearest_offers", spy_nearest_offers)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(100)]
    ordered_ndc, temporary_ndc, ongoing_ndc, lower_ranked_ndc = CODES[:4]
    date_ranges = {
        temporary_ndc: (days[30], days[59]),
        ongoing_ndc: (days[0], None),
        lower_ranked_ndc: (days[10], days[80]),
    }
    packages_df = make_df(
        spark,
        schemas.PACKAGES.ddl,
        [(1, None, ndc, None, *date_range) for ndc, date_range in date_ranges.items()],
    )
    listings_df = make_df(
        spark,
        "ndc string, equivalence_key string, package_count bigint",
        [(ndc, "x", 1) for ndc in CODES],
    )
    orders_df = make_df(
        spark, schemas.ORDERS.ddl, [(None, day, ordered_ndc, 1.0) for day in days]
    )
    filled_df = substitutions.fill_orders(orders_df, listings_df, packages_df).select(
        "order_date", "supplied_ndc"
    )
    assert_same_rows(
        filled_df,
        [
            (day, temporary_ndc if 30 <= n < 60 else ongoing_ndc)
            for n, day in enumerate(days)
        ],
    )
    assert lookup_counts == [3]


def test_link_repairs_materialize_listings_once_per_ndc_map(
    spark, source, count_stored
):
    affected_df = apply_link_repairs(spark, source).select(
        "ndc", "old_rxcuis", "new_rxcuis", "recoded"
    )
    assert_same_rows(
        affected_df,
        [(ndc, [], [], True) for ndc in CODES[:-1]] + [(CODES[-1], [100], [200], True)],
    )
    assert count_stored("ndc", "strength_key") == 2 * len(CODES)


def test_check_pairs_carries_key_components_but_compares_full_keys(spark, capsys):
    ddl = ", ".join(
        f"{name} string" for name in ("ndc", "equivalence_key", *catalog.KEY_COLUMNS)
    )
    listings_df = make_df(
        spark,
        ddl,
        [
            (CODES[0], "ABC1.0", "AB", "C", "1.0"),
            (CODES[1], "ABC1.0", "A", "BC", "1.0"),
        ],
    )
    expected = [
        (*CODES[:2], "interchangeable"),
        (CODES[2], CODES[2], "same"),
        (None, None, "unknown"),
    ]
    checked_df = substitutions.check_pairs(
        make_df(spark, schemas.SUBSTITUTIONS.ddl, expected), listings_df
    )
    checked_df.explain("formatted")
    assert "equivalence_key" not in capsys.readouterr().out
    assert_same_rows(
        checked_df.select("ordered_ndc", "received_ndc", "verdict"), expected
    )


def test_enrich_purchases_joins_catalog_once_regardless_of_ndc_format(spark, capsys):
    catalog_df = make_df(
        spark,
        schemas.COUNTED_CATALOG.ddl,
        [(CODES[1], "x", 1), ("11111-001-01", "y", 1), ("cut", "z", 1)],
    )
    code_by_ndc = {
        CODES[1]: "x",
        "11111000101": "x",
        "11111-001-01": "y",
        "cut": "z",
        CODES[2]: None,
        None: None,
    }
    enriched_df = purchases.enrich_purchases(
        make_df(spark, schemas.PURCHASES.ddl, [(ndc,) for ndc in code_by_ndc]),
        catalog_df,
    )
    enriched_df.explain()
    assert capsys.readouterr().out.count("partial_max(") == 1
    assert_same_rows(
        enriched_df.select("ndc", "equivalence_code"), list(code_by_ndc.items())
    )


def test_explain_recodes_materializes_listings_once_for_both_months(
    spark, source, count_stored
):
    recodes_df = explain_recodes(spark, source).select(
        "ndc", "cause", "old_rxcui", "new_rxcui"
    )
    assert_same_rows(recodes_df, [(ndc, "consensus", None, 100) for ndc in CODES[:-1]])
    assert count_stored("ndc", "strength_key") == len(CODES)


def test_null_rxcui_join_keys_do_not_skew_partitions(spark, as_if_large):
    listings_df = spark.range(800, numPartitions=8).selectExpr(
        "if(id % 2 = 0, id, NULL) AS rxcui",
        "'VIAL' AS container",
        "'INJECTABLE' AS form_class",
    )
    dose_forms_df = spark.range(800).selectExpr(
        "id AS rxcui", "string(id) AS dose_form", "string(id) AS dose_form_group"
    )
    counts_df = (
        catalog.resolve_forms(listings_df, dose_forms_df)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) < 200


@pytest.mark.parametrize("few_keys", [0, 100])
def test_each_purchase_is_written_once_as_accepted_or_quarantined(
    spark, tmp_path, monkeypatch, count_stored, few_keys
):
    monkeypatch.setattr(purchases, "FEW_KEYS", few_keys, raising=False)
    catalog_rows = [
        (CODES[1], "x", 2),
        (CODES[1], None, 9),
        (CODES[2], None, 1),
        (CODES[3], "y", 0),
        ("cut", "z", 1),
    ]
    reject_reasons = {
        CODES[2]: "no_code",
        CODES[3]: "no_package_count",
        CODES[4]: "unknown_ndc",
        None: "unknown_ndc",
    }
    valid_rows = [(ndc, 1.0) for ndc in (CODES[1], CODES[1], "11111000101", "cut")]
    rejected_rows = [(ndc, 1.0, reason) for ndc, reason in reject_reasons.items()] * 2
    rejected_rows += [(CODES[1], None, "bad_line"), (CODES[4], -1.0, "bad_line")]
    purchase_rows = [
        (ndc, date(2025, 1, 1), packages, 5.0)
        for ndc, packages, *_ in valid_rows + rejected_rows
    ]
    make_df(spark, schemas.PURCHASES.ddl, purchase_rows).write.orc(
        history_path := str(tmp_path / "history")
    )
    make_df(spark, schemas.COUNTED_CATALOG.ddl, catalog_rows).write.orc(
        catalog_path := str(tmp_path / "catalog")
    )

    spend_df = purchase_spend(
        spark, history_path, catalog_path, output_dir := str(tmp_path / "out")
    )
    assert_same_rows(
        spend_df.select("equivalence_code", "n_lines", "units"),
        [("x", 3, 6.0), ("z", 1, 1.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select(
            "ndc", "packages", "reason"
        ),
        rejected_rows,
    )
    assert count_stored("purchase_date", "reason") == len(rejected_rows)
    assert count_stored("purchase_date") == len(purchase_rows)


def test_handling_missing_and_duplicate_products_separately_yields_same_listings(
    spark, monkeypatch
):
    package_keys = [
        ("gone", 0),
        ("single", 0),
        ("twice", 0),
        ("twice", 1),
        (None, 2),
        ("copied", 3),
        ("gone", 4),
    ]
    packages_df = make_df(
        spark,
        schemas.PACKAGES.ddl,
        [(row_id, code, CODES[n]) for row_id, (code, n) in enumerate(package_keys)],
    )
    product_keys = [
        (1, "single"),
        (3, "twice"),
        (2, "twice"),
        (4, None),
        (5, "copied"),
        (5, "copied"),
    ]
    products_df = make_df(
        spark, schemas.PRODUCTS.ddl, [make_product(*key) for key in product_keys]
    )
    exceptions = directory.product_exceptions(packages_df, products_df)
    assert_same_rows(exceptions, [("gone", 0), ("twice", 2), ("copied", 2)])
    expected = [(CODES[0], 1, 1), (CODES[1], 3, 2), (CODES[3], 5, 5)]
    for known_exceptions in (None, exceptions):
        listings_df = directory.conform_directory(
            packages_df, products_df, exceptions=known_exceptions
        )
        assert_same_rows(
            listings_df.select("ndc", "package_row", "product_row"), expected
        )
    monkeypatch.setattr(directory, "FEW_KEYS", 2)
    assert directory.product_exceptions(packages_df, products_df) is None
