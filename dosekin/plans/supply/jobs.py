"""Supply and purchasing analysis jobs based on the latest catalog release or a fresh build."""

from pyspark.sql import DataFrame, SparkSession

from dosekin.operators import substitutions, supply
from dosekin.operators.catalog import build_keyed_listings
from dosekin.operators.hierarchy import find_concept_ingredients
from dosekin.operators.purchases import (
    aggregate_class_spend,
    enrich_purchases,
    match_purchased_ndcs,
    find_rejected_purchases,
)
from dosekin.operators.releases import get_current_packages
from dosekin.plans.inputs import read_catalog_inputs
from dosekin.sources.outputs import resolve_output_location, write_table
from dosekin.sources.schemas import (
    CONCEPT_NAMES,
    CONCEPT_RELATIONS,
    COUNTED_CATALOG,
    NDC_MAP,
    ORDERS,
    PACKAGES,
    PURCHASES,
    RELEASES,
    SUBSTITUTIONS,
)
from dosekin.sources.tables import Source, read_location, read_table, read_tables
from dosekin.sources.workspace import freeing_shuffles, freeing_tables, materialize

DATED_PACKAGES = PACKAGES.requiring(
    "startmarketingdate", "endmarketingdate", "sample_package"
)


def find_alternatives(spark: SparkSession, source: Source) -> DataFrame:
    """Count and list interchangeable packages from other suppliers for each package.

    ``alternatives`` lists one package from each of up to five other suppliers; the counts are not capped.
    Packages with an unknown supplier are never suggested as alternatives.
    """
    return supply.find_alternatives(
        get_current_packages(read_table(spark, source, RELEASES), "supplier")
    )


def class_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the supplier count and supplier concentration of each class.

    Returns one row per class. ``concentration`` is the Herfindahl index of the suppliers' package
    shares: 1 for a single supplier, and near 0 for many suppliers with equal shares.
    """
    return supply.class_suppliers(
        get_current_packages(read_table(spark, source, RELEASES), "supplier")
    )


def supplier_exit_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the loss of supply or competition if a supplier exited the market.

    Returns one row per supplier, covering its sole-source classes, its packages in those classes, and
    the classes it shares with exactly one other supplier.
    """
    return supply.supplier_exit_impact(
        get_current_packages(read_table(spark, source, RELEASES), "supplier")
    )


def ingredient_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Count the current packages, classes and suppliers that a recall of each ingredient could affect.

    Returns one row per ingredient that the terminology links to a package in the latest release.
    """
    releases, ndc_map, *terminology = read_tables(
        spark, source, RELEASES, NDC_MAP, CONCEPT_RELATIONS, CONCEPT_NAMES
    )
    ingredients = find_concept_ingredients(ndc_map, *terminology)
    return supply.ingredient_exposure(
        get_current_packages(releases, "supplier"), ndc_map, ingredients
    )


def deprecated_replacements(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a current replacement for each package removed from the catalog.

    Candidates are current packages with the removed package's last code, preferring the same supplier.
    ``replacement_ndc`` is null if the class no longer exists.
    """
    return supply.deprecated_replacements(read_table(spark, source, RELEASES))


def class_market_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build each class's market availability periods to identify supply gaps and upcoming discontinuations.

    Returns one row per class and contiguous date range, with inclusive bounds. ``period_end`` is null if
    no end date is announced. Sample packages and ranges without a valid start date are excluded.
    """
    releases, packages = read_tables(spark, source, RELEASES, DATED_PACKAGES)
    return supply.class_market_periods(get_current_packages(releases), packages)


def class_shortage_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Rank marketed classes by the number of suppliers remaining after all announced end dates.

    Returns one row per class with a package marketed on the latest release date. ``supply_ends`` is null
    if any package has no end date. Rank 1 has the fewest remaining suppliers, with ties broken by the
    earliest end date.
    """
    releases, packages = read_tables(spark, source, RELEASES, DATED_PACKAGES)
    return supply.class_shortage_risk(
        get_current_packages(releases, "supplier", "release_date"), packages
    )


def purchase_spend(
    spark: SparkSession, purchases: str, catalog: str, output: str | None = None
) -> DataFrame:
    """Map purchases to classes and compare each class's annual spend with buying only its cheapest package.

    ``purchases`` has ``ndc``, ``purchase_date``, ``packages`` and ``total``; ``catalog`` is a built catalog.
    ``output`` contains ``lines`` (enriched with class codes and units) and ``quarantine`` (invalid lines
    with their rejection reasons). ``best_spend`` is the cost of all units at the unit price of ``best_ndc``.
    """
    lines = read_location(spark, purchases, PURCHASES)
    catalog_df = read_location(spark, catalog, COUNTED_CATALOG)
    output = resolve_output_location(spark, output, "purchases", [lines, catalog_df])
    with freeing_tables(), freeing_shuffles(spark):
        ndc_matches = materialize(
            match_purchased_ndcs(lines, catalog_df), "purchased_ndcs"
        )
        write_table(find_rejected_purchases(lines, ndc_matches), f"{output}/quarantine")
        valid_lines = (
            enrich_purchases(lines, catalog_df, ndc_matches)
            .filter("reason IS NULL")
            .drop("reason")
        )
        stored_lines = write_table(valid_lines, f"{output}/lines", compression="zstd")
    return aggregate_class_spend(stored_lines)


def fill_orders(
    spark: SparkSession, orders: str, source: Source, output: str | None = None
) -> DataFrame:
    """Fill orders, replacing off-market packages with interchangeable ones available on the order date.

    ``orders`` has ``ndc``, ``order_date``, ``packages`` and an optional ``order_id``. Each line is marked
    ``as_ordered``, ``substituted`` (with the same-class package that has the closest package count) or
    ``unfilled``. Quantities are converted and rounded up. ``output`` contains ``lines`` (for pharmacist
    verification) and ``quarantine`` (lines without a code, a date or a valid quantity).
    """
    lines = read_location(spark, orders, ORDERS)
    inputs = read_catalog_inputs(spark, source, DATED_PACKAGES)
    output = resolve_output_location(spark, output, "filled_orders", [lines, *inputs])
    lines = lines.withColumn("reason", substitutions.get_order_reject_reason())
    write_table(lines.filter("reason IS NOT NULL"), f"{output}/quarantine")
    with freeing_tables():
        valid_lines = lines.filter("reason IS NULL").drop("reason")
        listings = build_keyed_listings(inputs, "package_count")
        return write_table(
            substitutions.fill_orders(valid_lines, listings, inputs.packages),
            f"{output}/lines",
        )


def check_deliveries(
    spark: SparkSession, pairs: str, source: Source, output: str | None = None
) -> DataFrame:
    """Check whether ordered and delivered packages are interchangeable and explain any mismatch.

    ``pairs`` has ``ordered_ndc`` and ``received_ndc``. Writes one row per distinct pair to ``output``,
    with its line count. ``verdict`` is ``same``, ``interchangeable``, ``different``, or ``unknown``
    if a package has no class. Compares full equivalence keys because short class codes can collide.
    """
    lines = read_location(spark, pairs, SUBSTITUTIONS)
    inputs = read_catalog_inputs(spark, source)
    output = resolve_output_location(spark, output, "checked_pairs", [lines, *inputs])
    with freeing_tables():
        return write_table(
            substitutions.check_pairs(lines, build_keyed_listings(inputs)), output
        )
