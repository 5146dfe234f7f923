"""Jobs that build the catalog or return the output of a single stage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dosekin.operators import catalog, concepts, strengths
from dosekin.operators.directory import conform_directory, is_before_latest_month
from dosekin.operators.terminology import build_concept_facts
from dosekin.plans.inputs import read_catalog_inputs
from dosekin.plans.releases.jobs import diff_catalogs
from dosekin.sources.outputs import resolve_output_location, write_csv_table
from dosekin.sources.schemas import NDC_MAP, PACKAGES, PRODUCTS, RULES
from dosekin.sources.tables import Source, read_tables
from dosekin.sources.workspace import (
    release_materialized,
    freeing_tables,
    materialize,
    materialize_result,
)

logger = logging.getLogger(__name__)


def build_catalog(
    spark: SparkSession, source: Source, output: str | None = None, debug: bool = False
) -> DataFrame:
    """Build the catalog in which interchangeable packages share a code, and publish it as CSV.

    Output is sorted by route and code. ``debug`` adds the equivalence key that each code is derived from.
    """
    inputs = read_catalog_inputs(spark, source)
    output = resolve_output_location(spark, output, "catalog", inputs)
    return _build_and_publish(inputs, output, include_key=debug)


def rebuild_and_diff(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the changes caused by the latest month's listings, including recoded older packages.

    Builds the catalog without and with that month, running concept voting separately for each. Publishes
    them under ``output`` as ``old`` and ``new``, and writes the diff of those files to ``changes``.
    """
    inputs = read_catalog_inputs(spark, source, PACKAGES.requiring("listed_at"))
    output = resolve_output_location(spark, output, "release_cycle", inputs)
    with freeing_tables():
        facts = materialize(
            build_concept_facts(inputs.ndc_map, inputs.relations, inputs.names),
            "concept_facts",
        )
        snapshots = catalog.materialize_listing_snapshots(
            inputs, is_before_latest_month(inputs.packages), *catalog.DISPLAY_COLUMNS
        )
        for name, listings in zip(("old", "new"), snapshots):
            release_materialized(
                _build_and_publish(
                    inputs, f"{output}/{name}", listings=listings, facts=facts
                )
            )
    return diff_catalogs(
        spark, f"{output}/old", f"{output}/new", f"{output}/changes", keep_markers=True
    )


def concept_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """List each listing's candidate concepts with their support, and flag the chosen one.

    One row per listing and mapped concept. ``support`` counts the listings with the same form class and
    strength that have the concept as a candidate; a listing without a usable strength neither contributes
    nor receives support. The candidate with the highest support is ``chosen``; the lowest id breaks ties.
    """
    *directory_tables, ndc_map = read_tables(
        spark, source, PACKAGES, PRODUCTS, RULES, NDC_MAP
    )
    return concepts.build_concept_candidates(
        strengths.profile_listings(*directory_tables), ndc_map
    )


def resolve_concepts(spark: SparkSession, source: Source) -> DataFrame:
    """Impute or correct each listing's concept by peer consensus, and derive its bucket.

    One row per listing: its original ``rxcui``, the consensus by brand and then by substance, and the
    resolved concept. ``concept_bucket`` is the resolved id without its last digit, and is the drug
    component of the equivalence key.
    """
    linked = catalog.build_linked_listings(
        *read_tables(spark, source, PACKAGES, PRODUCTS, RULES, NDC_MAP)
    )
    resolved = concepts.resolve_concepts(linked, show_brand_vote=True)
    return resolved.select(
        "ndc",
        "rxcui",
        "brand_rxcui",
        "substance_rxcui",
        "resolved_rxcui",
        "concept_bucket",
    )


def enrich_packages(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each listing with its published dosage form, route and terminology description.

    One row per listing. A concept imputed by consensus is reliable enough for a code but not for a
    name, so these columns come from the listing's own concept, falling back to the directory.
    """
    enriched = catalog.build_enriched_listings(read_catalog_inputs(spark, source))
    return enriched.select(
        "ndc", "dosage_form", "dosage_route", "terminology_description"
    )


def assign_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each listing its equivalence key and the short code derived from it.

    One row per listing; key and code are null without a usable strength. Codes have 35 bits and can
    collide, so group by the key when classes must stay distinct.
    """
    coded = catalog.assign_codes(
        catalog.build_keyed_listings(read_catalog_inputs(spark, source))
    )
    return coded.select("ndc", "equivalence_key", "equivalence_code")


def synthesize_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Generate a description for each codable listing that has no terminology description.

    The text lists each ingredient with its amount per container, then the dosage form and any brand. It
    is returned before the catalog's style rules are applied.
    """
    enriched = catalog.build_enriched_listings(
        read_catalog_inputs(spark, source), "generic_name", "unit_text"
    )
    return catalog.synthesize_descriptions(enriched)


def standardize_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Standardize each listing's strength, measure, substance and DEA schedule for publication.

    One row per listing. ``strength`` and ``measure`` are parallel lists per container, such as ``325;
    0.5`` and ``mg; mg/mL``. Schedules CII to CVI are converted to digits.
    """
    packages, products, rules = read_tables(spark, source, PACKAGES, PRODUCTS, RULES)
    listings = strengths.strength_signature(
        conform_directory(packages, products), rules
    )
    standardized = catalog.standardize_attributes(listings)
    return standardized.select(
        "ndc", "strength", "measure", "generic_description", "dea_schedule"
    )


def directory_only_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Build equivalence classes without a terminology, and count their packages and suppliers.

    One row per class. The key uses the substance text instead of the concept and the form class instead
    of the route, so two spellings of one substance produce two classes.
    """
    packages, products, rules = read_tables(spark, source, PACKAGES, PRODUCTS, RULES)
    return catalog.directory_only_classes(
        strengths.profile_listings(packages, products, rules), rules
    )


def _build_and_publish(
    inputs: catalog.CatalogInputs, output: str, **options
) -> DataFrame:
    # Materialize first: a global sort samples its input, which would otherwise run the final build stage twice.
    materialized = materialize_result(
        lambda: catalog.build_catalog(inputs, **options), "catalog"
    )
    write_csv_table(catalog.order_catalog(materialized), output)
    logger.info("Published the catalog to %s", output)
    return materialized
