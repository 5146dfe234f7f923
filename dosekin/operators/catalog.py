"""Build the catalog of package codes and descriptions from the directory and the terminology."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions import codes, descriptions, forms
from dosekin.functions.text import title_case
from dosekin.operators.concepts import (
    attach_chosen_concept,
    collect_candidate_lists,
    resolve_concepts,
)
from dosekin.operators.directory import count_package_units, product_exceptions
from dosekin.operators.keyed import large, lookup
from dosekin.operators.strengths import profile_listings
from dosekin.operators.terminology import concept_dose_forms, build_concept_facts
from dosekin.sources.workspace import materialize

# Listing columns that determine the equivalence class, followed by those needed only for the published output.
CLASS_COLUMNS = ("ndc", "brand", "substance", "container", "form_class", "strength_key")
DISPLAY_COLUMNS = (
    "package_count",
    "generic_name",
    "unit_text",
    "supplier",
    "application_number",
    "dea_schedule",
)

# Columns of keyed listings that make up the equivalence key.
KEY_COLUMNS = (
    "drug",
    "dosage_route",
    "strength_key",
    "container",
    "dosage_form",
    "distinct_brand",
)

CATALOG_COLUMNS = (
    "ndc",
    "rxcui",
    "equivalence_key",
    "equivalence_code",
    "package_count",
    "supplier",
    "description",
    "dosage_form",
    "dosage_route",
    "strength",
    "measure",
    "application_number",
    "generic_description",
    "dea_schedule",
)


class CatalogInputs(NamedTuple):
    packages: DataFrame
    products: DataFrame
    rules: DataFrame
    ndc_map: DataFrame
    relations: DataFrame
    names: DataFrame


def materialize_listings(
    packages: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    *extra_cols: str,
    ndc_map: DataFrame | None = None
) -> DataFrame:
    """Profile and materialize listings, also keeping ``extra_cols``. Passing ``ndc_map`` adds ``rxcuis``.

    All text is parsed once, before materialization. The voting steps then read only the columns they need.
    """
    details, candidate_cols = (
        (None, ())
        if ndc_map is None
        else (collect_candidate_lists(ndc_map), ("rxcuis",))
    )
    exceptions = product_exceptions(packages, products)
    profiled = count_package_units(
        profile_listings(
            packages, products, rules, details=details, exceptions=exceptions
        )
    )
    return materialize(
        profiled.select(*CLASS_COLUMNS, *extra_cols, *candidate_cols), "listings"
    )


def materialize_listing_snapshots(
    inputs: CatalogInputs, is_old: Column, *extra_cols: str
) -> list[DataFrame]:
    """Return two listing snapshots: one for the package rows matching ``is_old`` and one for all rows.

    Both have the schema of :func:`materialize_listings`, including ``rxcuis``. A listing present in
    both snapshots is joined, parsed and materialized only once.
    """
    packages, products, rules, ndc_map, *_ = inputs
    details = collect_candidate_lists(ndc_map)
    exceptions = product_exceptions(packages, products)
    profiled = profile_listings(
        packages, products, rules, details=details, is_old=is_old, exceptions=exceptions
    )
    flags = ("in_old", "in_new")
    combined = materialize(
        count_package_units(profiled).select(
            *CLASS_COLUMNS, *extra_cols, "rxcuis", *flags
        ),
        "listings",
    )
    return [combined.filter(flag).drop(*flags) for flag in flags]


def build_linked_listings(
    packages: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    ndc_map: DataFrame,
    *extra_cols: str
) -> DataFrame:
    """Run :func:`materialize_listings` and add each listing's directly mapped concept."""
    return attach_chosen_concept(
        materialize_listings(packages, products, rules, *extra_cols, ndc_map=ndc_map)
    ).drop("rxcuis")


def build_enriched_listings(inputs: CatalogInputs, *extra_cols: str) -> DataFrame:
    """Build listings with their directly mapped concept and the form, route and description derived from it."""
    packages, products, rules, ndc_map, relations, names = inputs
    linked = build_linked_listings(packages, products, rules, ndc_map, *extra_cols)
    return enrich_packages(linked, build_concept_facts(ndc_map, relations, names))


def build_keyed_listings(inputs: CatalogInputs, *extra_cols: str) -> DataFrame:
    """Build listings with their concept, published form and route, and ``equivalence_key``, but no description."""
    packages, products, rules, ndc_map, relations, names = inputs
    linked = build_linked_listings(packages, products, rules, ndc_map, *extra_cols)
    return attach_equivalence_keys(linked, concept_dose_forms(relations, names), rules)


def attach_equivalence_keys(
    linked: DataFrame, dose_forms: DataFrame, rules: DataFrame
) -> DataFrame:
    """Resolve the concepts of linked listings by peer group vote, then add form, route and ``equivalence_key``."""
    return (
        resolve_concepts(linked)
        .transform(resolve_forms, dose_forms.drop("dose_form_rxcui", "group_rxcui"))
        .transform(equivalence_keys, rules)
    )


def build_catalog(
    inputs: CatalogInputs,
    include_key: bool = False,
    listings: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Build the catalog with one row per listing. Listings that cannot be coded are kept with a null code.

    To share work across builds, pass ``listings`` from :func:`materialize_listing_snapshots`, including
    ``DISPLAY_COLUMNS``, and ``facts`` as the materialized output of :func:`build_concept_facts`.
    """
    packages, products, rules, ndc_map, relations, names = inputs
    if listings is None:
        listings = materialize_listings(
            packages, products, rules, *DISPLAY_COLUMNS, ndc_map=ndc_map
        )
    if facts is None:
        facts = build_concept_facts(ndc_map, relations, names)
    return (
        attach_chosen_concept(listings)
        .transform(resolve_concepts)
        .transform(enrich_packages, facts)
        .transform(equivalence_keys, rules)
        .transform(assign_codes)
        .transform(describe_packages)
        .transform(standardize_attributes)
        .transform(project_catalog, include_key)
    )


def resolve_forms(listings: DataFrame, facts: DataFrame) -> DataFrame:
    """Join ``facts`` on each listing's ``rxcui`` and resolve ``dosage_form`` and ``dosage_route``."""
    # Null keys bypass the join to avoid skew: they would all be shuffled to one task.
    mapped = lookup(listings.filter(F.isnotnull("rxcui")), large(facts), ["rxcui"])
    return mapped.unionByName(
        listings.filter(F.isnull("rxcui")), allowMissingColumns=True
    ).withColumns(
        {
            "dosage_form": forms.resolve_dosage_form("dose_form", "container"),
            "dosage_route": forms.resolve_route("form_class", "dose_form_group"),
        }
    )


def enrich_packages(listings: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``dosage_form``, ``dosage_route`` and ``terminology_description`` from the directly mapped concept.

    When the container replaces a vague dose form, the same replacement is applied to the description.
    """
    description = F.coalesce(
        F.replace("concept_text", "dose_form", "dosage_form"), "concept_text"
    )
    return (
        resolve_forms(listings, facts)
        .withColumn("terminology_description", description)
        .drop("concept_text")
    )


def equivalence_keys(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``equivalence_key`` to enriched listings, falling back to the substance if the concept bucket is null."""
    distinct_brands = (
        rules.filter(F.col("rule_kind") == "brand")
        .select(
            F.col("applies_to").alias("brand_key"),
            F.col("applies_to").alias("distinct_brand"),
        )
        .distinct()
    )
    drug = F.coalesce(F.col("concept_bucket").cast("string"), "substance")
    return (
        listings.withColumns({"drug": drug, "brand_key": F.lower("brand")})
        .transform(lookup, distinct_brands, ["brand_key"])
        .withColumn("equivalence_key", codes.equivalence_key(*KEY_COLUMNS))
    )


def assign_codes(rows: DataFrame) -> DataFrame:
    """Add the ``equivalence_code`` derived from each ``equivalence_key``."""
    return rows.withColumn(
        "equivalence_code", codes.equivalence_code("equivalence_key")
    )


def synthesize_descriptions(listings: DataFrame) -> DataFrame:
    """Build descriptions from directory fields for codable listings that have no terminology description."""
    needs_description = (
        F.col("strength_key").isNotNull() & F.col("terminology_description").isNull()
    )
    return listings.filter(needs_description).select(
        "ndc", _build_description().alias("description")
    )


def describe_packages(listings: DataFrame) -> DataFrame:
    """Add a standardized ``description`` from the terminology, falling back to directory fields."""
    text = F.coalesce("terminology_description", _build_description())
    described = listings.withColumn("description", text)
    return described.withColumn(
        "description", descriptions.standardize_description("description")
    )


def standardize_attributes(listings: DataFrame) -> DataFrame:
    """Set the published ``strength``, ``measure``, ``generic_description`` and ``dea_schedule``."""
    return listings.withColumns(
        {
            "strength": descriptions.format_published_strength("strength_key"),
            "measure": descriptions.published_measure("unit_text"),
            "generic_description": descriptions.abbreviate_salt("substance"),
            "dea_schedule": descriptions.published_schedule("dea_schedule"),
        }
    )


def project_catalog(listings: DataFrame, include_key: bool = False) -> DataFrame:
    """Select the published columns, optionally including ``equivalence_key``."""
    catalog = listings.select(*CATALOG_COLUMNS)
    return catalog if include_key else catalog.drop("equivalence_key")


def order_catalog(catalog: DataFrame) -> DataFrame:
    """Sort interchangeable packages together. Including the NDC in the sort key lets a large class span partitions."""
    return catalog.orderBy(
        F.asc_nulls_last("dosage_route"), F.asc_nulls_last("equivalence_code"), "ndc"
    )


def directory_only_classes(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Group profiled listings into equivalence classes without the terminology, counting packages and suppliers."""
    unmapped = listings.withColumns(
        {
            "concept_bucket": F.lit(None),
            "dosage_route": F.col("form_class"),
            "dosage_form": title_case("container"),
        }
    )
    return (
        equivalence_keys(unmapped, rules)
        .groupBy("equivalence_key")
        .agg(
            F.count("equivalence_key").alias("n_packages"),
            F.count_distinct("supplier").alias("n_suppliers"),
        )
        # Drop the null key. A filter on the key itself would be pushed down and repeat all the parsing.
        .filter("n_packages > 0")
        .transform(assign_codes)
        .select("equivalence_key", "equivalence_code", "n_packages", "n_suppliers")
    )


def _build_description() -> Column:
    return descriptions.compose_description(
        "generic_name", "substance", "strength_key", "unit_text", "dosage_form", "brand"
    )
