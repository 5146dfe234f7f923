"""Jobs that process the package and product files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.functions.csv_text import fields
from dosekin.functions.numbers import parse_id
from dosekin.operators import directory, quality, repairs, strengths
from dosekin.operators.keyed import lookup, union_tables
from dosekin.operators.realignment import realign_records
from dosekin.operators.timeline import filter_latest_date
from dosekin.sources.csv_files import ScreenedCsv
from dosekin.sources.origins import FILE, PLACE
from dosekin.sources.outputs import resolve_output_location, write_table
from dosekin.sources.schemas import (
    CROSSWALK,
    NDC_MAP,
    PACKAGES,
    PRODUCTS,
    RELEASES,
    RULES,
)
from dosekin.sources.tables import (
    Source,
    read_all_inputs,
    read_table,
    read_tables,
    read_csv_with_quarantine,
)
from dosekin.sources.workspace import freeing_tables


def load_directory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the directory's CSV exports into typed tables, preserving text values exactly.

    Writes ``drug_package`` and ``drug_product`` under ``output``, which other jobs can then use as
    their source, and returns the written packages joined to their product rows. A record with more
    fields than its header raises an error; ``screen_directory`` quarantines such records instead.
    """
    with freeing_tables():
        packages, products = read_tables(spark, source, PACKAGES, PRODUCTS)
        output = resolve_output_location(
            spark, output, "directory", [packages, products]
        )
        packages = write_table(packages, f"{output}/{PACKAGES.name}")
        products = write_table(products, f"{output}/{PRODUCTS.name}")
    renamed_products = products.withColumnsRenamed(directory.PRODUCT_COLUMNS)
    return lookup(packages, renamed_products, ["productndc"], how="inner").selectExpr(
        "package_row",
        "product_row",
        "productndc AS product_ndc",
        "ndcpackagecode AS raw_ndc",
        "packagedescription AS packaging",
        "brand",
        "supplier",
        "substance",
        "strength",
        "unit",
    )


def screen_directory(
    spark: SparkSession,
    packages: str,
    products: str,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the directory's CSV exports, and report records whose field count differs from the header's.

    An unquoted comma shifts all subsequent values, so a record with too many fields is ``refused``. One with
    too few is ``padded`` with nulls and loaded. ``source_row`` is the record's first field. Under ``output``,
    writes ``drug_package`` and ``drug_product`` for ``build_catalog``, and ``quarantine`` with the raw rejected
    records and their source files. If ``strict``, a rejected record raises an error and nothing is written.
    """
    screened = _screen_directory_files(spark, packages, products)
    if strict:
        read_all_inputs(ScreenedCsv.require_none_refused, screened.values())
    output = resolve_output_location(
        spark, output, "directory", (result.rows for result in screened.values())
    )
    for name, result in screened.items():
        write_table(result.rows, f"{output}/{name}")
    malformed_records = union_tables(
        {name: result.misfits for name, result in screened.items()}
    ).select(
        *_build_record_id_columns(), "n_fields", "n_expected", "outcome", "record", FILE
    )
    write_table(malformed_records.filter("outcome = 'refused'"), f"{output}/quarantine")
    return malformed_records.drop(FILE)


def mend_refused_records(
    spark: SparkSession, packages: str, products: str, max_surplus: int = 32
) -> DataFrame:
    """Propose repairs for the records that ``screen_directory`` rejects, based on those that it loads.

    One row per rejected record, with the most likely ``values`` for the file's ``headings``. ``joined`` lists
    the columns whose split fields were merged. ``n_unfamiliar`` counts values unlike any other in their column;
    if it is nonzero, the repair is a guess. Records with more than ``max_surplus`` extra fields get no proposal.
    """
    screened = _screen_directory_files(spark, packages, products)
    realigned = {
        name: realign_records(result.records, [FILE, PLACE], max_surplus)
        for name, result in screened.items()
    }
    return union_tables(realigned).select(
        *_build_record_id_columns(), "headings", "values", "joined", "n_unfamiliar"
    )


def normalize_ndc(spark: SparkSession, source: Source) -> DataFrame:
    """Map each raw NDC in the directory or terminology to its normalized form.

    One row per ``origin`` and raw NDC, with its row count. NDCs that are still invalid after
    normalization will fail to join.
    """
    return directory.list_ndc_variants(*read_tables(spark, source, PACKAGES, NDC_MAP))


def conform_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Join packages to products and deduplicate to one listing per NDC.

    Keeps the lowest package row that has a product, joined to that product's lowest row. A missing
    strength defaults to ``1`` and a missing unit to ``mL/mL``. ``directory_rejects`` reports the
    dropped rows.
    """
    return directory.conform_directory(*read_tables(spark, source, PACKAGES, PRODUCTS))


def extract_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each package row's innermost container and fill quantity.

    Only g, h, L, mg and mL are fill units. Any other innermost item, such as a tablet, is treated as
    the container. Unparseable text yields nulls.
    """
    packages = directory.clean_packages(read_table(spark, source, PACKAGES))
    return directory.extract_fill(packages).select("package_row", "fill.*")


def package_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Explode packaging text into one row per level, outermost first.

    Each level is parsed as ``quantity`` of ``item`` in ``per_count`` of ``container``. Sections that do
    not match this pattern are dropped, and ``level_no`` has no gaps.
    """
    return directory.explode_package_levels(read_table(spark, source, PACKAGES))


def count_package_units(spark: SparkSession, source: Source) -> DataFrame:
    """Count the vials, tablets or other units in each package row.

    Quantities are multiplied as long as each level is nested in the previous one and counts discrete
    items; a patch's hours also count. Unparseable text yields 1, and missing text yields null.
    """
    packages = directory.clean_packages(read_table(spark, source, PACKAGES))
    return directory.count_package_units(packages).select(
        "package_row", "package_count"
    )


def classify_form(spark: SparkSession, source: Source) -> DataFrame:
    """Map each listing's form, route and container to a coarse form class.

    One row per listing. Suppliers list the same product under different forms, so concept voting compares
    listings by ``form_class``, such as ``INJECTABLE`` or ``INHALANT``.
    """
    classified = directory.classify_form(
        directory.extract_fill(conform_directory(spark, source))
    )
    return classified.select(
        "ndc", "container", "simple_form", "simple_route", "form_class"
    )


def ingredient_strengths(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each product row's strength and unit lists into one parsed row per ingredient.

    ``.5`` with ``g/10mL`` parses to the value 0.5, the numerator unit g and the denominator 10 mL. A
    non-numeric strength yields null.
    """
    return strengths.explode_ingredient_strengths(read_table(spark, source, PRODUCTS))


def convert_strength_units(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the correction rules to each ingredient and find its conversion factor to a common unit.

    One row per product row and ingredient. A rule must match the product's full substance text, and the
    lowest id takes precedence. Masses are converted to mg; other units are converted only by a rule.
    """
    return strengths.convert_strength_units(
        *read_tables(spark, source, PRODUCTS, RULES)
    )


def amount_per_container(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the amount of each ingredient per container for each listing.

    One row per listing and ingredient. The amount is ``scaled`` if the fill unit matches the strength's
    denominator unit; otherwise it remains a concentration, as ``amount_unit`` shows.
    """
    rules = read_table(spark, source, RULES)
    return strengths.amount_per_container(conform_directory(spark, source), rules)


def strength_signature(spark: SparkSession, source: Source) -> DataFrame:
    """Format each listing's amounts so that nearly equal strengths share a signature.

    ``strength_key`` lists the amounts to two decimal places, with a trailing 9 rounded up, and is part of
    the equivalence key. ``unit_text`` lists their units. Both are null if the packaging or any amount is unknown.
    """
    rules = read_table(spark, source, RULES)
    signatures = strengths.strength_signature(conform_directory(spark, source), rules)
    return signatures.select("ndc", "strength_key", "unit_text")


def directory_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine the package rows that the catalog drops or cannot code, with a reject reason.

    ``reason`` is ``bad_ndc``, ``no_product``, ``duplicate`` (of ``kept_row``), ``no_packaging`` or
    ``bad_strength``. The table at ``output`` also has the source columns, so that rows can be repaired.
    """
    inputs = read_tables(spark, source, PACKAGES, PRODUCTS, RULES)
    output = resolve_output_location(spark, output, "directory_quarantine", inputs)
    quarantine = write_table(quality.directory_rejects(*inputs), output)
    return quarantine.select("package_row", "ndc", "reason", "kept_row")


def recover_ndcs(spark: SparkSession, source: Source) -> DataFrame:
    """Match malformed terminology and crosswalk NDCs to packages, to restore their mappings and prices.

    One row per origin and raw NDC, with its ``candidates`` from the directory. An unhyphenated 10-digit NDC
    can be padded in three positions, so ``ndc`` is set only if exactly one variant is in the directory.
    """
    return repairs.recover_ndcs(
        *read_tables(spark, source, PACKAGES, NDC_MAP, CROSSWALK)
    )


def product_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find product codes with conflicting rows, which deduplication would otherwise hide.

    One row per conflicting code, with its row count, its distinct version count, the row that the catalog
    keeps, and the columns in which the versions differ.
    """
    return quality.find_product_conflicts(read_table(spark, source, PRODUCTS))


def ndc_source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count NDCs by the sources that contain them: directory, terminology, catalog and crosswalk.

    One row per combination of sources. NDCs are normalized first, invalid ones are excluded, and only
    the latest catalog release is used.
    """
    packages, ndc_map, releases, crosswalk = read_tables(
        spark, source, PACKAGES, NDC_MAP, RELEASES, CROSSWALK
    )
    return quality.count_ndc_source_overlap(
        packages, ndc_map, filter_latest_date(releases, "release_date"), crosswalk
    )


def frequent_packaging(spark: SparkSession, source: Source) -> DataFrame:
    """List the packaging text patterns that account for at least 0.5% of the rows.

    A pattern is the text with bracketed codes removed and each number replaced by ``#``. The parsing
    rules must handle these patterns correctly. ``est_rows`` is an exact count.
    """
    return quality.find_frequent_packaging_patterns(read_table(spark, source, PACKAGES))


def _screen_directory_files(
    spark: SparkSession, packages: str, products: str
) -> dict[str, ScreenedCsv]:
    screened = read_all_inputs(
        lambda file_spec: read_csv_with_quarantine(spark, *file_spec),
        [(packages, PACKAGES), (products, PRODUCTS)],
    )
    return dict(zip((PACKAGES.name, PRODUCTS.name), screened))


def _build_record_id_columns() -> list[Column]:
    return [
        F.col("target").alias("source"),
        parse_id(fields(F.col("record"))[0]).alias("source_row"),
    ]
