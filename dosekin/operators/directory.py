"""Conform the drug directory's package and product rows into one listing per package code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions import forms, packaging
from dosekin.functions.ndc import is_valid_ndc, normalize_ndc
from dosekin.functions.strength import DEFAULT_STRENGTH, DEFAULT_UNIT
from dosekin.operators.keyed import FEW_KEYS, large, lookup, top_per_key
from dosekin.sources.workspace import materialize_with_metrics

# Maps product file column names to listing column names.
PRODUCT_COLUMNS = {
    "proprietaryname": "brand",
    "nonproprietaryname": "generic_name",
    "dosageformname": "form",
    "routename": "route",
    "substancename": "substance",
    "active_numerator_strength": "strength",
    "active_ingred_unit": "unit",
    "labelername": "supplier",
    "applicationnumber": "application_number",
    "deaschedule": "dea_schedule",
}


def clean_packages(packages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Normalize each package's ``ndc`` and ``packaging``, passing through any ``extra_columns``."""
    return packages.select(
        normalize_ndc("ndcpackagecode").alias("ndc"),
        "package_row",
        "productndc",
        packaging.flatten_kit("packagedescription").alias("packaging"),
        *extra_columns,
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Rename product columns to the listing schema and fill null strengths and units with defaults."""
    return (
        products.select("product_row", "productndc", *PRODUCT_COLUMNS)
        .withColumnsRenamed(PRODUCT_COLUMNS)
        .fillna({"strength": DEFAULT_STRENGTH, "unit": DEFAULT_UNIT})
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first row per product code, since later rows are never selected for a package."""
    return top_per_key(
        clean_products(products), ["productndc"], F.asc_nulls_last("product_row"), 1
    )


def product_exceptions(packages: DataFrame, products: DataFrame) -> DataFrame | None:
    """Return missing or duplicated product codes with their ``n_rows``, or None if too many to broadcast."""
    exceptions, (n_codes,) = materialize_with_metrics(
        packages.select("productndc", F.lit(0).alias("n_rows"))
        .union(products.select("productndc", F.lit(1)))
        .groupBy("productndc")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows != 1"),
        "product_exceptions",
        F.count("*"),
    )
    return exceptions if n_codes <= FEW_KEYS else None


def exclude_latest_month(packages: DataFrame) -> DataFrame:
    """Filter out packages listed in the table's latest calendar month. Undated rows are kept."""
    return packages.filter(is_before_latest_month(packages))


def is_before_latest_month(packages: DataFrame) -> Column:
    """Build the predicate for the rows of ``packages`` that :func:`exclude_latest_month` keeps."""
    month = F.trunc(F.to_date("listed_at"), "month")
    return month.isNull() | (month < packages.agg(F.max(month)).scalar())


def join_directory(
    packages: DataFrame, products: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Inner join packages with a non-null normalized ``ndc`` to their deduplicated products."""
    keyed_packages = clean_packages(packages, *extra_columns).filter(
        F.col("ndc").isNotNull()
    )
    return lookup(
        keyed_packages,
        large(deduplicate_products(products)),
        ["productndc"],
        how="inner",
    )


def conform_directory(
    packages: DataFrame,
    products: DataFrame,
    details: DataFrame | None = None,
    is_old: Column | None = None,
    exceptions: DataFrame | None = None,
) -> DataFrame:
    """Build one listing per package code from the first package row with a matching product.

    Product text columns are joined last. This avoids shuffling them once per package and co-locates a product's
    listings, which helps compression and aggregation. ``details`` adds columns and must be unique on ``ndc``.

    With ``is_old``, two snapshots are conformed at once: old (package rows matching it) and new (all rows). Each is
    deduplicated independently. A listing present in both appears once, with ``in_old`` and ``in_new`` both true.

    Passing ``exceptions`` from :func:`product_exceptions` saves one shuffle per input without changing the result.
    """
    snapshot_flags = () if is_old is None else (is_old.alias("is_old"),)
    if exceptions is None:
        rows = join_directory(packages, products, *snapshot_flags).drop(
            "product_row", *PRODUCT_COLUMNS.values()
        )
        deduped_products = deduplicate_products(products)
    else:
        missing, duplicated = (
            F.broadcast(exceptions.filter(condition))
            for condition in ("n_rows = 0", "n_rows > 1")
        )
        keyed_packages = clean_packages(packages, *snapshot_flags).filter(
            F.isnotnull("ndc") & F.isnotnull("productndc")
        )
        rows = keyed_packages.join(missing, "productndc", "left_anti")
        unique_products = clean_products(
            products.join(duplicated, "productndc", "left_anti")
        )
        deduped_products = unique_products.unionByName(
            deduplicate_products(products.join(duplicated, "productndc", "left_semi"))
        )
    deduped_packages = (
        _deduplicate_per_snapshot(rows)
        if snapshot_flags
        else top_per_key(rows, ["ndc"], F.asc_nulls_last("package_row"), 1)
    )
    if details is not None:
        deduped_packages = deduped_packages.join(large(details), "ndc", "left")
    listings = lookup(deduped_packages, large(deduped_products), ["productndc"]).drop(
        "productndc"
    )
    columns = (
        "ndc",
        "package_row",
        "product_row",
        "packaging",
        *PRODUCT_COLUMNS.values(),
    )
    return listings.select(*columns, *listings.drop(*columns).columns)


def extract_fill(rows: DataFrame) -> DataFrame:
    """Add ``fill``: the innermost container in ``packaging`` and the quantity it holds."""
    return rows.withColumn("fill", packaging.innermost_fill("packaging"))


def explode_package_levels(packages: DataFrame) -> DataFrame:
    """Explode each package into one row per parseable packaging level, numbered from the outermost."""
    levels = F.posexplode(packaging.levels("packaging")).alias("index", "level")
    return (
        clean_packages(packages)
        .select("package_row", levels)
        .select("package_row", (F.col("index") + 1).alias("level_no"), "level.*")
    )


def count_package_units(rows: DataFrame) -> DataFrame:
    """Add ``package_count``: the number of countable units described by ``packaging``."""
    return rows.withColumn("package_count", packaging.unit_count("packaging"))


def simplify_vocabularies(listings: DataFrame) -> DataFrame:
    """Add ``container``, ``simple_form`` and ``simple_route``. Requires a ``fill`` column."""
    return listings.withColumns(
        {
            "container": forms.simplify_container("fill.container"),
            "simple_form": forms.simplify_form("form"),
            "simple_route": forms.simplify_route("route"),
        }
    )


def classify_form(listings: DataFrame) -> DataFrame:
    """Add the simplified vocabulary columns and ``form_class``. Requires a ``fill`` column."""
    form_class = forms.form_class("simple_form", "simple_route", "container")
    return simplify_vocabularies(listings).withColumn("form_class", form_class)


def list_ndc_variants(packages: DataFrame, ndc_map: DataFrame) -> DataFrame:
    """List each source's distinct raw package codes with their normalized NDC, validity and row count."""
    directory = packages.select(
        F.lit("directory").alias("origin"), F.col("ndcpackagecode").alias("raw_ndc")
    )
    terminology = ndc_map.select(
        F.lit("terminology").alias("origin"), F.col("ndc").alias("raw_ndc")
    )
    return (
        directory.unionByName(terminology)
        .filter(F.col("raw_ndc").isNotNull())
        .groupBy("origin", "raw_ndc")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("ndc", normalize_ndc("raw_ndc"))
        .select(
            "origin",
            "raw_ndc",
            "ndc",
            is_valid_ndc(F.col("ndc")).alias("is_valid"),
            "n_rows",
        )
    )


def _deduplicate_per_snapshot(rows: DataFrame) -> DataFrame:
    row = F.struct(rows.drop("ndc", "is_old").columns)
    order = F.col("package_row")
    is_unchanged = F.col("old").eqNullSafe(F.col("new"))
    return (
        rows.groupBy("ndc")
        .agg(
            F.min_by(row, F.when(F.col("is_old"), order)).alias("old"),
            F.min_by(row, order).alias("new"),
        )
        .withColumn("in_new", F.explode(F.lit([True, False])))
        .filter(F.col("in_new") | (F.isnotnull("old") & ~is_unchanged))
        .withColumns(
            {
                "first": F.expr("if(in_new, new, old)"),
                "in_old": ~F.col("in_new") | is_unchanged,
            }
        )
        .select("ndc", "first.*", "in_old", "in_new")
    )
