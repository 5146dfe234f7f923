"""Streaming jobs for package listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.functions.ndc import normalize_ndc, normalize_ndc_or_null
from dosekin.functions.packaging import flatten_kit
from dosekin.operators.directory import deduplicate_products
from dosekin.operators.keyed import first_per_key, lookup
from dosekin.sources.outputs import resolve_output_location
from dosekin.sources.schemas import PACKAGES, PRODUCTS
from dosekin.sources.store import StoredTable, partition_by_quarter_and_bucket
from dosekin.sources.tables import Source, read_table
from dosekin.sources.workspace import materialize
from dosekin.streaming.runner import (
    DEFAULT_BATCHES,
    process_available,
    read_append_stream,
)

DIRECTORY_SCHEMA = "ndc string, package_row bigint, product_row bigint, packaging string, supplier string, n_listings bigint"
COUNTS_SCHEMA = "week_start date, labeler string, n_rows bigint, n_ndcs bigint"


def stream_directory_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert one listing per package code as package rows arrive, joining against a static products table.

    The listing with the lowest ``package_row`` is kept regardless of arrival order. Under ``output``, listings
    are written to ``directory``, and rows with an invalid code or no matching product to ``quarantine``.
    """
    output = resolve_output_location(spark, output, "directory_stream")
    products_df = deduplicate_products(read_table(spark, source, PRODUCTS)).select(
        "productndc", "product_row", "supplier"
    )
    packages_df = read_append_stream(spark, source, PACKAGES, output, n_batches)
    quarantine_reason = F.when(F.isnull("ndc"), "bad_ndc").when(
        F.isnull("product_row"), "no_product"
    )
    validated_df = (
        lookup(packages_df, materialize(products_df, "products"), ["productndc"])
        .withColumns(
            {
                "ndc": normalize_ndc("ndcpackagecode"),
                "packaging": flatten_kit("packagedescription"),
            }
        )
        .withColumns({"reason": quarantine_reason, "n_listings": F.lit(1)})
    )
    directory = StoredTable(
        spark, f"{output}/directory", DIRECTORY_SCHEMA, _get_first_listings
    )
    quarantine = StoredTable(
        spark, f"{output}/quarantine", f"{PACKAGES.ddl}, reason string"
    )

    def upsert_listings(rows: DataFrame, batch: str) -> None:
        directory.merge(batch, rows.filter("reason IS NULL"))
        quarantine.merge(batch, rows.filter("reason IS NOT NULL"))

    process_available(validated_df, output, upsert_listings)
    return directory.read()


def stream_listing_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count rows and distinct package codes per week and labeler as package rows arrive.

    Invalid codes are counted under a null labeler. Writes ``counts`` and ``seen`` under ``output``. ``seen``
    tracks the codes already counted in each week, which keeps distinct counts exact for late-arriving rows.
    """
    output = resolve_output_location(spark, output, "listing_counts")
    listed_date = F.to_date("listed_at")
    listings_df = (
        read_append_stream(
            spark, source, PACKAGES.requiring("listed_at"), output, n_batches
        )
        .filter(F.isnotnull("listed_at"))
        .select(
            F.date_sub(listed_date, F.weekday(listed_date)).alias("week_start"),
            normalize_ndc_or_null("ndcpackagecode").alias("ndc"),
        )
    )
    counts = StoredTable(spark, f"{output}/counts", COUNTS_SCHEMA, _sum_counts)
    seen_ndcs = StoredTable(
        spark,
        f"{output}/seen",
        listings_df.schema,
        partition=partition_by_quarter_and_bucket("week_start", "ndc"),
    )

    def update_counts(rows: DataFrame, batch: str) -> None:
        ndc_counts_df = rows.groupBy("week_start", "ndc").agg(
            F.count("*").alias("n_rows")
        )
        seen_df = seen_ndcs.read_near(rows).withColumn("known", F.lit(True))
        is_new = F.isnotnull("ndc") & F.isnull("known")
        increments_df = ndc_counts_df.join(
            seen_df, ["week_start", "ndc"], "left"
        ).withColumns(
            {"labeler": F.substring("ndc", 1, 5), "n_ndcs": is_new.cast("bigint")}
        )
        # Commit the counts first, so a replayed batch never treats its own codes as already seen.
        counts.merge(batch, increments_df)
        seen_ndcs.merge(batch, increments_df.filter(is_new))

    process_available(listings_df, output, update_counts)
    return counts.read()


def _get_first_listings(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["ndc"], "package_row", n_listings=F.sum("n_listings"))


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("week_start", "labeler").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_ndcs").alias("n_ndcs")
    )
