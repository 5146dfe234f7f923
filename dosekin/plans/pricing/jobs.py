"""Jobs for the billing crosswalk, payment limits and payment statuses, from loaded tables or raw reports."""

import datetime
import functools
import logging
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.operators import billing, limits, price_loads, pricing, reports
from dosekin.operators.directory import conform_directory
from dosekin.operators.keyed import lookup, union_tables
from dosekin.operators.pricing import DEFAULT_MARKUP
from dosekin.operators.releases import get_current_packages
from dosekin.operators.timeline import Calendar, filter_latest_date
from dosekin.sources.outputs import (
    resolve_output_location,
    digest,
    refresh_csv_table,
    refresh_partitioned_table,
    write_csv_table,
    write_table,
)
from dosekin.sources.report_files import read_report_files
from dosekin.sources.schemas import (
    CROSSWALK,
    DELIVERIES,
    LIMITS,
    PACKAGES,
    PRODUCTS,
    RELEASES,
    STATUSES,
)
from dosekin.sources.store import StoredTable
from dosekin.sources.tables import Source, read_table, read_tables
from dosekin.sources.workspace import (
    release_materialized,
    freeing_tables,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)


def merge_pricing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    markup: float = DEFAULT_MARKUP,
) -> DataFrame:
    """Join the loaded pricing tables for all quarters and write the package prices as CSV.

    Returns one row per combination of crosswalk row, limit and status, joined on code and quarter.
    Unpriced rows are dropped and duplicate keys fan out; see ``pricing_join_audit``. ``asp`` is the
    limit excluding ``markup``. Malformed NDCs are retained and logged as a warning.
    """
    inputs = read_tables(spark, source, CROSSWALK, LIMITS, STATUSES)
    output = resolve_output_location(spark, output, "prices", inputs)
    return _publish_prices(pricing.merge_pricing(*inputs, markup), output)


def merge_pricing_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    markup: float = DEFAULT_MARKUP,
) -> DataFrame:
    """Build package prices from the three raw reports in each delivery.

    Writes two CSV tables under ``output``: ``prices``, and ``refused`` for rejected deliveries and
    their rejection reasons.
    """
    deliveries = read_table(spark, source, DELIVERIES)
    output = resolve_output_location(spark, output, "delivered_prices", [deliveries])
    deliveries = materialize(reports.check_layouts(deliveries), "deliveries")
    _report_rejected_deliveries(deliveries, output)
    prices = _publish_prices(
        pricing.merge_deliveries(deliveries, markup), f"{output}/prices"
    )
    release_materialized(deliveries)
    return prices


def merge_pricing_reports(
    spark: SparkSession,
    crosswalk_file: str,
    limit_file: str,
    status_file: str,
    effective_date: datetime.date,
    output: str | None = None,
    markup: float = DEFAULT_MARKUP,
) -> DataFrame:
    """Build package prices from one quarter's three report files and write them as CSV."""
    inputs = read_report_files(
        spark, [crosswalk_file, limit_file, status_file], effective_date
    )
    output = resolve_output_location(spark, output, "prices", inputs)
    return _publish_prices(pricing.merge_pricing(*inputs, markup), output)


def load_price_deliveries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally load accepted deliveries into copies of the three billing tables for the quarterly jobs.

    When deliveries overlap, the most recently received takes precedence. ``output`` contains the billing
    tables, ``refused`` (rejected deliveries), ``quarantine`` (records without a code) and ``records``
    (all records parsed so far), so a rerun parses only new deliveries and retains earlier ones. Each
    limit is assigned a stable ``limit_row`` at parse time. The tables are partitioned by quarter, and a
    run overwrites only partitions with new records or changed source rows.

    Returns all stored rows, with the table name in ``target`` and, for rows that came from a delivery,
    the ``delivery_id``.
    """
    deliveries, *tables = read_tables(
        spark, source, DELIVERIES, CROSSWALK, LIMITS, STATUSES
    )
    output = resolve_output_location(
        spark, output, "billing_tables", [deliveries, *tables]
    )
    source_tables = dict(zip((CROSSWALK.name, LIMITS.name, STATUSES.name), tables))
    records = _append_new_deliveries(deliveries, source_tables[LIMITS.name], output)

    # Records are append-only, so the record count identifies the version of a quarter's partition.
    partition_key = F.col("effective_date").cast("string")
    versions = defaultdict(lambda: defaultdict(str))
    target_table = F.when(price_loads.has_hcpcs_code(), F.col("target")).otherwise(
        "quarantine"
    )
    for name, quarter, n_records in (
        records.groupBy(target_table, partition_key).count().collect()
    ):
        versions[name][quarter] += f"{n_records}"
    digests = union_tables(
        {
            name: df.groupBy(partition_key).agg(digest().alias("digest"))
            for name, df in source_tables.items()
        }
    )
    for quarter, source_digest, name in digests.collect():
        versions[name][quarter] += f"_{source_digest}"

    def refresh_table(name: str, build: Callable[[Column], DataFrame]) -> DataFrame:
        return refresh_partitioned_table(
            build, f"{output}/{name}", "effective_date", versions[name]
        )

    refresh_table("quarantine", records.filter(~price_loads.has_hcpcs_code()).where)
    stored_tables = {
        name: refresh_table(
            name,
            functools.partial(
                price_loads.extend_table, df, records.filter(target_table == name)
            ),
        )
        for name, df in source_tables.items()
    }
    return union_tables(stored_tables).select(*price_loads.RECORD_COLUMNS)


def revised_limits(spark: SparkSession, source: Source) -> DataFrame:
    """List payment limits superseded by later deliveries, so that affected claims can be repriced.

    Returns one row per accepted delivery, quarter and billing code whose limit differs from
    ``final_limit``, the most recently received limit. ``load_price_deliveries`` keeps only the final limit.
    """
    accepted_deliveries = reports.check_layouts(
        read_table(spark, source, DELIVERIES)
    ).filter(reports.all_ok())
    return price_loads.find_revised_limits(
        reports.read_report(accepted_deliveries, reports.LIMIT, "received_at")
    )


def read_crosswalk_files(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each well-formed raw crosswalk into clean, typed rows, skipping the preamble.

    Returns one row per delivery and record after the header, including footnotes and duplicates.
    Unparseable values in numeric columns become null.
    """
    records = reports.read_report(
        reports.check_layouts(read_table(spark, source, DELIVERIES)), reports.CROSSWALK
    )
    return pricing.clean_crosswalk(records).select(
        "delivery_id", "record_no", *pricing.CROSSWALK_COLUMNS
    )


def check_price_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Validate that each delivered report is present and has its column headers in the expected position.

    Returns one row per delivery and report, with an ``outcome`` of ``ok``, ``absent`` or ``bad_header``,
    the number of missing headers and, if none are missing, the data record count.
    """
    return reports.check_reports(
        reports.check_layouts(read_table(spark, source, DELIVERIES))
    )


def find_malformed_ndcs(spark: SparkSession, source: Source) -> DataFrame:
    """List priced NDCs that are not in 5-4-2 format, excluding billing codes that start with Q.

    Returns one row per quarter, billing code and NDC (including missing NDCs), with the number of
    affected price rows.
    """
    return pricing.find_malformed_ndcs(_load_merged_prices(spark, source))


def malformed_ndc_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count malformed NDCs per quarter and list up to ten examples.

    Exposes the pricing merge's warning as a table for dashboards and alerts.
    """
    return pricing.summarize_malformed_ndcs(_load_merged_prices(spark, source))


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of average sales price per quarter and payment status.

    Returns the median and the 90th and 99th percentiles. Each is an observed price with a rank error of
    at most 0.01% of the group size.
    """
    return pricing.approx_price_quantiles(_load_merged_prices(spark, source))


def pricing_join_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the pricing join for billing codes that are dropped or fan out.

    Returns one row per quarter and crosswalk code. ``finding`` is ``unpriced``, ``padded_key`` (only
    whitespace in the join key prevents a limit from matching), ``multiplied`` (duplicate limits or
    statuses) or ``ok``.
    """
    return pricing.pricing_join_audit(
        *read_tables(spark, source, CROSSWALK, LIMITS, STATUSES)
    )


def upsert_payment_limits(
    spark: SparkSession, source: Source, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert postings and their revisions into a stored table with one limit per code and quarter.

    ``output`` contains ``limits``, ``quarantine`` (postings without a code) and ``received`` (the log
    of all ingested postings). A rerun merges any postings missing from the log, regardless of arrival
    order.
    """
    postings = read_table(spark, source, LIMITS)
    output = resolve_output_location(spark, output, "payment_limits", [postings])
    limits_table = StoredTable(
        spark, f"{output}/limits", limits.LIMIT_SCHEMA, limits.merge_limit_entries
    )
    quarantine = StoredTable(spark, f"{output}/quarantine", postings.schema)
    ingest_log = StoredTable(spark, f"{output}/received", f"{LIMITS.ddl}, batch string")

    def merge_logged_batch(batch_id: str) -> None:
        rows = ingest_log.read().filter(F.col("batch") == batch_id)
        quarantine.merge(batch_id, rows.filter(F.isnull("hcpcs_code")))
        limits_table.merge(batch_id, limits.limit_entries(rows))

    # Batches are logged before they are merged, so only the last one can be incomplete after an interruption.
    if ingest_log.batches:
        merge_logged_batch(ingest_log.batches[-1])
    new_postings = lookup(
        postings,
        ingest_log.read().drop("batch"),
        postings.columns,
        how="left_anti",
        match_nulls=True,
    )
    bucket = F.pmod(F.xxhash64("limit_row"), F.lit(n_batches))
    new_postings, (bucket_ids,) = materialize_with_metrics(
        new_postings, "postings", F.collect_set(bucket)
    )
    for bucket_id in sorted(bucket_ids):
        batch_id = str(len(ingest_log.batches))
        ingest_log.merge(
            batch_id,
            new_postings.filter(bucket == bucket_id).withColumn(
                "batch", F.lit(batch_id)
            ),
        )
        merge_logged_batch(batch_id)
    release_materialized(new_postings)
    return limits_table.read().drop("posted_at")


def price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in each code's limit between its priced quarters and rank the increases.

    Uses the final revised limits, skipping null and non-positive values. Rank 1 is the quarter's largest
    ``change_ratio``, and ties share a rank.
    """
    return limits.price_changes(read_table(spark, source, LIMITS))


def price_periods(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write validity periods for point-in-time lookups of each code's payment limit.

    Returns one row per code and run of consecutive quarters with the same final limit. Both dates are
    inclusive, and the end date is null while the limit is still in effect.
    """
    postings = read_table(spark, source, LIMITS)
    output = resolve_output_location(spark, output, "price_periods", [postings])
    return write_table(limits.price_periods(postings), output)


def package_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Convert limits per billing unit into one comparable price per package and quarter.

    ``package_price`` is the limit times the package's billing units, and ``unit_price`` is that price
    divided by the quantity in the package. If a package has multiple billing codes, the lowest unit
    price is used.
    """
    return billing.package_prices(*read_tables(spark, source, CROSSWALK, LIMITS))


def cheapest_alternative(spark: SparkSession, source: Source) -> DataFrame:
    """Find the cheapest interchangeable package and the savings for each currently priced package.

    Uses the latest quarter and the latest release. ``price_ratio`` is the lowest unit price in the
    class divided by the package's own, so 0.8 means a 20% saving.
    """
    crosswalk, postings, releases = read_tables(
        spark, source, CROSSWALK, LIMITS, RELEASES
    )
    is_latest_quarter = Calendar.of(crosswalk, "effective_date").is_latest()
    prices = billing.package_prices(
        crosswalk.filter(is_latest_quarter), postings.filter(is_latest_quarter)
    )
    return billing.cheapest_alternative(prices, get_current_packages(releases))


def class_prices_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each class's price range per quarter, using the catalog release in effect at the time.

    Returns one row per quarter and class, with the minimum, exact median and maximum unit price.
    Packages with no code in that release are grouped under a null code.
    """
    crosswalk, postings, releases = read_tables(
        spark, source, CROSSWALK, LIMITS, RELEASES
    )
    return billing.class_prices_as_of(
        billing.package_prices(crosswalk, postings), releases
    )


def infer_billing_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Infer billing codes for packages missing from the latest crosswalk, based on their class.

    Suggests the most common billing code among the class's packages. ``confidence`` is the fraction of
    the class's billed packages that use that code.
    """
    crosswalk, releases = read_tables(spark, source, CROSSWALK, RELEASES)
    return billing.infer_billing_codes(
        filter_latest_date(crosswalk, "effective_date"), get_current_packages(releases)
    )


def package_size_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find package size mismatches between the latest crosswalk and the directory, which affect unit prices.

    Returns one row per package, billing code and stated size that differs by more than 1%, with the
    package description. The error may be in either source.
    """
    crosswalk, packages, products = read_tables(
        spark, source, CROSSWALK, PACKAGES, PRODUCTS
    )
    listings = conform_directory(packages, products)
    return billing.package_size_conflicts(
        filter_latest_date(crosswalk, "effective_date"), listings
    )


def crosswalk_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Report quarter-over-quarter changes to the crosswalk's packages and their billing codes.

    Returns one row per quarter and package that is ``added``, ``removed`` or ``reassigned``, with its
    old and new billing codes.
    """
    return billing.crosswalk_changes(read_table(spark, source, CROSSWALK))


def _load_merged_prices(spark: SparkSession, source: Source) -> DataFrame:
    return pricing.merge_pricing(
        *read_tables(spark, source, CROSSWALK, LIMITS, STATUSES)
    )


def _append_new_deliveries(
    deliveries: DataFrame, source_limits: DataFrame, output: str
) -> DataFrame:
    """Atomically append records from new deliveries to the ``records`` log and return the full log."""
    schema = price_loads.extract_delivery_records(
        reports.check_layouts(deliveries)
    ).schema.toNullable()
    record_log = StoredTable(
        deliveries.sparkSession,
        f"{output}/records",
        schema,
        partition=F.col("effective_date"),
    )
    assigned_ids = record_log.read().select("limit_row")
    source_ids = source_limits.select("limit_row")
    if collision := source_ids.join(assigned_ids, "limit_row", "left_semi").first():
        raise InputError(
            f"input {LIMITS.name}: limit_row {collision.limit_row} was given to a delivered limit in {output}"
        )
    with freeing_tables():
        new_deliveries = deliveries.join(
            record_log.read().select("delivery_id").distinct(),
            "delivery_id",
            "left_anti",
        )
        new_deliveries = materialize(
            reports.check_layouts(new_deliveries), "deliveries"
        )
        _report_rejected_deliveries(new_deliveries, output, refresh_csv_table)
        records, (n_records,) = materialize_with_metrics(
            price_loads.extract_delivery_records(new_deliveries),
            "records",
            F.count("*"),
        )
        if n_records:
            (max_limit_row,) = (
                source_ids.union(assigned_ids)
                .agg(F.zeroifnull(F.max("limit_row")))
                .first()
            )
            record_log.merge(
                str(len(record_log.batches)),
                price_loads.number_postings(records, max_limit_row),
            )
    return record_log.read()


def _report_rejected_deliveries(
    deliveries: DataFrame, output: str, writer: Callable = write_csv_table
) -> None:
    rejected_deliveries = reports.find_rejected_deliveries(deliveries).select(
        "delivery_id", "effective_date", "reason"
    )
    if n_rejected := writer(rejected_deliveries, f"{output}/refused"):
        logger.warning(
            "Refused %d deliveries; the reasons are in %s/refused", n_rejected, output
        )


def _publish_prices(rows: DataFrame, output: str) -> DataFrame:
    """Write the prices as CSV, logging a warning for malformed NDCs without dropping them."""
    prices, (n_malformed,) = materialize_with_metrics(
        rows, "prices", F.count_if(pricing.has_malformed_ndc())
    )
    if n_malformed:
        examples = sorted(
            row.ndc for row in pricing.sample_malformed_ndcs(prices).collect()
        )
        logger.warning(
            "%d prices outside the Q codes have an NDC that is not 5-4-2, such as %s",
            n_malformed,
            examples,
        )
    n_prices = write_csv_table(prices, output)
    logger.info("Wrote %d prices to %s", n_prices, output)
    return prices
