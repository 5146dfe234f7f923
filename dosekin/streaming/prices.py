"""Streaming jobs for pricing reports, crosswalk rows and payment limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.operators import pricing, reports
from dosekin.operators.keyed import lookup
from dosekin.sources.outputs import resolve_output_location
from dosekin.sources.schemas import CROSSWALK, DELIVERIES, LIMITS
from dosekin.sources.store import StoredTable, partition_by_quarter_and_bucket
from dosekin.sources.tables import Source
from dosekin.streaming.runner import (
    DEFAULT_BATCHES,
    process_available,
    read_append_stream,
)

DELIVERED_SCHEMA = (
    "effective_start_date date, hcpcs_code string, ndc string, received_at timestamp_ntz, delivery_id bigint, "
    "payment_limit double, asp double"
)
LINK_SCHEMA = "effective_date date, hcpcs_code string, ndc string"
POSTING_SCHEMA = (
    "effective_date date, hcpcs_code string, limit_row bigint, payment_limit double"
)
JOINED_SCHEMA = f"{LINK_SCHEMA}, limit_row bigint, payment_limit double, asp double"


def stream_price_deliveries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert prices from incoming raw report deliveries, keeping the most recently received price per key.

    Existing prices that are missing from a delivery are retained. Writes two tables under ``output``:
    ``prices``, and ``quarantine`` for rejected deliveries with their files and rejection reason.
    """
    output = resolve_output_location(spark, output, "price_stream")
    delivery_stream = reports.check_layouts(
        read_append_stream(spark, source, DELIVERIES, output, n_batches)
    )
    prices_table = StoredTable(
        spark, f"{output}/prices", DELIVERED_SCHEMA, _get_latest_prices
    )
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", f"{DELIVERIES.ddl}, reason string"
    )

    def upsert_batch(deliveries: DataFrame, batch_id: str) -> None:
        merged = pricing.merge_deliveries(deliveries).filter(F.isnotnull("ndc"))
        prices_table.merge(
            batch_id,
            lookup(
                merged, deliveries.select("delivery_id", "received_at"), ["delivery_id"]
            ),
        )
        quarantine_table.merge(batch_id, reports.find_rejected_deliveries(deliveries))

    process_available(delivery_stream, output, upsert_batch)
    return prices_table.read().drop("received_at")


def stream_price_join(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Price crosswalk rows by incrementally joining the crosswalk and payment limit streams.

    Either side can arrive arbitrarily late, so both are retained indefinitely. They are stored as tables
    under ``output`` because the state store of a stream-stream join could neither evict them nor split
    a skewed billing code. Each new row reads only the other side's partition for its quarter and code.
    A matched pair is appended to ``prices`` in the micro-batch that contains the later of its two rows.
    """
    output = resolve_output_location(spark, output, "price_join")
    partition = partition_by_quarter_and_bucket("effective_date", "hcpcs_code")
    crosswalk_table = StoredTable(
        spark, f"{output}/crosswalk", LINK_SCHEMA, partition=partition
    )
    limits_table = StoredTable(
        spark, f"{output}/limits", POSTING_SCHEMA, partition=partition
    )
    prices_table = StoredTable(spark, f"{output}/prices", JOINED_SCHEMA)
    crosswalk_stream = pricing.clean_crosswalk(
        read_append_stream(spark, source, CROSSWALK, output, n_batches)
    )
    limits_stream = read_append_stream(spark, source, LIMITS, output, n_batches)
    combined_stream = crosswalk_stream.select(
        *crosswalk_table.columns, F.lit(True).alias("is_link")
    ).unionByName(
        limits_stream.select(*limits_table.columns, F.lit(False).alias("is_link")),
        allowMissingColumns=True,
    )

    def join_batch(rows: DataFrame, batch_id: str) -> None:
        new_crosswalk = rows.filter("is_link").select(crosswalk_table.columns)
        new_limits = rows.filter("NOT is_link").select(limits_table.columns)
        stored_crosswalk = crosswalk_table.read_near(new_limits)
        stored_limits = limits_table.read_near(new_crosswalk)
        joined = pricing.join_payment_limits(
            new_crosswalk, stored_limits.unionByName(new_limits)
        ).unionByName(pricing.join_payment_limits(stored_crosswalk, new_limits))
        # This write order ensures that a retried batch never reads its own rows as previously stored data.
        prices_table.merge(batch_id, pricing.derive_asp(joined))
        crosswalk_table.merge(batch_id, new_crosswalk)
        limits_table.merge(batch_id, new_limits)

    process_available(
        combined_stream.filter(F.isnotnull("hcpcs_code")), output, join_batch
    )
    return prices_table.read()


def _get_latest_prices(rows: DataFrame) -> DataFrame:
    """Return the row with the highest payment limit from the most recently received delivery for each key."""
    key_columns = ("effective_start_date", "hcpcs_code", "ndc")
    latest_price = F.max(F.struct("received_at", "delivery_id", "payment_limit", "asp"))
    return (
        rows.groupBy(*key_columns)
        .agg(latest_price.alias("winner"))
        .select(*key_columns, "winner.*")
    )
