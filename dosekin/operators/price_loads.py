"""Load delivered pricing reports as additional rows of the three billing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.text import trim_unicode
from dosekin.operators import reports
from dosekin.operators.keyed import lookup, union_tables
from dosekin.operators.ordered import number_rows
from dosekin.operators.pricing import CROSSWALK_TEXT_COLUMNS
from dosekin.sources.schemas import CROSSWALK, LIMITS, STATUSES
from dosekin.sources.workspace import materialize

TARGET_TABLES = {
    reports.CROSSWALK: CROSSWALK,
    reports.LIMIT: LIMITS,
    reports.STATUS: STATUSES,
}

# Combined columns of the three reports. ``target`` names a record's table; other tables' columns are null.
RECORD_COLUMNS = (
    *("target", "delivery_id", "effective_date", "hcpcs_code"),
    *(
        "short_description",
        "labeler_name",
        "ndc2",
        "drug_name",
        "pkg_size",
        "pkg_qty",
        "billunitspkg",
    ),
    *("limit_row", "payment_limit", "posted_at", "si"),
)


def extract_delivery_records(deliveries: DataFrame) -> DataFrame:
    """Extract records, with their ``received_at``, from deliveries that passed ``check_layouts``.

    Payment limits use ``received_at`` as ``posted_at`` and have no ``limit_row`` yet.
    """
    accepted = deliveries.filter(reports.all_ok())
    tables = {
        table.name: reports.read_report(accepted, report, "received_at")
        for report, table in TARGET_TABLES.items()
    }
    trimmed_columns = {
        name: trim_unicode(name) for name in (*CROSSWALK_TEXT_COLUMNS, "labeler_name")
    }
    posting_columns = {
        "limit_row": F.lit(None).cast("bigint"),
        "posted_at": F.col("received_at"),
    }
    tables[CROSSWALK.name] = tables[CROSSWALK.name].withColumns(trimmed_columns)
    tables[LIMITS.name] = tables[LIMITS.name].withColumns(posting_columns)
    return union_tables(tables)


def number_postings(records: DataFrame, last_limit_row: int) -> DataFrame:
    """Assign ``limit_row`` to payment limit records in order of receipt, starting after ``last_limit_row``."""
    is_limit = F.col("target") == LIMITS.name
    order_by = ["received_at", "delivery_id", "record_no"]
    postings = number_rows(
        records.filter(is_limit), order_by, "limit_row", last_limit_row + 1
    )
    return records.filter(~is_limit).unionByName(postings)


def has_hcpcs_code() -> Column:
    return F.coalesce("hcpcs_code", F.lit("")) != ""


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest delivery's records for each table, quarter, billing code and package."""
    keys = ["target", "effective_date", "hcpcs_code", "ndc2"]
    delivery = F.struct("received_at", "delivery_id")
    latest_deliveries = records.groupBy(keys).agg(F.max(delivery).alias("winner"))
    return lookup(
        records, latest_deliveries, keys, how="inner", match_nulls=True
    ).filter(delivery == F.col("winner"))


def extend_table(
    original: DataFrame, records: DataFrame, is_wanted: Column
) -> DataFrame:
    """Union a billing table with its latest ``records`` and their ``delivery_id``, for quarters matching ``is_wanted``."""
    new_rows = get_latest_records(records.filter(is_wanted)).select(
        *original.columns, "delivery_id"
    )
    return original.filter(is_wanted).unionByName(new_rows, allowMissingColumns=True)


def find_revised_limits(records: DataFrame) -> DataFrame:
    """Find delivered payment limits that differ from the latest limit for the same code and quarter.

    If a delivery has several limits for a code and quarter, the highest is used.
    """
    keys = ["effective_date", "hcpcs_code"]
    delivery_columns = ["received_at", "delivery_id"]
    limits = (
        records.filter(has_hcpcs_code())
        .groupBy(*keys, *delivery_columns)
        .agg(F.max("payment_limit").alias("payment_limit"))
    )
    limits = materialize(limits, "delivered_limits")
    latest_limits = limits.groupBy(keys).agg(
        F.max(F.struct(*delivery_columns, "payment_limit")).alias("final")
    )
    return (
        lookup(limits, latest_limits, keys, how="inner")
        .filter("NOT payment_limit <=> final.payment_limit")
        .selectExpr(
            *keys,
            "delivery_id",
            "payment_limit",
            "final.delivery_id AS final_delivery_id",
            "final.payment_limit AS final_limit",
            "try_divide(final.payment_limit, payment_limit) AS change_ratio",
        )
    )
