"""Join the crosswalk, payment limits and payment statuses into package prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.ndc import is_valid_ndc
from dosekin.functions.numbers import is_finite
from dosekin.functions.text import trim_unicode
from dosekin.operators import reports
from dosekin.operators.keyed import lookup, top_per_key

# Payment limit = average sales price * (1 + markup).
DEFAULT_MARKUP = 0.06

# Billing codes with this prefix cover products that have identifiers other than NDCs.
EXEMPT_CODE_PREFIX = "Q"

N_EXAMPLES = 10

QUARTER_KEY = ("hcpcs_code", "effective_date")

CROSSWALK_TEXT_COLUMNS = ("hcpcs_code", "short_description", "ndc2", "drug_name")
CROSSWALK_RENAMES = {
    "short_description": "description",
    "ndc2": "ndc",
    "billunitspkg": "billing_units_per_package",
}
CROSSWALK_COLUMNS = (
    "hcpcs_code",
    "description",
    "ndc",
    "drug_name",
    "pkg_size",
    "pkg_qty",
    "billing_units_per_package",
)


def clean_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Trim the crosswalk's text columns and rename columns to match the published schema."""
    trimmed = crosswalk.withColumns(
        {name: trim_unicode(name) for name in CROSSWALK_TEXT_COLUMNS}
    )
    return trimmed.withColumnsRenamed(CROSSWALK_RENAMES)


def derive_asp(prices: DataFrame, markup: float = DEFAULT_MARKUP) -> DataFrame:
    """Add ``asp``, the average sales price: ``payment_limit`` without its markup, rounded to 3 decimal places."""
    return prices.withColumn(
        "asp", F.rint(F.col("payment_limit") / (1 + markup) * 1000) / 1000
    )


def join_payment_limits(
    crosswalk: DataFrame, limits: DataFrame, keys: Sequence[str] = QUARTER_KEY
) -> DataFrame:
    """Join a cleaned crosswalk to payment limits. Unmatched rows are dropped, and duplicate limits cause fan-out."""
    return lookup(crosswalk, limits, keys, how="inner")


def join_status_indicators(
    df: DataFrame, statuses: DataFrame, keys: Sequence[str] = QUARTER_KEY
) -> DataFrame:
    """Left join each code's ``status_indicator``. Duplicate statuses cause fan-out."""
    return df.join(
        statuses.select(*keys, F.col("si").alias("status_indicator")),
        list(keys),
        "left",
    )


def merge_pricing(
    crosswalk: DataFrame,
    limits: DataFrame,
    statuses: DataFrame,
    markup: float = DEFAULT_MARKUP,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build package-level prices by joining on code, quarter and any extra join keys in ``within``.

    The two per-code tables are joined first, so the much larger crosswalk is joined only once.
    """
    keys = (*within, *QUARTER_KEY)
    limits_with_status = join_status_indicators(
        limits.select(*keys, "payment_limit"), statuses, keys
    )
    return join_payment_limits(
        clean_crosswalk(crosswalk), derive_asp(limits_with_status, markup), keys
    ).select(
        *within,
        *CROSSWALK_COLUMNS,
        "payment_limit",
        "asp",
        "status_indicator",
        F.col("effective_date").alias("effective_start_date"),
    )


def merge_deliveries(
    deliveries: DataFrame, markup: float = DEFAULT_MARKUP
) -> DataFrame:
    """Build prices for each delivery whose three raw reports passed ``check_layouts``."""
    crosswalk = reports.read_report(
        deliveries.filter(reports.all_ok()), reports.CROSSWALK
    )
    limits = reports.read_report(deliveries, reports.LIMIT)
    statuses = reports.read_report(deliveries, reports.STATUS)
    return merge_pricing(crosswalk, limits, statuses, markup, within=["delivery_id"])


def has_malformed_ndc() -> Column:
    """Return whether ``ndc`` is missing or not in 5-4-2 format, unless the billing code is exempt."""
    is_exempt = F.coalesce(
        F.col("hcpcs_code").startswith(EXEMPT_CODE_PREFIX), F.lit(False)
    )
    return ~is_valid_ndc(F.col("ndc")) & ~is_exempt


def find_malformed_ndcs(prices: DataFrame) -> DataFrame:
    """Return each malformed NDC and its row count per quarter and billing code."""
    return (
        prices.filter(has_malformed_ndc())
        .groupBy("effective_start_date", "hcpcs_code", "ndc")
        .agg(F.count("*").alias("n_rows"))
    )


def count_malformed_ndcs(prices: DataFrame) -> DataFrame:
    """Count total rows and rows with a malformed NDC per quarter."""
    return prices.groupBy("effective_start_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_malformed_ndc()).alias("n_malformed"),
    )


def sample_malformed_ndcs(prices: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ten distinct malformed NDCs in ascending order, overall or per group."""
    malformed = prices.filter(has_malformed_ndc() & F.isnotnull("ndc"))
    return top_per_key(
        malformed.select(*group_by, "ndc").distinct(), group_by, "ndc", N_EXAMPLES
    )


def summarize_malformed_ndcs(prices: DataFrame) -> DataFrame:
    """Return malformed NDC counts and examples per quarter."""
    quarter = "effective_start_date"
    examples = (
        sample_malformed_ndcs(prices, [quarter])
        .groupBy(quarter)
        .agg(F.sort_array(F.collect_list("ndc")).alias("examples"))
    )
    summary = count_malformed_ndcs(prices).join(examples, quarter, "left")
    return summary.withColumn("examples", F.coalesce("examples", F.array()))


def approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of ``asp`` per quarter and status."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "asp", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        prices.filter(is_finite("asp"))
        .groupBy("effective_start_date", "status_indicator")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(f"asp_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def pricing_join_audit(
    crosswalk: DataFrame, limits: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Report why the pricing join drops, keeps or fans out the rows of each crosswalk code and quarter.

    The three tables are counted in one aggregation; the join itself is not run.
    """
    code = F.col("hcpcs_code")
    trimmed_code = trim_unicode("hcpcs_code")

    def tag_rows(df: DataFrame, key: Column, counter: Column) -> DataFrame:
        return df.select(
            "effective_date", key.alias("hcpcs_code"), counter.alias("counter")
        )

    limit_counter = F.when(code == trimmed_code, "n_limits").when(
        code != trimmed_code, "n_padded_limits"
    )
    counters = ("n_crosswalk", "n_limits", "n_statuses", "n_padded_limits")
    finding = (
        F.when((F.col("n_limits") == 0) & (F.col("n_padded_limits") > 0), "padded_key")
        .when(F.col("n_limits") == 0, "unpriced")
        .when(F.col("n_merged") > F.col("n_crosswalk"), "multiplied")
        .otherwise("ok")
    )
    return (
        tag_rows(crosswalk, trimmed_code, F.lit("n_crosswalk"))
        .unionByName(tag_rows(limits, trimmed_code, limit_counter))
        .unionByName(tag_rows(statuses, code, F.when(code.isNotNull(), "n_statuses")))
        .groupBy("effective_date", "hcpcs_code")
        .agg(*(F.count_if(F.col("counter") == name).alias(name) for name in counters))
        .filter(F.col("n_crosswalk") > 0)
        .withColumn(
            "n_merged", F.expr("n_crosswalk * n_limits * greatest(n_statuses, 1)")
        )
        .withColumn("finding", finding)
    )
