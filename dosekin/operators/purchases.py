"""Map purchase history to equivalence classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.ndc import normalize_ndc
from dosekin.functions.numbers import is_positive
from dosekin.operators.keyed import FEW_KEYS, large, lookup
from dosekin.operators.releases import CODE
from dosekin.sources.workspace import materialize


def match_ndcs(
    rows: DataFrame,
    column: str,
    entries: DataFrame,
    name: str,
    is_distinct: bool = False,
) -> DataFrame:
    """Add ``name`` by looking up the raw NDC in ``column``, falling back to its normalized 5-4-2 form.

    ``entries`` has two columns: a unique NDC and its value. The two forms can only conflict when an entry's NDC
    is not normalized. Those few entries determine each row's join key, so the full lookup table is joined once.
    If ``is_distinct``, the column has no hot keys to split, so entries partitioned by NDC are not shuffled again.
    """
    entries = entries.toDF("matched_ndc", name)
    normalized_ndc = normalize_ndc(column)
    unnormalized = entries.select(F.col("matched_ndc").alias(column)).filter(
        ~normalized_ndc.eqNullSafe(F.col(column))
    )
    flagged = lookup(
        rows,
        materialize(unnormalized, "irregular_ndcs").withColumn(
            "as_written", F.col(column)
        ),
        [column],
    )
    keyed = flagged.withColumn("matched_ndc", F.coalesce("as_written", normalized_ndc))
    join_keys = ["matched_ndc"]
    matched = (
        keyed.join(large(entries), join_keys, "left")
        if is_distinct
        else lookup(keyed, large(entries), join_keys)
    )
    return matched.select(*rows.columns, name)


def match_purchased_ndcs(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct purchased ``ndc`` with its ``catalog_ndc``, class code and ``package_count`` (null if unmatched)."""
    entries = catalog.groupBy("ndc").agg(
        F.max(F.struct(F.col("ndc").alias("catalog_ndc"), CODE, "package_count"))
    )
    ndcs = purchases.select("ndc").distinct()
    return match_ndcs(ndcs, "ndc", entries, "entry", is_distinct=True).select(
        "ndc", "entry.*"
    )


def enrich_purchases(
    purchases: DataFrame, catalog: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Add ``catalog_ndc``, class code and ``units`` to each purchase line, and a reject ``reason`` if it is invalid.

    Pass the materialized result of :func:`match_purchased_ndcs` as ``matches`` to reuse it across steps.
    """
    if matches is None:
        matches = match_purchased_ndcs(purchases, catalog)
    units = F.col("packages") * F.col("package_count")
    reason = F.coalesce(_get_line_reject_reason(), _get_catalog_reject_reason())
    return lookup(purchases, large(matches), ["ndc"]).withColumns(
        {"units": units, "reason": reason}
    )


def find_rejected_purchases(purchases: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the lines :func:`enrich_purchases` rejects and their ``reason``, using the same materialized ``matches``.

    If few NDCs are rejected, they are broadcast to avoid shuffling the purchase lines.
    """
    rejected_ndcs = matches.select(
        "ndc", _get_catalog_reject_reason().alias("reason")
    ).dropna(subset="reason")
    rejected_ndcs = (
        F.broadcast(rejected_ndcs)
        if rejected_ndcs.count() <= FEW_KEYS
        else large(rejected_ndcs)
    )
    flagged = lookup(purchases, rejected_ndcs, ["ndc"], match_nulls=True)
    return flagged.withColumn(
        "reason", F.coalesce(_get_line_reject_reason(), "reason")
    ).dropna(subset="reason")


def aggregate_class_spend(lines: DataFrame) -> DataFrame:
    """Compute yearly spend per class and what the same units would cost using its cheapest purchased package."""
    sums = [F.sum(name).alias(name) for name in ("n_lines", "spend", "units")]
    cheapest = F.min(
        F.struct(F.try_divide("spend", "units").alias("unit_cost"), "catalog_ndc")
    )
    return (
        lines.withColumns(
            {
                "purchase_year": F.year("purchase_date"),
                "n_lines": F.lit(1),
                "spend": F.col("total"),
            }
        )
        .groupBy(CODE, "purchase_year", "catalog_ndc")
        .agg(*sums)
        .groupBy(CODE, "purchase_year")
        .agg(sums[0], F.count("*").alias("n_ndcs"), *sums[1:], cheapest.alias("best"))
        .withColumns(
            {
                "best_ndc": F.col("best.catalog_ndc"),
                "best_spend": F.col("best.unit_cost") * F.col("units"),
            }
        )
        .drop("best")
    )


def _get_line_reject_reason() -> Column:
    is_complete = (
        F.isnotnull("purchase_date") & is_positive("packages") & is_positive("total")
    )
    return F.when(~is_complete.eqNullSafe(True), "bad_line")


def _get_catalog_reject_reason() -> Column:
    return (
        F.when(F.isnull("catalog_ndc"), "unknown_ndc")
        .when(F.isnull(CODE), "no_code")
        .when(F.coalesce("package_count", F.lit(0)) <= 0, "no_package_count")
    )
