"""Analyse the suppliers of each equivalence class and find alternative packages.

Unless stated otherwise, ``packages`` has one row per ``ndc`` with its code and ``supplier``. Each
class is aggregated first and the result joined back, which avoids a self-join within the class.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosekin.functions.ndc import normalize_ndc
from dosekin.operators.concepts import deduplicate_candidates
from dosekin.operators.keyed import (
    first_per_key,
    lookup,
    most_frequent,
    top_per_key,
    total,
)
from dosekin.operators.ordered import add_running_total
from dosekin.operators.releases import CODE
from dosekin.operators.timeline import Calendar
from dosekin.sources.workspace import materialize

# Sentinel day number for open-ended spans, later than any valid date.
OPEN_END_DAY = 2**32


def aggregate_supplier_offers(packages: DataFrame) -> DataFrame:
    """Return the package count (``n_offered``) and lowest NDC (``first_ndc``) per class and supplier."""
    return (
        packages.filter(F.isnotnull("supplier"))
        .groupBy(CODE, "supplier")
        .agg(F.count("*").alias("n_offered"), F.min("ndc").alias("first_ndc"))
    )


def find_alternatives(packages: DataFrame, n_listed: int = 5) -> DataFrame:
    """Count each package's same-class alternatives from other suppliers, and list one NDC each for up to ``n_listed``."""
    offers = materialize(aggregate_supplier_offers(packages), "offers")
    # Keep one extra supplier, since the package's own supplier may be among them.
    top_offers = (
        top_per_key(offers, [CODE], "first_ndc", n_listed + 1)
        .groupBy(CODE)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_ndc", "supplier"))).alias(
                "leaders"
            )
        )
    )
    class_stats = offers.groupBy(CODE).agg(
        F.sum("n_offered").alias("n_in_class"), F.count("*").alias("n_suppliers")
    )
    other_offers = F.filter(
        "leaders", lambda offer: ~offer["supplier"].eqNullSafe(F.col("supplier"))
    )
    return (
        lookup(packages, offers, [CODE, "supplier"])
        .transform(lookup, class_stats.join(top_offers, CODE), [CODE])
        .fillna(0, ["n_offered", "n_in_class", "n_suppliers"])
        .select(
            "ndc",
            CODE,
            F.expr("n_in_class - n_offered AS n_alternatives"),
            F.expr("n_suppliers - if(supplier IS NULL, 0, 1) AS n_other_suppliers"),
            F.coalesce(
                F.slice(other_offers["first_ndc"], 1, n_listed), F.array()
            ).alias("alternatives"),
        )
    )


def class_suppliers(packages: DataFrame) -> DataFrame:
    """Compute each class's supplier count, top supplier and Herfindahl-Hirschman index (sum of squared shares)."""
    n_supplied = F.when(F.isnotnull("supplier"), F.col("count").cast("double"))
    return (
        packages.groupBy(CODE, "supplier")
        .count()
        .groupBy(CODE)
        .agg(
            F.sum("count").alias("n_packages"),
            F.count("supplier").alias("n_suppliers"),
            most_frequent("supplier", "count").alias("top_supplier"),
            (
                F.sum(n_supplied * n_supplied) / (F.sum(n_supplied) * F.sum(n_supplied))
            ).alias("concentration"),
        )
    )


def supplier_exit_impact(packages: DataFrame) -> DataFrame:
    """Per supplier, count the classes that its exit would leave with no supplier or only one."""
    offers = aggregate_supplier_offers(packages).drop("first_ndc")
    supplier_counts = offers.groupBy(CODE).agg(F.count("*").alias("n_suppliers"))
    is_sole_supplier = F.col("n_suppliers") == 1
    return (
        lookup(offers, supplier_counts, [CODE])
        .groupBy("supplier")
        .agg(
            F.sum("n_offered").alias("n_packages"),
            F.count("*").alias("n_classes"),
            F.count_if(is_sole_supplier).alias("n_sole_classes"),
            total("n_offered", is_sole_supplier).alias("n_stranded_packages"),
            F.count_if(F.col("n_suppliers") == 2).alias("n_duopoly_classes"),
        )
    )


def ingredient_exposure(
    packages: DataFrame, ndc_map: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Per ingredient, count the packages, classes and suppliers that a recall could affect.

    ``ingredients`` maps concepts to ingredients. Every concept mapped to a package is included,
    not only the selected one, since false positives are safer than false negatives in a recall.
    """
    return (
        lookup(deduplicate_candidates(ndc_map), packages, ["ndc"], how="inner")
        .transform(lookup, ingredients, ["rxcui"], how="inner")
        .groupBy("ingredient_rxcui", "ingredient", CODE, "supplier")
        .agg(F.count_distinct("ndc").alias("n_packages"))
        .groupBy("ingredient_rxcui", "ingredient")
        .agg(
            F.sum("n_packages").alias("n_packages"),
            F.count_distinct(CODE).alias("n_classes"),
            F.count_distinct("supplier").alias("n_suppliers"),
        )
    )


def deprecated_replacements(releases: DataFrame) -> DataFrame:
    """Find a current replacement for each package that no longer has a code, preferring the same supplier."""
    calendar = Calendar.of(releases, "release_date")
    coded = releases.filter(F.isnotnull(CODE)).select(
        "ndc", "release_date", CODE, "supplier"
    )
    deprecated = first_per_key(coded, ["ndc"], -F.unix_date("release_date")).filter(
        ~calendar.is_latest()
    )
    current = coded.filter(calendar.is_latest()).distinct()
    class_stats = current.groupBy(CODE).agg(
        F.count("*").alias("n_candidates"), F.min("ndc").alias("any_ndc")
    )
    return (
        lookup(deprecated, class_stats, [CODE])
        .transform(lookup, aggregate_supplier_offers(current), [CODE, "supplier"])
        .selectExpr(
            "ndc",
            "release_date AS last_release",
            f"{CODE} AS last_code",
            "coalesce(n_candidates, 0) AS n_candidates",
            "coalesce(first_ndc, any_ndc) AS replacement_ndc",
            "first_ndc IS NOT NULL AS same_supplier",
        )
    )


def class_market_periods(
    packages: DataFrame, directory_packages: DataFrame
) -> DataFrame:
    """Merge each class's overlapping or adjacent marketing spans into continuous periods, excluding samples."""
    spans = materialize(
        _join_marketing_spans(packages.select("ndc", CODE), directory_packages), "spans"
    )
    # Pre-aggregation limits the window input to one row per class and day, regardless of class size.
    class_window = Window.partitionBy(CODE).orderBy("start")
    prev_max_stop = F.max("stop").over(
        class_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        spans.groupBy(CODE, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_stop + 1, F.lit(True))
        )
        .withColumn(
            "first_day",
            F.max(F.when(F.col("opens"), F.col("start"))).over(class_window),
        )
        .select(CODE, "start", F.date_from_unix_date("first_day").alias("period_start"))
    )
    last_day = F.nullif(F.max("stop"), F.lit(OPEN_END_DAY)).cast("int")
    return (
        lookup(spans, periods, [CODE, "start"])
        .groupBy(CODE, "period_start")
        .agg(
            F.date_from_unix_date(last_day).alias("period_end"),
            F.count_distinct("ndc").alias("n_packages"),
        )
    )


def class_shortage_risk(
    packages: DataFrame, directory_packages: DataFrame
) -> DataFrame:
    """Return each marketed class's supply as of ``release_date`` and after all announced discontinuations."""
    release_day = F.unix_date("release_date")
    conditions = {
        "now": release_day.between(F.col("start"), F.col("stop")),
        "left": F.col("stop") == OPEN_END_DAY,
    }
    counts = (
        F.count_distinct(F.when(condition, F.col(column))).alias(f"n_{entity}_{state}")
        for state, condition in conditions.items()
        for entity, column in (("packages", "ndc"), ("suppliers", "supplier"))
    )
    classes = (
        _join_marketing_spans(packages, directory_packages)
        .groupBy(CODE)
        .agg(*counts, F.max("stop").alias("stop"))
    )
    classes = materialize(classes.filter("n_packages_now > 0"), "marketed_classes")
    risk_cols = ["n_suppliers_left", "stop"]
    risk_ranks = add_running_total(
        classes.groupBy(risk_cols).count(), [], risk_cols, "count"
    ).select(
        *risk_cols,
        F.date_from_unix_date(F.nullif("stop", F.lit(OPEN_END_DAY)).cast("int")).alias(
            "supply_ends"
        ),
        (F.col("total_before") + 1).alias("risk_rank"),
    )
    return lookup(classes, risk_ranks, risk_cols).drop("stop")


def extract_marketing_spans(directory_packages: DataFrame) -> DataFrame:
    """Return the valid, non-sample marketing spans per ``ndc``, as inclusive ``start`` and ``stop`` epoch days."""
    return (
        directory_packages.filter(~F.col("sample_package").eqNullSafe("Y"))
        .select(
            normalize_ndc("ndcpackagecode").alias("ndc"),
            F.unix_date("startmarketingdate").alias("start"),
            F.coalesce(F.unix_date("endmarketingdate"), F.lit(OPEN_END_DAY)).alias(
                "stop"
            ),
        )
        .filter("start <= stop")
    )


def _join_marketing_spans(
    packages: DataFrame, directory_packages: DataFrame
) -> DataFrame:
    """Join packages to the output of :func:`extract_marketing_spans`, returning one row per span."""
    return lookup(
        extract_marketing_spans(directory_packages), packages, ["ndc"], how="inner"
    )
