"""Fuzzy matching and machine learning jobs. Each model logs its performance on held-out rows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.operators import biologics, catalog, corrections, matching, predictions
from dosekin.operators.directory import conform_directory
from dosekin.operators.terminology import lookup_dose_form
from dosekin.operators.timeline import filter_latest_date
from dosekin.plans.inputs import read_catalog_inputs
from dosekin.sources.schemas import (
    CONCEPT_NAMES,
    LIMITS,
    NDC_MAP,
    PACKAGES,
    PRODUCTS,
    RELEASES,
    RULES,
)
from dosekin.sources.tables import Source, read_table, read_tables
from dosekin.sources.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def similar_suppliers(
    spark: SparkSession, source: Source, threshold: float = 0.7
) -> DataFrame:
    """Find supplier names that are likely spelling variants of the same company.

    One row per pair of names whose alphanumeric characters have a trigram similarity of at least
    ``threshold``. These duplicates inflate supplier counts.
    """
    return matching.find_similar_suppliers(
        read_table(spark, source, PRODUCTS), threshold
    )


def lookalike_classes(
    spark: SparkSession, source: Source, threshold: float = 0.9
) -> DataFrame:
    """Find current classes with near-duplicate descriptions: missed equivalents or mix-up risks.

    One row per pair of codes whose descriptions have a trigram similarity of at least ``threshold``,
    with the pair's highest similarity.
    """
    return matching.find_similar_classes(
        filter_latest_date(read_table(spark, source, RELEASES), "release_date"),
        threshold,
    )


def suggest_concepts(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a generic concept, by name, for each product that the terminology does not map.

    One row per product with a candidate: the generic name with the highest token overlap with the
    product, among those that include its full substance name.
    """
    packages, products, ndc_map, names = read_tables(
        spark, source, PACKAGES, PRODUCTS, NDC_MAP, CONCEPT_NAMES
    )
    return matching.suggest_concepts(
        conform_directory(packages, products), ndc_map, names
    )


def match_biologics(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a shared code to biologics that differ only in manufacturer suffix, salt or concept.

    One row per coded biologic package, with its catalog code, the broader ``biologic_code``, the
    number of classes merged into that code, and the ``evidence`` that it is a biologic.
    """
    listings = catalog.build_keyed_listings(
        read_catalog_inputs(spark, source), "unit_text", "application_number"
    )
    return biologics.match_biologics(listings)


def learn_correction_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Propose new strength, denominator and fill rules modeled on the manually maintained ones.

    One row per proposal, with the rule columns, the package counts for both values, their shared
    concepts and a ``confidence`` for prioritizing review. The proposals are not applied.
    """
    packages, products, rules, ndc_map = read_tables(
        spark, source, PACKAGES, PRODUCTS, RULES, NDC_MAP
    )
    return corrections.learn_correction_rules(
        conform_directory(packages, products), rules, ndc_map
    )


def preview_correction_rules(
    spark: SparkSession, source: Source, min_confidence: float = 0.5
) -> DataFrame:
    """Preview the impact of the learned rules that meet ``min_confidence``, as a dry run.

    One row per substance with such a rule. ``n_recoded`` counts the packages that would get a new strength
    and therefore a new code, which is the trade-off for having fewer distinct strengths.
    """
    packages, products, rules, ndc_map = read_tables(
        spark, source, PACKAGES, PRODUCTS, RULES, NDC_MAP
    )
    listings = conform_directory(packages, products).select(
        "ndc", "packaging", "substance", "strength", "unit"
    )
    listings = materialize(listings, "listings")
    proposals = corrections.learn_correction_rules(listings, rules, ndc_map)
    return corrections.preview_rules(
        listings, rules, proposals.filter(F.col("confidence") >= min_confidence)
    )


def learn_dose_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Learn the terminology's dose form from directory fields, and predict it where it is missing.

    One row per listing outside the training set: those without a ``label``, and those of every fifth
    product, which are held out to measure accuracy.
    """
    inputs = read_catalog_inputs(spark, source)
    listings = catalog.build_linked_listings(
        inputs.packages,
        inputs.products,
        inputs.rules,
        inputs.ndc_map,
        "product_row",
        "form",
        "route",
        "unit",
    )
    predicted = predictions.learn_dose_forms(
        listings, lookup_dose_form(inputs.relations, inputs.names)
    )
    return _report_accuracy(
        predicted, "predicted_form", "label", scored=F.isnotnull("label")
    )


def learn_provisional_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Train on coded packages and predict a provisional code for newly listed ones from their text.

    One row per package that is new in the latest release, with its published and predicted codes.
    The prediction is null if there is no similar older package.
    """
    predicted = predictions.learn_provisional_codes(read_table(spark, source, RELEASES))
    return _report_accuracy(
        predicted, "predicted_code", "actual_code", scored=F.col("scored")
    ).drop("scored")


def forecast_payment_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each code's payment limit for the latest quarter from earlier quarters.

    One row per code with an earlier positive limit, with its predicted and actual limits. The latest
    quarter is held out from training, so the logged error is a fair estimate for the next quarter.
    """

    def median_log_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.log(prediction_col) - F.log("actual_limit")), 0.5
        ).alias(prediction_col)

    forecasts, errors = materialize_with_metrics(
        predictions.forecast_payment_limits(read_table(spark, source, LIMITS)),
        "forecasts",
        median_log_error("predicted_limit"),
        median_log_error("last_limit"),
    )
    logger.info(
        "Median log error: %s for the forecast, %s for carrying the last limit forward",
        *errors
    )
    return forecasts


def _report_accuracy(
    rows: DataFrame, prediction_col: str, label_col: str, scored: Column
) -> DataFrame:
    is_correct = scored & (F.col(prediction_col) == F.col(label_col))
    materialized, (n_correct, n_scored) = materialize_with_metrics(
        rows, prediction_col, F.count_if(is_correct), F.count_if(scored)
    )
    accuracy_pct = 100 * n_correct / (n_scored or 1)
    logger.info(
        "%s is right for %d of %d held-out rows (%.1f%%)",
        prediction_col,
        n_correct,
        n_scored,
        accuracy_pct,
    )
    return materialized
