"""Jobs that measure the quality of a fresh catalog build and flag records for manual review."""

from pyspark.sql import DataFrame, SparkSession

from dosekin.operators import review
from dosekin.operators.catalog import (
    attach_equivalence_keys,
    build_keyed_listings,
    materialize_listing_snapshots,
)
from dosekin.operators.concepts import attach_chosen_concept
from dosekin.operators.directory import conform_directory, is_before_latest_month
from dosekin.operators.releases import get_current_packages
from dosekin.operators.strengths import profile_listings
from dosekin.operators.terminology import concept_dose_forms
from dosekin.plans.inputs import read_catalog_inputs
from dosekin.sources.outputs import resolve_output_location, write_table
from dosekin.sources.schemas import (
    PACKAGES,
    PRODUCTS,
    RELEASES,
    RULES,
    SAMPLE,
    VERDICTS,
)
from dosekin.sources.tables import Source, read_location, read_table, read_tables
from dosekin.sources.workspace import materialize


def concept_code_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Find concepts whose packages are not all interchangeable.

    Returns one row per concept whose own listings span multiple classes, with the number of strengths
    and dosage forms, the largest class and that class's share.
    """
    return review.concept_code_spread(
        build_keyed_listings(read_catalog_inputs(spark, source))
    )


def concept_match_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Measure, per route, how well matching on concept alone identifies interchangeable packages.

    ``coverage`` (recall) is the fraction of same-class listing pairs that also share a concept.
    ``correct_share`` (precision) is the fraction of same-concept pairs that also share a class.
    """
    return review.concept_match_rate(
        build_keyed_listings(read_catalog_inputs(spark, source))
    )


def code_collisions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count classes with colliding codes at each code length and write the full-length collisions.

    Returns one row per code length from 3 to 7. The shorter lengths indicate how much headroom remains
    before published codes start to collide.
    """
    inputs = read_catalog_inputs(spark, source)
    output = resolve_output_location(spark, output, "colliding_keys", inputs)
    class_sizes = materialize(
        review.compute_class_sizes(build_keyed_listings(inputs)), "classes"
    )
    write_table(review.find_colliding_keys(class_sizes), output)
    return review.code_collisions(class_sizes)


def class_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag classes that may contain non-equivalent products.

    The equivalence key omits units, DEA schedule and usually the substance, and treats very small amounts
    as zero. Returns one row per class whose members differ on an omitted attribute or have such an amount.
    """
    inputs = read_catalog_inputs(spark, source)
    return review.class_conflicts(
        build_keyed_listings(inputs, "unit_text", "dea_schedule")
    )


def class_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure pairwise class agreement between a fresh build and the latest release, ignoring code values.

    Returns one row per route, covering packages coded in both. ``kept_share`` is the fraction of
    published pairs that still share a class in the build, and ``confirmed_share`` is the fraction of the
    build's pairs that also share a class in the release.
    """
    inputs = read_catalog_inputs(spark, source)
    releases = read_table(spark, source, RELEASES)
    return review.class_agreement(
        build_keyed_listings(inputs), get_current_packages(releases)
    )


def explain_recodes(spark: SparkSession, source: Source) -> DataFrame:
    """Explain why the latest month's listings moved existing packages to a different class.

    Returns one row per package that ``rebuild_and_diff`` reports as recoded, with its old and new concept
    and key. The cause is ``relisted`` (another row now takes precedence), ``vote`` (a different candidate
    concept won) or ``consensus`` (the consensus among its peers changed).
    """
    inputs = read_catalog_inputs(spark, source, PACKAGES.requiring("listed_at"))
    dose_forms = materialize(
        concept_dose_forms(inputs.relations, inputs.names), "dose_forms"
    )
    snapshots = materialize_listing_snapshots(
        inputs, is_before_latest_month(inputs.packages), "package_row"
    )
    old, new = (
        attach_equivalence_keys(
            attach_chosen_concept(listings), dose_forms, inputs.rules
        )
        for listings in snapshots
    )
    return review.explain_recodes(old, new)


def rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the listings affected by each manually maintained rule, so that unused rules can be removed.

    Returns one row per rule. A rule that is always shadowed by one with a lower ID counts as unused.
    """
    packages, products, rules = read_tables(spark, source, PACKAGES, PRODUCTS, RULES)
    return review.rule_usage(conform_directory(packages, products), rules)


def override_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find amounts of the same drug that are within 5% of each other and may split a class unnecessarily.

    Returns one row per pair of adjacent amounts of a single-ingredient drug with the same form class and
    unit. ``suggested_amount`` is the amount with more listings.
    """
    return review.override_candidates(
        profile_listings(*read_tables(spark, source, PACKAGES, PRODUCTS, RULES))
    )


def review_sample(
    spark: SparkSession, source: Source, per_route: int = 50
) -> DataFrame:
    """Draw a deterministic, stratified sample of matched pairs for pharmacists to assess accuracy.

    Samples up to ``per_route`` listings per route, each paired with another from its class. ``weight`` is
    the number of matched listings that the pair represents.
    """
    return review.review_sample(
        build_keyed_listings(read_catalog_inputs(spark, source)), per_route
    )


def match_accuracy(spark: SparkSession, sample: str, verdicts: str) -> DataFrame:
    """Estimate per-route and overall match accuracy from pharmacists' verdicts on a review sample.

    ``sample`` is a saved ``review_sample`` result. ``verdicts`` has ``ndc`` and ``partner_ndc`` (in either
    order), ``verdict_date`` and ``interchangeable``; the latest verdict per pair is used. The row with
    scope ``all`` weights the reviewed routes by size. ``lower_bound`` is the lower bound of a 95% Wilson
    score interval.
    """
    return review.estimate_match_accuracy(
        read_location(spark, sample, SAMPLE), read_location(spark, verdicts, VERDICTS)
    )
