"""Incremental price merge: propagate changes in the three billing tables to a ledger of package prices."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.operators.changes import (
    WEIGHT,
    expand_weighted_rows,
    join_weighted,
    consolidate_changes,
    negate_changes,
)
from dosekin.operators.keyed import lookup, total
from dosekin.operators.pricing import CROSSWALK_COLUMNS, QUARTER_KEY, derive_asp
from dosekin.sources.workspace import materialize

LEDGER_SCHEMA = (
    "effective_date date, hcpcs_code string, description string, ndc string, drug_name string, pkg_size double, "
    "pkg_qty double, billing_units_per_package double, payment_limit double, status_indicator string, "
    f"revision int, {WEIGHT} bigint"
)
PACKAGE_KEY = ["effective_date", "hcpcs_code", "ndc"]


class BillingChanges(NamedTuple):
    """Change sets for the cleaned crosswalk, limits and statuses, as defined in :mod:`dosekin.operators.changes`."""

    crosswalk: DataFrame
    limits: DataFrame
    statuses: DataFrame


def build_ledger_entries(
    existing: BillingChanges, incoming: BillingChanges
) -> DataFrame:
    """Compute the prices inserted and retracted by ``incoming``. ``existing`` only needs the affected codes.

    A code's first status retracts its prices that had no status, so its *terms* (limits joined to statuses)
    are computed before and after the changes. The much larger existing crosswalk is joined only to the delta.
    """
    terms = materialize(_build_old_and_new_terms(existing, incoming), "terms")
    old_terms, new_terms = (
        terms.filter(F.col("is_after") == is_after).drop("is_after")
        for is_after in (False, True)
    )
    crosswalk_change_entries = join_weighted(incoming.crosswalk, new_terms, QUARTER_KEY)
    term_change_entries = join_weighted(
        existing.crosswalk,
        consolidate_changes(new_terms, negate_changes(old_terms)),
        QUARTER_KEY,
    )
    return consolidate_changes(crosswalk_change_entries, term_change_entries)


def compute_ledger_prices(ledger: DataFrame, markup: float) -> DataFrame:
    """Aggregate ledger entries into prices, with the same columns as ``merge_pricing``."""
    return derive_asp(expand_weighted_rows(ledger.drop("revision")), markup).selectExpr(
        *CROSSWALK_COLUMNS,
        "payment_limit",
        "asp",
        "status_indicator",
        "effective_date AS effective_start_date",
    )


def find_price_corrections(ledger: DataFrame) -> DataFrame:
    """Find packages that became priced, lost all prices or changed limit in each revision after the first.

    If several limits are active at once, the highest is used.
    """
    revision = F.col("revision")
    limit = F.col("payment_limit")
    entries = consolidate_changes(
        ledger.select(*PACKAGE_KEY, limit, revision.alias("entered"), WEIGHT)
    )
    package_revisions = (
        entries.filter("entered > 0")
        .selectExpr(*PACKAGE_KEY, "entered AS revision")
        .distinct()
    )
    change_type = (
        F.when(~F.col("was_priced"), "priced")
        .when(~F.col("is_priced"), "withdrawn")
        .when(~F.col("old_limit").eqNullSafe(F.col("new_limit")), "repriced")
    )
    return (
        lookup(entries, package_revisions, PACKAGE_KEY, "inner", match_nulls=True)
        .filter(F.col("entered") <= revision)
        .groupBy(revision, *PACKAGE_KEY, limit)
        .agg(
            (total(WEIGHT, F.col("entered") < revision) > 0).alias("held"),
            (total(WEIGHT) > 0).alias("holds"),
        )
        .groupBy(revision, *PACKAGE_KEY)
        .agg(
            F.bool_or("held").alias("was_priced"),
            F.bool_or("holds").alias("is_priced"),
            F.max(F.when(F.col("held"), limit)).alias("old_limit"),
            F.max(F.when(F.col("holds"), limit)).alias("new_limit"),
        )
        .select(
            revision,
            *PACKAGE_KEY,
            change_type.alias("change"),
            "old_limit",
            "new_limit",
        )
        .dropna(subset="change")
    )


def _build_old_and_new_terms(
    existing: BillingChanges, incoming: BillingChanges
) -> DataFrame:
    crosswalk_keys, limit_keys, status_keys = (
        changes.select(*QUARTER_KEY) for changes in incoming
    )
    affected_keys = crosswalk_keys.union(limit_keys).union(status_keys).distinct()

    def build_snapshots(old_rows: DataFrame, changes: DataFrame) -> DataFrame:
        old_rows = lookup(old_rows, affected_keys, QUARTER_KEY, "left_semi").withColumn(
            "is_after", F.explode(F.lit([False, True]))
        )
        return consolidate_changes(
            old_rows, changes.withColumn("is_after", F.lit(True))
        )

    limits = build_snapshots(existing.limits, incoming.limits)
    statuses = build_snapshots(existing.statuses, incoming.statuses)
    terms = join_weighted(limits, statuses, [*QUARTER_KEY, "is_after"], "left")
    return terms.withColumnRenamed("si", "status_indicator")
