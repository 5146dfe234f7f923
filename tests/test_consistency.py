"""Tests for invariants that hold across jobs and between consecutive releases."""

from pyspark.sql import functions as F

from dosekin.operators import releases
from dosekin.plans.directory.jobs import directory_rejects, strength_signature
from dosekin.plans.pricing.jobs import (
    find_malformed_ndcs,
    malformed_ndc_summary,
    merge_pricing,
    pricing_join_audit,
)
from dosekin.sources.schemas import RELEASES
from dosekin.sources.tables import read_table
from tests.tables import read_rows


def test_every_package_row_is_either_coded_or_rejected(spark, generated):
    n_coded = (
        strength_signature(spark, generated).agg(F.count("strength_key")).first()[0]
    )
    assert n_coded + directory_rejects(spark, generated).count() == len(
        read_rows(generated, "drug_package")
    )


def test_pricing_audit_counts_reconcile_with_merged_rows(spark, generated):
    summary = (
        malformed_ndc_summary(spark, generated)
        .agg(F.sum("n_rows"), F.sum("n_malformed"))
        .first()
    )
    n_audited = pricing_join_audit(spark, generated).agg(F.sum("n_merged")).first()[0]
    assert summary[0] == n_audited == merge_pricing(spark, generated).count()
    assert (
        summary[1]
        == find_malformed_ndcs(spark, generated).agg(F.sum("n_rows")).first()[0]
    )


def test_sequential_codes_are_gapless_and_append_only(spark, generated, as_if_large):
    releases_df = read_table(spark, generated, RELEASES)
    latest_date = max(
        row["release_date"] for row in read_rows(generated, "catalog_release")
    )
    before, after = (
        sorted(
            releases.sequential_codes(df)
            .select("numeric_code", releases.CODE)
            .collect()
        )
        for df in (releases_df.filter(F.col("release_date") < latest_date), releases_df)
    )
    assert len(before) < len(after) and after[: len(before)] == before
    assert [row.numeric_code for row in after] == list(range(1, len(after) + 1))


def test_code_history_reconstructs_every_release(spark, generated):
    rows = read_rows(generated, "catalog_release")
    release_dates = {row["release_date"] for row in rows}
    reconstructed = [
        (period.ndc, release_date, period.equivalence_code)
        for period in releases.code_history(
            read_table(spark, generated, RELEASES)
        ).collect()
        for release_date in release_dates
        if period.valid_from <= release_date
        and (period.valid_to is None or release_date < period.valid_to)
    ]
    expected = {
        (row["ndc"], row["release_date"], row[releases.CODE])
        for row in rows
        if row[releases.CODE] is not None
    }
    assert sorted(reconstructed) == sorted(expected)
