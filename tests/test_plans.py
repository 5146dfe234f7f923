"""Tests for the physical plan properties that jobs need to handle large, skewed or empty tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.cli import JOBS
from dosekin.operators import catalog, pricing
from dosekin.operators.keyed import lookup, top_per_key
from dosekin.plans.inputs import read_catalog_inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, and lower the AQE thresholds so it counts as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        "string(if(id % 3 = 0, 0, id % 997)) AS key", "md5(string(id)) AS id"
    )


def test_lookup_against_aggregate_uses_skew_join(skewed, plan_of):
    joined = (
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.sum("count"))
    )
    joined.collect()
    assert "skew=true" in plan_of(joined)


def test_merge_pricing_uses_skew_join_for_hot_billing_code(skewed, plan_of):
    df = skewed.selectExpr(
        "key AS hcpcs_code",
        "DATE '2025-01-01' + length(key) AS effective_date",
        "id AS ndc2",
    )
    text_cols = dict.fromkeys(["short_description", "drug_name"], F.lit("x"))
    crosswalk = df.withColumns(
        text_cols | dict.fromkeys(["pkg_size", "pkg_qty", "billunitspkg"], F.lit(1.0))
    )
    billing_df = (
        df.drop("ndc2")
        .distinct()
        .withColumns({"payment_limit": F.lit(1.06), "si": F.lit("K")})
    )
    totals = pricing.merge_pricing(crosswalk, billing_df, billing_df).agg(
        F.sum("asp"), F.max("ndc")
    )
    assert totals.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(totals)


def test_top_per_key_limits_rows_before_shuffle(skewed, plan_of):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        plan_of(top_per_key(skewed, ["key"], "id", 5)),
        re.DOTALL,
    )


def test_catalog_plan_has_one_python_udf_and_no_cross_join_window_or_single_partition(
    spark, odd, plan_of
):
    plan = plan_of(catalog.build_catalog(read_catalog_inputs(spark, odd)))
    assert re.findall(r"\w*(?:Python|Pandas)\w* \[", plan) == ["ArrowEvalPython ["]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Window", plan)


@pytest.mark.parametrize(
    "name",
    [
        "amount_per_container",
        "strength_signature",
        "directory_only_classes",
        "rule_usage",
    ],
)
def test_strengths_are_parsed_once(spark, odd, plan_of, name):
    assert plan_of(JOBS[name](spark, odd)).count("zip_with(") == 1


def test_latest_release_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd, plan_of
):
    plan = plan_of(JOBS["class_suppliers"](spark, odd), "formatted")
    assert "EqualTo(release_date,2025-05-06)" in plan
    assert "description" not in plan


@pytest.mark.together
@pytest.mark.parametrize(
    "name",
    [
        "build_catalog",
        "diff_releases",
        "merge_pricing_files",
        "release_churn",
        "code_lineage",
        "concept_ancestors",
        "upsert_payment_limits",
        "forecast_payment_limits",
        "stream_listing_counts",
    ],
)
def test_empty_tables_give_empty_results(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
