"""Streaming alerts for code changes in published catalog rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.operators.keyed import first_per_key
from dosekin.sources.outputs import resolve_output_location
from dosekin.sources.schemas import RELEASES
from dosekin.sources.store import StoredTable
from dosekin.sources.tables import Source
from dosekin.streaming.runner import (
    DEFAULT_BATCHES,
    process_available,
    read_append_stream,
)

ALERT_SCHEMA = "ndc string, changed_on date, old_code string, new_code string, n_changes bigint, n_releases int"


def stream_recode_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a table of packages whose equivalence code has changed. Catalog rows may arrive out of order.

    Spark's state store holds each package's code history, with one small entry per release, so a
    late-arriving row corrects the package's alert in the ``alerts`` table under ``output``.
    """
    output = resolve_output_location(spark, output, "recode_alerts")
    history_entry = F.struct("release_date", F.col("equivalence_code").alias("code"))
    histories_df = (
        read_append_stream(spark, source, RELEASES, output, n_batches)
        .filter(F.isnotnull("equivalence_code"))
        .groupBy("ndc")
        .agg(F.sort_array(F.collect_set(history_entry)).alias("history"))
    )
    alerts = StoredTable(spark, f"{output}/alerts", ALERT_SCHEMA, _deduplicate_alerts)

    def upsert_alerts(batch_df: DataFrame, batch: str) -> None:
        if batch in alerts.batches:
            # Force evaluation on replay: the state store commits a batch only when its rows are computed.
            batch_df.count()
        alerts.merge(batch, _build_latest_change_alerts(batch_df))

    process_available(histories_df, output, upsert_alerts, output_mode="update")
    return alerts.read().drop("n_releases")


def _build_latest_change_alerts(histories_df: DataFrame) -> DataFrame:
    """Build one alert per package with a code change. New rows never undo a change, so alerts are never retracted."""
    transitions = F.zip_with(
        "history",
        F.slice("history", 2, F.array_size("history")),
        lambda old, new: F.struct(
            new["release_date"].alias("changed_on"),
            old["code"].alias("old_code"),
            new["code"].alias("new_code"),
        ),
    )
    return (
        histories_df.filter(F.array_min("history.code") != F.array_max("history.code"))
        .withColumn(
            "changes",
            F.filter(
                transitions,
                lambda transition: transition["old_code"] != transition["new_code"],
            ),
        )
        .withColumn("latest", F.array_max("changes"))
        .selectExpr(
            "ndc",
            "latest.*",
            "array_size(changes) AS n_changes",
            "array_size(history) AS n_releases",
        )
    )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return first_per_key(alerts, ["ndc"], -F.col("n_releases"))
