"""Jobs for the history table of published catalog releases."""

import datetime
import functools
import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError, OutputError
from dosekin.functions.csv_text import NULL_MARKERS
from dosekin.operators import releases
from dosekin.operators.keyed import greatest_per_key
from dosekin.operators.timeline import Calendar
from dosekin.sources.files import SharedPath
from dosekin.sources.outputs import (
    resolve_output_location,
    digest,
    write_csv_table,
    write_table,
)
from dosekin.sources.schemas import (
    NEW_CATALOG,
    OLD_CATALOG,
    PUBLISHED_CATALOG,
    RELEASES,
    Table,
)
from dosekin.sources.store import StoredTable
from dosekin.sources.tables import Source, read_all_inputs, read_location, read_table
from dosekin.sources.workspace import release_materialized, freeing_tables, materialize

logger = logging.getLogger(__name__)

# Maps this library's column names to the headers of a catalog published by another tool.
ColumnMapping = Mapping[str, str] | None


class ArchivedCatalog(NamedTuple):
    location: str
    release_date: datetime.date
    columns: ColumnMapping = None


def add_release(
    spark: SparkSession,
    catalog: str,
    release_date: datetime.date,
    output: str,
    columns: ColumnMapping = None,
) -> DataFrame:
    """Add a published catalog to the release history table and return the stored rows.

    ``output`` is the history table, which other jobs read as ``catalog_release``. It is partitioned by
    release date, so jobs on the latest release scan only that partition. ``columns`` maps this library's
    column names to the catalog's headers where they differ.

    Stored releases are immutable because alerts and downstream tables may depend on them. Adding the
    same rows again is a no-op; different rows are rejected and must be added as a new release.
    """
    rows = read_location(
        spark, catalog, PUBLISHED_CATALOG, null_markers=(), headings=columns
    )
    partition = resolve_output_location(
        spark, f"{output}/release_date={release_date}", "release", [rows]
    )
    return _store_release(rows.filter(F.isnotnull("ndc")), catalog, partition)


def add_releases(
    spark: SparkSession, catalogs: Sequence[ArchivedCatalog], output: str
) -> DataFrame:
    """Backfill the release history from archived catalogs with varying headers and return the history.

    Each catalog has a location, a date and an optional column mapping. All are validated before any
    write. Unlike ``add_release``, this parses N/A, NA and NULL as null and deduplicates by NDC. Rows
    without an NDC go to ``_quarantine`` under ``output``, which is hidden from readers of the history.
    """
    with freeing_tables():
        inputs = _read_archive(spark, catalogs, PUBLISHED_CATALOG)
        output = resolve_output_location(spark, output, "releases", inputs)
        for catalog, rows in zip(catalogs, inputs):
            rows, partition = (
                materialize(rows, "archived_catalog"),
                f"release_date={catalog.release_date}",
            )
            _store_release(
                greatest_per_key(rows, "ndc"), catalog.location, f"{output}/{partition}"
            )
            write_table(
                rows.filter(F.isnull("ndc")), f"{output}/_quarantine/{partition}"
            )
            release_materialized(rows)
    history = (
        read_location(spark, output, RELEASES)
        if catalogs
        else spark.createDataFrame([], RELEASES.ddl)
    )
    return history.select("release_date", *history.drop("release_date").columns)


def diff_catalogs(
    spark: SparkSession,
    old: str,
    new: str,
    output: str | None = None,
    old_columns: ColumnMapping = None,
    new_columns: ColumnMapping = None,
    keep_markers: bool = False,
) -> DataFrame:
    """Compare two catalogs, given as tables or CSV files with headers, and write the changes as CSV.

    ``old_columns`` and ``new_columns`` map this library's column names to each catalog's headers where
    they differ. Empty fields, N/A, NA and NULL are parsed as null, as in ``add_releases``. Set
    ``keep_markers`` to read the last three as literal strings for catalogs published by this library.
    """
    null_markers = () if keep_markers else NULL_MARKERS
    read_args = (old, OLD_CATALOG, null_markers, old_columns), (
        new,
        NEW_CATALOG,
        null_markers,
        new_columns,
    )
    return _report_changes(
        *read_all_inputs(lambda args: read_location(spark, *args), read_args), output
    )


def diff_archive(
    spark: SparkSession, catalogs: Sequence[ArchivedCatalog], output: str | None = None
) -> DataFrame:
    """Compare each archived catalog with the previous one by date and write the change log as CSV.

    Each catalog has a location, a date and an optional column mapping. All are parsed as in
    ``add_releases``, so a code that changes to N/A is reported as deprecated, not recoded. All are
    validated before any write. Rows match ``diff_releases``, plus the newer catalog's ``release_date``.
    """
    sorted_catalogs = sorted(catalogs, key=lambda catalog: catalog.release_date)
    for previous, current in itertools.pairwise(sorted_catalogs):
        if previous.release_date == current.release_date:
            raise InputError(
                f"{previous.location} and {current.location} are both dated {current.release_date}"
            )
    inputs = _read_archive(
        spark, sorted_catalogs, replace(OLD_CATALOG, name=PUBLISHED_CATALOG.name)
    )
    output = resolve_output_location(spark, output, "change_log", inputs)
    release_dfs = [
        df.withColumn("release_date", F.lit(catalog.release_date))
        for catalog, df in zip(sorted_catalogs, inputs)
    ]
    empty_df = spark.createDataFrame([], f"{OLD_CATALOG.ddl}, release_date date").limit(
        0
    )
    calendar = Calendar(
        "release_date", tuple(catalog.release_date for catalog in sorted_catalogs)
    )
    history = materialize(
        functools.reduce(DataFrame.union, release_dfs, empty_df), "archived_catalogs"
    )
    changes = materialize(releases.build_change_log(history, calendar), "changes")
    release_materialized(history)
    write_csv_table(changes, output)
    return changes


def diff_releases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report packages that were added, deprecated, recoded or given a new description in the latest release.

    Returns up to two rows per package, one for its code and one for its description, each with the old
    and new values. The report is also written to ``output`` as CSV.
    """
    history = read_table(spark, source, RELEASES)
    calendar = Calendar.of(history, "release_date")
    return _report_changes(
        history.filter(calendar.is_latest(back=1)),
        history.filter(calendar.is_latest()),
        output,
    )


def check_releases(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows, malformed codes and missing values in each release.

    Returns one row per release. ``n_rows`` includes duplicates; all other metrics count each package once.
    """
    return releases.check_releases(read_table(spark, source, RELEASES))


def release_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Measure class code churn between consecutive releases.

    Returns one row per release after the first. ``stability`` is the fraction of packages coded in both
    releases whose code is unchanged.
    """
    return releases.release_churn(read_table(spark, source, RELEASES))


def code_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history for point-in-time lookups of each package's code.

    Returns one row per package and run of consecutive releases with the same code, from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive). A release missing the package or its code closes the period.
    """
    history = read_table(spark, source, RELEASES)
    output = resolve_output_location(spark, output, "code_history", [history])
    return write_table(releases.code_history(history), output)


def class_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Report class renames, splits and merges in each release, for consumers that store class codes.

    Returns one row per release, old code and different new code. A transition that is both a split and a
    merge is labeled ``moved``. ``old_share`` is the transition's fraction of the old class's retained packages.
    """
    return releases.class_transitions(read_table(spark, source, RELEASES))


def sequential_codes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a registry of stable, gapless class numbers for systems that require numeric IDs.

    Codes are numbered in order of first release, then alphabetically. The registry is append-only:
    retired codes keep their numbers, and new codes are added at the end.
    """
    history = read_table(spark, source, RELEASES)
    output = resolve_output_location(spark, output, "code_registry", [history])
    return write_table(releases.sequential_codes(history), output)


def code_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Group class codes into lineages: connected components linked by recoded packages across releases.

    Returns one row per code ever published. Each lineage is identified by its smallest code and includes
    its code and package counts.
    """
    return releases.code_lineage(read_table(spark, source, RELEASES))


def approx_catalog_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct package and class counts, both per release and cumulatively.

    Returns one row per release. ``n_rows`` is exact; the estimates are usually within 2%.
    """
    return releases.approx_catalog_growth(read_table(spark, source, RELEASES))


def upsert_catalog_master(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each release into a master table of all packages ever published.

    The table tracks each merged release with a digest of its rows, so a rerun with the same ``output``
    merges only releases that are new, were interrupted or have changed. Rows from a changed release are
    added to that release and replace its previous values for the same packages.
    """
    history = read_table(spark, source, RELEASES)
    output = resolve_output_location(spark, output, "catalog_master", [history])
    # A release updates nearly every package, so write a full snapshot on every merge.
    master = StoredTable(
        spark,
        output,
        releases.MASTER_SCHEMA,
        releases.merge_master_entries,
        snapshot_every=1,
    )
    for release_date, version in sorted(
        history.groupBy("release_date").agg(digest()).dropna().collect()
    ):
        merged_versions = [
            batch.split("_")[1]
            for batch in master.batches
            if batch.startswith(f"{release_date}_")
        ]
        if merged_versions[-1:] != [version]:
            release = history.filter(F.col("release_date") == release_date)
            batch_number = len(master.batches)
            master.merge(
                f"{release_date}_{version}_{batch_number}",
                releases.build_master_entries(release, batch_number),
            )
    return releases.build_master_view(master.read())


def _read_archive(
    spark: SparkSession, catalogs: Sequence[ArchivedCatalog], table: Table
) -> list[DataFrame]:
    return read_all_inputs(
        lambda catalog: read_location(
            spark, catalog.location, table, headings=catalog.columns
        ),
        catalogs,
    )


def _store_release(rows: DataFrame, source_location: str, partition: str) -> DataFrame:
    spark = rows.sparkSession
    if not SharedPath(spark, f"{partition}/_SUCCESS").exists():
        return write_table(rows, partition)
    existing_rows = spark.read.schema(rows.schema).parquet(partition)
    if existing_rows.agg(digest()).first() != rows.agg(digest()).first():
        release_date = partition.rpartition("=")[2]
        raise OutputError(
            f"another release is filed under {release_date}; file {source_location} under a later date"
        )
    return existing_rows


def _report_changes(old: DataFrame, new: DataFrame, output: str | None) -> DataFrame:
    output = resolve_output_location(new.sparkSession, output, "changes", [old, new])
    changes = materialize(releases.diff_catalogs(old, new), "changes")
    write_csv_table(changes, output)
    logger.info("Wrote the change report to %s", output)
    return changes
