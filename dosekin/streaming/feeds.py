"""Change data capture for an externally rewritten table, as a feed of inserted and deleted rows.

A table is tracked in *chunks*: one per file, or for a catalog table a single chunk versioned by a digest of its rows.
Each scan compares the current chunks with the known ones. Only new chunks are read, and their rows are snapshotted.
Rows of removed chunks are recovered from those snapshots and netted against the new rows, so rows
that only moved between files produce no change.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.operators.changes import WEIGHT, consolidate_changes
from dosekin.operators.keyed import lookup
from dosekin.sources.files import DATA_FILE_GLOB, SharedPath
from dosekin.sources.origins import FILE, NewFiles, list_files
from dosekin.sources.outputs import digest, require_no_path_overlap, write_table
from dosekin.sources.schemas import Table
from dosekin.sources.store import StoredTable
from dosekin.sources.tables import CATALOG_PREFIX, LANDING_PREFIX, read_location
from dosekin.sources.workspace import freeing_tables, materialize_with_metrics

CHUNK_SCHEMA = f"{FILE} string, version string, look int, {WEIGHT} bigint"


class ChangeFeed:
    """The change feed for one input. A scan takes effect on commit and is redone if interrupted before then."""

    def __init__(self, spark: SparkSession, table: Table, output: str, n_batches: int):
        self._spark = spark
        self._table = table
        self._output = output
        self._n_batches = n_batches
        self._root = SharedPath(spark, f"{output}/_feeds/{table.name}")
        self._pieces = StoredTable(spark, f"{self._root}/pieces", CHUNK_SCHEMA)

    def look_at(self, location: str) -> tuple[str, int]:
        """Scan ``location`` and return a glob for all Parquet change files so far, plus the number of new files.

        Rows of a file deleted from a ``landing:`` folder are retained unless another file reuses its name.
        """
        is_landing = location.startswith(LANDING_PREFIX)
        location = location.removeprefix(LANDING_PREFIX)
        has_files = (
            not location.startswith(CATALOG_PREFIX)
            and SharedPath(self._spark, location).exists()
        )
        scan_id = len(self._pieces.batches)
        is_new = F.col(WEIGHT) > 0
        changes_path = self._root / f"changes/{scan_id}"
        with freeing_tables():
            changed_chunks_df, (scan_ids, first_file, min_modified) = (
                materialize_with_metrics(
                    self._moved_pieces(
                        self._list(location, has_files), scan_id, is_landing
                    ),
                    "moved_pieces",
                    F.collect_set("look"),
                    *(
                        F.min(F.when(is_new, F.col(name)))
                        for name in (FILE, "modified")
                    ),
                )
            )
            # Uncommitted output from an interrupted run must be overwritten before it is streamed.
            if scan_ids or changes_path.exists():
                n_previous = self._pieces.read().count() if self._table.position else 0
                new_files = (
                    NewFiles(
                        changed_chunks_df.filter(is_new),
                        first_file,
                        min_modified,
                        n_previous,
                    )
                    if has_files
                    else None
                )
                n_rows = (
                    self._keep_copy(location, new_files, scan_id).count()
                    if first_file
                    else 0
                )
                write_table(
                    self._changes(changed_chunks_df, scan_ids),
                    str(changes_path),
                    rows_per_file=math.ceil(n_rows / self._n_batches),
                )
                self._pieces.merge(str(scan_id), changed_chunks_df)
        return f"{self._root}/changes/*", changes_path.count(DATA_FILE_GLOB)

    def _list(self, location: str, has_files: bool) -> DataFrame:
        """List each chunk with its current version in the ``now`` column."""
        if has_files:
            return list_files(self._spark, location).withColumn(
                "now", F.concat_ws("_", "length", "modified")
            )
        digest_df = read_location(self._spark, location, self._table).agg(
            F.coalesce(digest(), F.lit("")).alias("now")
        )
        return digest_df.withColumns({FILE: F.lit(location), "modified": F.lit(0)})

    def _moved_pieces(
        self, current_chunks_df: DataFrame, scan_id: int, is_landing: bool
    ) -> DataFrame:
        """Return the added and removed chunks. ``look`` is the scan that snapshotted, or will snapshot, their rows."""

        def build_chunk_change(
            version: Column, chunk_scan_id: Column, weight: int
        ) -> Column:
            return F.struct(
                version.alias("version"),
                chunk_scan_id.alias("look"),
                F.lit(weight).alias(WEIGHT),
            )

        known_version = F.col("version")
        current_version = F.col("now")
        return (
            consolidate_changes(self._pieces.read())
            .join(current_chunks_df, FILE, "right" if is_landing else "full")
            .filter(~known_version.eqNullSafe(current_version))
            .select(
                FILE,
                "modified",
                F.inline(
                    F.array(
                        build_chunk_change(known_version, F.col("look"), -1),
                        build_chunk_change(current_version, F.lit(scan_id), 1),
                    )
                ),
            )
            .dropna(subset="version")
        )

    def _keep_copy(
        self, location: str, new_files: NewFiles | None, scan_id: int
    ) -> DataFrame:
        df = read_location(self._spark, location, self._table, only=new_files)
        require_no_path_overlap(self._spark, self._output, [df])
        lineage_cols = {
            FILE: F.col(FILE) if new_files else F.lit(location),
            "look": F.lit(scan_id),
        }
        snapshot_df = df.withColumns(lineage_cols).select(
            *self._table.columns, *lineage_cols
        )
        return write_table(snapshot_df, f"{self._root}/copies/{scan_id}")

    def _changes(self, changed_chunks_df: DataFrame, scan_ids: list[int]) -> DataFrame:
        """Return the net row changes from added and removed chunks, giving each row its chunk's weight."""
        reader = self._spark.read.schema(f"{self._table.ddl}, {FILE} string, look int")
        snapshots_df = reader.parquet(
            *(f"{self._root}/copies/{scan_id}" for scan_id in scan_ids)
        )
        weighted_df = lookup(
            snapshots_df,
            changed_chunks_df.select(FILE, "look", WEIGHT),
            [FILE, "look"],
            "inner",
        )
        return consolidate_changes(weighted_df.select(*self._table.columns, WEIGHT))
