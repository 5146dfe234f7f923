"""Incrementally ingest the rows added to an input since the last run, regardless of how they were written.

File names cannot identify new rows, because overwriting or compacting a table moves existing rows to new
files. Row digests are therefore stored for each file. When some files have been added and others removed,
the rows of the removed files determine the outcome:

- If the new files contain all of them, the table was *rewritten*, and only the additional rows are new.
- If they contain none, the old files were *purged*, and all rows are new. This is not assumed if a file was
  modified in place, or if the removed files were Spark part files (``part-*``).
- Otherwise rows were updated or deleted. A stream cannot retract rows, so the run fails before streaming.

For a single file or a catalog table, rows are compared directly. New rows are staged in a backlog under
the stream's output and streamed from there. A ``landing:<folder>`` location guarantees that every new
file contains new rows, so no digests are needed and Parquet files are streamed in place.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.operators.keyed import lookup, total
from dosekin.operators.ordered import add_running_total
from dosekin.sources.files import DATA_FILE_GLOB, SharedPath
from dosekin.sources.origins import FILE, PLACE, NewFiles, list_files
from dosekin.sources.outputs import serialize_row, require_no_path_overlap, write_table
from dosekin.sources.schemas import Table
from dosekin.sources.store import StoredTable
from dosekin.sources.tables import LANDING_PREFIX, detect_folder_format, read_location
from dosekin.sources.workspace import (
    freeing_tables,
    materialize,
    materialize_with_metrics,
)

FILE_VERSION_COLUMNS = [FILE, "length", "modified"]
FILE_SCHEMA = (
    f"{FILE} string, length bigint, modified bigint, intake int, is_gone boolean"
)
DIGEST_SCHEMA = f"{FILE} string, intake int, digest binary"

_IN_PLACE_SUFFIX = "-in-place"
_RETRACTION_ERROR_MESSAGE = (
    "A stream cannot take rows back: restore them, or start again with a new output"
)


class IngestionRun:
    """One ingestion run for one input. It takes effect on commit and is redone if interrupted before then."""

    def __init__(self, spark: SparkSession, table: Table, output: str, n_batches: int):
        self._spark = spark
        self._table = table
        self._output = output
        self._n_batches = n_batches
        self._taken = StoredTable(
            spark, f"{output}/_taken/{table.name}", FILE_SCHEMA, _get_latest_file_states
        )
        self._backlog = SharedPath(spark, f"{output}/_backlog/{table.name}")
        self._digests = f"{output}/_digests/{table.name}"

    @property
    def _number(self) -> int:
        return len(self._taken.batches)

    def take(self, location: str) -> tuple[str, int]:
        """Ingest new rows and return the Parquet location of all rows ingested so far, plus the number of new files."""
        is_landing = location.startswith(LANDING_PREFIX)
        location = location.removeprefix(LANDING_PREFIX)
        file_format = detect_folder_format(self._spark, location)
        # Uncommitted backlog files from an interrupted run must not be streamed.
        if (self._backlog / str(self._number)).exists():
            self._add_rows(self._spark.createDataFrame([], self._table.ddl))
        # A stream keeps the source path chosen on its first run: either the input folder or the backlog.
        in_place = (
            f"0{_IN_PLACE_SUFFIX}" in self._taken.batches
            if self._number
            else is_landing and file_format == "parquet"
        )
        with freeing_tables():
            if file_format:
                n_files = self._take_files(
                    location, file_format, is_landing or in_place, in_place
                )
            else:
                n_files = self._take_rows(location)
        return location if in_place else f"{self._backlog}/*", n_files

    def _take_files(
        self, folder: str, file_format: str, is_landing: bool, in_place: bool
    ) -> int:
        known_files_df = self._taken.read()
        current_files_df = materialize(list_files(self._spark, folder), "files")
        new_files_df, (n_files, first_file, min_modified) = materialize_with_metrics(
            current_files_df.join(known_files_df, FILE_VERSION_COLUMNS, "left_anti"),
            "new_files",
            F.count("*"),
            F.min(FILE),
            F.min("modified"),
        )
        if not n_files:
            return 0
        removed_files_df = known_files_df.filter("NOT is_gone").join(
            current_files_df, FILE_VERSION_COLUMNS, "left_anti"
        )
        changed_file = new_files_df.join(removed_files_df, FILE, "left_semi").first()
        if changed_file and is_landing:
            raise InputError(
                f"{changed_file[FILE]} has changed since it was taken in. {_RETRACTION_ERROR_MESSAGE}"
            )

        # A batch read also reports missing columns, which a streaming read would fill with nulls.
        df = self._read(
            folder,
            file_format,
            NewFiles(new_files_df, first_file, min_modified, known_files_df.count()),
        )
        if not is_landing:
            digests_df = df.select(FILE, F.lit(self._number).alias("intake"), "digest")
            df = self._without_rewritten(
                df, removed_files_df, folder, has_changed=bool(changed_file)
            )
            write_table(digests_df, f"{self._digests}/{self._number}")
        n_files = n_files if in_place else self._add_to_backlog(df)
        ingested_files_df = new_files_df.withColumns(
            {"intake": F.lit(self._number), "is_gone": F.lit(False)}
        )
        batch = f"{self._number}{_IN_PLACE_SUFFIX if in_place else ''}"
        self._taken.merge(
            batch,
            ingested_files_df.unionByName(
                removed_files_df.withColumn("is_gone", F.lit(True))
            ),
        )
        return n_files

    def _read(self, folder: str, file_format: str, files: NewFiles) -> DataFrame:
        """Read ``files`` with lineage columns and a row ``digest``. Generated positions are excluded from the digest."""
        table = self._table
        position_col = self._table.position if file_format == "csv" else None
        if position_col:
            columns = table.columns | {"arrival": "bigint"}
            table = replace(
                table,
                columns=columns,
                optional=table.optional | {position_col},
                position="arrival",
            )
        df = read_location(self._spark, folder, table, only=files)
        require_no_path_overlap(self._spark, self._output, [df])
        df = df.withColumn(
            "digest", F.unhex(F.md5(serialize_row(F.struct(*self._table.columns))))
        )
        return (
            df.withColumn(position_col, F.coalesce(position_col, "arrival"))
            if position_col
            else df
        )

    def _without_rewritten(
        self, df: DataFrame, removed_files_df: DataFrame, folder: str, has_changed: bool
    ) -> DataFrame:
        """Exclude the rows of ``df`` that were already ingested from the removed files."""
        run_ids, has_part_files = removed_files_df.agg(
            F.collect_set("intake"), F.bool_or(F.col(FILE).rlike("/part-[^/]*$"))
        ).first()
        if not run_ids:
            return df
        digests_df = self._spark.read.schema(DIGEST_SCHEMA).parquet(
            *(f"{self._digests}/{run_id}" for run_id in run_ids)
        )
        counts_df, (n_old, n_matched) = materialize_with_metrics(
            lookup(digests_df, removed_files_df, [FILE, "intake"], "left_semi")
            .groupBy("digest")
            .agg(F.count("*").alias("n_old"))
            .join(
                df.groupBy("digest").agg(F.count("*").alias("n_now")), "digest", "left"
            )
            .fillna(0),
            "row_counts",
            total("n_old"),
            total(F.least("n_old", "n_now")),
        )
        if n_matched < n_old and (n_matched or has_part_files or has_changed):
            raise InputError(
                f"{n_old - n_matched} rows of {folder} have changed or gone since they were taken in. {_RETRACTION_ERROR_MESSAGE}. "
                f"If files are only added there and cleared away, give it as {LANDING_PREFIX}{folder}"
            )
        with_counts_df = lookup(df, counts_df.filter("n_now > 0"), ["digest"])
        # If a row has more duplicates than before, treat its last occurrences as new.
        duplicates_df = with_counts_df.filter("n_now > n_old").withColumn(
            "one", F.lit(1)
        )
        ranked_df = add_running_total(duplicates_df, ["digest"], [FILE, PLACE], "one")
        return with_counts_df.filter("n_old IS NULL").unionByName(
            ranked_df.filter("total_before >= n_old").select(with_counts_df.columns)
        )

    def _take_rows(self, location: str) -> int:
        df = read_location(self._spark, location, self._table)
        if backlog_paths := [
            f"{self._backlog}/{batch}" for batch in self._taken.batches
        ]:
            ingested_df = self._spark.read.schema(self._table.ddl).parquet(
                *backlog_paths
            )
            if not ingested_df.exceptAll(df).isEmpty():
                raise InputError(
                    f"rows of {location} have changed or gone since they were taken in. {_RETRACTION_ERROR_MESSAGE}"
                )
            df = df.exceptAll(ingested_df)
            if df.isEmpty():
                return 0
        return self._add_rows(df)

    def _add_rows(self, df: DataFrame) -> int:
        n_files = self._add_to_backlog(df)
        self._taken.merge(str(self._number), self._taken.read().limit(0))
        return n_files

    def _add_to_backlog(self, df: DataFrame) -> int:
        backlog_path = self._backlog / str(self._number)
        df = df.select(*self._table.columns)
        write_table(
            df, str(backlog_path), rows_per_file=math.ceil(df.count() / self._n_batches)
        )
        return backlog_path.count(DATA_FILE_GLOB)


def _get_latest_file_states(files: DataFrame) -> DataFrame:
    return files.groupBy(FILE_VERSION_COLUMNS).agg(
        F.max("intake").alias("intake"), F.bool_or("is_gone").alias("is_gone")
    )
