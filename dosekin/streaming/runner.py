"""Read input tables as streams and process them with a micro-batch handler."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dosekin.operators.changes import WEIGHT
from dosekin.sources.schemas import Table
from dosekin.sources.tables import Source, resolve_table_location
from dosekin.streaming.feeds import ChangeFeed
from dosekin.streaming.intake import IngestionRun

DEFAULT_BATCHES = 3

# Caps the micro-batch size on a large backlog, which limits the work lost if the job is interrupted.
MAX_FILES_PER_BATCH = 10_000


def read_append_stream(
    spark: SparkSession, source: Source, table: Table, output: str, n_batches: int
) -> DataFrame:
    """Stream a table's new rows in about ``n_batches`` micro-batches, using its declared schema.

    See :mod:`dosekin.streaming.intake` for what counts as new.
    """
    location, n_files = IngestionRun(spark, table, output, n_batches).take(
        resolve_table_location(spark, source, table)
    )
    return _stream_files(spark, location, table.ddl, math.ceil(n_files / n_batches))


def read_change_stream(
    spark: SparkSession, source: Source, table: Table, output: str, n_batches: int
) -> DataFrame:
    """Like :func:`read_append_stream`, but with a ``weight`` column that is negative for deleted rows."""
    location, n_files = ChangeFeed(spark, table, output, n_batches).look_at(
        resolve_table_location(spark, source, table)
    )
    return _stream_files(
        spark, location, f"{table.ddl}, {WEIGHT} bigint", math.ceil(n_files / n_batches)
    )


def process_available(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch and its batch ID to ``handler``, then stop the query.

    After a restart, the unfinished batch is replayed with the same ID. Stored tables skip batch IDs
    they have already committed, which gives exactly-once results.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, str(batch_id))
        finally:
            batch_df.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _stream_files(
    spark: SparkSession, location: str, schema: str, files_per_batch: int
) -> DataFrame:
    files_per_batch = min(files_per_batch, MAX_FILES_PER_BATCH) or MAX_FILES_PER_BATCH
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(location)
