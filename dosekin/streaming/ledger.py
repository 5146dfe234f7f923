"""Maintain package prices incrementally from mutable billing tables, with a ledger of the resulting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.operators import price_ledger
from dosekin.operators.keyed import union_tables
from dosekin.operators.price_ledger import LEDGER_SCHEMA, BillingChanges
from dosekin.operators.pricing import DEFAULT_MARKUP, clean_crosswalk
from dosekin.sources.files import SharedPath
from dosekin.sources.outputs import resolve_output_location
from dosekin.sources.schemas import CROSSWALK, LIMITS, STATUSES
from dosekin.sources.store import StoredTable, partition_by_quarter_and_bucket
from dosekin.sources.tables import Source
from dosekin.sources.workspace import freeing_tables
from dosekin.streaming.runner import (
    DEFAULT_BATCHES,
    process_available,
    read_change_stream,
)

# Ignore changes to columns that do not appear in the price output.
TRACKED_TABLES = (
    CROSSWALK.without("labeler_name"),
    LIMITS.without("limit_row", "posted_at"),
    STATUSES,
)


def stream_merged_prices(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    markup: float = DEFAULT_MARKUP,
) -> DataFrame:
    """Maintain the ``merge_pricing`` prices as billing rows are inserted, updated and deleted.

    Each run reads only new files, plus the stored partitions of the codes that changed. It appends added
    and retracted prices to ``ledger`` under ``output``. A run's entries form a *revision*, numbered from 0,
    which becomes visible to ``read_prices_at_revision`` and ``price_corrections`` once it is complete.
    A later run that finds no changes adds no revision.
    """
    output = resolve_output_location(spark, output, "price_ledger")
    ledger = _Ledger(spark, output)
    partition = partition_by_quarter_and_bucket("effective_date", "hcpcs_code")
    feeds = {
        table.name: read_change_stream(spark, source, table, output, n_batches)
        for table in TRACKED_TABLES
    }
    feeds[CROSSWALK.name] = clean_crosswalk(feeds[CROSSWALK.name])
    stores = {
        name: StoredTable(
            spark, f"{output}/_seen/{name}", changes_df.schema, partition=partition
        )
        for name, changes_df in feeds.items()
    }

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if batch_df.isEmpty():
            return
        target = F.col("target")
        new_changes = BillingChanges(
            *(
                batch_df.filter(target == name).select(store.columns)
                for name, store in stores.items()
            )
        )
        # Existing crosswalk rows are needed only where limits or statuses change.
        lookup_dfs = (batch_df.filter(target != CROSSWALK.name), batch_df, batch_df)
        previous_changes = BillingChanges(
            *map(StoredTable.read_near, stores.values(), lookup_dfs)
        )
        # Commit the ledger before the stores, so a replayed batch never writes entries from state that includes itself.
        with freeing_tables():
            ledger.enter(
                batch, price_ledger.build_ledger_entries(previous_changes, new_changes)
            )
        for store, changes_df in zip(stores.values(), new_changes):
            store.merge(batch, changes_df)

    process_available(
        union_tables(feeds).filter(F.isnotnull("hcpcs_code")), output, process_batch
    )
    ledger.close_revision()
    return price_ledger.compute_ledger_prices(ledger.read(), markup)


def read_prices_at_revision(
    spark: SparkSession, ledger: str, revision: int, markup: float = DEFAULT_MARKUP
) -> DataFrame:
    """Return the prices as of a ``stream_merged_prices`` revision, to check which price a claim was paid at.

    ``ledger`` is that job's output location.
    """
    return price_ledger.compute_ledger_prices(
        _Ledger(spark, ledger).require(revision).read(revision), markup
    )


def price_corrections(spark: SparkSession, ledger: str) -> DataFrame:
    """List the payment limit changes from each ``stream_merged_prices`` run, so that claims can be reprocessed.

    ``ledger`` is that job's output location. Returns one row per revision after the first, quarter, billing code and
    package that was newly ``priced``, ``repriced`` or ``withdrawn``, with its highest limit before and after.
    """
    return price_ledger.find_price_corrections(_Ledger(spark, ledger).require(0).read())


class _Ledger:
    """Persisted ledger entries. Each committed revision has a marker file named after the cumulative batch count."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._entries = StoredTable(spark, f"{output}/ledger", LEDGER_SCHEMA)
        self._markers = SharedPath(spark, f"{output}/_revisions")
        self._n_closed = len(self._markers.names())

    def enter(self, batch: str, entries_df: DataFrame) -> None:
        self._entries.merge(
            batch, entries_df.withColumn("revision", F.lit(self._n_closed))
        )

    def close_revision(self) -> None:
        marker = self._markers / str(len(self._entries.batches))
        if not marker.exists():
            marker.touch()
            self._n_closed += 1

    def require(self, revision: int) -> "_Ledger":
        if not 0 <= revision < self._n_closed:
            raise InputError(
                f"{self._output} has no revision {revision} of a price ledger"
            )
        return self

    def read(self, last_revision: int | None = None) -> DataFrame:
        last_revision = self._n_closed - 1 if last_revision is None else last_revision
        return self._entries.read().filter(F.col("revision") <= last_revision)
