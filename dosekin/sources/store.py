"""A Parquet table into which named batches are merged exactly once."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosekin.sources.files import OwnFolder, SharedPath

# Append-only tables compact this many same-sized folders into one. Both constants are part of the storage layout.
COMPACTION_FACTOR = 4
N_BUCKETS = 8


def partition_by_quarter_and_bucket(date_col: str, key_col: str) -> Column:
    """Build a partition expression for tables that are looked up by date and key."""
    return F.concat_ws(
        "_", F.trunc(date_col, "quarter"), F.pmod(F.xxhash64(key_col), F.lit(N_BUCKETS))
    )


class _Commit(NamedTuple):
    """A completed write. Its commit marker is an empty file named ``<folder>.<batch>``."""

    folder: str
    batch: str

    @property
    def n_batches(self) -> int:
        """The number of consecutive batches in the folder, ending with this commit's batch."""
        commit_index, _, kind = self.folder.split("-")
        return {
            "batch": 1,
            "fold": _compute_compaction_size(int(commit_index) + 1),
            "snapshot": int(commit_index) + 1,
        }[kind]


class StoredTable:
    """A single-writer table that stays consistent if the job is interrupted at any point.

    Each batch is written to a new folder and is committed only once its marker exists, so partial
    writes are invisible and replayed batches are skipped.

    ``combine`` reduces any mix of existing and new rows to one row per key. Most batches are stored
    separately and merged on read, so write cost is proportional to batch size. Every
    ``snapshot_every``-th batch rewrites the table as a snapshot to keep reads cheap.

    Without ``combine``, the table is append-only and uses tiered compaction, so both the folder
    count and the write amplification grow logarithmically with the number of batches.
    ``partition`` partitions each folder, which lets :meth:`read_near` prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 16,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._root = SharedPath(spark, location)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = combine
        self._snapshot_every = snapshot_every
        self._partition = partition
        self._commits = [
            _Commit(*name.split(".", 1)) for name in (self._root / "_commits").names()
        ]
        self._written_here: dict[str, OwnFolder] = {}

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits]

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        live_folders = self._live_folders()
        df = self._read(live_folders)
        return self._combine(df) if self._combine and len(live_folders) > 1 else df

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions of an append-only table that the rows of ``df`` map to."""
        target_partitions = {
            f"part={value}"
            for (value,) in df.select(self._partition).distinct().collect()
        }
        stored_partitions = (
            (folder, part)
            for folder in self._live_folders()
            for part in (self._root / folder).names()
        )
        return self._read(
            [
                f"{folder}/{part}"
                for folder, part in stored_partitions
                if part in target_partitions
            ]
        )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders left by earlier runs. The table's owner is responsible for deleting them."""
        data_folders = {
            name
            for name in self._root.names()
            if name.endswith(("-batch", "-fold", "-snapshot"))
        }
        return [
            f"{self._root}/{name}"
            for name in sorted(data_folders.difference(self._live_folders()))
        ]

    def merge(self, batch: str, df: DataFrame) -> None:
        """Merge ``df`` into the table, unless a batch with this name is already committed."""
        if batch in self.batches:
            return
        live_folders = self._live_folders()
        commit_index = len(self._commits)
        if self._combine:
            kind = "snapshot" if len(live_folders) >= self._snapshot_every else "batch"
        else:
            kind = "fold" if _compute_compaction_size(commit_index + 1) > 1 else "batch"
        commit = _Commit(f"{commit_index:09d}-{uuid.uuid4().hex[:8]}-{kind}", batch)

        df = df.select(self.columns)
        if kind != "batch":
            df = self._read(
                self._live_folders(since=commit_index + 1 - commit.n_batches)
            ).unionByName(df)
        df = (self._combine(df) if self._combine else df).to(self._schema)
        if self._partition is not None:
            writer = (
                df.withColumn("part", self._partition)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        else:
            writer = (df.hint("rebalance") if kind == "fold" else df).write
        folder = self._written_here[commit.folder] = (
            self._root / commit.folder
        ).make_own_folder()
        writer.parquet(str(folder), mode="append")
        (self._root / f"_commits/{commit.folder}.{batch}").touch()
        self._commits.append(commit)

        # Delete superseded folders, but keep the previous version for its readers and everything from earlier runs.
        for name in self._written_here.keys() - {*live_folders, commit.folder}:
            self._written_here.pop(name).remove()

    def _live_folders(self, since: int = 0) -> list[str]:
        """Return the folders that together contain each batch from index ``since`` onward exactly once."""
        folders, commit_index = [], len(self._commits) - 1
        while commit_index >= since:
            folders.append(self._commits[commit_index].folder)
            commit_index -= self._commits[commit_index].n_batches
        return folders

    def _read(self, folders: list[str]) -> DataFrame:
        locations = (f"{self._root}/{folder}" for folder in folders)
        df = self._spark.read.schema(self._schema).parquet(
            *locations, recursiveFileLookup=True
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if folders else df.limit(0)


def _compute_compaction_size(n_batches: int) -> int:
    """Return the largest power of ``COMPACTION_FACTOR`` that divides ``n_batches``."""
    return (
        COMPACTION_FACTOR * _compute_compaction_size(n_batches // COMPACTION_FACTOR)
        if n_batches % COMPACTION_FACTOR == 0
        else 1
    )
