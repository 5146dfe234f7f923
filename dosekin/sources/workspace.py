"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of the plans that read it, lets each reader
prune to its own columns and tells the optimizer its true size.
"""

import atexit
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dosekin.errors import JobError
from dosekin.sources.files import OwnFolder, SharedPath

logger = logging.getLogger(__name__)

_workspaces: dict[str, OwnFolder] = {}
_workspaces_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[OwnFolder]] = ContextVar("steps")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to the warehouse directory only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise JobError("set spark.checkpoint.dir to a folder that all executors share")


def new_scratch_location(spark: SparkSession, name: str) -> str:
    """Return a unique location in this run's subfolder of the shared folder."""
    return str(_new_scratch_folder(spark, name))


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they can be reused without recomputation."""
    spark = rows.sparkSession
    folder = _new_scratch_folder(spark, name)
    with freeing_shuffles(spark):
        rows.write.parquet(str(folder))
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    _table_folders[materialized_df] = folder
    _intermediate_folders.get([]).append(folder)
    return materialized_df


def materialize_result(build_fn: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    outer_folders = _intermediate_folders.get([])
    with freeing_tables():
        result_df = materialize(build_fn(), name)
        outer_folders.append(_intermediate_folders.get().pop())
    return result_df


@contextmanager
def freeing_tables() -> Iterator[None]:
    """On exit, delete every table materialized inside the block."""
    folders = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, name: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(key) for key, metric in named_metrics.items())
        ),
        name,
    )
    values = observation.get
    return materialized_df, [values[key] for key in named_metrics]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _table_folders.pop(df).remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@atexit.register
def clear_workspace() -> None:
    """Delete this run's intermediate tables. Unsaved results become unreadable."""
    while _workspaces:
        _, folder = _workspaces.popitem()
        try:
            folder.remove()
        except (Py4JError, ConnectionError):
            logger.warning("Could not remove the intermediate tables in %s", folder)


def _new_scratch_folder(spark: SparkSession, name: str) -> OwnFolder:
    parent = get_shared_folder(spark)
    with _workspaces_lock:
        if parent not in _workspaces:
            _workspaces[parent] = (
                SharedPath(spark, parent) / f"dosekin-{uuid.uuid4().hex}"
            ).make_own_folder()
    return OwnFolder(spark, f"{_workspaces[parent]}/{name}-{uuid.uuid4().hex[:12]}")
