"""Write and range-read files directly from Spark tasks using PyArrow file systems.

Each task attempt writes to a unique file name and returns that name in a row. Spark commits only one
attempt's rows to the directory's manifest, so orphaned files from lost executors are never read.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import OutputError
from dosekin.sources.files import SharedPath
from dosekin.sources.workspace import freeing_shuffles


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def create_file(directory: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this task attempt and return its name and output stream. Must run inside a task."""
    name = f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.{extension}"
    file_system, path = _resolve_filesystem(f"{directory}/{name}")
    return name, file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def create_folder(spark: SparkSession, location: str) -> str:
    """Create an output directory and return its absolute URI. Raises ``OutputError`` if it already exists."""
    directory = SharedPath(spark, location)
    if directory.exists():
        raise OutputError(f"{location} exists already")
    return directory.make_own_folder().uri()


def write_manifest(files_df: DataFrame, directory: str) -> None:
    """Run the file-writing tasks and save their rows as the manifest. Each row must have a ``name``."""
    with freeing_shuffles(files_df.sparkSession):
        files_df.write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's manifest of committed files and add each file's absolute ``location``."""
    directory = SharedPath(spark, directory).uri()
    return spark.read.parquet(f"{directory}/manifest").withColumn(
        "location", F.concat(F.lit(f"{directory}/"), "name")
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style location to a PyArrow file system and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", location)
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
    )
