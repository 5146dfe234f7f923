"""Track each row's source file and its position among all rows in a directory.

File listings are DataFrames, so neither per-row cost nor query plan size grows with the number of files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.operators.keyed import lookup
from dosekin.operators.ordered import number_rows

FILE, PLACE = "source_file", "source_place"

_POSITIONS_PER_FILE = 1 << 42


class NewFiles(NamedTuple):
    """A batch of files: its listing, first file by name, earliest modification time and count of earlier files."""

    files: DataFrame
    first: str
    since: int
    n_earlier: int


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each non-empty ``FILE`` with its ``length`` and ``modified`` time (epoch microseconds), without opening it."""
    return spark.read.load(
        location, format="binaryFile", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias(FILE),
        "length",
        F.unix_micros("modificationTime").alias("modified"),
    )


def with_origin(df: DataFrame, only: NewFiles | None = None) -> DataFrame:
    """Add each row's source file (``FILE``) and a position that increases within that file (``PLACE``).

    ``df`` must come directly from a file reader. The position is the split's byte offset plus the row's index in
    its task. A text line takes at least one byte, so positions in one split never reach the next split's offset.
    """
    if only:
        # Spark pushes this filter down to the file listing, so older files are never opened.
        df = df.filter(F.unix_micros("_metadata.file_modification_time") >= only.since)
    position = F.col(
        "_metadata.file_block_start"
    ) + F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    df = df.withColumns({FILE: F.col("_metadata.file_path"), PLACE: position})
    return lookup(df, only.files.select(FILE), [FILE], "left_semi") if only else df


def with_offsets(files: DataFrame, first_rank: int = 0) -> DataFrame:
    """Add ``file_offset`` to a file listing, to convert per-file positions to global ones ordered by file name."""
    if files.limit(2).count() < 2:
        return files.withColumn("file_offset", F.lit(first_rank * _POSITIONS_PER_FILE))
    ranked_files = number_rows(files, [FILE], "rank", first_rank)
    return ranked_files.withColumn(
        "file_offset", F.col("rank") * _POSITIONS_PER_FILE
    ).drop("rank")
