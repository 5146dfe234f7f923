"""Write job outputs. A rerun overwrites only a previous output, whether complete or partial."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import OutputError
from dosekin.sources.csv_files import CSV_OPTIONS
from dosekin.sources.files import SharedPath
from dosekin.sources.tables import get_input_locations
from dosekin.sources.workspace import new_scratch_location

# Metadata and staging files that Spark leaves in an output directory after a complete or partial write.
_SPARK_FILES = "_SUCCESS,_temporary,__magic*,.*.crc,.spark-staging-*"
# Prefix of the empty marker file that records a directory's data version. Overwriting the data deletes the marker.
_VERSION_PREFIX = "_version-"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Matches the partition directories and file name that follow a partitioned table's root path.
_PARTITIONED_FILE = re.compile(r"(?<=/)(?:[^/=]+=[^/]*/)+[^/=]+\.[^/=]+/\Z")


def resolve_output_location(
    spark: SparkSession, output: str | None, name: str, inputs: Iterable[DataFrame] = ()
) -> str:
    """Return ``output``, which must not overlap the inputs, or a scratch location if it is ``None``."""
    if output is None:
        return new_scratch_location(spark, name)
    require_no_path_overlap(spark, str(output), inputs)
    return str(output)


def require_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[DataFrame]
) -> None:
    """Raise ``OutputError`` if the output location contains an input or is nested inside one."""
    output_prefix = _normalize_path_prefix(spark, output)
    for location in (location for df in inputs for location in get_input_locations(df)):
        input_prefix = _normalize_path_prefix(spark, location)
        if input_prefix.startswith(output_prefix):
            raise OutputError(f"output {output} holds the input {location}")
        if output_prefix.startswith(_PARTITIONED_FILE.sub("", input_prefix)):
            raise OutputError(f"output {output} lies inside the input {location}")


def write_csv_table(rows: DataFrame, location: str) -> int:
    """Write UTF-8 CSV with a header and nulls as empty fields, and return the row count.

    Each task writes its own part file; the file names sort in row order.
    """
    _require_replaceable(rows.sparkSession, location)
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("n_rows")).write
    writer.csv(location, mode="overwrite", header=True, lineSep="\n", **CSV_OPTIONS)
    return observation.get["n_rows"]


def write_table(
    rows: DataFrame,
    location: str,
    rows_per_file: int = 0,
    compression: str | None = None,
) -> DataFrame:
    """Write a Parquet table and read it back. Defaults to one file per task and the session's compression codec."""
    _require_replaceable(rows.sparkSession, location)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        location, mode="overwrite", compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def refresh_csv_table(rows: DataFrame, location: str) -> int:
    """Like :func:`write_csv_table`, but skip the write if the existing output has the same rows."""
    n_rows, version = rows.agg(F.count("*"), digest()).first()
    marker = (
        SharedPath(rows.sparkSession, location) / f"{_VERSION_PREFIX}{version or ''}"
    )
    if not marker.exists():
        write_csv_table(rows, location)
        marker.touch()
    return n_rows


def refresh_partitioned_table(
    build_rows: Callable[[Column], DataFrame],
    location: str,
    partition_col: str,
    versions: Mapping[str | None, str],
) -> DataFrame:
    """Incrementally refresh a date-partitioned Parquet table and read it back.

    ``versions`` maps each ISO date in ``partition_col`` to its expected data version. Only stale partitions
    are overwritten, using the result of calling ``build_rows`` with a filter on their dates. A partition's
    version marker is written only once it is complete, so an interrupted run can safely be retried.
    """
    empty_df = build_rows(F.lit(False))
    spark = empty_df.sparkSession
    schema = empty_df.schema
    root = SharedPath(spark, location)
    prefix = f"{partition_col}="
    _require_replaceable(spark, location, data=f"{prefix}*")
    # A partition with no rows left keeps an empty file. So does an empty table, so that readers can infer its schema.
    target_versions = {
        name.removeprefix(prefix): ""
        for name in root.names()
        if name.startswith(prefix)
    }
    target_versions |= {
        day or _NULL_PARTITION: version for day, version in versions.items()
    }
    target_versions = target_versions or {_NULL_PARTITION: ""}
    markers = {
        day: root / f"{prefix}{day}/{_VERSION_PREFIX}{version}"
        for day, version in target_versions.items()
    }
    if stale_partitions := [
        day for day, marker in markers.items() if not marker.exists()
    ]:
        for day in stale_partitions:
            _require_replaceable(spark, f"{root}/{prefix}{day}")
        is_stale = F.col(partition_col).isin(
            [
                F.lit(day).cast("date")
                for day in stale_partitions
                if day != _NULL_PARTITION
            ]
        )
        rows = build_rows(
            is_stale | F.isnull(partition_col)
            if _NULL_PARTITION in stale_partitions
            else is_stale
        )
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            location, "overwrite", partitionBy=partition_col
        )
        for day in stale_partitions:
            if not target_versions[day]:
                write_table(empty_df.drop(partition_col), f"{root}/{prefix}{day}")
            markers[day].touch()
    return spark.read.schema(schema).parquet(location).select(schema.names)


def digest() -> Column:
    """Return an aggregate expression that computes an order-independent checksum of the rows."""
    return F.sum(F.xxhash64(serialize_row(F.struct("*"))).cast("decimal(28, 0)")).cast(
        "string"
    )


def serialize_row(row: Column) -> Column:
    """Serialize a row to JSON so that distinct rows of a table produce distinct strings."""
    return F.to_json(row, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def _normalize_path_prefix(spark: SparkSession, location: str) -> str:
    """Qualify a path, collapse repeated slashes and add a trailing slash, so containment is a prefix check."""
    is_qualified = re.match(r"file:/|\w+://[^/]", location) and "/." not in location
    return re.sub(
        "/+", "/", f"{location if is_qualified else SharedPath(spark, location).uri()}/"
    )


def _require_replaceable(
    spark: SparkSession, location: str, data: str = "part-*"
) -> None:
    path = SharedPath(spark, location)
    output_glob = f"{{{data},{_SPARK_FILES},{_VERSION_PREFIX}*}}"
    if path.exists() and (
        not path.is_folder() or path.count() > path.count(output_glob)
    ):
        raise OutputError(f"output {location} exists and is not an earlier output")
