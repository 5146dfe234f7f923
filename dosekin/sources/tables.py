"""Locate input tables, validate their columns and cast them to their declared types.

A job's ``source`` is either a folder containing the tables by name, or a mapping from table names
to locations, in which ``"*"`` may specify a default folder for all other tables. A location is

- a Parquet file, ORC file or CSV file with a header, or a folder of them,
- an RxNorm ``.RRF`` file,
- ``landing:<folder>``, which guarantees to streams that files are only added or deleted, never rewritten,
- ``table:<name>`` for a table or view in the session's catalog, or
- ``standard`` for the library's built-in correction rules.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.functions.csv_text import NULL_MARKERS
from dosekin.functions.numbers import parse_id
from dosekin.operators.keyed import lookup
from dosekin.sources.csv_files import ScreenedCsv, read_csv_table, screen_csv_table
from dosekin.sources.files import DATA_FILE_GLOB, SharedPath
from dosekin.sources.origins import (
    FILE,
    PLACE,
    NewFiles,
    list_files,
    with_offsets,
    with_origin,
)
from dosekin.sources.rxnorm import RRF_FILES, read_rrf
from dosekin.sources.schemas import RULES, Table
from dosekin.sources.standard_rules import build_standard_rules
from dosekin.sources.workspace import materialize

Source = str | Mapping[str, str]

OTHER_TABLES = "*"
CATALOG_PREFIX = "table:"
LANDING_PREFIX = "landing:"
STANDARD_RULES = "standard"
FORMATS = {"csv": "csv", "txt": "csv", "orc": "orc", "rrf": "rrf"}

_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def resolve_table_location(spark: SparkSession, source: Source, table: Table) -> str:
    """Return the location of ``table`` in ``source``."""
    if isinstance(source, Mapping):
        if table.name in source:
            return str(source[table.name])
        if OTHER_TABLES not in source:
            raise InputError(f"input {table.name}: no location given")
        source = source[OTHER_TABLES]
    candidate_names = [
        f"{table.name}{suffix}" for suffix in (".parquet", ".orc", ".csv", "")
    ]
    if table.name in RRF_FILES:
        candidate_names.append(RRF_FILES[table.name][0])
    for name in candidate_names:
        if SharedPath(spark, f"{source}/{name}").exists():
            return f"{source}/{name}"
    raise InputError(f"input {table.name}: not found in {source}")


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one input table from ``source``."""
    return read_location(spark, resolve_table_location(spark, source, table), table)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read several input tables, reporting all missing tables and columns in a single error."""
    return read_all_inputs(lambda table: read_table(spark, source, table), tables)


def read_all_inputs(read_fn: Callable, inputs: Iterable) -> list:
    """Apply ``read_fn`` to each input, collecting any input errors into a single ``InputError``."""
    results, error_messages = [], []
    for item in inputs:
        try:
            results.append(read_fn(item))
        except InputError as error:
            error_messages.append(str(error))
    if error_messages:
        raise InputError("; ".join(error_messages))
    return results


def read_location(
    spark: SparkSession,
    location: str,
    table: Table,
    null_markers: Sequence[str] = NULL_MARKERS,
    headings: Mapping[str, str] | None = None,
    only: NewFiles | None = None,
) -> DataFrame:
    """Read the declared columns of ``table``, matching names case-insensitively and ignoring extra columns.

    ``headings`` maps declared column names to source column names. ``only`` restricts the read to a
    subset of a folder's files and retains each row's source file and position.
    """
    location = str(location).removeprefix(LANDING_PREFIX)
    raw_df = _load_location(spark, location, table, null_markers, only)
    typed_df = raw_df.select(
        *_resolve_declared_columns(raw_df, location, table, headings),
        *((FILE, PLACE) if only else ()),
    )
    return (
        typed_df
        if location.startswith(CATALOG_PREFIX)
        else register_input_location(typed_df, location)
    )


def read_csv_with_quarantine(
    spark: SparkSession, location: str, table: Table
) -> ScreenedCsv:
    """Read CSV files like :func:`read_location`, but quarantine records with too many fields instead of failing."""
    location = str(_require_existing_path(spark, str(location), table))
    screened_csv = screen_csv_table(spark, location, position=table.position)
    typed_df = screened_csv.rows.select(
        _resolve_declared_columns(screened_csv.rows, location, table)
    )
    return screened_csv._replace(rows=register_input_location(typed_df, location))


def register_input_location(df: DataFrame, location: str) -> DataFrame:
    """Record the location ``df`` was read from, so that no output can overwrite it."""
    _locations[df] = location
    return df


def get_input_locations(df: DataFrame) -> list[str]:
    """Return the registered location of ``df``, falling back to its input files."""
    return (
        [_locations[df]]
        if df in _locations
        else [unquote(file) for file in df.inputFiles()]
    )


def detect_folder_format(spark: SparkSession, location: str) -> str | None:
    """Return the format of the files in a folder, or ``None`` if the location is not a folder."""
    if location.startswith(CATALOG_PREFIX):
        return None
    path = SharedPath(spark, location)
    return _detect_file_format(path) if path.is_folder() else None


def _load_location(
    spark: SparkSession,
    location: str,
    table: Table,
    null_markers: Sequence[str],
    only: NewFiles | None,
) -> DataFrame:
    if table.name == RULES.name and location == STANDARD_RULES:
        return build_standard_rules(spark)
    if location.startswith(CATALOG_PREFIX):
        name = location.removeprefix(CATALOG_PREFIX)
        if not spark.catalog.tableExists(name):
            raise InputError(f"input {table.name}: {location} does not exist")
        return spark.table(name)

    file_format = _detect_file_format(_require_existing_path(spark, location, table))
    if file_format == "csv":
        return read_csv_table(spark, location, null_markers, table.position, only)
    if file_format == "rrf":
        df = read_rrf(spark, table.name, location)
        if not table.position or table.position in map(str.lower, df.columns):
            return df
        with_offsets_df = lookup(
            with_origin(df),
            materialize(with_offsets(list_files(spark, location)), "files"),
            [FILE],
        )
        return with_offsets_df.withColumn(
            table.position, F.col("file_offset") + F.col(PLACE) + 1
        )
    if not only:
        return spark.read.load(location, format=file_format)
    schema = spark.read.load(unquote(only.first), format=file_format).schema
    is_partitioned = SharedPath(spark, location).count("*=*") > 0
    return with_origin(
        spark.read.load(
            location, file_format, schema, recursiveFileLookup=not is_partitioned
        ),
        only,
    )


def _require_existing_path(
    spark: SparkSession, location: str, table: Table
) -> SharedPath:
    path = SharedPath(spark, location)
    if not path.exists():
        raise InputError(f"input {table.name}: {location} does not exist")
    if path.is_folder() and not path.count(DATA_FILE_GLOB):
        raise InputError(f"input {table.name}: {location} holds no files")
    return path


def _resolve_declared_columns(
    df: DataFrame,
    location: str,
    table: Table,
    headings: Mapping[str, str] | None = None,
) -> list[Column]:
    if unknown_cols := set(headings or ()) - set(table.columns):
        raise InputError(
            f"input {table.name} has no column {', '.join(sorted(unknown_cols))}"
        )
    headings = {
        name: (headings or {}).get(name, name).lower() for name in table.columns
    }
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    missing_cols = [
        source_col
        for name, source_col in headings.items()
        if source_col not in source_types and name not in table.optional
    ]
    if missing_cols:
        raise InputError(
            f"input {table.name}: {location} lacks column {', '.join(missing_cols)}"
        )
    return [
        _cast_column(
            source_col, source_types.get(source_col), table.columns[name]
        ).alias(name)
        for name, source_col in headings.items()
    ]


def _detect_file_format(path: SharedPath) -> str:
    """Infer the format of a file or folder from file extensions, defaulting to Parquet."""
    if path.is_folder():
        return next(
            (
                name
                for suffix, name in FORMATS.items()
                if path.count(f"{DATA_FILE_GLOB}.{suffix}*")
            ),
            "parquet",
        )
    suffixes = str(path).lower().rsplit("/", 1)[-1].split(".")[1:]
    return next(
        (name for suffix, name in FORMATS.items() if suffix in suffixes), "parquet"
    )


def _cast_column(source_col: str, source_type: str | None, target_type: str) -> Column:
    """Cast a column to its declared type. Unparseable strings become null."""
    value = (
        F.col("`" + source_col.replace("`", "``") + "`") if source_type else F.lit(None)
    )
    if source_type == target_type:
        return value
    if source_type == "string" and target_type == "bigint":
        value = parse_id(value)
    elif source_type == "string" and target_type == "date":
        value = F.regexp_replace(value, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return value.try_cast(target_type)
