"""Read WARC records from ZIP packages (WACZ) without extracting them.

A package stores its WARC files as uncompressed ZIP members alongside CDXJ indexes. The ZIP directory
gives each file's offset and the index gives each record's offset within that file, so every record is
a single byte range of the package. The index is a regular DataFrame: filter it to read part of a crawl.
Records are distributed across all tasks regardless of package size, and payloads are never shuffled.
"""

import functools
import itertools
import struct
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.llm.batches import Batches, Columns, map_batches
from dosekin.llm.stores import open_file
from dosekin.llm.warc_records import WarcRecord, parse_record
from dosekin.llm.zip_files import STORED, ZipMember, list_members, read_member
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import release_materialized, materialize

WARC_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
REVISIT_MIME = "warc/revisit"

# Records that start in the same byte range of this size are coalesced into a single read.
READ_RANGE_BYTES = 1 << 18
_OUTPUT_BATCH_BYTES = 1 << 22

RECORD_SCHEMA = """
    package string, offset long, url string, record_type string, headers map<string, string>, http_head string,
    payload binary, original_headers map<string, string>, error string
"""


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``location`` of every ``.wacz`` or ``.zip`` file under ``folder`` without opening the files."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.{wacz,zip}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("path").alias("location"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the indexes of the packages listed in ``location``, returning one row per index line.

    Each row has ``url``, ``mime``, ``digest`` and the record's byte range (``package``, ``offset``,
    ``length``). The offset is null if the line is malformed or references a missing file. Revisit
    records also have ``original``: the byte range of a record with the same digest in any package.

    A package that is corrupt, has no index or stores its WARC files with ZIP compression fails the job
    with an error naming it. Null and duplicate locations are skipped, and empty input returns no rows.
    """
    locations = _repartition_for_parallelism(
        packages.select("location").dropna(), "location"
    ).distinct()
    schema = "package string, is_index boolean, name string, method int, offset long, size long"
    members = materialize(map_batches(locations, _find_members, schema), "members")
    warc_files = members.filter("NOT is_index").select(
        "package",
        F.regexp_replace("name", "^archive/", "").alias("filename"),
        F.col("offset").alias("base"),
    )
    entry_schema = "url string, mime string, digest string, filename string, offset string, length string"
    entries = (
        map_batches(
            _repartition_for_parallelism(members.filter("is_index"), "package", "name"),
            _read_index_lines,
            "package string, line string",
        )
        .select(
            "package",
            F.inline(
                F.array(F.from_json(F.get(F.split("line", " ", 3), 2), entry_schema))
            ),
        )
        .withColumn("filename", F.regexp_replace("filename", "^archive/", ""))
        .withColumns(
            {name: F.col(name).try_cast("long") for name in ("offset", "length")}
        )
    )
    offset = F.when(
        (F.col("offset") >= 0) & (F.col("length") > 0), F.try_add("base", "offset")
    )
    resolved = lookup(entries, warc_files, ["package", "filename"]).withColumn(
        "offset", offset
    )
    index = materialize(
        resolved.select("url", "mime", "digest", "package", "offset", "length"),
        "archive_index",
    )
    release_materialized(members)

    is_revisit = F.col("mime").eqNullSafe(REVISIT_MIME)
    originals = (
        index.filter(~is_revisit & F.col("offset").isNotNull())
        .groupBy("digest")
        .agg(F.min(F.struct("package", "offset", "length")).alias("original"))
    )
    revisits = lookup(index.filter(is_revisit), originals, ["digest"])
    return revisits.unionByName(index.filter(~is_revisit), allowMissingColumns=True)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each row of :func:`read_index`, returning a DataFrame with ``RECORD_SCHEMA``.

    Revisit records take ``payload`` and ``original_headers`` from their original record. Corrupt records
    and revisits without an original are returned with ``error`` set and a null payload.
    """
    entries = index.select("package", "offset", "length", "url", "original")
    partitioned = _repartition_for_parallelism(
        entries.withColumn("stretch", F.expr(f"offset div {READ_RANGE_BYTES}")),
        "package",
        "stretch",
    )
    return map_batches(
        partitioned.sortWithinPartitions("package", "offset"),
        _fetch_records,
        RECORD_SCHEMA,
    )


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count, so Spark does not coalesce small but expensive rows into a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def _open_package(location: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(location) as file:
            yield file
    except (ValueError, struct.error, zlib.error) as error:
        raise ValueError(f"cannot read the package {location}: {error}") from error


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _find_members(batches: Batches) -> Columns:
    for row in _iter_rows(batches):
        with _open_package(row["location"]) as file:
            members = [
                member
                for member in list_members(file)
                if member.name.endswith(WARC_SUFFIXES + INDEX_SUFFIXES)
            ]
            is_index = [member.name.endswith(INDEX_SUFFIXES) for member in members]
            if not any(is_index):
                raise ValueError("it has no CDXJ index")
            if any(
                member.method != STORED
                for member in members
                if member.name.endswith(WARC_SUFFIXES)
            ):
                raise ValueError(
                    "its WARC files are compressed as a whole, so records have no ranges"
                )
        yield [row["location"]] * len(members), is_index, *zip(*members)


def _read_index_lines(batches: Batches) -> Columns:
    for row in _iter_rows(batches):
        with _open_package(row["package"]) as file:
            partial_line = b""
            for chunk in itertools.chain(
                read_member(file, ZipMember(*map(row.get, ZipMember._fields))), [b"\n"]
            ):
                *raw_lines, partial_line = (partial_line + chunk).split(b"\n")
                lines = [
                    line.decode("utf-8", "replace")
                    for line in raw_lines
                    if line.strip() and line[:1] != b"!"
                ]
                yield [row["package"]] * len(lines), lines


def _fetch_records(batches: Batches) -> Columns:
    @functools.lru_cache(maxsize=16)
    def read_original(package: str, offset: int, length: int) -> WarcRecord:
        return parse_record(_read_range(package, offset, offset + length))

    records, n_bytes = [], 0
    for entry, data in _with_record_bytes(_iter_rows(batches)):
        headers, http_head, payload, original_headers, error = _resolve_record(
            entry, data, read_original
        )
        record_type = headers.get("warc-type") if headers else None
        index_fields = entry["package"], entry["offset"], entry["url"]
        records.append(
            (
                *index_fields,
                record_type,
                headers,
                http_head,
                payload,
                original_headers,
                error,
            )
        )
        n_bytes += len(payload or b"") + len(data) + len(entry["package"])
        if n_bytes >= _OUTPUT_BATCH_BYTES:
            yield tuple(zip(*records))
            records, n_bytes = [], 0
    if records:
        yield tuple(zip(*records))


def _with_record_bytes(entries: Iterator[dict]) -> Iterator[tuple[dict, bytes]]:
    for (package, range_id), group in itertools.groupby(
        entries, lambda entry: (entry["package"], entry["stretch"])
    ):
        if range_id is None:
            yield from ((entry, b"") for entry in group)
            continue
        range_entries = list(group)
        start = range_entries[0]["offset"]
        data = _read_range(
            package,
            start,
            max(entry["offset"] + entry["length"] for entry in range_entries),
        )
        for entry in range_entries:
            yield entry, data[
                entry["offset"] - start : entry["offset"] - start + entry["length"]
            ]


def _read_range(package: str, start: int, end: int) -> bytes:
    with open_file(package) as file:
        end = min(end, file.size())
        return file.read_at(end - start, start) if start < end else b""


def _resolve_record(
    entry: dict, data: bytes, read_original: Callable[..., WarcRecord]
) -> tuple:
    """Parse a record, resolving revisits, and return ``(headers, http_head, payload, original_headers, error)``."""
    headers = http_head = None
    try:
        headers, http_head, payload = parse_record(data)
        if headers.get("warc-type") != "revisit":
            return headers, http_head, payload, None, None
        if entry["original"] is None:
            raise ValueError("the record that it revisits is in none of the packages")
        original = read_original(**entry["original"])
        return headers, http_head, original.payload, original.headers, None
    except ValueError as error:
        return headers, http_head, None, None, str(error)
