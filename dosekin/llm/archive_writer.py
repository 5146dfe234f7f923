"""Write web pages as WARC records in ZIP packages (WACZ), deduplicating large payloads."""

import itertools
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.llm.archive_reader import REVISIT_MIME
from dosekin.llm.batches import Batches, Columns, chunks, map_batches
from dosekin.llm.stores import create_file, create_folder, read_manifest, write_manifest
from dosekin.llm.warc_records import format_record
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import release_materialized, materialize

PAGE_ID_HEADER = "WARC-Page-ID"
WARC_NAME = "data.warc.gz"

# Each package's index is sorted in memory, so a task rolls over to a new package after this many records.
MAX_RECORDS_PER_PACKAGE = 100_000


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return the package manifest.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest id become response records and the rest
    become revisit records. Null ids sort lowest. A missing URL defaults to ``about:blank``.

    Duplicate rows each get a record, extra columns are ignored, and empty input produces no packages.
    Each page is held fully in memory while its record is written, regardless of size.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    duplicates = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages"),
        "repeated_payloads",
    )

    def write(batches: Batches) -> Columns:
        rows = itertools.chain.from_iterable(
            chunk.to_pylist() for chunk in chunks(batches, "payload")
        )
        for first_row in rows:
            package_rows = itertools.chain(
                [first_row], itertools.islice(rows, MAX_RECORDS_PER_PACKAGE - 1)
            )
            name, n_records = _write_package(package_rows, folder, captured_at)
            yield [name], [n_records]

    write_manifest(
        map_batches(
            lookup(payloads, duplicates, ["digest"]),
            write,
            "name string, n_records long",
        ),
        folder,
    )
    release_materialized(duplicates)
    return read_manifest(spark, folder)


def _write_package(
    pages: Iterator[dict], folder: str, captured_at: datetime
) -> tuple[str, int]:
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    name, stream = create_file(folder, "wacz")
    index_lines, offset = [], 0
    with stream, zipfile.ZipFile(stream, "w") as package:
        with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record, entry = _build_page_record(page, warc_date)
                entry |= {
                    "filename": WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{entry['url'].lower()} {cdx_timestamp} {json.dumps(entry)}\n"
                )
                offset += warc.write(record)
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED, 1
        )
        resources = [
            {"path": member.filename, "bytes": member.file_size}
            for member in package.infolist()
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return name, len(index_lines)


def _build_page_record(page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Return the serialized WARC record and the index entry for a page."""
    url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    digest = f"sha1:{page['digest']}"
    is_revisit = page["response_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = _record_id(page["response_id"], digest)
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = http_head % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    entry = {
        "url": url,
        "mime": REVISIT_MIME if is_revisit else "text/html",
        "status": "200",
        "digest": digest,
    }
    return format_record(headers, block), entry


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
