import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dosekin.errors import OutputError
from dosekin.llm.archive_reader import find_packages, read_index, read_records
from dosekin.llm.archive_writer import write_packages
from dosekin.llm.jobs import archive_round_trip
from dosekin.llm.statements import ARCHIVED_PAGES_SQL
from dosekin.llm.zip_files import list_members, read_member
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpora import generate_text
from tests.tables import make_arrow_table, make_df, read_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"


def record(record_type: str, payload: bytes) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nContent-Type:\r\n application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_index_line(
    url: str,
    filename: str,
    offset: int,
    length: int,
    mime: str = "text/html",
    digest: str = "d",
) -> bytes:
    entry = {
        "url": url,
        "filename": filename,
        "offset": str(offset),
        "length": length,
        "mime": mime,
        "digest": digest,
    }
    return f"key 20260101000000 {json.dumps(entry)}\n".encode()


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 50])
def test_reads_members_from_zip_and_zip64(tmp_path, monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "a.warc": generate_text(1, 500).encode(),
        "é.txt": b"",
        "small": b"x",
        "big.cdx": b"0" * 3_000_000,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06 is also in this comment, to mislead"
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "big.cdx" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_limit == 50)
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        assert {
            member.name: b"".join(read_member(file, member))
            for member in list_members(file)
        } == contents


def test_round_trip_preserves_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (1, "http://example.com/a b\r\nWARC-Type: revisit", warc_like_html),
        (2, None, None),
        (3, "", ""),
        *(
            (page_id, "http://example.com/ü", large_html)
            for page_id in (4, 7, 7, 5, None)
        ),
        *((page_id, "http://example.com", small_html) for page_id in (8, 9)),
        (10, "http://example.com", generate_text(1, 200_000)),
    ]
    folder = tmp_path / "a crawl"
    records = read_records(
        read_index(write_packages(make_df(spark, PAGES_SCHEMA, pages), str(folder)))
    ).collect()
    assert_same_rows(
        (
            (
                row.headers.get("warc-page-id"),
                bytes(row.payload),
                row.record_type,
                row.error,
            )
            + ((row.original_headers or {}).get("warc-page-id"),)
            for row in records
        ),
        (
            (page_id and str(page_id), (html or "").encode())
            + (
                ("revisit", None, "7")
                if html == large_html and page_id != 7
                else ("response", None, None)
            )
            for page_id, _, html in pages
        ),
    )
    revisits = [row for row in records if row.record_type == "revisit"]
    assert all(
        row.headers["warc-refers-to"] == row.original_headers["warc-record-id"]
        for row in revisits
    )
    assert {zipfile.ZipFile(path).testzip() for path in folder.glob("*.wacz")} == {None}
    with pytest.raises(OutputError):
        write_packages(make_df(spark, PAGES_SCHEMA, pages), str(folder))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_records(
            read_index(
                write_packages(
                    make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl")
                )
            )
        ).collect()
        == []
    )


def test_reads_third_party_packages_and_returns_bad_records_as_error_rows(
    spark, tmp_path
):
    plain = record("response", b"one")
    gzipped = gzip.compress(record("response", b"two"))
    revisit = record("revisit", b"")
    with zipfile.ZipFile(tmp_path / "first.wacz", "w") as package:
        package.writestr("archive/a.warc", plain)
        package.writestr("archive/b.warc.gz", gzipped)
        # The last three lines are corrupted on purpose.
        lines = [
            make_index_line("plain", "a.warc", 0, len(plain), digest="1"),
            make_index_line("zipped", "archive/b.warc.gz", 0, len(gzipped), digest="2"),
            make_index_line("cut", "b.warc.gz", 0, 20),
            make_index_line("lost", "c.warc", 0, 20),
            b"not an entry",
        ]
        package.writestr("indexes/index.cdx.gz", b"".join(map(gzip.compress, lines)))
    with zipfile.ZipFile(tmp_path / "second.zip", "w") as package:
        package.writestr("archive/a.warc", revisit)
        lines = [
            make_index_line(f"again {n}", "a.warc", 0, len(revisit), "warc/revisit", n)
            for n in "23"
        ]
        package.writestr("indexes/index.cdxj", b"!meta 0 {}\n" + b"".join(lines))
    index = read_index(find_packages(spark, str(tmp_path)))
    records = read_records(index).collect()
    payloads = {row.url: row.payload for row in records if not row.error}
    assert payloads == {"plain": b"one", "zipped": b"two", "again 2": b"two"}
    assert {row.url for row in records if row.error and row.payload is None} == {
        "cut",
        "lost",
        None,
        "again 3",
    }
    assert [
        row.payload for row in read_records(index.filter("url = 'again 2'")).collect()
    ] == [b"two"]


@pytest.mark.parametrize(
    "fault", ["no ZIP directory", "no CDXJ index", "compressed as a whole"]
)
def test_unreadable_package_error_includes_filename(spark, tmp_path, fault):
    with zipfile.ZipFile(tmp_path / "bad.wacz", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/a.warc", record("response", b""))
        package.writestr(
            "notes.txt" if fault == "no CDXJ index" else "indexes/index.cdxj", ""
        )
    if fault == "no ZIP directory":
        (tmp_path / "bad.wacz").write_bytes((tmp_path / "bad.wacz").read_bytes()[:-5])
    with pytest.raises(Exception, match=f"bad.wacz: .*{fault}"):
        read_index(find_packages(spark, str(tmp_path)))


def test_round_trip_job_matches_sql_and_reference_digests(spark, generated, tmp_path):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(generated, "pages")
    ]
    pages += [
        (-1 - n, None, html)
        for n, html in enumerate([None, "", "é" * 500, "x" * 999] * 3)
    ]
    pq.write_table(make_arrow_table(PAGES_SCHEMA, pages), tmp_path / "pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    response_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if response_ids.get(payload, page_id) == page_id
            else ("revisit", response_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_ref,
                None,
            )
        )
    actual = archive_round_trip(spark, str(tmp_path))
    assert_same_rows(actual, expected)
    assert_matches_sql(actual, ARCHIVED_PAGES_SQL, tmp_path)
