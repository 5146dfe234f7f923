"""Serialize and parse individual WARC records (ISO 28500)."""

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercased header names and the raw payload, with any HTTP encodings intact."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so it can be decompressed independently."""
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    compressor = zlib.compressobj(1, zlib.DEFLATED, GZIP_WINDOW)
    return (
        compressor.compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block))
        + compressor.flush()
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse an uncompressed or gzipped record. Raises ``ValueError`` if it is corrupt."""
    if data.startswith(GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP_WINDOW)
        except zlib.error as error:
            raise ValueError(f"the record does not decompress: {error}") from error
    if not data.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    raw_headers, block = _split_head(data)
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode("utf-8", "replace")).split(
        "\n"
    )[1:]
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) > len(block):
        raise ValueError("the record does not have the length that it states")
    block = block[: int(content_length)]
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return WarcRecord(headers, None, block)
    http_head, payload = _split_head(block)
    return WarcRecord(headers, http_head.decode("iso-8859-1"), payload)


def _split_head(data: bytes) -> tuple[bytes, bytes]:
    separator = _BLANK_LINE.search(data)
    return (
        (data[: separator.start()], data[separator.end() :])
        if separator
        else (data, b"")
    )
