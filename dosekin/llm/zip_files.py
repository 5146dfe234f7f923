"""Locate the members of a ZIP file using only its directory records, following PKWARE's APPNOTE."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20

ZIP64_EXTRA_ID, SEE_ZIP64 = 1, 0xFFFFFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11


class RecordLayout(NamedTuple):
    """The fixed-size part of a ZIP record. In ``fields``, "x" skips the signature and unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) != self.size or not data.startswith(self.signature):
            raise ValueError("its ZIP directory is damaged")
        return struct.unpack(self.fields, data)

    def read_at(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


END_OF_DIRECTORY = RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_OF_DIRECTORY = RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
DIRECTORY_ENTRY = RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")


class ZipMember(NamedTuple):
    """The name, compression method and byte range of a ZIP member."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield each member in the central directory. Raises ``ValueError`` if the file is corrupt, split or encrypted."""
    n_members, size, offset = _locate_directory(file)
    directory = pa.input_stream(
        file.get_stream(offset, size), compression=None, buffer_size=READ_BYTES
    )
    for _ in range(n_members):
        fields = DIRECTORY_ENTRY.unpack(directory.read(DIRECTORY_ENTRY.size))
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        tail = directory.read(name_size + extra_size + comment_size)
        name = tail[:name_size].decode("utf-8" if flags & UTF8_FLAG else "cp437")
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            tail[name_size:][:extra_size],
        )
        # The local header has its own name and extra field, whose lengths may differ from the central directory's.
        local_sizes = LOCAL_HEADER.read_at(file, header_offset)
        yield ZipMember(
            name,
            method,
            header_offset + LOCAL_HEADER.size + sum(local_sizes),
            compressed_size,
        )


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a member's decompressed content in bounded-size chunks. ``.gz`` members are also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    end = member.offset + member.size
    chunks = (
        file.read_at(min(READ_BYTES, end - start), start)
        for start in range(member.offset, end, READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    return (
        _inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the member count, size and offset of the central directory."""
    signature = END_OF_DIRECTORY.signature
    size = END_OF_DIRECTORY.size
    tail_size = min(file.size(), ZIP64_LOCATOR.size + size + 0xFFFF)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment. The real record is the one whose comment ends at EOF.
    pos = max(0, len(tail) - size + len(signature))
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        disk, *directory, comment_size = END_OF_DIRECTORY.unpack(tail[pos : pos + size])
        if pos + size + comment_size != len(tail):
            continue
        locator = tail[max(0, pos - ZIP64_LOCATOR.size) : pos]
        if locator.startswith(ZIP64_LOCATOR.signature):
            disk, *directory = ZIP64_END_OF_DIRECTORY.read_at(
                file, *ZIP64_LOCATOR.unpack(locator)
            )
        if disk:
            raise ValueError("it is one part of a split ZIP file")
        return tuple(directory)
    raise ValueError("it has no ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    while SEE_ZIP64 in values and len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("a compressed member is cut short")
