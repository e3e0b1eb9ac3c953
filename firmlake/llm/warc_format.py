"""Read and write the records of plain or gzipped WARC files (ISO 28500)."""

import base64
import hashlib
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Profile of a revisit record whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, 'sl', which holds the member's compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_CONTROL_ESCAPES = {byte: quote(chr(byte)) for byte in [*range(32), 127]}
_HEADER_BUFFER = 1024
_READ_BYTES = 2**16
_MAX_LINE = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def payload_digest(payload: bytes) -> str:
    """Return the WARC payload digest: a base32-encoded SHA-1 with the ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode headers and the terminating blank line, omitting null fields and percent-encoding control characters."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        line if line.isprintable() else line.translate(_CONTROL_ESCAPES)
        for line in lines
    ]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length, so readers can seek past it."""
    record = (
        encode_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _WITH_EXTRA_FIELD,
            _SKIP_FIELD,
            _GZIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the current file offset."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(len(buffer), _READ_BYTES)
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise CorruptArchiveError("a gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


class ContentBlock:
    """A lazy reader for a record's content block."""

    def __init__(self, stream: BinaryIO, length: int) -> None:
        self._stream, self.left = stream, length

    def readline(self, limit: int = _MAX_LINE) -> bytes:
        line = self._stream.readline(min(limit, self.left))
        self.left -= len(line)
        return line

    def read(self, size: int) -> bytes:
        bytes_to_read = min(size, self.left)
        data = self._stream.read(bytes_to_read)
        if len(data) < bytes_to_read:
            raise CorruptArchiveError("a record is cut off")
        self.left -= bytes_to_read
        return data

    def skip(self) -> None:
        if self._stream.seekable() and self.left:
            self._stream.seek(self.left - 1, io.SEEK_CUR)
            self.left = 1
        while self.left:
            self.read(_READ_BYTES)


def read_fields(stream: BinaryIO | ContentBlock) -> dict[str, str]:
    """Parse header fields up to a blank line, keyed by lowercase name.

    Folded lines are joined, and a repeated field keeps its last value.
    """
    fields, name = {}, None
    while line := stream.readline(_MAX_LINE).decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if parsing fails, as a crawler may already have decoded it."""
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _iter_stream_records(
    stream: BinaryIO, is_alone: bool
) -> Iterator[tuple[dict[str, str], ContentBlock]]:
    while line := stream.readline(_MAX_LINE):
        if line.isspace():
            continue
        fields = read_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"no record header at {line[:40]!r}")
        block = ContentBlock(stream, int(fields["content-length"]))
        yield fields, block
        if is_alone and block.left:
            return
        block.skip()


def scan(file: BinaryIO) -> Iterator[tuple[dict[str, str], ContentBlock]]:
    """Yield each record's header fields and unread content block. A block is only valid until the next record.

    Unread content is skipped with a seek in uncompressed files and in gzip members that store their length.
    Otherwise it is decompressed and discarded.
    """
    while header := file.read(_GZIP_HEADER_BYTES):
        start_offset = file.seek(-len(header), io.SEEK_CUR)
        if not header.startswith(_GZIP_MAGIC):
            yield from _iter_stream_records(file, is_alone=False)
            return
        flags, extra_field, member_size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, header.ljust(_GZIP_HEADER_BYTES)
        )
        is_skippable = (flags, extra_field) == (
            _WITH_EXTRA_FIELD,
            _SKIP_FIELD,
        ) and member_size > _GZIP_HEADER_BYTES
        yield from _iter_stream_records(
            io.BufferedReader(_GzipMember(file), _HEADER_BUFFER), is_alone=is_skippable
        )
        if is_skippable:
            file.seek(start_offset + member_size - 1)
            if not file.read(1):
                raise CorruptArchiveError("a gzip member is cut off")
