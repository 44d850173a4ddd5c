"""Serialization and random-access parsing of individual WARC records (ISO 28500)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

# Magic bytes that start a record in an uncompressed archive and in a per-record gzip archive.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
# WARC profile for a revisit record whose payload matches an earlier capture.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_FIELD = re.compile(rb"([\w-]+):(.*)\r\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8192


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_HEADER_TERMINATOR)[2]
        return self.block


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record to its on-disk format. Field values must not contain line breaks."""
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compress else record


class PlainArchive:
    """Random-access reader for an uncompressed WARC file of known length."""

    magic = PLAIN_MAGIC

    def __init__(self, file: BinaryIO, length: int):
        self._file, self._length = file, length

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record starting in the byte range."""
        self._file.seek(start)
        data = self._file.read(end - start + len(self.magic) - 1)
        for match in re.finditer(re.escape(self.magic), data):
            next_offset = self._successor(start + match.start())
            if next_offset is not None:
                yield start + match.start(), next_offset

    def record_at(self, offset: int) -> Record:
        """Read the record at an offset returned by `candidates`."""
        fields = self._fields_at(offset)
        return Record(fields, self._file.read(int(fields["content-length"])))

    def _successor(self, offset: int) -> int | None:
        content_length = self._fields_at(offset).get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", content_length):
            return None
        end = self._file.tell() + int(content_length) + len(_HEADER_TERMINATOR)
        if end > self._length:
            return None
        self._file.seek(end - len(_HEADER_TERMINATOR))
        return (
            end
            if self._file.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
            else None
        )

    def _fields_at(self, offset: int) -> dict[str, str]:
        """Parse a header, stopping at the content block. Return an empty dict if malformed."""
        self._file.seek(offset)
        if not _VERSION.fullmatch(self._file.readline(len(b"WARC/1.1\r\n"))):
            return {}
        fields, name = {}, None
        while (line := self._file.readline()) != b"\r\n":
            if match := _FIELD.fullmatch(line):
                name = match[1].decode().lower()
                fields[name] = match[2].decode(errors="replace").strip()
            elif name and line.startswith((b" ", b"\t")):
                fields[name] += " " + line.decode(errors="replace").strip()
            else:
                return {}
        return fields


class GzipArchive(PlainArchive):
    """Random-access reader for a WARC file with one gzip member per record."""

    magic = GZIP_MAGIC

    def record_at(self, offset: int) -> Record:
        content, _ = self._member_at(offset)
        return PlainArchive(BytesIO(content), len(content)).record_at(0)

    def _successor(self, offset: int) -> int | None:
        content, end = self._member_at(offset)
        is_single_record = PlainArchive(BytesIO(content), len(content))._successor(
            0
        ) == len(content)
        return end if is_single_record else None

    def _member_at(self, offset: int) -> tuple[bytes, int]:
        """Return a gzip member's content (empty if corrupt or truncated) and its end offset."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._file.read(_CHUNK_BYTES)):
                parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return b"", offset
        content = b"".join(parts) if decompressor.eof else b""
        return content, self._file.tell() - len(decompressor.unused_data)
