"""Low-level I/O for WARC 1.1 archives, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_FOLDING = re.compile(r"\r\n[ \t]+")
_FIELD = re.compile(rb"[ \t]|[^\0- :]+:")
_LENGTH = re.compile(rb"content-length:[ \t]*([0-9]{1,18})[ \t]*", re.IGNORECASE)
_FIRST_READ, _USUAL_LINE = 4096, 128


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, content block, and next record offset."""

    headers: dict[str, str]
    block: bytes
    successor: int


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if separator else path
    try:
        return fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}:/{quote(rest, '/:@')}"
        )
    except pa.ArrowInvalid as exc:
        raise ValueError(
            f"PyArrow opens the archives, and cannot reach {path}"
        ) from exc


def compress_gzip_member(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


@contextmanager
def open_range(path: str, start: int, end: int) -> Iterator[ByteRange]:
    filesystem, fs_path = locate(path)
    with filesystem.open_input_file(fs_path) as file:
        yield ByteRange(file, start, end, path.endswith(".gz"))


class ByteRange:
    """Reader for records that start in a byte range of an archive. They may extend past its end."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, compressed: bool
    ) -> None:
        self.file = file
        self.size = file.size()
        self.start = start
        self.end = end
        self.compressed = compressed
        self.buffer = file.read_at(min(end + _FIRST_READ, self.size) - start, start)
        # Cache of header line offset -> (block start, block length if declared from that line on).
        self._rest: dict[int, tuple[int | None, int | None]] = {}

    def magic_offsets(self) -> Iterator[int]:
        """Yield every offset matching the magic bytes, including false positives inside payloads."""
        magic = _GZIP_MAGIC if self.compressed else _PLAIN_MAGIC
        matches = re.compile(magic).finditer(
            self.buffer, 0, self.end - self.start + len(magic) - 1
        )
        return (self.start + match.start() for match in matches)

    def record_at(self, offset: int) -> Record | None:
        """Return the record at `offset`, or None if no complete, well-formed record starts there."""
        return self._member_at(offset) if self.compressed else self._plain_at(offset)

    def successor_at(self, offset: int) -> int | None:
        """Return the end of the record at `offset`, without reading its block if uncompressed."""
        if self.compressed:
            return (record := self._member_at(offset)) and record.successor
        return (bounds := self._plain_block(offset)) and bounds[1] + len(RECORD_END)

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        pos = offset - self.start
        if pos + length <= len(self.buffer):
            return self.buffer[pos : pos + length]
        return self.file.read_at(length, offset)

    def _line(self, offset: int) -> bytes | None:
        length = _USUAL_LINE
        while (end := (data := self._read(offset, length)).find(b"\r\n")) < 0:
            if len(data) < length:
                return None
            length *= 4
        return data[:end]

    def _block_after(self, offset: int) -> tuple[int | None, int | None]:
        """Scan header lines from `offset` and return the content block's start and length.

        The scan stops at the first malformed line. Header lines are cached, so each is read once
        even when many false-positive record starts inside a payload share it.
        """
        lines = []
        while (
            offset not in self._rest
            and (line := self._line(offset))
            and _FIELD.match(line)
        ):
            lines.append((offset, _LENGTH.fullmatch(line)))
            offset += len(line) + 2
        start, length = self._rest.get(offset) or (
            offset + 2 if line == b"" else None,
            None,
        )
        for offset, length_match in reversed(lines):
            if length is None and length_match:
                length = int(length_match[1])
            self._rest[offset] = start, length
        return start, length

    def _plain_block(self, offset: int) -> tuple[int, int] | None:
        if not (version := _VERSION.match(self._read(offset, _USUAL_LINE))):
            return None
        start, length = self._block_after(offset + version.end())
        if start is None or length is None or start + length > self.size:
            return None
        is_terminated = self._read(start + length, len(RECORD_END)) == RECORD_END
        return (start, start + length) if is_terminated else None

    def _plain_at(self, offset: int) -> Record | None:
        if not (bounds := self._plain_block(offset)):
            return None
        start, end = bounds
        parsed = _parse_header(self._read(offset, start - offset))
        return parsed and Record(
            parsed[0], self._read(start, end - start), end + len(RECORD_END)
        )

    def _member_at(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        pos = offset
        while not decompressor.eof and pos < self.size:
            chunk = self._read(pos, _FIRST_READ + pos - offset)
            pos += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            if not _VERSION.match(parts[0]):
                return None
        content = b"".join(parts)
        if not decompressor.eof or not (parsed := _parse_header(content)):
            return None
        headers, start, end = parsed
        if content[end:] != RECORD_END:
            return None
        return Record(headers, content[start:end], pos - len(decompressor.unused_data))


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse the WARC header at the start of `data` into (headers, block start, block end)."""
    version = _VERSION.match(data)
    if not version or (header_end := data.find(RECORD_END)) < 0:
        return None
    header_text = _FOLDING.sub(
        " ", data[version.end() : header_end].decode(errors="replace")
    )
    fields = (line.partition(":") for line in header_text.split("\r\n"))
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        return None
    start = header_end + len(RECORD_END)
    return headers, start, start + int(length)
