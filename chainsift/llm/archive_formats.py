"""Record-at-a-time readers for ARC versions 1 and 2, and a reader and writer for WARC 1.1 (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import BinaryIO

from chainsift.llm.files import open_file

# Legacy crawlers left spaces in URLs and content types, so match fields by pattern instead of splitting on spaces.
_ARC_HEADER_PREFIX = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d{1,18})\r?\n"),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_VERSION_BLOCK_PREFIX = b"filedesc:"
_MAX_LINE_BYTES = 1 << 20
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_UNPRINTABLE = re.compile(rb"[^\x21-\x7e]")

_SHA1_FIELD = re.compile(
    r"sha1:(?:([A-Z2-7]{32})|([0-9a-f]{40}))", re.IGNORECASE | re.ASCII
)
# Maps the Base32 alphabet to the digits expected by `int(..., 32)`.
_BASE32_DIGITS = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuv"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Input left over after a gzip member ends is copied, so keep chunks about as small as a record.
_GZIP_CHUNK_BYTES = 1 << 13


@dataclass
class ArcRecord:
    """An ARC capture, or an unreadable section of the file if `problem` is set and `url` is None."""

    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    block: bytes = b""
    problem: str | None = None

    @property
    def warc_type(self) -> str | None:
        """The equivalent WARC record type."""
        if self.url is None:
            return None
        if self.url.startswith(_VERSION_BLOCK_PREFIX.decode()):
            return "warcinfo"
        return "response" if self.is_http or self.url.startswith("dns:") else "resource"

    @property
    def is_http(self) -> bool:
        """Whether the block is an HTTP response, including headers."""
        return self.url.lower().startswith(
            ("http:", "https:")
        ) and self.block.startswith(b"HTTP/")

    @cached_property
    def payload(self) -> bytes:
        """The block with any HTTP status line and headers removed."""
        return extract_http_body(self.block) if self.is_http else self.block


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members, with optional zero padding between them.

    Archives have one member per record, and the `gzip` module's per-member setup takes as long as decompression itself.
    """

    def __init__(self, stream: BinaryIO):
        self._members = stream
        self._inflater = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (
            (chunk := self._pending or self._members.read(_GZIP_CHUNK_BYTES))
            or self._inflater
        ):
            data = self._inflate(chunk, len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _inflate(self, chunk: bytes, max_length: int) -> bytes:
        if self._inflater is None:
            self._pending = chunk.lstrip(b"\0")
            self._inflater = zlib.decompressobj(_GZIP_WBITS) if self._pending else None
            return b""
        data = self._inflater.decompress(chunk, max_length)
        if self._inflater.eof:
            self._inflater, self._pending = None, self._inflater.unused_data
        elif chunk or data:
            self._pending = self._inflater.unconsumed_tail
        else:
            raise EOFError("the file ends inside a gzip member")
        return data


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if gzipped."""
    with open_file(uri) as raw:
        stream = io.BufferedReader(raw, 1 << 20)
        yield (
            io.BufferedReader(_MultiMemberGzipReader(stream), 1 << 16)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an ARC file or from several concatenated ARC files.

    Each version block determines how subsequent header lines are parsed. After corrupt data, parsing resumes at
    the next valid header line. A truncated final record is returned with its partial content.
    """
    version, skipping = 1, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(_VERSION_BLOCK_PREFIX):
                version = 2 if _ARC_HEADERS[2].fullmatch(line) else 1
            if header := _ARC_HEADERS[version].fullmatch(line):
                skipping = False
                yield _parse_arc_record(
                    header, _read_up_to(stream, int(header["length"]))
                )
            elif line.strip() and not skipping:
                skipping = True
                yield ArcRecord(problem="bad_header")
    except (EOFError, zlib.error):
        yield ArcRecord(problem="bad_compression")


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(headers, block)` for each record, with lowercase header names. Raises `ValueError` on malformed records."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            length = int(headers.get("content-length", ""))
            if len(block := _read_up_to(stream, length)) < length:
                raise ValueError("the WARC file ends inside a record")
            yield headers, block
        elif line.strip():
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")


def encode_warc_record(
    headers: dict[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a separate gzip member so readers can seek to it. Headers set to None are omitted."""
    headers = headers | {
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, b"\r\n\r\n"]),
        compression_level,
        mtime=0,
    )


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def warc_digest_to_hex(digest: str | None) -> str | None:
    """Convert a WARC digest to lowercase hex, or return None if it is not a valid SHA-1 digest."""
    if match := _SHA1_FIELD.fullmatch(digest or ""):
        return (
            f"{int(match[1].upper().translate(_BASE32_DIGITS), 32):040x}"
            if match[1]
            else match[2].lower()
        )
    return None


def extract_http_body(message: bytes) -> bytes:
    """Return the body of an HTTP message."""
    header_end = _HTTP_HEADER_END.search(message)
    return message[header_end.end() :] if header_end else b""


def _parse_arc_record(header: re.Match, block: bytes) -> ArcRecord:
    url = _UNPRINTABLE.sub(
        lambda match: b"%%%02X" % match[0][0], header["url"]
    ).decode()
    ip, content_type = (
        " ".join(header[name].decode("latin-1").split())
        for name in ("ip", "content_type")
    )
    record = ArcRecord(url, None if ip in ("0", "0.0.0.0", "-") else ip, block=block)
    record.content_type = (
        content_type if "/" in content_type else "application/octet-stream"
    )
    timestamp = header["date"].decode().ljust(14, "0")
    try:
        record.date = (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}").isoformat()
            + "Z"
        )
    except ValueError:
        record.date, record.problem = "1970-01-01T00:00:00Z", "bad_date"
    if len(block) < int(header["length"]):
        record.problem = "truncated"
    return record


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
