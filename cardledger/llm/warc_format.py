"""Encode WARC records (ISO 28500) as gzip members and read them sequentially from a stream."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

READ_BYTES = 1 << 14
# Size limits for the output of one decompression step and for a record header.
INFLATE_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 24

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a record cannot be decompressed, has invalid framing or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record. `offset` is the file position of its gzip member, and header names are lowercased."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class CorruptRegion:
    """A byte range with no valid record, from `offset` to the next valid record or the end of the archive."""

    offset: int
    problem: str


def format_digest(data: bytes) -> str:
    """Return the SHA-256 digest of the data, formatted as a WARC header value."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode one record as a gzip member, adding its length and block digest. Headers set to None are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the verified records of an archive one at a time. Corrupt data raises `CorruptArchiveError`."""
    for entry in _read_until_corruption(stream, 0):
        if isinstance(entry, CorruptRegion):
            raise CorruptArchiveError(f"record at byte {entry.offset}: {entry.problem}")
        yield entry


def salvage_records(stream: BinaryIO) -> Iterator[WarcRecord | CorruptRegion]:
    """Yield the verified records of a seekable archive, and one `CorruptRegion` for each unreadable byte range.

    After corrupt data, reading resumes at the next gzip header that starts a valid record. If the corrupt
    record contained a nested archive, that archive's records may be yielded too.
    """
    start, is_corrupt = 0, False
    while start is not None:
        stream.seek(start)
        for entry in _read_until_corruption(stream, start):
            was_corrupt = is_corrupt
            is_corrupt = isinstance(entry, CorruptRegion)
            if not (was_corrupt and is_corrupt):
                yield entry
        start = _find_gzip_header(stream, entry.offset + 1) if is_corrupt else None


def _find_gzip_header(stream: BinaryIO, start: int) -> int | None:
    stream.seek(start)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return stream.tell() - len(window) + index
    return None


def _read_until_corruption(
    stream: BinaryIO, start: int
) -> Iterator[WarcRecord | CorruptRegion]:
    """Yield records from the current stream position (byte `start`), stopping after the first `CorruptRegion`."""
    reader = _GzipMemberReader(stream, start)
    while (offset := reader.open_next()) is not None:
        try:
            headers = _parse_header(reader.read_header())
            record = WarcRecord(
                offset, headers, reader.read(int(headers["content-length"]))
            )
            if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
                raise CorruptArchiveError(
                    "the gzip member does not end where Content-Length says"
                )
            _verify_digests(record)
        except (CorruptArchiveError, zlib.error) as error:
            yield CorruptRegion(offset, str(error))
            return
        yield record


class _GzipMemberReader:
    """Incrementally decompresses a stream of gzip members, never reading past the end of the current one."""

    def __init__(self, stream: BinaryIO, start: int) -> None:
        self._stream = stream
        self._bytes_read = start
        self._compressed = b""
        self._plain = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def open_next(self) -> int | None:
        """Advance to the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._fetch()
        return self._bytes_read - len(self._compressed) if self._compressed else None

    def read_header(self) -> bytes:
        while (end := self._plain.find(_BLANK_LINE)) < 0:
            if len(self._plain) > MAX_HEADER_BYTES or not self._inflate():
                raise CorruptArchiveError("the header does not end")
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        """Return `size` decompressed bytes, or fewer if the member ends first."""
        while len(self._plain) < size and self._inflate():
            continue
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def _fetch(self) -> None:
        if not self._compressed:
            self._compressed = self._stream.read(READ_BYTES)
            self._bytes_read += len(self._compressed)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        self._fetch()
        if not self._compressed:
            raise CorruptArchiveError("the file ends inside a gzip member")
        self._plain += self._inflater.decompress(self._compressed, INFLATE_BYTES)
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise CorruptArchiveError("it does not begin with a WARC version")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptArchiveError("it has no valid Content-Length")
    return headers


def _verify_digests(record: WarcRecord) -> None:
    data_by_header = {"warc-block-digest": record.block}
    # Revisit and truncated records declare the digest of a payload that they do not contain.
    if (
        record.headers.get("warc-type") != "revisit"
        and "warc-truncated" not in record.headers
    ):
        data_by_header["warc-payload-digest"] = record.payload
    for name, data in data_by_header.items():
        if name in record.headers and not _matches_digest(data, record.headers[name]):
            raise CorruptArchiveError(f"its content does not match its {name}")


def _matches_digest(data: bytes, expected_digest: str) -> bool:
    """Return whether the data matches an `algorithm:value` digest encoded in hex or base32."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptArchiveError(f"the digest algorithm {algorithm!r} is unknown")
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
