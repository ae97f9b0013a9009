"""Binary format of token record files. All numbers are little-endian.

A record file is a sequence of frames::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

The length has its own checksum, so corruption is detected before the length is used. The payload layout is::

    int64 doc_id | uint8 1 if there is an id, else 0 | uint8 bytes per token id | the token ids

A sidecar index file holds one `INDEX_ENTRY_FORMAT` entry per frame, so any record can be read with two seeks.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

# Frame offset and length in bytes, and the number of token ids preceding the frame in its file.
INDEX_ENTRY_FORMAT = "<QQQ"
INDEX_ENTRY_BYTES = struct.calcsize(INDEX_ENTRY_FORMAT)

_LENGTH_FORMAT = "<Q"
_CHECKSUM_FORMAT = "<I"
_SEQUENCE_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum verification."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of `data`, rotated and offset so it stays effective on data with embedded checksums."""
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM_FORMAT, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def encode_frame(payload: bytes) -> bytes:
    """Encode a payload as a frame with a length prefix and checksums."""
    length = struct.pack(_LENGTH_FORMAT, len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read the frame at the current stream position and return its verified payload."""
    (length,) = struct.unpack(
        _LENGTH_FORMAT,
        _read_and_verify(stream, struct.calcsize(_LENGTH_FORMAT), "length"),
    )
    return _read_and_verify(stream, length, "payload")


def serialize_sequence(doc_id: int | None, packed_ids: bytes, id_bytes: int) -> bytes:
    """Serialize a document's id and packed token ids into a payload."""
    return (
        struct.pack(_SEQUENCE_HEADER_FORMAT, doc_id or 0, doc_id is not None, id_bytes)
        + packed_ids
    )


def parse_sequence(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Parse a payload into its document id and token ids."""
    doc_id, has_id, id_bytes = struct.unpack_from(_SEQUENCE_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{id_bytes}", offset=struct.calcsize(_SEQUENCE_HEADER_FORMAT)
    )


def _read_and_verify(stream: BinaryIO, size: int, field_name: str) -> bytes:
    total_size = size + struct.calcsize(_CHECKSUM_FORMAT)
    if len(data := stream.read(total_size)) < total_size:
        raise CorruptRecordError(f"the file ends inside a record's {field_name}")
    if masked_checksum(content := data[:size]) != data[size:]:
        raise CorruptRecordError(f"a record's {field_name} does not match its checksum")
    return content
