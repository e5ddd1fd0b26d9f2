"""Binary format of a token record. All numbers are little-endian.

    frame      uint64 payload length, checksum of those 8 bytes, payload, payload checksum
    checksum   uint32: the CRC-32, rotated right by 15 bits, plus 0xA282EAD8
    payload    int64 doc_id, uint8 null flag (1 if doc_id is null), uint8 bytes per token (2 or 4), token ids

The length is checksummed separately so that readers never use a corrupt length. The rotation masks the CRC,
which would otherwise be weak on data with embedded CRCs.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np

from rowloom.errors import InputError

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(InputError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one record. `token_ids` must be little-endian unsigned 16-bit or 32-bit integers."""
    payload = (
        _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the record at the current stream position and return its document id and token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    doc_id, id_is_null, width = _PAYLOAD_HEADER.unpack_from(payload)
    return None if id_is_null else doc_id, np.frombuffer(
        payload, f"<u{width}", offset=_PAYLOAD_HEADER.size
    )


def _read_and_verify(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length + _CHECKSUM.size)
    data = content[:length]
    if content[length:] != masked_checksum(data):
        raise CorruptRecordError(
            "a token record is cut short or does not match its checksum"
        )
    return data
