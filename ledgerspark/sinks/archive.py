"""Assemble ZIP archives from chunks compressed by other tasks, following the PKWARE specification.

The standard library compresses and checksums each member itself, which would force a large sheet through one task.
"""

import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

# The CRC-32 polynomial and the polynomial 1, both bit-reflected (lowest power in the highest bit).
_POLYNOMIAL, _ONE = 0xEDB88320, 0x80000000
# Placeholder for a 32-bit field whose actual value is stored in a ZIP64 field.
_ZIP64_SENTINEL = 0xFFFFFFFF
# Version 4.5, sizes in a trailing data descriptor, DEFLATE compression, dated 1 January 1980.
_MEMBER_HEADER_FIELDS = struct.pack("<5H", 45, 8, zlib.DEFLATED, 0, 33)
_FINAL_DEFLATE_BLOCK = b"\x03\x00"


class CompressedChunk(NamedTuple):
    """A deflated chunk of an archive member.

    ``size`` and ``crc`` describe the uncompressed bytes. ``shift`` is the multiplier used to combine the CRC of the
    preceding data with this chunk's CRC.
    """

    data: bytes
    size: int
    crc: int
    shift: int


def packed(text: str) -> CompressedChunk:
    content = text.encode()
    compressor = zlib.compressobj(level=3, wbits=-zlib.MAX_WBITS)
    shift = zlib.crc32(bytes(len(content)), _ONE ^ _ZIP64_SENTINEL) ^ _ZIP64_SENTINEL
    return CompressedChunk(
        compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH),
        len(content),
        zlib.crc32(content),
        shift,
    )


class ZipStreamWriter:
    """Writes ZIP members to a stream chunk by chunk, without decompressing or buffering them."""

    def __init__(self, stream: BinaryIO, zip64_threshold: int = _ZIP64_SENTINEL - 1):
        self._stream = stream
        self._largest_plain = zip64_threshold
        self._directory: list[bytes] = []

    def add(self, name: str, chunks: Iterable[CompressedChunk]) -> None:
        stream = self._stream
        encoded_name = name.encode()
        offset = self._stream.tell()
        stream.write(
            b"PK\3\4"
            + _MEMBER_HEADER_FIELDS
            + struct.pack("<3L2H", 0, 0, 0, len(encoded_name), 0)
            + encoded_name
        )
        data_start, size, crc = stream.tell(), 0, 0
        for chunk in chunks:
            stream.write(chunk.data)
            size = size + chunk.size
            crc = _gf2_multiply(crc, chunk.shift) ^ chunk.crc
        stream.write(_FINAL_DEFLATE_BLOCK)

        compressed_size = stream.tell() - data_start
        extra = b""
        needs_zip64_sizes = max(size, compressed_size) > self._largest_plain
        stream.write(
            b"PK\7\x08"
            + struct.pack(
                "<L2Q" if needs_zip64_sizes else "<3L", crc, compressed_size, size
            )
        )
        if needs_zip64_sizes or offset > self._largest_plain:
            extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
            size = compressed_size = offset = _ZIP64_SENTINEL
        entry = struct.pack(
            "<3L5H2L",
            crc,
            compressed_size,
            size,
            len(encoded_name),
            len(extra),
            0,
            0,
            0,
            0,
            offset,
        )
        self._directory.append(
            b"PK\1\2"
            + _MEMBER_HEADER_FIELDS[:2]
            + _MEMBER_HEADER_FIELDS
            + entry
            + encoded_name
            + extra
        )

    def finish(self) -> None:
        """Write the central directory, which makes the archive readable."""
        stream = self._stream
        count = len(self._directory)
        offset = self._stream.tell()
        stream.write(b"".join(self._directory))
        size = stream.tell() - offset
        if offset > self._largest_plain:
            stream.write(
                b"PK\6\6"
                + struct.pack("<Q2H2L4Q", 44, 45, 45, 0, 0, count, count, size, offset)
            )
            stream.write(b"PK\6\7" + struct.pack("<LQL", 0, offset + size, 1))
            offset = _ZIP64_SENTINEL
        stream.write(
            b"PK\5\6" + struct.pack("<4H2LH", 0, 0, count, count, size, offset, 0)
        )


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    while left:
        product ^= right if left & _ONE else 0
        left = (left << 1) & _ZIP64_SENTINEL
        right = (right >> 1) ^ (_POLYNOMIAL if right & 1 else 0)
    return product
