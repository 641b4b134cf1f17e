"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any zstd tool can decompress the whole file. The seek table lists frame sizes, so a reader can
decompress only the frames covering a requested byte range. This implementation stores metadata
in a skippable frame just before the seek table, which other tools ignore.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from hashpulse.llm.texts import sizes_to_offsets

# Constants and struct layouts defined by the format specification.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class SeekableWriter:
    """Compresses data in frames of ``frame_bytes``. Call ``finish`` to complete the file."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> None:
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self._flush()

    def finish(self, metadata: bytes) -> None:
        if self._pending:
            self._flush()
        self._put(
            _pack_skippable_frame(METADATA_MAGIC, self._compressor.compress(metadata)),
            b"",
        )
        footer = struct.pack(
            FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._file.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, b"".join([*self._entries, footer]))
        )

    def _flush(self) -> None:
        content = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        self._put(self._compressor.compress(content), content)

    def _put(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append(
            struct.pack(ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads ranges of decompressed bytes. Raises ``OSError`` if the data it reads is corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - struct.calcsize(FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._raw(table_end, struct.calcsize(FOOTER_FORMAT))
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise OSError("the file doesn't end in a seek table with checksums")
        table_bytes = n_frames * struct.calcsize(ENTRY_FORMAT)
        entries = np.frombuffer(self._raw(table_end - table_bytes, table_bytes), "<u4")
        compressed_sizes, content_sizes, self._checksums = entries.reshape(
            n_frames, 3
        ).T
        self._stored_at = sizes_to_offsets(compressed_sizes)
        self._content_at = sizes_to_offsets(content_sizes)
        self._latest = (-1, b"")

    def note(self) -> bytes:
        frame = self._stored(len(self._checksums) - 1)
        return self._decompressed(frame[struct.calcsize(SKIPPABLE_HEADER_FORMAT) :])

    def read(self, start: int, size: int) -> bytes:
        frame_idx = int(self._content_at.searchsorted(start, "right")) - 1
        parts = []
        while size > 0:
            offset = start - self._content_at[frame_idx]
            parts.append(self._content(frame_idx)[offset : offset + size])
            frame_idx = frame_idx + 1
            start = start + len(parts[-1])
            size = size - len(parts[-1])
        return b"".join(parts)

    def _content(self, frame_idx: int) -> bytes:
        if self._latest[0] != frame_idx:
            content = self._decompressed(self._stored(frame_idx))
            if _checksum(content) != self._checksums[frame_idx]:
                raise OSError(f"frame {frame_idx} doesn't match its checksum")
            self._latest = (frame_idx, content)
        return self._latest[1]

    def _decompressed(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise OSError(f"a frame is damaged: {error}") from error

    def _stored(self, frame_idx: int) -> bytes:
        start, end = self._stored_at[frame_idx : frame_idx + 2].tolist()
        return self._raw(start, end - start)

    def _raw(self, start: int, size: int) -> bytes:
        if start < 0:
            raise OSError("the file is cut short")
        self._file.seek(start)
        return self._file.read(size)
