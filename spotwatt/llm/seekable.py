"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the
file sequentially. A seekable reader locates the table from the footer and decompresses only the
frames it needs.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and layouts from the format's specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER, HEADER_BYTES = "<II", 8
FOOTER, FOOTER_BYTES = "<IBI", 9
ENTRY, ENTRY_WITH_CHECKSUM = "<II", "<II4x"
CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record is split between frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(struct.pack(HEADER, SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._sink.write(compressed)
            self._entries.append(struct.pack(ENTRY, len(compressed), len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Provides random access to a file's frames. A corrupt seek table or frame raises an error."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = source.seek(0, 2)
        footer = self._read(max(file_size - FOOTER_BYTES, 0), FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(FOOTER, footer.ljust(FOOTER_BYTES))
        entry_format = ENTRY_WITH_CHECKSUM if flags & CHECKSUM_FLAG else ENTRY
        table_bytes = n_frames * struct.calcsize(entry_format)
        table_start = file_size - FOOTER_BYTES - table_bytes
        if magic != SEEKABLE_MAGIC or table_start < HEADER_BYTES:
            raise ValueError("The file does not end with a seek table")
        entries = struct.iter_unpack(entry_format, self._read(table_start, table_bytes))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        if self._starts[-1] + HEADER_BYTES != table_start:
            raise ValueError("The seek table does not match the file's frames")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)
