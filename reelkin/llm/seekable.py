"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard reader can decompress the whole file.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"  # skippable magic, payload size in bytes
_ENTRY = "<II"  # compressed size, decompressed size
_FOOTER = "<IBI"  # number of frames, flags, seekable magic


class Frame(NamedTuple):
    """The byte offset and size of a compressed frame in its file."""

    start: int
    size: int


class FrameWriter:
    """Appends checksummed frames to a stream, followed by a seek table on :meth:`finish`."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._stream.write(struct.pack(_HEADER, SKIPPABLE_MAGIC, len(table)) + table)


def read_seek_table(file: BinaryIO) -> list[Frame]:
    """List the frames in a file written by :class:`FrameWriter`, reading only its seek table."""
    footer_start = file.seek(0, os.SEEK_END) - struct.calcsize(_FOOTER)
    file.seek(footer_start)
    num_frames, flags, magic = struct.unpack(
        _FOOTER, file.read(struct.calcsize(_FOOTER))
    )
    if (flags, magic) != (0, SEEKABLE_MAGIC):
        raise ValueError("the file does not end in a seek table")
    table_bytes = num_frames * struct.calcsize(_ENTRY)
    file.seek(footer_start - table_bytes)
    sizes = [size for size, _ in struct.iter_unpack(_ENTRY, file.read(table_bytes))]
    return [
        Frame(start, size) for start, size in zip(accumulate(sizes, initial=0), sizes)
    ]


def read_frame(file: BinaryIO, frame: Frame) -> bytes:
    """Read and decompress one frame, raising an error if it is corrupt."""
    file.seek(frame.start)
    return zstandard.decompress(file.read(frame.size))
