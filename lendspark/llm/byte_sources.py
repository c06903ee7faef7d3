"""Random-access readers for files and gzip members of any size, using bounded buffers."""

from __future__ import annotations

import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLOCK_BYTES = 4 * 2**20
STEP_BYTES = 8 * 2**10
LONGEST_MATCH = 16


class ByteSource(ABC):
    """A random-access sequence of ``size`` bytes."""

    size: int

    @abstractmethod
    def read(self, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes starting at ``offset``, stopping at the end of the source."""

    def pin(self, offset: int) -> None:
        """Hint that later reads will seek back to this offset, but not before it."""

    def pieces(self, offset: int, length: int) -> Iterator[bytes]:
        """Iterate over a byte range in chunks of at most ``BLOCK_BYTES``."""
        end = offset + length
        return (
            self.read(start, min(BLOCK_BYTES, end - start))
            for start in range(offset, end, BLOCK_BYTES)
        )

    def find(
        self, pattern: re.Pattern[bytes], start: int, end: int | None = None
    ) -> int:
        """Return the offset of a short pattern's first match between ``start`` and ``end``, or ``end`` if not found."""
        end = self.size if end is None else end
        for offset in range(start, end, STEP_BYTES):
            if match := pattern.search(
                self.read(offset, min(STEP_BYTES + LONGEST_MATCH, end - offset))
            ):
                return offset + match.start()
        return end


class FileSource(ByteSource):
    """A file reader that caches one block, so remote storage receives fewer, larger requests."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._block = b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if end <= offset:
            return b""
        if offset < self._start or end > self._start + len(self._block):
            self._start, self._block = offset, self._file.read_at(
                max(end - offset, BLOCK_BYTES), offset
            )
        return self._block[offset - self._start : end - self._start]


class _DecompressedBlock(NamedTuple):
    """Decompressed bytes beginning at ``start``, with the decompressor state and file offset needed to resume."""

    start: int
    plain: bytes
    inflater: Any
    packed: int

    @property
    def end(self) -> int:
        return self.start + len(self.plain)


class GzipMemberSource(ByteSource):
    """The content of the gzip member at a given file offset, up to the first decompression error.

    An initial pass determines the decompressed ``size``, the ``end`` offset in the file, and the error code
    ``problem`` if zlib's checks fail. A small member stays fully buffered. A large one is decompressed again
    on read, and seeking backwards restarts from the pinned offset.

    Some tools split members without regard to record boundaries, so reading continues into the next member unless
    this one ends with ``record_suffix`` and the next starts with ``record_prefix``. The first ``intact`` bytes
    have passed checksum validation.
    """

    def __init__(
        self, file: ByteSource, offset: int, record_prefix: bytes, record_suffix: bytes
    ) -> None:
        self.problem: str | None = None
        self.intact, self._intact_end = 0, offset
        self._file = file
        self._opening = record_prefix
        self._ending = record_suffix
        self._careful_from = file.size
        self._first = block = _DecompressedBlock(0, b"", _create_decompressor(), offset)
        while True:
            target_end = block.end + BLOCK_BYTES
            block = self._advance(block, block.end, target_end)
            if block.end < target_end:
                break
        self.size, self.end = block.end, block.packed
        self._pinned = self._window = block if block.start == 0 else self._first

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if end <= offset:
            return b""
        block = next(
            cached
            for cached in (self._window, self._pinned, self._first)
            if cached.start <= offset
        )
        while block.end < end:
            block = self._advance(
                block, offset, min(block.end + BLOCK_BYTES, self.size)
            )
        self._window = block
        return block.plain[offset - block.start : end - block.start]

    def pin(self, offset: int) -> None:
        self.read(offset, 1)
        self._pinned = self._window

    def cut(self, size: int) -> None:
        """Truncate the content to ``size`` bytes and set ``end`` to the corresponding file offset."""
        block = self._first
        target_end = size - len(self._ending)
        while block.end < target_end:
            block = self._advance(
                block, block.end, min(block.end + BLOCK_BYTES, target_end)
            )
        self.size, self.end = size, max(block.packed, self._intact_end)

    def _advance(
        self, block: _DecompressedBlock, keep_from: int, until: int
    ) -> _DecompressedBlock:
        start = max(min(keep_from, block.end - len(self._ending)), block.start)
        buffer = bytearray(block.plain[start - block.start :])
        decompressor = block.inflater.copy()
        file_offset = block.packed
        while start + len(buffer) < until:
            if decompressor.eof:
                self.intact, self._intact_end = max(
                    (self.intact, self._intact_end), (start + len(buffer), file_offset)
                )
                next_prefix = self._opening_at(file_offset)
                if not next_prefix or (
                    next_prefix == self._opening and buffer.endswith(self._ending)
                ):
                    break
                decompressor = _create_decompressor()
            read_size = max(min(STEP_BYTES, self._careful_from - file_offset), 1)
            compressed = self._file.read(file_offset, read_size)
            try:
                decompressed = decompressor.decompress(
                    compressed, until - start - len(buffer)
                )
            except zlib.error:
                if read_size > 1:
                    # A failed call discards its partial output, so retry the last chunk one byte at a time.
                    self._careful_from = file_offset
                    return self._advance(block, keep_from, until)
                self.problem = "corrupt_member"
                break
            if not compressed and not decompressed:
                self.problem = "truncated_member"
                break
            buffer += decompressed
            file_offset += len(compressed) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        return _DecompressedBlock(start, bytes(buffer), decompressor, file_offset)

    def _opening_at(self, file_offset: int) -> bytes:
        """Return the first decompressed bytes of the member at ``file_offset``, or empty bytes if there is none."""
        try:
            return _create_decompressor().decompress(
                self._file.read(file_offset, STEP_BYTES), len(self._opening)
            )
        except zlib.error:
            return b""


def _create_decompressor() -> Any:
    return zlib.decompressobj(16 + zlib.MAX_WBITS)
