"""Token file reader and writer: one zstandard frame per document, in the public Zstandard Seekable Format.

All numbers are little-endian::

    frame ...      a document's token ids, as unsigned integers of ``width`` bytes
    id frame       skippable; width (1 byte), then per document its id (8) and a not-null flag (1)
    seek table     skippable; per frame its compressed size, uncompressed size and checksum (4 bytes each),
                   then the number of frames (4), a descriptor (1) and a magic number (4)

A checksum is the low 32 bits of the XXH64 of a frame's uncompressed content. The id frame has no such
content, so it ends with its own checksum. Any zstandard tool decompresses the file to the raw token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers of two skippable frames and of the seekable footer, and the descriptor's checksum flag.
ID_FRAME_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_HEADER, ENTRY, FOOTER, DOCUMENT = map(
    struct.Struct, ("<II", "<III", "<IBI", "<q?")
)


class CorruptFileError(OSError):
    """Raised when a token file fails an integrity check."""


class TokenFileWriter:
    """Appends documents to a stream. The file is valid only after ``finish`` is called."""

    def __init__(self, stream: BinaryIO, width: int, level: int = 1) -> None:
        self._stream, self._width = stream, width
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._documents = bytearray([width])

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        uncompressed = token_ids.astype(f"<u{self._width}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents += DOCUMENT.pack(doc_id or 0, doc_id is not None)

    def finish(self) -> None:
        """Write the id frame and the seek table."""
        doc_index = bytes(self._documents)
        self._write_frame(
            _build_skippable_frame(
                ID_FRAME_MAGIC, doc_index + _checksum(doc_index).to_bytes(4, "little")
            ),
            b"",
        )
        footer = FOOTER.pack(
            len(self._entries) // ENTRY.size, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )


class TokenFileReader:
    """Loads the seek table and id frame eagerly, and reads documents on demand.

    ``doc_ids`` lists the documents in file order, and ``starts`` holds the token offset of each.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - FOOTER.size
        num_frames, descriptor, magic = FOOTER.unpack(
            self._read(table_end, FOOTER.size)
        )
        if (descriptor, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("the file does not end with a seek table")
        table_start = table_end - num_frames * ENTRY.size
        seek_table = (
            np.frombuffer(self._read(table_start, num_frames * ENTRY.size), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._stored, self._plain, self._checksums = seek_table.T
        self._offsets = np.cumsum(self._stored) - self._stored
        if self._stored.sum() != table_start - FRAME_HEADER.size:
            raise CorruptFileError("the seek table does not add up to the file's size")
        payload = self._read(self._offsets[-1], self._stored[-1])[FRAME_HEADER.size :]
        if _checksum(payload[:-4]) != int.from_bytes(payload[-4:], "little"):
            raise CorruptFileError("the id frame fails its checksum")
        self._width = payload[0]
        doc_index = np.frombuffer(payload[1:-4], [("id", "<i8"), ("known", "?")])
        self.doc_ids = pa.array(doc_index["id"].copy(), mask=~doc_index["known"])
        self.starts = (np.cumsum(self._plain) - self._plain)[:-1] // self._width

    def ids(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``, reading only its frame."""
        frame = self._read(self._offsets[position], self._stored[position])
        try:
            if zstandard.frame_content_size(frame) != self._plain[position]:
                raise CorruptFileError(f"frame {position} has the wrong size")
            uncompressed = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {position} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._checksums[position]:
            raise CorruptFileError(f"frame {position} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._width}")

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short")
        return self._file.read_at(int(size), int(offset))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return FRAME_HEADER.pack(magic, len(payload)) + payload
