"""Serialise WARC records (ISO 28500) and recover the intact ones from a corrupt file.

A file is a sequence of gzip members or uncompressed records, and each member in turn contains a sequence
of uncompressed records. When one fails validation, the reader resynchronises by scanning from its second
byte for the next member header or version line. Skipped bytes are reported as a gap, so every byte is
accounted for. All validation is streamed, so there is no size limit on records, members or files.

A corrupt deflate stream cannot be resumed, so such a member yields only the records before the corruption.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from lendspark.llm.byte_sources import (
    GZIP_MAGIC,
    LONGEST_MATCH,
    FileSource,
    GzipMemberSource,
    ByteSource,
)

BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
# A header ends with a blank line. A truncated header runs into the next record or into null bytes instead.
HEADER_END = re.compile(BLANK_LINE + b"|" + VERSION_LINE.pattern + b"|\0")
# Header fields required in every record.
MANDATORY_FIELDS = {"warc-record-id", "content-length", "warc-date", "warc-type"}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Block(NamedTuple):
    """A lazily read byte range. Reading it is cheapest before advancing to the next record."""

    source: ByteSource
    offset: int
    length: int

    def pieces(self) -> Iterator[bytes]:
        """Iterate over the bytes in chunks of bounded size."""
        return self.source.pieces(self.offset, self.length)

    def part(self, start: int, length: int) -> "Block":
        """Return a sub-range, clamped to the end of this block."""
        start = min(start, self.length)
        return Block(self.source, self.offset + start, min(length, self.length - start))

    def split(self) -> tuple["Block", "Block"]:
        """Split the block into header and body at the first blank line."""
        header_length = (
            self.source.find(
                re.compile(BLANK_LINE), self.offset, self.offset + self.length
            )
            - self.offset
        )
        return self.part(0, header_length), self.part(
            header_length + len(BLANK_LINE), self.length
        )


class Record(NamedTuple):
    """An intact record. Field names are lowercase, and ``verified`` is true if the block passed a checksum.

    ``offset`` is its position in the file. For a record in a gzip member, ``inner`` is its (offset, length) in the decompressed data.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: Block
    verified: bool
    inner: tuple[int, int] | None = None


class Gap(NamedTuple):
    """An unreadable byte range, with the same location fields as ``Record`` and the name of the first failed check."""

    offset: int
    length: int
    problem: str
    inner: tuple[int, int] | None = None


class Damage(ValueError):
    """Raised when an integrity check fails. The message names the check."""


ParseResult = tuple[Iterable[Record | Gap], int]


def gzip_record(
    fields: Mapping[str, str | int | None], block: bytes, compression_level: int = 3
) -> bytes:
    """Serialise a record as its own gzip member, adding its length and block digest. Fields set to None are omitted."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def recover_records(file: pa.NativeFile) -> Iterator[Record | Gap]:
    """Iterate over a file's records and gaps in order."""
    return _scan(FileSource(file), _read_member_or_record, RECORD_START)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def compute_digest(block: Block, algorithm: str) -> bytes:
    """Hash a block incrementally, so that it can be any size."""
    hasher = hashlib.new(algorithm)
    for chunk in block.pieces():
        hasher.update(chunk)
    return hasher.digest()


def _scan(
    source: ByteSource,
    read_at: Callable[[ByteSource, int], ParseResult],
    start_pattern: re.Pattern[bytes],
) -> Iterator[Record | Gap]:
    position, gap = 0, None
    while position < source.size:
        source.pin(position)
        try:
            entries, end = read_at(source, position)
        except Damage as error:
            gap = gap or Gap(position, 0, str(error))
            position = source.find(start_pattern, position + 1)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap._replace(length=source.size - gap.offset)


def _read_member_or_record(file: ByteSource, position: int) -> ParseResult:
    """Parse the gzip member or uncompressed record at ``position``, and return its entries and end offset."""
    if file.read(position, len(GZIP_MAGIC)) != GZIP_MAGIC:
        return _read_record(file, position)
    member = GzipMemberSource(file, position, b"WARC/", BLANK_LINE)
    if member.problem:
        member.cut(max(_find_last_valid_offset(member), member.intact))
    if not member.size:
        raise Damage(member.problem or "empty_member")
    location = {"offset": position, "length": member.end - position}
    return (
        entry._replace(**location, inner=entry[:2])
        for entry in _scan(member, _read_record, VERSION_LINE)
    ), member.end


def _find_last_valid_offset(member: GzipMemberSource) -> int:
    """Return the end offset of the last valid record in a corrupt member.

    A single-record member is discarded entirely, because only the member's checksum covers the record's header.
    """
    record_ranges = (
        entry[:2]
        for entry in _scan(member, _read_record, VERSION_LINE)
        if isinstance(entry, Record)
    )
    offset, length = max(record_ranges, default=(0, 0))
    return (
        offset + length
        if offset or VERSION_LINE.match(member.read(length, LONGEST_MATCH))
        else 0
    )


def _read_record(source: ByteSource, position: int) -> ParseResult:
    """Parse the uncompressed record at ``position``, and return it with its end offset."""
    if not VERSION_LINE.match(source.read(position, LONGEST_MATCH)):
        raise Damage("no_version_line")
    header_end = source.find(HEADER_END, position + 1)
    if source.read(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise Damage("bad_header")
    fields = parse_fields(source.read(position, header_end - position))
    if not MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise Damage("bad_header")
    block = Block(source, header_end + len(BLANK_LINE), int(fields["content-length"]))
    end = block.offset + block.length + len(BLANK_LINE)
    if source.read(end - len(BLANK_LINE), len(BLANK_LINE)) != BLANK_LINE:
        raise Damage("bad_length")
    has_digest = _check_digest(block, fields.get("warc-block-digest", ""))
    verified = has_digest or (
        isinstance(source, GzipMemberSource) and end <= source.intact
    )
    return [Record(position, end - position, fields, block, verified)], end


def _check_digest(block: Block, digest_field: str) -> bool:
    """Verify a hex or base32 digest, raising ``Damage`` on a mismatch. Return False if it is missing or unsupported."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = compute_digest(block, algorithm)
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise Damage("bad_digest")
    return True
