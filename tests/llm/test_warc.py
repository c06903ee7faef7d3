"""Tests for WARC round trips and recovery from corrupt archives. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lendspark.llm import byte_sources
from lendspark.llm.byte_sources import STEP_BYTES
from lendspark.llm.queries import page_archives
from lendspark.llm.queries_sql import PAGE_ARCHIVES
from lendspark.llm.warc import (
    read_archives,
    resolve_revisits,
    salvage_archives,
    write_archives,
)
from lendspark.llm.warc_records import Gap, Record, gzip_record, recover_records
from lendspark.workspace import configured
from tests.llm.support import assert_equals_sql, generate_text, table
from tests.support import LARGE_DATA_CONF

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
BLOCKS = [
    b"first",
    b"decoys: \x1f\x8b\x08 and WARC/1.1\r\n\r\n" + generate_text(1, 20).encode(),
    b"",
    b"last",
]


def records(zipped):
    members = [gzip_record(WARC_HEADERS, block) for block in BLOCKS]
    return members if zipped else [gzip.decompress(member) for member in members]


def recover_blocks_and_gaps(content):
    entries = list(recover_records(pa.BufferReader(content)))
    spans = sorted({(entry.offset, entry.offset + entry.length) for entry in entries})
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(content),
    ]
    blocks = [
        b"".join(entry.block.pieces()) for entry in entries if isinstance(entry, Record)
    ]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize("zipped", [True, False])
def test_truncation_or_corrupt_byte_loses_at_most_one_record(zipped):
    first, second, *rest = records(zipped)
    for offset in range(1, len(second)):
        for corrupted in (
            second[:offset],
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :],
        ):
            blocks, gaps = recover_blocks_and_gaps(b"".join([first, corrupted, *rest]))
            assert blocks == ([BLOCKS[0], *BLOCKS[2:]] if gaps else BLOCKS)
            assert [gap[:2] for gap in gaps] in ([], [(len(first), len(corrupted))])


@pytest.mark.parametrize("zipped", [True, False])
@pytest.mark.parametrize("length", [1, STEP_BYTES - 1, STEP_BYTES, 100_000])
def test_random_bytes_between_records_are_reported_as_one_gap(zipped, length):
    noise = random.Random(length).randbytes(length)
    blocks, gaps = recover_blocks_and_gaps(noise.join([b"", *records(zipped), b""]))
    assert blocks == BLOCKS and [gap.length for gap in gaps] == [length] * 5


def test_reads_format_variants_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2025\r\nContent-Length: 4\r\n"
    record += b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nbody\r\n\r\n"
    assert recover_blocks_and_gaps(gzip.compress(record * 3)) == ([b"body"] * 3, [])
    assert (
        recover_blocks_and_gaps(record.replace(b"body", b"bode"))[1][0].problem
        == "bad_digest"
    )
    split_members = [
        gzip.compress((record * 3)[start : start + 50])
        for start in range(0, 3 * len(record), 50)
    ]
    assert recover_blocks_and_gaps(b"".join(split_members)) == ([b"body"] * 3, [])
    assert recover_blocks_and_gaps(b"") == ([], [])


@pytest.fixture(params=[byte_sources.BLOCK_BYTES, 700], ids=["held whole", "streamed"])
def hundred(request, monkeypatch):
    monkeypatch.setattr(byte_sources, "BLOCK_BYTES", request.param)
    blocks = [generate_text(seed, 10 + seed * 3).encode() for seed in range(100)]
    return blocks, [
        gzip.decompress(gzip_record(WARC_HEADERS, block)) for block in blocks
    ]


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"sha256:", b"sha256:0", "bad_digest"),
        (b"Length: ", b"Length: 7", "bad_length"),
        (b"Length: ", b"Length: 7777777", "bad_length"),
        (b"WARC-Date", b"\0\0", "bad_header"),
        (b"WARC/", b"", "no_version_line"),
    ],
)
def test_corrupt_record_does_not_affect_rest_of_gzip_member(hundred, old, new, problem):
    blocks, raw_records = hundred
    raw_records[40] = raw_records[40].replace(old, new)
    recovered, gaps = recover_blocks_and_gaps(gzip.compress(b"".join(raw_records)))
    assert recovered == blocks[:40] + blocks[41:]
    assert [(gap.problem, gap.inner) for gap in gaps] == [
        (problem, (sum(map(len, raw_records[:40])), len(raw_records[40])))
    ]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_corrupt_gzip_member_yields_each_intact_record_once(hundred, level):
    blocks, raw_records = hundred
    member = gzip.compress(b"".join(raw_records), level)
    next_member = gzip_record(WARC_HEADERS, b"later")
    for cutoff in (len(member) // 3, len(member) - 50, len(member) - 3):
        readable_bytes = len(zlib.decompressobj(31).decompress(member[:cutoff]))
        intact = [
            block
            for i, block in enumerate(blocks)
            if sum(map(len, raw_records[: i + 1])) <= readable_bytes
        ]
        recovered, gaps = recover_blocks_and_gaps(member[:cutoff] + next_member)
        assert recovered == [*intact, b"later"] and len(gaps) == 1
    recovered, gaps = recover_blocks_and_gaps(member[:-8] + bytes(8))
    assert recovered == blocks and len(gaps) == 1


def test_block_without_digest_is_verified_only_in_intact_gzip_member():
    record = b"WARC/1.0\r\nWARC-Type: a\r\nWARC-Record-ID: b\r\nWARC-Date: c\r\nContent-Length: 1\r\n\r\nd\r\n\r\n"
    member = gzip.compress(record * 2)
    for content, verified in [
        (member, True),
        (member[:-1], False),
        (record * 2, False),
    ]:
        entries = recover_records(pa.BufferReader(content))
        assert [entry.verified for entry in entries if isinstance(entry, Record)] == [
            verified
        ] * 2


def test_streams_large_member_and_record_in_bounded_memory():
    def make_header(length):
        return (
            b"WARC/1.1\r\nWARC-Type: a\r\nWARC-Record-ID: b\r\nWARC-Date: c\r\nContent-Length: %d\r\n\r\n"
            % length
        )

    compressor = zlib.compressobj(1, wbits=31)
    megabyte = b"x" * 2**20
    lengths = [1] * 20 + [300] + [1] * 20
    parts = (
        part
        for length in lengths
        for part in (make_header(length * 2**20), *[megabyte] * length, b"\r\n\r\n")
    )
    content = b"".join(map(compressor.compress, parts)) + compressor.flush()
    tracemalloc.start()
    sizes = [
        sum(map(len, entry.block.pieces()))
        for entry in recover_records(pa.BufferReader(content))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [length * 2**20 for length in lengths] and peak_bytes < 64 * 2**20


def test_page_larger_than_256_mb_round_trips(spark, tmp_path):
    sizes = {0: 5, 1: 257 * 2**20, 2: 5}
    html_expr = f"repeat('x', if(id = 1, {sizes[1]}, 5)) AS html"
    pages_df = spark.range(3).selectExpr(
        "id AS page_id", "repeat('u', 5000000) AS url", html_expr
    )
    write_archives(pages_df, str(tmp_path))
    records_df = read_archives(spark, str(tmp_path), payloads=False, strict=True)
    expected = [
        (page_id, size, hashlib.sha256(b"x" * size).hexdigest())
        for page_id, size in sizes.items()
    ]
    assert (
        sorted(
            records_df.select("page_id", "payload_bytes", "payload_digest").collect()
        )
        == expected
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    shared = "é" * 50
    small = "x" * 99
    long = generate_text(1, 100_000)
    pages = [
        (9, "http://a.example/\r\nWARC/1.1", shared),
        (4, None, shared),
        (4, None, shared),
        (None, "u", shared),
    ]
    pages += [
        (1, "u", small),
        (2, "u", small),
        (3, "u", None),
        (5, "", ""),
        (-6, "u" * 20_000, long),
    ]
    archive_dir = str(tmp_path / "some archives")
    write_archives(table(spark, pages, PAGE_SCHEMA), archive_dir, archive_bytes=500)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 4, None)
            if page_id in (9, None)
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(
        map(tuple, read_archives(spark, archive_dir).select(*columns).collect())
    ) == Counter(expected)


def test_salvage_stores_gaps_and_recovered_records(spark, tmp_path):
    first, second, *rest = records(zipped=True)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.warc.gz").write_bytes(b"".join([first, second[:40], *rest]))
    recovered_df, gaps_df = salvage_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [row.payload for row in recovered_df.orderBy("offset").collect()] == [
        BLOCKS[0],
        *BLOCKS[2:],
    ]
    assert [(row.offset, row.length) for row in gaps_df.collect()] == [(len(first), 40)]
    parts_df = read_archives(spark, str(tmp_path / "in"), part_bytes=3).filter(
        "offset = 0"
    )
    assert parts_df.select("payload_offset", "payload", "payload_bytes").collect() == [
        (0, b"fir", 5),
        (3, b"st", 5),
    ]
    with pytest.raises(PythonException, match="Damage"):
        read_archives(spark, str(tmp_path / "in"), strict=True).collect()


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_resolve_revisits_restores_payload_unless_original_is_missing(
    spark, tmp_path, settings
):
    shared_html = generate_text(1, 60)
    lost_html = generate_text(2, 60)
    pages = [
        (0, "u", shared_html),
        *((page_id, "u", shared_html) for page_id in range(60)),
        (None, "u", shared_html),
    ]
    pages += [
        (70, "u", lost_html),
        (71, "u", lost_html),
        (72, "u", None),
        (73, "u", "small"),
    ]
    write_archives(table(spark, pages, PAGE_SCHEMA), str(tmp_path))
    remaining = (
        read_archives(spark, str(tmp_path), part_bytes=200)
        .filter("NOT page_id <=> 70")
        .toArrow()
    )
    expected = [(71, None, None)]
    for page_id, _, html in (page for page in pages if page[2] != lost_html):
        payload = (html or "").encode()
        expected += [
            (page_id, start, payload[start : start + 200])
            for start in range(0, len(payload) or 1, 200)
        ]
    with configured(spark, settings):
        resolved_df = resolve_revisits(spark.createDataFrame(remaining)).select(
            "page_id", "payload_offset", "payload"
        )
        assert Counter(map(tuple, resolved_df.collect())) == Counter(expected)


def test_empty_table_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_page_archives_matches_reference_sql(spark, medium_data):
    assert_equals_sql(
        page_archives(spark, medium_data), medium_data, "pages", PAGE_ARCHIVES
    )
