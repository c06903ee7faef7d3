"""Write web pages to WARC archives with deduplicated payloads, and read back the intact records."""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from lendspark.llm.batches import SLICE_BYTES, slice_batches_by_bytes
from lendspark.llm.files import (
    MANIFEST,
    create_file,
    repartition_files,
    open_file,
    require_empty_folder,
)
from lendspark.llm.tables import broadcast_or_salted_join
from lendspark.llm.text import text_or_empty
from lendspark.llm.warc_records import (
    BLANK_LINE,
    Damage,
    Gap,
    Record,
    compute_digest,
    gzip_record,
    parse_fields,
    recover_records,
)
from lendspark.operators.skew import GroupSizes, semi_join
from lendspark.workspace import materialize_as_table, materialize, distribute_library

LOG = logging.getLogger(__name__)
# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
# The standard WARC profile for a revisit whose payload digest matches that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters that are unsafe in a header line: control characters, whitespace, and the slash of a trailing WARC version string.
UNSAFE_URL_PATTERN = re.compile(r"[\x00-\x20\x7f\s]|(?<=WARC)/(?=1\.[01]$)")
ENTRIES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "inner_offset": pa.int64(),
        "inner_length": pa.int64(),
        "problem": pa.string(),
        "verified": pa.bool_(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload_offset": pa.int64(),
        "payload": pa.binary(),
    }
)
LOCATION_COLUMNS = "archive", "offset", "length", "inner_offset", "inner_length"
ENTRY_BYTES = 1_000
# Spark values are limited to 2 GiB, so payloads above this size are split across multiple rows.
PART_BYTES = 2**29


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to an empty folder, and return the manifest.

    Payloads of 100 bytes or more are deduplicated: the page with the smallest page_id is written as a response
    and the others as revisits of it. If that row is duplicated, every copy is a response. Null html becomes an
    empty payload and a null url becomes ``about:blank``. A page with a null id can be a revisit, but never the
    target of one. Each page is a single record regardless of size, and needs about five times its size in task
    memory. Extra columns are ignored, and empty input produces no archives.
    """
    distribute_library(pages.sparkSession)
    folder = require_empty_folder(pages.sparkSession, folder)
    warc_date = (
        f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page(page, warc_date)
            for batch in slice_batches_by_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            file_name = (
                f"pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
            )
            n_records = 0
            n_bytes = 0
            with create_file(folder, file_name) as stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    originals = materialize(
        hashed_pages.where(octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(when(count("*") > 1, F.min("page_id")).alias("original"))
        .dropna()
    )
    pages_with_originals = GroupSizes.measure(hashed_pages, ["digest"]).lookup(
        hashed_pages, originals
    )
    # Sort so that a retried task writes identical files.
    sorted_pages = pages_with_originals.sortWithinPartitions("page_id", "digest", "url")
    sorted_pages.mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    ).write.parquet(f"{folder}/{MANIFEST}")
    return pages.sparkSession.read.parquet(f"{folder}/{MANIFEST}")


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    strict: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read all records and gaps (unreadable byte ranges) from any ``.warc`` and ``.warc.gz`` files under a folder.

    Each row has archive, offset and length, plus inner_offset and inner_length inside a gzip member. A gap
    sets ``problem`` and is logged, or fails the job if ``strict`` is set. A record has record_type, url, a
    ``verified`` checksum flag, and the size and SHA-256 of its payload; a revisit reports those of the referenced
    payload when available. page_id and refers_to are null unless ``write_archives`` wrote them.

    Records can be any size. A payload above ``part_bytes`` is split across rows, each with its own payload_offset.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in _read_archive_rows(
                archive_path, part_bytes if payloads else None, strict
            ):
                rows.append(row)
                buffered_bytes += ENTRY_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ENTRIES_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRIES_SCHEMA)

    distribute_library(spark)
    archives = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return repartition_files(archives.select("path")).mapInArrow(
        read_partition, from_arrow_schema(ENTRIES_SCHEMA)
    )


def salvage_archives(
    spark: SparkSession, folder: str, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load archives into a new Parquet folder in one pass, and return the recovered records and the quarantined gaps."""
    entries = read_archives(spark, folder).withColumn(
        "quarantined", col("problem").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_folder)
    stored_entries = spark.read.schema(entries.schema).parquet(output_folder)
    gaps = stored_entries.where(col("quarantined")).select(*LOCATION_COLUMNS, "problem")
    return (
        stored_entries.where(~col("quarantined")).drop("quarantined", "problem"),
        gaps,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records from ``salvage_archives`` with each revisit joined to the payload it references.

    The payload can come from any record with the same SHA-256, in any archive. If all such records were corrupted,
    or the revisit has no SHA-256 digest, the row is kept with a null payload. A multi-part payload gives each revisit
    one row per part. Heavily revisited payloads are spread across tasks to avoid skew. Empty input gives empty output.
    """
    join_keys = ["payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload_offset", "payload")
    available_payloads = records.select(*join_keys, "payload_offset", "payload").where(
        col("payload").isNotNull()
    )
    payload_parts = semi_join(
        available_payloads, revisits.select(*join_keys)
    ).dropDuplicates([*join_keys, "payload_offset"])
    return records.where(~is_revisit).unionByName(
        broadcast_or_salted_join(
            revisits, materialize_as_table(payload_parts), join_keys, "left"
        )
    )


def _serialize_page(page: dict[str, Any], warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {page['digest']} {warc_date}').urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": UNSAFE_URL_PATTERN.sub(
            lambda match: quote(match[0], safe=""), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    if not is_revisit:
        return gzip_record(fields, http_header.encode() + BLANK_LINE + page["payload"])
    reference_fields = {
        "WARC-Refers-To": make_record_id(page["original"]),
        "Refers-To-Page-ID": page["original"],
    }
    return gzip_record(
        {**fields, "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE, **reference_fields},
        http_header.encode() + BLANK_LINE,
    )


def _read_archive_rows(
    archive_path: str, part_bytes: int | None, strict: bool
) -> Iterator[dict[str, Any]]:
    with open_file(archive_path) as file:
        for entry in recover_records(file):
            location = dict(
                zip(
                    LOCATION_COLUMNS,
                    (archive_path, entry.offset, entry.length, *(entry.inner or ())),
                )
            )
            if isinstance(entry, Gap):
                if strict:
                    raise Damage(f"{entry.problem} at {location}")
                LOG.warning("quarantined a gap: %s at %s", entry.problem, location)
                yield {**location, "problem": entry.problem}
            else:
                yield from (
                    {**location, **row} for row in _record_to_rows(entry, part_bytes)
                )


def _record_to_rows(record: Record, part_bytes: int | None) -> Iterator[dict[str, Any]]:
    fields = record.fields
    is_revisit = record.fields["warc-type"] == "revisit"
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, payload = (
        record.block.split() if is_http else (record.block.part(0, 0), record.block)
    )
    if is_revisit:
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
        )
        size = _parse_long(
            parse_fields(b"".join(http_header.pieces())).get("content-length")
        )
        digest = digest_match and digest_match[1]
    else:
        size = payload.length
        digest = compute_digest(payload, "sha256").hex()
    row = {
        "verified": record.verified,
        "record_type": fields["warc-type"],
        "page_id": _parse_long(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
    }
    if is_revisit or part_bytes is None:
        yield row
        return
    for offset in range(0, max(size, 1), part_bytes):
        yield {
            **row,
            "payload_offset": offset,
            "payload": b"".join(payload.part(offset, part_bytes).pieces()),
        }


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )
