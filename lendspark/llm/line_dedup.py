"""Remove lines repeated across many documents, such as menus and licence notices, without shuffling the text.

1. Each line becomes an *occurrence*: the 128-bit hash of its key, its document and its position.
2. Occurrences are range-partitioned and sorted by hash, document and position. The document is part of the
   partition key to avoid skew: a line found in a third of the corpus is spread over a third of the tasks.
3. Tasks stream through the occurrences, keeping a frequent line in its first document and dropping it from
   the rest. Only hashes at batch boundaries are ambiguous; a small aggregation resolves those few occurrences.
4. The dropped positions are packed into one run-length encoded keep bitmap per document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    desc_nulls_last,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lendspark.llm.batches import slice_batches_by_bytes
from lendspark.llm.tables import (
    ROW_COLUMN,
    broadcast_or_salted_join,
    pack_row,
    unpack_rows,
    replace_row_text,
)
from lendspark.llm.text import text_or_empty
from lendspark.workspace import (
    materialize_as_table,
    distribute_library,
    get_shuffle_partitions,
)

HASH_COLUMNS = ["high", "low"]
OCCURRENCES_SCHEMA = "high long, low long, doc_id long, text_hash long, position int"
DECISIONS_SCHEMA = f"{OCCURRENCES_SCHEMA}, is_frequent boolean, is_lost boolean"


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for line deduplication.

    A line whose key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents
    is kept only in the one with the smallest id, or the largest if ``keep_largest_id`` is set. A line's key is
    the line with leading and trailing ASCII whitespace trimmed and ASCII letters lowercased.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_largest_id: bool = False


def build_keep_bitmaps(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Build a keep bitmap (doc_id, text_hash, flips) for each of ``docs`` (doc_id, text) that has lines to drop.

    A bitmap starts in the "keep" state, and ``flips`` lists the zero-based line numbers at which it toggles.
    For example, [2, 3] drops only the third line. Documents without a bitmap keep all their lines.

    A null or empty text counts as one empty line. Texts are never truncated, and the document that retains a
    line keeps every occurrence of it. Rows that share a doc_id count as one document and get one bitmap per
    distinct text. The same applies to rows with a null id, which have the lowest priority for retaining a
    line. Extra columns are ignored, and empty input produces no bitmaps.
    """
    distribute_library(docs.sparkSession)

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_line_occurrences(batch, settings.min_chars)
            for batch in slice_batches_by_bytes(batches)
        )

    def classify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _classify_occurrences(batch, settings.min_documents)
            for batch in batches
            if len(batch)
        )

    texts = docs.select(
        _document_version_key().alias("version"), text_or_empty().alias("text")
    ).select("version.*", "text")
    # Materialize because range partitioning reads its input twice.
    occurrences = materialize_as_table(texts.mapInArrow(hash_lines, OCCURRENCES_SCHEMA))
    sort_keys = [
        *HASH_COLUMNS,
        (desc_nulls_last if settings.keep_largest_id else asc_nulls_last)("doc_id"),
        "position",
    ]
    partitioned = occurrences.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_keys
    )
    decisions = materialize_as_table(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            classify_batches, DECISIONS_SCHEMA
        )
    )
    dropped = decisions.filter(col("is_lost")).unionByName(
        _resolve_boundary_duplicates(decisions.filter(~col("is_lost")), settings)
    )

    next_positions = transform("positions", lambda position: position + 1)
    flips = sort_array(
        concat(
            array_except("positions", next_positions),
            array_except(next_positions, "positions"),
        )
    )
    by_document = dropped.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias("positions")
    )
    return by_document.select("doc_id", "text_hash", flips.alias("flips"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with n_lines, n_dropped and the retained lines as kept_text.

    Bitmaps are joined on doc_id and text hash, so each applies only to the exact text it was built from.
    """
    keyed_docs = docs.select(pack_row(), _document_version_key().alias("version"))
    keyed_bitmaps = materialize_as_table(
        bitmaps.select(struct("doc_id", "text_hash").alias("version"), "flips")
    )
    text = text_or_empty(f"{ROW_COLUMN}.text")
    lines = col("lines")
    bounds = col("bounds")
    with_lines = broadcast_or_salted_join(
        keyed_docs, keyed_bitmaps, ["version"], "left"
    ).withColumn("lines", split(text, "\n"))
    with_lines = with_lines.withColumn(
        "bounds", concat(array(lit(0)), "flips", array(size(lines)))
    )

    def slice_run(index: Column) -> Column:
        return F.slice(lines, bounds[index] + 1, bounds[index + 1] - bounds[index])

    kept_runs = transform(sequence(lit(0), array_size(bounds) - 1, lit(2)), slice_run)
    return with_lines.withColumn("kept", coalesce(flatten(kept_runs), lines)).select(
        ROW_COLUMN,
        size(lines).cast("long").alias("n_lines"),
        (size(lines) - size("kept")).cast("long").alias("n_dropped"),
        concat_ws("\n", "kept").alias("kept_text"),
    )


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove the lines that ``build_keep_bitmaps`` drops, preserving all rows, columns and null texts."""
    applied = apply_bitmaps(docs, build_keep_bitmaps(docs, settings))
    is_changed = (col("n_dropped") > 0) & col(ROW_COLUMN)["text"].isNotNull()
    updated_row = when(
        is_changed, replace_row_text(applied, col("kept_text"))
    ).otherwise(col(ROW_COLUMN))
    return unpack_rows(applied.select(updated_row.alias(ROW_COLUMN)))


def _document_version_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _extract_line_occurrences(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
    keys = pc.ascii_trim_whitespace(lines.values)
    offsets = lines.offsets.to_numpy()
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(line_indices).cast(pa.large_binary()).to_pylist(),
        )
    )
    high, low = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2).T
    row_indices = offsets.searchsorted(line_indices, side="right") - 1
    doc_columns = {
        name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
    }
    return pa.record_batch(
        {
            "high": high,
            "low": low,
            **doc_columns,
            "position": (line_indices - offsets[row_indices]).astype(np.int32),
        }
    )


def _classify_occurrences(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return the occurrences in a sorted batch that are definitely dropped or that depend on adjacent batches."""

    def mark_group_starts(*columns: pa.Array) -> np.ndarray:
        arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
        return np.append(
            True, np.any([values[1:] != values[:-1] for values in arrays], axis=0)
        )

    is_new_hash = mark_group_starts(batch["high"], batch["low"])
    is_new_doc = is_new_hash | mark_group_starts(
        batch["doc_id"].fill_null(0), batch["doc_id"].is_null()
    )
    hash_groups = np.cumsum(is_new_hash) - 1
    doc_groups = np.cumsum(is_new_doc)
    is_frequent = (np.bincount(hash_groups, is_new_doc) >= min_documents)[hash_groups]
    is_dropped = is_frequent & (doc_groups > doc_groups[is_new_hash][hash_groups])
    classified = batch.append_column(
        "is_frequent", pa.array(is_frequent)
    ).append_column("is_lost", pa.array(is_dropped))
    return classified.filter(
        is_dropped | (hash_groups == 0) | (hash_groups == hash_groups[-1])
    )


def _resolve_boundary_duplicates(
    candidates: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the occurrences to drop among those whose hash lies at a batch boundary.

    For such a hash, each batch emits either all its documents, or only the first with ``is_frequent`` set.
    """
    doc_count = count_distinct(struct("doc_id"))
    hash_stats = candidates.groupBy(*HASH_COLUMNS).agg(
        (F.max if settings.keep_largest_id else F.min)("doc_id").alias("keeper"),
        (bool_or("is_frequent") | (doc_count >= settings.min_documents)).alias(
            "is_repeated"
        ),
    )
    repeated = broadcast_or_salted_join(
        candidates,
        materialize_as_table(hash_stats.filter(col("is_repeated"))),
        HASH_COLUMNS,
    )
    return repeated.filter(~col("doc_id").eqNullSafe(col("keeper"))).select(
        *candidates.columns
    )
