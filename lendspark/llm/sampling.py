"""Size-bounded sampling of labeled texts for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    length,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from lendspark.functions.numeric import int_array_literal
from lendspark.llm.text import text_or_empty
from lendspark.workspace import materialize

MAX_LABELS = 1_000


@dataclass(frozen=True)
class LabelledSample:
    """Distinct (label, text) pairs in seeded random order, and the row count per label in the full table."""

    examples: list[tuple[Any, str]]
    label_counts: dict[Any, int]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def collect_balanced_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Sample roughly the same number of texts from ``docs_df`` (doc_id, text) per label in ``labels_df`` (doc_id, label).

    Collects at most ``max_rows`` texts totaling at most ``max_bytes``. A rare label's unused quota goes to the
    other labels. Texts of any length can be sampled. The longest are dropped only if the sample exceeds
    ``max_bytes``, and even then each label keeps one text, truncated if necessary.

    Rows with a null id or label are skipped. Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels.
    The sample does not depend on row order.
    """
    labeled_df = (
        labels_df.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    labeled_df = materialize(labeled_df)
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "label"), 11) / 2**53
    counts_df = materialize(
        labeled_df.groupBy("label").agg(
            count("*").alias("count"), F.min(uniform).alias("least")
        )
    )
    label_counts = dict(counts_df.select("label", "count").take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    # A uniform value times the label count approximates the rank within a label. Each label's first row sorts ahead of the rest.
    rank = when(uniform == col("least"), uniform - 1).otherwise(uniform * col("count"))
    ranked_df = labeled_df.join(broadcast(counts_df), "label").select(
        "doc_id", "label", rank.alias("rank")
    )
    sampled_ids_df = broadcast(ranked_df.orderBy("rank", "doc_id").limit(max_rows))
    texts_df = docs_df.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(sampled_ids_df, "doc_id")
    sample_df = texts_df.groupBy("label", "text").agg(F.min("rank").alias("rank"))
    sample_df = materialize(
        sample_df.withColumns(
            {"size": length("text"), "key": xxhash64("label", "text")}
        )
    )

    size_rows = (
        sample_df.select("rank", "key", "label", "size")
        .orderBy("rank", "key")
        .take(max_rows)
    )
    byte_limits = _allocate_byte_budget(size_rows, max_bytes)
    limit_by_key = map_from_arrays(
        int_array_literal(byte_limits, "long"),
        int_array_literal(byte_limits.values(), "int"),
    )
    truncated_df = sample_df.select(
        "rank",
        "label",
        substring("text", 1, try_element_at(limit_by_key, "key")).alias("text"),
    )
    rows = sorted(truncated_df.dropna().collect())
    return LabelledSample(
        [(label, text.decode(errors="ignore")) for _, label, text in rows], label_counts
    )


def _allocate_byte_budget(size_rows: Sequence[Row], max_bytes: int) -> dict[int, int]:
    """Return the bytes to keep per text key. Each label's shortest text is allocated first, from an equal share of the budget."""
    sorted_rows = sorted(size_rows, key=lambda row: row.size)
    shortest_by_label = {row.label: row for row in reversed(sorted_rows) if row.size}
    byte_limits = {
        row.key: min(row.size, max_bytes // len(shortest_by_label))
        for row in shortest_by_label.values()
    }
    remaining_bytes = max_bytes - sum(byte_limits.values())
    for row in sorted_rows:
        if (needed_bytes := row.size - byte_limits.get(row.key, 0)) <= remaining_bytes:
            byte_limits[row.key], remaining_bytes = (
                row.size,
                remaining_bytes - needed_bytes,
            )
    return byte_limits
