"""Sort shingle sets by ascending global frequency and compute their lengths for prefix filtering.

Frequencies are computed over the whole corpus. Documents are hash-partitioned into batches of bounded size.
Each batch sends its counts as packed arrays to the buckets that own the shingles, and receives totals only for
those that occur more than once. Even a shingle found in a third of the corpus therefore costs one entry per batch.
Counts are keyed by a truncated hash: a rare collision overestimates a shingle's frequency, which changes
the sort order but never the join result.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema as spark_schema

from lendspark.llm.batches import (
    slice_batches_by_bytes,
    lengths_to_offsets,
    release_memory,
)
from lendspark.llm.count_exchange import EXCHANGE_SCHEMA, KeyCounts, Exchange
from lendspark.llm.shingles import HASH_BITS, compute_shingle_sets
from lendspark.workspace import distribute_library, get_shuffle_partitions

HASH_BATCH_SIZE = 2**19
ROW_BYTES = 200
SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "copy_of": pa.int64(),
        "fingerprint": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "long_prefix": pa.int32(),
        "short_prefix": pa.int32(),
    }
)


def build_ordered_sets(
    texts_df: DataFrame,
    ngram_size: int,
    threshold: Fraction,
    batch_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Return one row per row of ``texts_df`` (doc_id, non-null text), with the size of its shingle set.

    A set that could match another also gets a fingerprint and ``tokens``: its non-unique shingles, sorted.
    If two sets match, the ``long_prefix`` of the larger shares a token with the ``short_prefix`` of the
    smaller. Identical sets within a batch are deduplicated: all but one get ``copy_of`` instead.
    """
    distribute_library(texts_df.sparkSession)
    total_bytes = texts_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    exchange = Exchange.among(
        num_partitions * max(1, math.ceil(total_bytes / batch_bytes / num_partitions)),
        fan_out,
    )
    num_nodes = exchange.nodes

    def count_batch_shingles(batch: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _keys(np.concatenate(_extract_shingle_sets(batch, ngram_size)), num_nodes),
            return_counts=True,
        )
        return exchange.pack(
            batch["batch"][0].as_py(), KeyCounts(keys >> 32, keys, counts)
        )

    def sum_bucket_counts(received: pa.Table) -> pa.Table:
        return exchange.pack(
            received["node"][0].as_py(),
            _count_repeated_shingles(exchange.unpack(received)),
        )

    def sort_batch_shingles(batch: pa.Table, global_counts: pa.Table) -> pa.Table:
        batch = batch.sort_by("doc_id")
        shingle_sets = _extract_shingle_sets(batch, ngram_size)
        hashes = np.concatenate(shingle_sets)
        tokens = (
            hashes
            | _compute_frequency_buckets(
                _keys(hashes, num_nodes), exchange.unpack(global_counts)
            )
            << HASH_BITS
        )
        tokens_by_doc = np.split(
            tokens,
            lengths_to_offsets([len(shingles) for shingles in shingle_sets])[1:-1],
        )
        return _build_sets_table(batch["doc_id"].to_pylist(), tokens_by_doc, threshold)

    batch_id = pmod(xxhash64("doc_id", "text"), lit(num_nodes)).cast("int")
    batches = (
        texts_df.withColumn("batch", batch_id)
        .repartitionById(num_partitions, "batch")
        .groupBy("batch")
    )
    buckets = exchange.deliver(
        batches.applyInArrow(count_batch_shingles, EXCHANGE_SCHEMA)
    )
    global_counts = exchange.deliver(
        buckets.applyInArrow(sum_bucket_counts, EXCHANGE_SCHEMA)
    )
    return batches.cogroup(global_counts).applyInArrow(
        sort_batch_shingles, spark_schema(SETS_SCHEMA)
    )


def _extract_shingle_sets(batch: pa.Table, ngram_size: int) -> list[np.ndarray]:
    chunks = slice_batches_by_bytes(batch.to_batches(), limit=HASH_BATCH_SIZE)
    return [
        shingles
        for chunk in chunks
        for shingles in compute_shingle_sets(chunk["text"], ngram_size)
    ]


def _keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return truncated hash keys: the bucket id in the high bits, followed by the low 32 bits of the hash."""
    return (hashes >> 32) * num_buckets >> HASH_BITS - 32 << 32 | hashes & 0xFFFFFFFF


def _count_repeated_shingles(partial_counts: KeyCounts) -> KeyCounts:
    """Return, for each sender, the global counts of its shingles that occur more than once."""
    key_indices = np.unique(partial_counts.keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, partial_counts.counts)[key_indices]
    is_repeated = totals > 1
    return KeyCounts(
        partial_counts.peers[is_repeated],
        partial_counts.keys[is_repeated],
        np.minimum(totals[is_repeated], 2**31),
    )


def _compute_frequency_buckets(
    keys: np.ndarray, global_counts: KeyCounts
) -> np.ndarray:
    """Return ``ceil(log2(frequency))`` for each key, which is 0 for a shingle that occurs once."""
    bucket_ids, repeated_keys, totals = global_counts
    indices = (
        pc.index_in(keys, pa.array(bucket_ids.astype(np.int64) << 32 | repeated_keys))
        .fill_null(len(totals))
        .to_numpy()
    )
    release_memory()
    return np.frexp(np.append(totals, 1) - 1)[1].astype(np.int64)[indices]


def _build_sets_table(
    doc_ids: list[int | None], token_sets: list[np.ndarray], threshold: Fraction
) -> pa.Table:
    rows, doc_id_by_fingerprint = [], {}
    # Minimum overlap of a matching pair, as a fraction of the larger set and of the smaller set.
    min_overlap_larger = threshold
    min_overlap_smaller = 2 * threshold / (1 + threshold)
    for doc_id, tokens in zip(doc_ids, token_sets):
        shared_tokens = tokens[tokens >= 1 << HASH_BITS]
        row = {"doc_id": doc_id, "size": len(tokens)}
        rows.append(row)
        long_prefix = (
            len(shared_tokens) - math.ceil(min_overlap_larger * len(tokens)) + 1
        )
        if doc_id is None or not len(shared_tokens) or long_prefix < 1:
            continue
        fingerprint = xxhash.xxh3_128_digest(np.sort(tokens))
        if fingerprint in doc_id_by_fingerprint:
            row["copy_of"] = doc_id_by_fingerprint[fingerprint]
        else:
            doc_id_by_fingerprint[fingerprint] = doc_id
            short_prefix = (
                len(shared_tokens) - math.ceil(min_overlap_smaller * len(tokens)) + 1
            )
            row.update(
                fingerprint=fingerprint,
                long_prefix=long_prefix,
                short_prefix=short_prefix,
            )
            row["tokens"] = np.sort(shared_tokens)
    return pa.Table.from_pylist(rows, SETS_SCHEMA)
