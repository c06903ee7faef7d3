"""Test source mixing against a sequential Sainte-Laguë reference implementation."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendspark.llm.apportionment import apportion
from lendspark.llm.mixing import (
    MixSettings,
    cyclic_weights,
    assign_stratified_shards,
    plan_mix,
)
from lendspark.llm.queries import source_mix
from lendspark.workspace import configured
from tests.llm.support import (
    assert_no_python_udfs,
    corpus,
    generate_text,
    stored,
    table,
    split_words,
)
from tests.support import LARGE_DATA_CONF

WEIGHT_SCHEMA = {"source": pa.string(), "weight": pa.float64()}


def reference_capped_targets(sizes, weights):
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[key] for key in sizes if key not in capped
        )
        over_cap = {
            key: 3 * size
            for key, size in sizes.items()
            if key not in capped and scale * weights[key] > 3 * size
        }
        if not over_cap:
            return {key: capped.get(key, scale * weights[key]) for key in sizes}
        capped |= over_cap


def reference_apportionment(targets, block_size):
    """Return each source's allocation, adding blocks in priority order while the total moves closer to the budget."""
    allocated = dict.fromkeys(targets, 0)
    budget = round(sum(targets.values()))
    while next_sizes := {
        key: size
        for key in allocated
        if (size := min(block_size, math.ceil(targets[key]) - allocated[key]))
    }:
        fits_full_block = {
            key: allocated[key] + block_size <= targets[key] for key in next_sizes
        }
        best_key = max(
            next_sizes,
            key=lambda key: (
                fits_full_block[key],
                targets[key] / (2 * allocated[key] + next_sizes[key]),
            ),
        )
        if 2 * sum(allocated.values()) + next_sizes[best_key] >= 2 * budget:
            break
        allocated[best_key] += next_sizes[best_key]
    return allocated


def reference_shard_quotas(granted, block_size, blocks_per_shard):
    """Return block counts per (source, shard), starting a new shard when the highest quotient falls to the next divisor."""
    block_counts = {key: math.ceil(size / block_size) for key, size in granted.items()}
    num_shards, shard, assigned, quotas = (
        math.ceil(sum(block_counts.values()) / blocks_per_shard),
        0,
        Counter(),
        Counter(),
    )
    for _ in range(sum(block_counts.values())):
        quotients = {
            key: Fraction(block_counts[key], 2 * assigned[key] + 1)
            for key in block_counts
        }
        best_key = max(quotients, key=quotients.get)
        while quotients[best_key] <= Fraction(num_shards, 2 * (shard + 1)):
            shard += 1
        assigned[best_key] += 1
        quotas[best_key, shard] += 1
    assert all(
        abs(quotas[key, shard] - block_counts[key] / num_shards) < 1
        for key in block_counts
        for shard in range(num_shards)
    )
    return quotas


def test_apportion_handles_partial_blocks_and_tied_quotients(spark, as_if_huge):
    rng = random.Random(4)
    choices = [0.0, 0.3, 1.25, 1.25, 1.25, 1.25, 9.0, 15.5, 16.0, 16.25, 100.5, 700.0]
    targets = {f"{i:03}": rng.choice(choices) for i in range(120)}
    sources_df = spark.createDataFrame(
        pa.table({"key": list(targets), "target": list(targets.values())})
    )
    granted = {row.key: row.granted for row in apportion(sources_df, 16).collect()}
    assert granted == reference_apportionment(targets, 16)
    ties_df = spark.createDataFrame(
        pa.table({"key": list("dcba"), "target": [4.5] * 4})
    )
    assert {row.key: row.granted for row in apportion(ties_df, 4).collect()} == {
        "a": 5,
        "b": 5,
        "c": 4,
        "d": 4,
    }


@pytest.mark.parametrize("words", [3, 40], ids=["full", "far from full"])
def test_many_small_sources_stay_within_one_block_of_target(spark, words):
    sizes_df = spark.range(2_001).selectExpr(
        "id AS doc_id", "string(id) AS source", f"if(id = 0, 30000, {words}) AS n"
    )
    weights_df = sizes_df.selectExpr(
        "source", f"if(doc_id = 0 AND {words} > 3, 20000, 1) AS weight"
    )
    rows = plan_mix(sizes_df, weights_df, col("n")).documents.collect()
    assert all(
        abs(row.taken - row.target) < 16 and row.taken <= 3 * row.size for row in rows
    )
    assert abs(sum(row.taken - row.size for row in rows)) <= 8
    assert words > 3 or {row.taken for row in rows} == {9, 18_000}


@pytest.mark.parametrize("blocks_per_shard", [50, 3])
def test_shard_quotas_match_highest_quotient_reference(spark, blocks_per_shard):
    lengths = {
        "B": [40] * 30,
        "a": [7, 9],
        "b": [35] * 4,
        "é": [0],
        "😀": [50, 60],
        None: [20, 20, 25],
    }
    doc_specs = [
        (source, length)
        for source, doc_lengths in lengths.items()
        for length in doc_lengths
    ]
    rows = [
        (doc_id, generate_text(doc_id, length) or None, None, source)
        for doc_id, (source, length) in enumerate(doc_specs)
    ]
    docs = corpus(spark, rows)
    settings = MixSettings(block_size=4, blocks_per_shard=blocks_per_shard)
    mix = plan_mix(docs, cyclic_weights(docs), settings=settings)
    documents = mix.documents.collect()
    targets = {row.row.source: row.target for row in documents}
    sizes = {source: sum(doc_lengths) for source, doc_lengths in lengths.items()}
    assert targets == pytest.approx(
        reference_capped_targets(sizes, dict(zip(lengths, [1, 2, 3] * 2)))
    )

    granted = reference_apportionment(
        {source: targets[source] for source in lengths}, 4
    )
    quotas = reference_shard_quotas(granted, 4, blocks_per_shard)
    assert {
        (row.source, row.shard): row.blocks for row in mix.quotas().collect()
    } == quotas
    for source in sizes:
        assert (
            sum(row.taken for row in documents if row.row.source == source)
            == granted[source]
        )
    assert_no_python_udfs(mix.documents)

    words_by_doc = Counter()
    words_by_shard = Counter()
    pieces = mix.pieces().collect()
    for piece in pieces:
        assert (
            0
            <= piece.first
            < piece.first + piece.length
            <= len(split_words(piece.row.text))
        )
        words_by_doc[piece.row.doc_id] += piece.length
        words_by_shard[piece.row.source, piece.shard] += piece.length
    assert words_by_doc == Counter({row.row.doc_id: row.taken for row in documents})
    assert {
        key: math.ceil(length / 4) for key, length in words_by_shard.items()
    } == quotas
    sharded_df = assign_stratified_shards(mix.texts(), settings).select(
        "row.doc_id", "shard"
    )
    assert Counter(sharded_df.collect()) == Counter(
        (piece.row.doc_id, piece.shard) for piece in pieces if piece.first == 0
    )
    assert_no_python_udfs(sharded_df)


def test_mixed_texts_match_allocation_and_preserve_schema(spark):
    rows = [
        (1, generate_text(1, 30_000), "en", "big"),
        (None, "no  id\there", None, "small"),
        (3, None, None, "small"),
    ]
    rows += [(2, generate_text(2, 5_000), "en", "small")] * 2 + [
        (4, "not wanted", None, "other"),
        (5, "", None, "big"),
    ]
    docs = corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    mix = plan_mix(
        docs,
        table(
            spark,
            [("big", 1.0), ("small", 1.0), ("other", None), ("absent", 5.0)],
            WEIGHT_SCHEMA,
        ),
    )
    mixed_df = mix.texts()
    assert mixed_df.dtypes == docs.dtypes
    word_counts = Counter()
    original_texts = {row[0]: row[1] for row in rows}
    for row in mixed_df.collect():
        assert (
            original_texts[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
            and row.taken == "taken"
        )
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == reference_apportionment(
        {"big": 20_002.5, "small": 20_002.5}, 16
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_allocates_nothing(spark, rows):
    docs = corpus(spark, rows)
    plan_df = plan_mix(docs, cyclic_weights(docs)).documents.select(
        "size", "source_size", "target", "taken"
    )
    assert [tuple(row) for row in plan_df.collect()] == [(0, 0, 0.0, 0)] * len(rows)


def test_query_meets_targets_and_is_deterministic(spark, small_data):
    rows = sorted(source_mix(spark, small_data).collect())
    documents = stored(small_data, "documents")
    assert {row.doc_id: row.size for row in rows} == {
        row["doc_id"]: len(split_words(row["text"])) for row in documents
    }
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert 0 <= row.taken <= 3 * row.size
    for source_rows in rows_by_source.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=MixSettings().block_size
        )
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 3}):
        assert sorted(source_mix(spark, small_data).collect()) == rows
