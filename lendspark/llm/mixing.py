"""Mix data sources to target weights using Sainte-Laguë apportionment.

1. The budget is split into per-source targets by weight, each capped at ``max_epochs`` times the source's size.
2. Fixed-size blocks are allocated to sources by highest quotient, which also gives every shard integer quotas.
3. Each source's documents are concatenated in a seeded order, once per epoch, and split into blocks.
   Shards fill their quotas from the start of that stream. The seed therefore selects the blocks, no document
   is repeated until all have been used, and at most one document per source is truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from lendspark.functions.numeric import finite_or_null
from lendspark.functions.rolling import so_far
from lendspark.functions.running import running_sum
from lendspark.llm.apportionment import ShardAllocator, apportion
from lendspark.llm.tables import ROW_COLUMN, pack_row, unpack_rows, replace_row_text
from lendspark.llm.text import WORD_PATTERN, count_matches, first_words, text_or_empty
from lendspark.operators.series import Series, descending_key, number_rows
from lendspark.workspace import materialize, get_shuffle_partitions

BUCKET_KEYS = ["key", "stretch"]


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration.

    ``budget_share`` is the size of the mix as a fraction of the corpus. ``block_size`` is in the same unit as
    the document sizes.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    block_size: int = 16
    blocks_per_shard: int = 2**20
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_size, self.blocks_per_shard) < 1
            or not self.budget_share >= 0
        ):
            raise ValueError(
                "epochs, block size and shard size must be positive, and the budget not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` has key, source_size, target and granted (the allocated size). ``documents`` has each input row as
    the struct ``row``, with its source's totals, its size, start (its offset in the source's stream) and taken
    (the amount sampled from it).
    """

    shards: ShardAllocator
    sources: DataFrame
    documents: DataFrame

    def quotas(self) -> DataFrame:
        """Return the non-empty block quotas per source and shard: source, target, shard, first_block, blocks."""
        shards, shard = self.shards, col("shard")
        allocated = self.sources.filter(col("granted") > 0)
        return allocated.withColumn(
            "shard", explode(shards.holding(lit(0), shards.blocks() - 1))
        ).select(
            when(col("key").startswith("0"), substr("key", lit(2))).alias("source"),
            "target",
            shard,
            shards.first_block(shard).alias("first_block"),
            (shards.first_block(shard + 1) - shards.first_block(shard)).alias("blocks"),
        )

    def pieces(self) -> DataFrame:
        """Return the document segments in each shard: ``row``, shard, epoch, start offset ``first`` and ``length``."""
        shards, shard = self.shards, col("shard")
        doc_start = col("epoch") * col("source_size") + col("start")
        doc_end = doc_start + least("size", "left")
        segment_start = greatest(
            doc_start, shards.first_block(shard) * shards.block_size
        )
        segment_end = least(doc_end, shards.first_block(shard + 1) * shards.block_size)
        overlapping_shards = shards.holding(
            shards.block_at(doc_start), shards.block_at(doc_end - 1)
        )
        segments = self._copies().withColumn("shard", explode(overlapping_shards))
        return segments.select(
            ROW_COLUMN,
            shard,
            "epoch",
            (segment_start - doc_start).alias("first"),
            (segment_end - segment_start).alias("length"),
        )

    def texts(self) -> DataFrame:
        """Return each input row once per sampled epoch, truncating partial copies. Sizes must be in words."""
        copies, remaining = self._copies(), col("left")
        truncated = replace_row_text(
            copies, first_words(col(ROW_COLUMN)["text"], remaining)
        )
        return unpack_rows(
            copies.select(
                when(remaining < col("size"), truncated)
                .otherwise(col(ROW_COLUMN))
                .alias(ROW_COLUMN)
            )
        )

    def _copies(self) -> DataFrame:
        """Explode to one row per document and epoch, with the amount remaining to sample as ``left``."""
        epochs = posexplode(sequence("taken", lit(1), -col("size"))).alias(
            "epoch", "left"
        )
        return self.documents.filter(col("taken") > 0).select("*", epochs)


def word_count() -> Column:
    """Return the number of words in a document, or 0 for a null text."""
    return count_matches(text_or_empty(), WORD_PATTERN)


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign the repeating weights 1, 2, ... ``cycle`` to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = number_rows(sources, [], [_source_key()], "rank")
    return ranked.select("source", ((col("rank") - 1) % cycle + 1).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan the mix of ``docs`` (doc_id, source, and text unless ``size`` is given) to ``weights`` (source, weight).

    Each source, and the mix as a whole, is within one block of its target. Null is treated as a regular source.
    Sources without a positive weight and null or empty texts contribute nothing, and texts of any length are
    counted in full. Duplicate rows count as separate documents, and ties between quotients go to the source
    that sorts first. Extra columns are passed through, and empty input produces an empty mix.
    """
    keyed_docs = _with_sampling_key(
        docs, word_count() if size is None else size, settings
    ).withColumn("epoch", lit(0))
    buckets = materialize(_compute_bucket_offsets(keyed_docs))
    sources = materialize(
        apportion(
            _compute_source_targets(buckets, weights, settings), settings.block_size
        )
    )
    with_offsets = keyed_docs.join(
        buckets.join(sources, "key"), BUCKET_KEYS
    ).withColumn("start", _start())
    documents = with_offsets.select(
        ROW_COLUMN,
        "size",
        "source_size",
        "target",
        "granted",
        "start",
        _sampled_size().alias("taken"),
    )
    return MixPlan(
        ShardAllocator.of(sources, settings.block_size, settings.blocks_per_shard),
        sources,
        documents,
    )


def assign_stratified_shards(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Assign ``docs`` (doc_id, source, text) to shards that each preserve the overall source proportions.

    Applied to the ``texts`` of a mix, this reproduces that mix's shards, except that documents are not split: each
    goes to the shard of its first block. Returns ``row``, shard, and a ``position`` sort key that interleaves the
    sources evenly. Rows that share a doc_id are placed one epoch apart, and a text without words goes to the same
    shard as the next document.
    """
    doc_window = Window.partitionBy(*BUCKET_KEYS, col(ROW_COLUMN)["doc_id"]).orderBy(
        desc("size"), "tie"
    )
    epoch = least(row_number().over(doc_window), lit(settings.max_epochs)) - 1
    keyed_docs = _with_sampling_key(docs, word_count(), settings)
    buckets = materialize(
        _compute_bucket_offsets(
            keyed_docs.withColumn(
                ROW_COLUMN, struct(f"{ROW_COLUMN}.doc_id")
            ).withColumn("epoch", epoch)
        )
    )
    sources = buckets.groupBy("key").agg(
        greatest(F.sum("stretch_size"), lit(1)).alias("granted")
    )
    shards = ShardAllocator.of(sources, settings.block_size, settings.blocks_per_shard)
    with_offsets = (
        keyed_docs.join(buckets.join(sources, "key"), BUCKET_KEYS)
        .withColumn("epoch", epoch)
        .withColumn("start", _start())
    )
    shard = shards.shard_of(shards.block_at(least("start", col("granted") - 1)))
    return with_offsets.select(
        ROW_COLUMN,
        shard.alias("shard"),
        (col("start") / col("granted")).alias("position"),
    )


def _with_sampling_key(
    docs: DataFrame, size: Column, settings: MixSettings
) -> DataFrame:
    """Add a seeded hash (``draw``), whose leading bits split a source of any size into buckets (``stretch``)."""
    sampling_key = xxhash64(lit(settings.seed), "doc_id")
    return docs.select(
        pack_row(),
        _source_key().alias("key"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        sampling_key.alias("draw"),
        shiftright(
            sampling_key, 60 - get_shuffle_partitions(docs.sparkSession).bit_length()
        ).alias("stretch"),
        xxhash64("text" if "text" in docs.columns else lit(0)).alias("tie"),
    )


def _compute_bucket_offsets(keyed_docs: DataFrame) -> DataFrame:
    """Compute each bucket's size and ``offsets``, a map from epoch to its start in the source's stream."""
    sizes = keyed_docs.groupBy(*BUCKET_KEYS, "epoch").agg(F.sum("size").alias("size"))
    offset = F.sum("size").over(
        so_far(Window.partitionBy("key").orderBy("epoch", "stretch"))
    ) - col("size")
    offsets = map_from_entries(collect_list(struct("epoch", "offset"))).alias("offsets")
    return (
        sizes.withColumn("offset", offset)
        .groupBy(*BUCKET_KEYS)
        .agg(F.sum("size").alias("stretch_size"), offsets)
    )


def _start() -> Column:
    bucket_window = Window.partitionBy(*BUCKET_KEYS, "epoch").orderBy(
        "draw", col(ROW_COLUMN)["doc_id"], "size", "tie"
    )
    return (
        col("offsets")[col("epoch")]
        + F.sum("size").over(so_far(bucket_window))
        - col("size")
    )


def _source_key(source_col: str = "source") -> Column:
    """Return a non-null key that preserves the sort order of the sources, nulls last."""
    return coalesce(concat(lit("0"), col(source_col)), lit("1"))


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split the budget by weight, subject to each source's capacity (water-filling).

    Sources saturate in order of capacity per unit weight. Assuming that all sources before a given one are
    saturated gives a lower bound on the allocation per unit weight, and the largest bound is the true value.
    """
    weight = col("weight")
    capacity = col("source_size") * settings.max_epochs
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max(finite_or_null("weight")).cast("double").alias("weight")
    )
    sources = (
        buckets.groupBy("key")
        .agg(F.sum("stretch_size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest(weight, lit(0.0)))
    )
    sorted_sources = Series.of(
        sources,
        [],
        [descending_key(coalesce(try_divide(capacity, weight), lit(0.0))), "key"],
    )
    usable_capacity = when(weight > 0, capacity).otherwise(0)
    corpus_size, total_capacity = sorted_sources.rows.agg(
        F.sum("source_size"), F.sum(usable_capacity)
    ).first()
    excess_budget = settings.budget_share * (corpus_size or 0) - (total_capacity or 0)
    running_totals = sorted_sources.running(
        open_ceiling=running_sum(usable_capacity), open_weight=running_sum(weight)
    ).rows
    size_per_weight = (
        running_totals.agg(
            F.max(try_divide(excess_budget + col("open_ceiling"), "open_weight"))
        ).first()[0]
        or 0.0
    )
    return sorted_sources.rows.select(
        "key",
        "source_size",
        least(capacity.cast("double"), weight * size_per_weight).alias("target"),
    )


def _sampled_size() -> Column:
    """Return the amount sampled from a document: its size per full epoch, plus its overlap with the partial epoch."""
    epoch_size = greatest("source_size", lit(1))
    size = col("size")
    full_epochs = call_function("div", col("granted"), epoch_size)
    remainder = col("granted") % epoch_size
    return full_epochs * size + least(size, greatest(remainder - col("start"), lit(0)))
