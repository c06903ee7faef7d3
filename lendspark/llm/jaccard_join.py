"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using prefix trees.

1. Shingle sets are sorted by a global token order. Sets with too many unique shingles are pruned, and
   identical sets are deduplicated to one representative.
2. Similar sets share a prefix token. A token's leader is the smallest set with that token in its short prefix.
   Each set is assigned to the *cell* of each of its tokens' leaders: a few cells, rather than one per token.
3. Each cell is joined using a prefix tree. Oversized cells are hash-partitioned into *tiles* in two rounds
   with different seeds, which connects a large cluster of near duplicates in time linear in its size.
4. Members of an oversized cell that are still disconnected are joined block against block. Pairs within the
   cell's largest component are skipped, so no edge is lost and no cluster is expanded into all its pairs.

Cells and tiles overlap, but each pair is compared only in the first one that contains both sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendspark.llm.components import connected_components
from lendspark.llm.ordered_sets import build_ordered_sets
from lendspark.llm.tables import ROW_COLUMN, filter_by_doc_ids, pack_row, unpack_rows
from lendspark.llm.text import text_or_empty
from lendspark.llm.tiles import LINKS_SCHEMA, join_tile
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import configured, materialize, spread

DEALS, KINDS = 2, 8
SEAT = "tile", "doc_id", "component", "early", "side", "dealt"
# Without this, the files of the two full-corpus shuffles stay on disk until the next JVM garbage collection.
DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration. Shingles have ``width`` words; the other sizes bound task memory and do not affect results.

    A tile holds at most about ``tile_tokens`` tokens or ``tile_sets`` sets. A batch holds ``batch_bytes`` of
    text and needs roughly 25 times that in memory. Each batch sends its shingle counts to at most ``fan_out``
    other batches, which forward them if there are more batches than that.
    """

    width: int = 5
    threshold: float = 0.8
    tile_tokens: int = 2**20
    tile_sets: int = 512
    batch_bytes: int = 8 * 2**20
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.width, self.tile_tokens, self.tile_sets, self.batch_bytes) < 1
            or not 0 < self.ratio <= 1
        ):
            raise ValueError(
                "widths and sizes must be positive, and the threshold above 0 and at most 1"
            )
        if self.fan_out < 2:
            raise ValueError("the fan-out must be at least 2")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that float rounding cannot exclude a similarity equal to it."""
        return Fraction(self.threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard similarity self-join of a corpus.

    Null texts and texts without words have an empty shingle set and match nothing; rows with a null doc_id
    match nothing either. Rows that share a doc_id are treated as duplicates of one document. The threshold is
    inclusive. Each text is shingled in full in a single task, which needs roughly 25 times its size in memory.
    Extra columns are ignored, and empty input produces empty results.
    """

    settings: JoinSettings
    sets: DataFrame
    twins: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> JaccardJoin:
        """Build the ordered shingle sets of ``docs`` (doc_id, text) and find the identical ones."""
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        with configured(docs.sparkSession, DROP_FINISHED_SHUFFLES):
            sets = build_ordered_sets(
                texts,
                settings.width,
                settings.ratio,
                settings.batch_bytes,
                settings.fan_out,
            )
            sets = materialize(sets)
        fingerprints = sets.where(col("fingerprint").isNotNull()).select(
            "doc_id", "fingerprint"
        )
        with_min_id = _with_group_aggregates(
            fingerprints, ["fingerprint"], F.min("doc_id").alias("copy_of")
        )
        return cls(
            settings,
            sets,
            materialize(
                with_min_id.where(col("copy_of") < col("doc_id")).drop("fingerprint")
            ),
        )

    def copies(self) -> DataFrame:
        """Return documents whose set duplicates an earlier one: doc_id, and the smallest such id as component_id."""
        return connected_components(self._copy_links())

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets, identified by their smallest ids: doc_id, other_id, similarity."""
        members = self._cell_members().withColumn("component", col("doc_id"))
        tiles = _build_cross_block_tiles(
            members.withColumns(
                {"settled": lit(False), "dealt": array().cast("array<long>")}
            )
        )
        return self._join_tiles(tiles, members, spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the smallest id in its connected component) per input row."""
        members = self._cell_members()
        members = members.withColumn(
            "dealt",
            array(*(_hash_to_block(col("tiles"), seed) for seed in range(DEALS))),
        )
        rounds = posexplode(
            F.slice("dealt", 1, when(col("tiles") > 1, DEALS).otherwise(1))
        )
        hashed_tiles = members.select("*", rounds.alias("deal", "number")).withColumns(
            {
                "component": col("doc_id"),
                "tile": struct("cell", "deal", "number"),
                "side": lit(0),
                "dealt": F.slice("dealt", 1, col("deal")),
            }
        )
        edges = self._join_tiles(hashed_tiles, members, spanning=True).drop(
            "similarity"
        )
        labels = connected_components(edges.union(self._copy_links()))

        tiles = materialize(
            _build_cross_block_tiles(
                _mark_largest_component(members.where(col("tiles") > 1), labels)
            )
        )
        if tiles.count():
            new_edges = materialize(
                self._join_tiles(tiles, members, spanning=True).drop("similarity")
            )
            labels = (
                connected_components(new_edges.union(labels))
                if new_edges.count()
                else labels
            )
        return self.sets.join(labels, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def _copy_links(self) -> DataFrame:
        batch_duplicates = self.sets.where(col("copy_of").isNotNull()).select(
            "doc_id", "copy_of"
        )
        return batch_duplicates.unionByName(self.twins).toDF("doc_id", "other_id")

    def _cell_members(self) -> DataFrame:
        """Return each cell's members with their ``load`` (the fraction of a tile they fill) and ``early`` flag.

        A member is ``early`` if one of the cell's tokens is in its short prefix. Members are ``acquainted`` if they
        are early in the same lower-numbered cell, and so are compared there first. Cells that contain only
        acquainted members are dropped.
        """
        load = size("tokens") / self.settings.tile_tokens + 1 / self.settings.tile_sets
        prefix = F.slice("tokens", 1, col("long_prefix")).alias("prefix")
        postings = materialize(
            self.sets.where(col("tokens").isNotNull())
            .select(
                "doc_id", least(load, lit(1.0)).alias("load"), "short_prefix", prefix
            )
            .join(self.twins, "doc_id", "left_anti")
        ).select(
            "doc_id",
            "load",
            "short_prefix",
            posexplode("prefix").alias("place", "token"),
        )
        postings = postings.select(
            "doc_id",
            "load",
            "token",
            (col("place") < col("short_prefix")).alias("early"),
        )
        leader = when(count("*") > 1, F.min(when(col("early"), col("doc_id")))).alias(
            "cell"
        )
        cell_postings = _with_group_aggregates(postings, ["token"], leader)
        members = cell_postings.groupBy("cell", "doc_id", "load").agg(
            bool_or("early").alias("early")
        )
        min_early_cell = F.min(when(col("early"), col("cell"))).over(
            Window.partitionBy("doc_id")
        )
        members = materialize(members.withColumn("home", least(min_early_cell, "cell")))
        has_new_pairs = (F.min("home") < F.max("home")) | (F.min("home") == col("cell"))
        num_tiles = when(has_new_pairs, ceil(F.sum("load"))).alias("tiles")
        with_counts = _with_group_aggregates(
            members, ["cell"], num_tiles, F.min("home").alias("first_home")
        )
        already_compared = (col("home") == col("first_home")) & (
            col("home") < col("cell")
        )
        return materialize(
            with_counts.withColumn("acquainted", already_compared).drop(
                "home", "first_home"
            )
        )

    def _join_tiles(
        self, tiles: DataFrame, members: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return the edges within each tile, excluding pairs handled by a lower-numbered cell of ``members``."""
        ratio = self.settings.ratio

        def find_edges(tile: pa.Table) -> pa.Table:
            return join_tile(tile, ratio, spanning)

        token_sets = self.sets.where(col("tokens").isNotNull()).select(
            "doc_id", "size", "tokens"
        )
        cells = members.groupBy("doc_id").agg(
            collect_list(struct("cell", "early")).alias("cells")
        )
        smaller_cells = F.filter(
            "cells", lambda entry: entry["cell"] < col("tile.cell")
        ).alias("smaller_cells")
        tile_rows = (
            tiles.join(cells, "doc_id")
            .join(token_sets, "doc_id")
            .select(*SEAT, "size", "tokens", smaller_cells)
        )
        return (
            spread(tile_rows, "tile")
            .groupBy("tile")
            .applyInArrow(find_edges, from_arrow_schema(LINKS_SCHEMA))
        )


def deduplicate_by_similarity(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of near duplicates, preserving all columns.

    If several rows share that id, ties are broken by text and then by the remaining columns, in ascending order.
    """
    clusters = materialize(JaccardJoin.of(docs, settings).components())
    deduplicated = filter_by_doc_ids(
        docs, clusters.where(col("component_id") < col("doc_id")), "left_anti"
    )
    duplicate_ids = materialize(
        clusters.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .where(col("rows") > 1)
    )
    if not duplicate_ids.count():
        return deduplicated
    first_row = min_by(
        ROW_COLUMN, struct(f"{ROW_COLUMN}.text", to_json(ROW_COLUMN))
    ).alias(ROW_COLUMN)
    one_per_id = (
        filter_by_doc_ids(deduplicated, duplicate_ids, "left_semi")
        .select("doc_id", pack_row())
        .groupBy("doc_id")
        .agg(first_row)
    )
    return filter_by_doc_ids(deduplicated, duplicate_ids, "left_anti").union(
        unpack_rows(one_per_id)
    )


def _with_group_aggregates(
    df: DataFrame, keys: list[str], *totals: Column
) -> DataFrame:
    """Add group aggregates to each row, dropping groups where any is null. Unlike a window, this splits hot keys."""
    aggregates = materialize(df.groupBy(*keys).agg(*totals).dropna())
    return GroupSizes.measure(df, keys).lookup(df, aggregates, "inner")


def _hash_to_block(blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("doc_id", "cell", lit(seed)), blocks)


def _mark_largest_component(members: DataFrame, found: DataFrame) -> DataFrame:
    """Add each member's current component, and flag it as ``settled`` if that is the largest in its cell."""
    labeled = members.join(found, "doc_id", "left").withColumn(
        "component", coalesce("component_id", "doc_id")
    )
    labeled = materialize(labeled)
    sizes = labeled.groupBy("cell", "component").count()
    largest = materialize(
        sizes.groupBy("cell").agg(
            F.max(struct("count", "component"))["component"].alias("main")
        )
    )
    with_largest = GroupSizes.measure(labeled, ["cell"]).lookup(
        labeled, largest, "inner"
    )
    return with_largest.withColumn("settled", col("component") == col("main"))


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of a cell's members once, unless both are acquainted, settled or not early.

    These three flags form the bitmask ``kind``. The members of each kind are hashed into blocks, and a tile is a
    pair of blocks, or a block paired with itself, whose bitmasks have no bit in common.
    """
    kind, own_block, other_block = map(col, ("kind", "own", "other"))
    flags = col("acquainted"), col("settled"), ~col("early")
    with_kind = materialize(
        members.withColumn(
            "kind", sum(flag.cast("int") * 2**bit for bit, flag in enumerate(flags))
        )
    )
    block_counts = array(
        *(ceil(F.sum(when(kind == mask, col("load")))) for mask in range(KINDS))
    )
    with_counts = _with_group_aggregates(
        with_kind, ["cell"], block_counts.alias("blocks")
    )
    kind_pairs = with_counts.select(
        "*", posexplode("blocks").alias("other_kind", "count")
    )
    kind_pairs = kind_pairs.where(kind.bitwiseAND(col("other_kind")) == 0)
    block_pairs = kind_pairs.withColumn(
        "number", explode(sequence(lit(0).cast("long"), col("count") - 1))
    ).withColumns(
        {
            "own": KINDS * _hash_to_block(col("blocks")[kind], DEALS) + kind,
            "other": KINDS * col("number") + col("other_kind"),
        }
    )
    tile = struct(
        "cell",
        least(own_block, other_block).alias("row"),
        greatest(own_block, other_block).alias("column"),
    )
    return block_pairs.withColumns(
        {"tile": tile, "side": signum(own_block - other_block).cast("int")}
    ).select(*SEAT)
