"""Candidate pair selection and verification for one tile of the Jaccard similarity join.

Two sets may co-occur in many cells, and in several tiles within a cell. To avoid duplicates, a pair is compared only in
the smallest shared cell where at least one set is ``early``, and in the first partitioning round that co-locates them.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendspark.llm.prefix_tree import join_sets

LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)
CELL_BATCH_SIZE = 1024


def join_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return a tile's similarity edges, larger id first. With ``spanning``, keep only enough to preserve connectivity."""
    token_lists = tile["tokens"].combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    token_sets = np.split(
        token_lists.flatten().to_numpy(), np.cumsum(token_lists.value_lengths())[:-1]
    )
    components = tile["component"].to_numpy() if spanning else None
    edges = list(
        join_sets(
            token_sets, sizes, build_candidate_pair_mask(tile), threshold, components
        )
    )
    left, right, overlaps = np.array(edges, np.int64).reshape(-1, 3).T
    endpoints = np.maximum(doc_ids[left], doc_ids[right]), np.minimum(
        doc_ids[left], doc_ids[right]
    )
    return pa.table(
        [*endpoints, overlaps / (sizes[left] + sizes[right] - overlaps)],
        schema=LINKS_SCHEMA,
    )


def build_candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Mark, in one direction only, each row pair that is not known to be connected and first co-occurs in this tile.

    Each row has its ``component``, its ``early`` flag for this cell, its ``side`` (-1 or 1 when two blocks are
    cross-joined, otherwise 0), its tiles from previous rounds (``dealt``), and its ``smaller_cells`` (cell, early).
    """
    component, is_early, side = (
        tile[name].to_numpy() for name in ("component", "early", "side")
    )
    order = side if side.any() else np.arange(len(tile))
    pair_mask = (
        (order[:, None] < order)
        & (is_early[:, None] | is_early)
        & (component[:, None] != component)
    )
    for previous_tiles in (
        pc.list_flatten(tile["dealt"]).to_numpy().reshape(len(tile), -1).T
    ):
        pair_mask &= previous_tiles[:, None] != previous_tiles

    cell_lists = tile["smaller_cells"].combine_chunks()
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    cell_entries = cell_lists.flatten()
    cells, cell_indices = np.unique(cell_entries.field("cell"), return_inverse=True)
    was_early = cell_entries.field("early").to_numpy(zero_copy_only=False)
    for start in range(0, len(cells), CELL_BATCH_SIZE):
        in_batch = (start <= cell_indices) & (cell_indices < start + CELL_BATCH_SIZE)
        membership, early_membership = np.zeros(
            (2, len(tile), min(CELL_BATCH_SIZE, len(cells) - start)), np.float32
        )
        membership[row_indices[in_batch], cell_indices[in_batch] - start] = 1
        early_membership[
            row_indices[in_batch & was_early],
            cell_indices[in_batch & was_early] - start,
        ] = 1
        cooccurrences = early_membership @ membership.T
        pair_mask &= cooccurrences + cooccurrences.T == 0
    return pair_mask
