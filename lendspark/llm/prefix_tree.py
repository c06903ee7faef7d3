"""Jaccard similarity join over the sets of a single task, using a prefix tree.

Tokens are sorted in one global order, so similar sets have common prefixes and share a path. All probes traverse
the tree together, each tracking its overlap with the current path, which is computed once for the whole subtree.
For a threshold ``p / q``, two sets match if ``(p + q) * overlap >= p * (size_a + size_b)``. A probe is pruned from
a subtree as soon as its own remaining tokens, or those of the subtree's best-case set, are too few to reach that.

Probes are stored as bitmaps over the task's tokens, so one vectorized step counts 64 tokens for all probes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lendspark.llm.batches import lengths_to_offsets

# Long edges are processed in chunks of about this many cells (tokens x probes), with pruning between chunks.
STEP_CELLS = 2**18


class Node(NamedTuple):
    """The indexed sets in the range ``[first, end)``, which share their first ``depth`` tokens."""

    first: int
    end: int
    depth: int


class PrefixTree:
    """A path-compressed trie, stored as sorted sets plus the longest common prefix length of each adjacent pair."""

    def __init__(self, sets_by_id: dict[int, np.ndarray]) -> None:
        self.members = np.array(
            sorted(
                sets_by_id,
                key=lambda set_id: sets_by_id[set_id].astype(">u4").tobytes(),
            )
        )
        self._paths = [sets_by_id[set_id] for set_id in self.members]
        self._shared = [_common_prefix_length(*pair) for pair in pairwise(self._paths)]

    def root(self) -> Node:
        """Return the root node, which spans all sets."""
        return Node(0, len(self._paths), 0)

    def edge(self, node: Node) -> np.ndarray:
        """Return the tokens past the node's depth that all its sets share. Empty where the tree branches or ends."""
        path = self._paths[node.first]
        return path[
            node.depth : min(self._shared[node.first : node.end - 1], default=len(path))
        ]

    def children(self, node: Node) -> list[Node]:
        """Return the children of a branching node. A set that ends at the node becomes its own child."""
        split_points = (
            i + 1
            for i in range(node.first, node.end - 1)
            if self._shared[i] == node.depth
        )
        return [
            Node(start, end, node.depth)
            for start, end in pairwise([node.first, *split_points, node.end])
        ]


class Bitmaps:
    """Sets of small integers stored as bitmaps, with one row per 64-bit word and one column per set."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        tokens = np.concatenate(sets)
        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )
        self._bits = np.zeros((tokens.max() // 64 + 1, len(sets)), np.uint64)
        np.add.at(
            self._bits.ravel(),
            (tokens >> 6) * len(sets) + set_ids,
            _token_bitmask(tokens),
        )
        self._from_word = np.cumsum(
            np.bitwise_count(self._bits)[::-1], axis=0, dtype=np.int32
        )[::-1]

    def advance(
        self, probes: np.ndarray, sorted_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap with ``sorted_tokens`` (ascending), and how many of its tokens come after them."""
        word_indices = sorted_tokens >> 6
        word_starts = np.flatnonzero(
            np.append(True, word_indices[1:] != word_indices[:-1])
        )
        probe_bits = self._bits[word_indices[word_starts, None], probes]
        overlaps = np.bitwise_count(
            probe_bits
            & np.add.reduceat(_token_bitmask(sorted_tokens), word_starts)[:, None]
        ).sum(axis=0, dtype=np.int64)
        consumed = np.bitwise_count(
            probe_bits[-1] << np.uint64(63 - sorted_tokens[-1] % 64)
        )
        return overlaps, self._from_word[word_indices[-1], probes] - consumed


def join_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: Fraction,
    components: np.ndarray | None,
) -> Iterator[tuple[int, int, int]]:
    """Yield (indexed set id, probe id, overlap) for each matching pair selected by ``candidate_mask[indexed, probe]``.

    ``sizes`` holds the full set sizes, while ``sets`` lists only the sorted tokens that another set may share. If
    ``components`` labels the sets known to be connected, only enough pairs are yielded to preserve connectivity.
    """
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator
    sets = _reindex_tokens(
        sets, candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
    )
    weighted_sizes = size_weight * sizes
    slack = (
        overlap_weight * np.array([len(token_set) for token_set in sets])
        - weighted_sizes
    )
    candidate_mask = (
        candidate_mask
        & (slack[:, None] >= weighted_sizes)
        & (slack >= weighted_sizes[:, None])
    )
    if not candidate_mask.any():
        return
    tree = PrefixTree(
        {set_id: sets[set_id] for set_id in np.flatnonzero(candidate_mask.any(axis=1))}
    )
    bitmaps = Bitmaps(sets)
    components = None if components is None else components.copy()
    stack = [(tree.root(), np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while stack:
        node, probes, overlaps = stack.pop()
        subtree_ids = tree.members[node.first : node.end]
        is_active = candidate_mask[subtree_ids].any(axis=0)[probes]
        if (
            components is not None
            and (components[subtree_ids] == components[subtree_ids[0]]).all()
        ):
            is_active &= components[probes] != components[subtree_ids[0]]
        probes, overlaps, edge, depth = (
            probes[is_active],
            overlaps[is_active],
            tree.edge(node),
            node.depth,
        )
        while len(edge) and len(probes):
            chunk_size = STEP_CELLS // len(probes) + 1
            chunk, edge = edge[:chunk_size], edge[chunk_size:]
            chunk_overlaps, remaining = bitmaps.advance(probes, chunk)
            overlaps, depth = overlaps + chunk_overlaps, depth + len(chunk)
            probe_bound = (
                overlap_weight * (overlaps + remaining)
                - weighted_sizes[subtree_ids].min()
            )
            subtree_bound = slack[subtree_ids].max() - overlap_weight * (
                depth - overlaps
            )
            is_active = np.minimum(probe_bound, subtree_bound) >= weighted_sizes[probes]
            probes, overlaps = probes[is_active], overlaps[is_active]
        if len(probes) and len(subtree_ids) > 1:
            stack.extend(
                (child, probes, overlaps)
                for child in tree.children(node._replace(depth=depth))
            )
        elif len(probes):
            matches = np.flatnonzero(
                overlap_weight * overlaps
                >= weighted_sizes[probes] + weighted_sizes[subtree_ids[0]]
            )
            if components is not None:
                matched_components, first_indices = np.unique(
                    components[probes[matches]], return_index=True
                )
                components[np.isin(components, matched_components)], matches = (
                    components[subtree_ids[0]],
                    matches[first_indices],
                )
            yield from (
                (subtree_ids[0], probe, overlap)
                for probe, overlap in zip(probes[matches], overlaps[matches])
            )


def _reindex_tokens(
    sets: Sequence[np.ndarray], is_needed: np.ndarray
) -> list[np.ndarray]:
    """Map tokens to dense ids from 0, preserving order. Tokens found in only one set add no overlap and are dropped."""
    sets = [
        token_set if needed else token_set[:0]
        for token_set, needed in zip(sets, is_needed)
    ]
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[inverse]
    token_ids = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    offsets = lengths_to_offsets(is_shared)[
        lengths_to_offsets([len(token_set) for token_set in sets])
    ]
    return [token_ids[start:end] for start, end in pairwise(offsets.tolist())]


def _common_prefix_length(tokens: np.ndarray, other: np.ndarray) -> int:
    length = min(len(tokens), len(other))
    return int(np.append(tokens[:length] != other[:length], True).argmax())


def _token_bitmask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)
