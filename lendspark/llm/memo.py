"""Memoization of per-word functions with a size-bounded cache."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendspark.llm.batches import utf8_bytes
from lendspark.llm.shingles import hash_spans

MAX_CACHE_BYTES = 8 * 2**20
# Splitting text into words takes roughly 20 times its size in memory, so split at most this much at a time.
WORD_SLICE_BYTES = 2 * 2**20
COMPUTE_BATCH_SIZE = 5_000
CACHE_MISS = -1


class MemoizedFunction:
    """A function of short strings that is computed once per distinct string, with vectorized cache lookups.

    The cache holds the first strings seen, up to ``limit`` bytes; in natural text these include the frequent ones.
    Each key has two candidate slots in a hash table, and hits are verified by comparing the strings.
    Keys that exceed the capacity or find no free slot are recomputed in each batch, so results are unaffected.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], limit: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute, self._room = compute, limit
        self._keys = pa.array([], pa.string())
        self._values = compute([])
        self._table = np.full(limit // 3 + 1, CACHE_MISS, np.int32)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        data, offsets = utf8_bytes(distinct)
        slots = hash_spans(data, offsets[:-1], offsets[1:]).view(np.uint32).reshape(
            -1, 2
        ) % len(self._table)
        indices = self._find(distinct, slots)
        hits = np.flatnonzero(indices != CACHE_MISS)
        misses = np.flatnonzero(indices == CACHE_MISS)
        new_keys = distinct.take(misses)
        chunks = (
            new_keys[start : start + COMPUTE_BATCH_SIZE].to_pylist()
            for start in range(0, len(new_keys), COMPUTE_BATCH_SIZE)
        )
        values = pa.concat_arrays(
            [self._values.take(indices[hits]), *map(self._compute, chunks)]
        )
        self._remember(new_keys, values[len(hits) :], slots[misses])
        indices[np.concatenate([hits, misses])] = np.arange(len(indices))
        return values.take(indices[encoded.indices.to_numpy()])

    def _find(self, strings: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each string's index in the cache, or ``CACHE_MISS`` if it is not cached."""
        indices = np.full(len(strings), CACHE_MISS, np.int32)
        for entries in self._table[slots.T]:
            rows = np.flatnonzero((indices == CACHE_MISS) & (entries != CACHE_MISS))
            hits = rows[
                pc.equal(self._keys.take(entries[rows]), strings.take(rows)).to_numpy(
                    zero_copy_only=False
                )
            ]
            indices[hits] = entries[hits]
        return indices

    def _remember(self, keys: pa.Array, values: pa.Array, slots: np.ndarray) -> None:
        offsets = utf8_bytes(keys)[1]
        if not (count := offsets.searchsorted(self._room, side="right") - 1):
            return
        indices = len(self._keys) + np.arange(count)
        is_pending = np.ones(count, bool)
        for candidate_slots in slots[:count].T:
            can_insert = is_pending & (self._table[candidate_slots] == CACHE_MISS)
            self._table[candidate_slots[can_insert]] = indices[can_insert]
            is_pending &= self._table[candidate_slots] != indices
        self._keys = pa.concat_arrays([self._keys, keys[:count]])
        self._values = pa.concat_arrays([self._values, values[:count]])
        self._room = self._room - offsets[count] if count == len(keys) else 0
