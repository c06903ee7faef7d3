"""Helpers for tasks that process Arrow batches of text."""

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 * 2**20
_WORKER_CACHE: dict[Hashable, Any] = {}


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``limit`` bytes of text, plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // limit, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise a worker retains its largest hash table's memory forever."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_worker_cached(factory: Callable[[Any], Any], arg: Hashable) -> Any:
    """Return ``factory(arg)``, cached so later tasks reuse its memoized state. Each worker caches one object."""
    if (factory, arg) not in _WORKER_CACHE:
        _WORKER_CACHE.clear()
        gc.collect()
        release_memory()
        _WORKER_CACHE[factory, arg] = factory(arg)
    return _WORKER_CACHE[factory, arg]
