"""Word n-gram (shingle) sets for a batch of texts, represented as sorted arrays of hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendspark.llm.batches import utf8_bytes

# Hashes leave the top bits of a signed 64-bit integer free for use in a sort key.
HASH_BITS = 58
# Words up to this many bytes use vectorized hashing, eight bytes at a time; longer ones are hashed individually.
SHORT_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def compute_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's word n-grams, ignoring ASCII case.

    A text with fewer than ``ngram_size`` words yields a single shingle of all its words, or none if it has no words.
    """
    word_hashes, word_offsets = _hash_words(*utf8_bytes(pc.ascii_lower(texts)))
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    shingle_sets = []
    for start, end in pairwise(word_offsets.tolist()):
        if end - start >= ngram_size:
            shingle_sets.append(
                distinct(np.sort(ngram_hashes[start : end - ngram_size + 1]))
            )
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a non-negative hash of each sliding window of ``ngram_size`` unsigned integers."""
    hashes = np.zeros(max(len(values) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN
        hashes += values[offset : offset + len(hashes)]
    return (_mix_bits(hashes) >> 64 - HASH_BITS).view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an unsigned hash of each byte range ``data[start:end]``."""
    lengths = (ends - starts).astype(np.uint64)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes, pending = lengths * GOLDEN, np.arange(len(starts))
    for offset in range(0, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ windows[starts[pending] + offset] << (8 - np.minimum(remaining, 8)) * 8
        )
        pending = pending[remaining > 8]
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending),
        np.uint64,
    )
    return hashes


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the offsets that delimit each text's hashes."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return hash_spans(data, starts, ends), starts.searchsorted(offsets)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    values ^= values >> 30
    values *= FIRST_MIXER
    values ^= values >> 27
    values *= SECOND_MIXER
    values ^= values >> 31
    return values
