"""Compression dictionaries of multi-word segments, for toxicity that cannot be detected from single words.

Toxic segments are found by seed-and-extend: an n-gram associated with toxic texts is extended in both directions
while most of its occurrences agree on the adjacent word. The non-toxic dictionary holds the parts of those segments
that appear in non-toxic texts, plus those texts' most common words. Toxic text is mostly benign, so the toxic
dictionary includes the same content and chance matches cancel out. A window that only shares words with a segment
therefore compresses about equally well with both. The toxic dictionary's advantage grows with how much of the
segment the window contains in order, even if a word is substituted.
"""

import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendspark.llm.batches import lengths_to_offsets, utf8_bytes
from lendspark.llm.dictionaries import (
    COVER,
    FILLER,
    MIN_EVIDENCE,
    CompressionDictionaries,
    log_likelihood_ratio,
    pack_segments,
)
from lendspark.llm.shingles import hash_ngrams

SEED_WORDS = (2, 3, 4)
SEGMENT_WORDS = 12
# Fraction of a segment's occurrences that must share an adjacent word for the segment to be extended.
MIN_AGREEMENT = 2 / 3
# An n-gram counts as non-toxic if it occurs about once per this many words of non-toxic text, or more often.
ORDINARY_EVERY = 500
COMMON_WORDS = 6_000
# At 64 or more literal bytes, zstandard entropy-codes them, which affects the compressed size as much as a match does.
WINDOW_BYTES, STRIDE_BYTES = 62, 31
SEPARATOR = " | "


class _TokenizedSample(NamedTuple):
    """A flattened sample with one entry per word: its vocabulary id, its text's index, and that text's toxicity label."""

    numbers: np.ndarray
    texts: np.ndarray
    is_toxic: np.ndarray


def train_phrase_dictionaries(
    words: pa.ListArray,
    is_toxic: np.ndarray,
    known_words: Collection[str],
    max_bytes: int,
) -> CompressionDictionaries:
    """Train dictionaries of at most ``max_bytes`` on the toxicity that the toxic ``known_words`` do not explain."""
    encoded = words.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(words).to_numpy().astype(np.int32)
    sample = _TokenizedSample(
        encoded.indices.to_numpy().astype(np.uint32), text_ids, is_toxic[text_ids]
    )
    is_known = pc.is_in(
        encoded.dictionary, pa.array(known_words, encoded.dictionary.type)
    ).to_numpy(zero_copy_only=False)
    toxic_segments = list(_select_toxic_segments(sample, is_known[sample.numbers]))
    segments_by_class = toxic_segments, _select_non_toxic_segments(
        toxic_segments, sample.numbers[~sample.is_toxic]
    )
    phrases_by_class = (
        [
            " ".join(encoded.dictionary[word_id].as_py() for word_id in segment)
            for segment in segments
        ]
        for segments in segments_by_class
    )
    toxic_bytes, non_toxic_bytes = (
        pack_segments(phrases, max_bytes // 2, SEPARATOR)
        for phrases in phrases_by_class
    )
    return CompressionDictionaries(
        toxic_bytes.removesuffix(SEPARATOR.encode()) + non_toxic_bytes, non_toxic_bytes
    )


def build_phrase_windows(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows with 50% overlap covering each text, as rows of bytes, and each text's row offsets."""
    data, byte_offsets = utf8_bytes(
        pc.binary_join(words, pa.scalar(" ", words.type.value_type))
    )
    window_offsets = lengths_to_offsets(-(-np.diff(byte_offsets) // STRIDE_BYTES))
    # Pad each text with one extra stride of spaces so that no window crosses into the next text.
    padded = np.full(
        (window_offsets[-1] + len(words) + 2) * STRIDE_BYTES, ord(" "), np.uint8
    )
    for dest, start, end in zip(
        (window_offsets + np.arange(len(window_offsets))) * STRIDE_BYTES + 1,
        byte_offsets,
        byte_offsets[1:],
    ):
        padded[dest : dest + end - start] = data[start:end]
    stride_indices = np.arange(window_offsets[-1]) + np.repeat(
        np.arange(len(words)), np.diff(window_offsets)
    )
    windows = np.zeros((window_offsets[-1], WINDOW_BYTES + len(FILLER)), np.uint8)
    windows[:, :WINDOW_BYTES] = np.lib.stride_tricks.sliding_window_view(
        padded, WINDOW_BYTES
    )[stride_indices * STRIDE_BYTES]
    return windows, window_offsets


def _select_toxic_segments(
    sample: _TokenizedSample, is_covered: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield segments by descending seed score. A seed must stay significant on the texts and positions not yet covered."""
    toxic_fraction = (sample.is_toxic.sum() + 1) / (len(sample.numbers) + 2)
    covered_text_ids = np.unique(
        np.stack([sample.texts[is_covered], sample.numbers[is_covered]]), axis=1
    )[0]
    coverage = np.bincount(covered_text_ids, minlength=sample.texts.max(initial=0) + 1)
    seeds = [
        seed
        for ngram_size in SEED_WORDS
        for seed in _find_seed_ngrams(sample, ngram_size, toxic_fraction)
    ]
    for _, min_score, non_toxic_count, positions in sorted(
        seeds, key=lambda seed: -seed[0]
    ):
        positions = positions[
            ~is_covered[positions].any(axis=1)
            & (coverage[sample.texts[positions[:, 0]]] < COVER)
        ]
        if (
            log_likelihood_ratio(
                len(np.unique(sample.texts[positions[:, 0]])),
                non_toxic_count,
                toxic_fraction,
            )
            >= min_score
        ):
            positions = _extend_seed(sample, positions, is_covered)
            is_covered[positions] = True
            coverage[sample.texts[positions[:, 0]]] += 1
            yield tuple(sample.numbers[positions[0]].tolist())


def _find_seed_ngrams(
    sample: _TokenizedSample, ngram_size: int, toxic_fraction: float
) -> Iterator[tuple[float, float, int, np.ndarray]]:
    """Yield (score, minimum score, non-toxic count, positions in toxic texts) for each n-gram associated with toxicity.

    The minimum score grows with the number of n-grams tested, to correct for multiple comparisons.
    """
    hashes = hash_ngrams(sample.numbers, ngram_size)
    is_toxic = sample.is_toxic[: len(hashes)]
    positions = np.flatnonzero(
        is_toxic & (sample.texts[: len(hashes)] == sample.texts[ngram_size - 1 :])
    )
    positions = positions[np.argsort(hashes[positions])]
    non_toxic_hashes = np.sort(hashes[~is_toxic])
    offsets = np.flatnonzero(np.diff(hashes[positions], prepend=-1, append=-1))
    min_score = max(MIN_EVIDENCE, math.log1p(np.count_nonzero(np.diff(offsets) > 1)))
    candidates = np.flatnonzero(
        np.diff(offsets) * -math.log(toxic_fraction) >= min_score
    )
    starts = offsets[candidates]
    ends = offsets[candidates + 1]
    for start, end, non_toxic_count in np.column_stack(
        [starts, ends, _count_occurrences(non_toxic_hashes, hashes[positions[starts]])]
    ).tolist():
        if (
            score := log_likelihood_ratio(end - start, non_toxic_count, toxic_fraction)
        ) >= min_score:
            yield score, min_score, non_toxic_count, positions[
                start:end, None
            ] + np.arange(ngram_size)


def _extend_seed(
    sample: _TokenizedSample, positions: np.ndarray, is_covered: np.ndarray
) -> np.ndarray:
    for direction in (1, -1):
        while positions.shape[1] < SEGMENT_WORDS:
            boundary = positions.max(axis=1) if direction > 0 else positions.min(axis=1)
            adjacent = np.clip(boundary + direction, 0, len(is_covered) - 1)
            can_extend = (
                (adjacent != boundary)
                & ~is_covered[adjacent]
                & (sample.texts[adjacent] == sample.texts[boundary])
            )
            # If a majority of occurrences share a word id, it is also their median.
            matches_majority = can_extend & (
                sample.numbers[adjacent]
                == np.sort(sample.numbers[adjacent])[len(adjacent) // 2]
            )
            if matches_majority.mean() < MIN_AGREEMENT:
                break
            positions = np.sort(
                np.column_stack([positions, adjacent])[matches_majority], axis=1
            )
    return positions


def _select_non_toxic_segments(
    toxic_segments: list[tuple[int, ...]], non_toxic_word_ids: np.ndarray
) -> list[tuple[int, ...]]:
    """Return the segments' words found in non-toxic texts, their n-grams frequent there, and the most common non-toxic words."""
    ngrams = []
    for ngram_size in (1, 2, 3) if toxic_segments else ():
        non_toxic_hashes, min_count = (
            np.sort(hash_ngrams(non_toxic_word_ids, ngram_size)),
            1 + (ngram_size > 1) * len(non_toxic_word_ids) / ORDINARY_EVERY,
        )
        for segment in toxic_segments:
            counts = _count_occurrences(
                non_toxic_hashes, hash_ngrams(np.array(segment, np.uint32), ngram_size)
            )
            ngrams += [
                segment[start : start + ngram_size]
                for start in np.flatnonzero(counts >= min_count)
            ]
    word_ids, counts = np.unique(non_toxic_word_ids, return_counts=True)
    return list(
        dict.fromkeys(
            [
                *ngrams,
                *zip(
                    word_ids[np.argsort(-counts, kind="stable")[:COMMON_WORDS]].tolist()
                ),
            ]
        )
    )


def _count_occurrences(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sorted_array.searchsorted(values, side="right") - sorted_array.searchsorted(
        values
    )
