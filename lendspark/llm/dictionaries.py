"""Train zstandard dictionaries on toxic and ordinary text, and score windows by which one compresses them better.

Toxic text consists almost entirely of ordinary words, so a dictionary of its most frequent segments, as built by
zstandard's own trainer, barely differs from the ordinary one. This trainer also covers the samples greedily,
but ranks segments by how strongly they indicate toxic text. Both segments and windows are single words:
in a longer window, chance matches on other words affect the compressed length as much as the word of
interest. ``phrases`` trains a second pair of dictionaries for longer segments and windows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Buffer, Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

# Minimum lift (frequency in toxic relative to ordinary texts) and log-likelihood ratio for a segment to count as toxic.
MIN_LIFT, MIN_EVIDENCE = 8, 5.0
# Number of segments after which a text counts as covered, so near-duplicates of one text cannot fill the dictionary.
COVER = 12
# Padding is needed because the compressor does not match the last bytes of its input and stores tiny inputs raw.
FILLER = bytes(32)
ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 18,
    "min_match": 5,
    "target_length": 64,
}
# Each distinct word is scored only once, so words can afford a deeper match search.
WORD_SEARCH_LOG, WINDOW_SEARCH_LOG = 8, 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        toxic_texts: Sequence[Collection[str]],
        ordinary_texts: Sequence[Collection[str]],
        max_bytes: int,
    ) -> CompressionDictionaries:
        """Train dictionaries of at most ``max_bytes`` each. Every text is given as a collection of distinct words."""
        ordinary_counts = Counter()
        for words in ordinary_texts:
            ordinary_counts.update(words)
        markers = _select_toxic_markers(toxic_texts, ordinary_counts)
        toxic_content = pack_segments(markers, max_bytes)
        # Prioritize ordinary words that share a prefix or suffix with a toxic word, as they would be false positives.
        affixes = {affix for word in markers for affix in (word[:4], word[-4:])}
        ordinary_words = sorted(
            ordinary_counts.keys() - markers,
            key=lambda word: (-ordinary_counts[word], word),
        )
        similar_words = [
            word
            for word in ordinary_words
            if word[:4] in affixes or word[-4:] in affixes
        ][: max_bytes // 16]
        return cls(
            toxic_content,
            pack_segments(dict.fromkeys([*similar_words, *ordinary_words]), max_bytes),
        )

    def closeness(self) -> Callable[[list[str]], pa.Array]:
        """Return a function that scores each word by the fraction of compressed length the toxic dictionary saves."""
        toxic_lengths, ordinary_lengths = (
            _make_compressed_length_fn(content, WORD_SEARCH_LOG)
            for content in (self.toxic, self.ordinary)
        )

        def score_words(words: list[str]) -> pa.Array:
            windows = [f" {word} ".encode() + FILLER for word in words]
            return pa.array(
                1 - toxic_lengths(windows) / np.maximum(ordinary_lengths(windows), 1),
                pa.float32(),
            )

        return score_words

    def savings(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the bytes the toxic dictionary saves per row. Rows must include ``FILLER``."""
        toxic_lengths, ordinary_lengths = (
            _make_compressed_length_fn(content, WINDOW_SEARCH_LOG)
            for content in (self.toxic, self.ordinary)
        )
        return lambda windows: ordinary_lengths(windows) - toxic_lengths(windows)


def log_likelihood_ratio(
    toxic_count: int, ordinary_count: int, toxic_share: float
) -> float:
    """Return the log-likelihood ratio that a segment indicates toxic text, or 0 if it is too rare or below ``MIN_LIFT``."""
    if toxic_count < 2 or toxic_count / toxic_share < MIN_LIFT * ordinary_count / (
        1 - toxic_share
    ):
        return 0.0
    counts_and_shares = (toxic_count, toxic_share), (ordinary_count, 1 - toxic_share)
    return sum(
        count * math.log(count / (toxic_count + ordinary_count) / share)
        for count, share in counts_and_shares
        if count
    )


def pack_segments(
    segments: Iterable[str], max_bytes: int, separator: str = " "
) -> bytes:
    """Pack the leading segments that fit in ``max_bytes``, in reverse order since matches near the end are cheapest."""
    separator_bytes = separator.encode()
    selected = (
        separator.join([*segments, ""])
        .encode()[: max_bytes - len(separator_bytes)]
        .split(separator_bytes)[:-1]
    )
    return separator_bytes.join([b"", *reversed(selected), b""])


def _select_toxic_markers(
    toxic_texts: Sequence[Collection[str]], ordinary_counts: Counter[str]
) -> list[str]:
    """Select words that indicate toxic text, strongest first. Each must stay significant on the texts not yet covered."""
    inverted_index = defaultdict(list)
    for text_id, words in enumerate(toxic_texts):
        for word in words:
            inverted_index[word].append(text_id)
    toxic_share = (sum(map(len, toxic_texts)) + 1) / (
        sum(map(len, toxic_texts)) + ordinary_counts.total() + 2
    )
    candidates = (
        (word, len(text_ids))
        for word, text_ids in inverted_index.items()
        if len(text_ids) > 1
    )
    ranked = sorted(
        (-log_likelihood_ratio(count, ordinary_counts[word], toxic_share), word)
        for word, count in candidates
    )
    markers = []
    cover_counts = np.zeros(len(toxic_texts), int)
    for neg_score, word in ranked:
        if -neg_score < MIN_EVIDENCE:
            break
        if (
            log_likelihood_ratio(
                np.count_nonzero(cover_counts[inverted_index[word]] < COVER),
                ordinary_counts[word],
                toxic_share,
            )
            >= MIN_EVIDENCE
        ):
            markers.append(word)
            cover_counts[inverted_index[word]] += 1
    return markers


def _make_compressed_length_fn(
    content: bytes, search_log: int
) -> Callable[[Collection[Buffer]], np.ndarray]:
    """Return a function that computes each window's dictionary-compressed length, minus that of a padding-only frame."""
    parameters = zstandard.ZstdCompressionParameters(
        **ZSTD_PARAMETERS, search_log=search_log
    )
    # The first and last bytes of a dictionary are never matched, so pad both ends with bytes that never occur in text.
    padding = b"\xff" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    overhead = len(compress(FILLER))
    return (
        lambda windows: np.fromiter(
            map(len, map(compress, windows)), np.float32, len(windows)
        )
        - overhead
    )
