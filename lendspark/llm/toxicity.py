"""Toxicity scoring based on compression distance.

Each text is split into windows of two sizes: single words and phrases of about ten words. Every window is
compressed with a toxic and a non-toxic dictionary, and counts as a hit if the toxic dictionary's savings reach a
threshold. A document is scored by the passage with the most hits, so a long clean text cannot dilute a toxic
section. The thresholds and the logistic regression that maps hits to a probability are calibrated on held-out texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from lendspark.llm.batches import (
    slice_batches_by_bytes,
    get_worker_cached,
    release_memory,
    utf8_bytes,
)
from lendspark.llm.dictionaries import CompressionDictionaries
from lendspark.llm.memo import WORD_SLICE_BYTES, MemoizedFunction
from lendspark.llm.phrases import build_phrase_windows, train_phrase_dictionaries
from lendspark.llm.sampling import LabelledSample, collect_balanced_sample
from lendspark.llm.text import text_or_empty
from lendspark.workspace import distribute_library

# Calibration selects this many word thresholds (fraction saved) and this many phrase thresholds (bytes saved).
NUM_THRESHOLDS = 2
WORD_THRESHOLDS = (0.15, 0.22, 0.3, 0.37, 0.45, 0.52, 0.58, 0.65, 0.72)
PHRASE_THRESHOLDS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 17, 21, 26)
WORDS_PER_STRIDE = 5
RIDGE_PENALTY = 0.1
# Maps ASCII punctuation and control characters to spaces and leaves all other bytes unchanged.
PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
# Latin-1 symbols, general punctuation such as dashes and curly quotes, and CJK punctuation.
UNICODE_PUNCTUATION_PATTERN = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The sample is capped at ``sample_rows`` labelled texts and ``sample_bytes`` in total."""

    sample_rows: int = 4_000
    sample_bytes: int = 16 * 2**20
    dictionary_bytes: int = 2**18
    passage_words: int = 400
    folds: int = 3
    seed: int = 42


class Detector(NamedTuple):
    """Word and phrase dictionaries, and the savings thresholds at which a window counts as a hit."""

    words: CompressionDictionaries
    phrases: CompressionDictionaries
    passage_words: int
    word_thresholds: tuple[float, ...] = WORD_THRESHOLDS
    phrase_thresholds: tuple[float, ...] = PHRASE_THRESHOLDS


class HitCounter:
    """Holds a detector's initialised compressors and uses them to count hits."""

    def __init__(self, detector: Detector) -> None:
        self._detector = detector
        self._closeness = MemoizedFunction(detector.words.closeness())
        self._savings = detector.phrases.savings()

    def __call__(self, words: pa.ListArray) -> np.ndarray:
        """Return the maximum hits per passage as a (text, threshold) matrix, with word columns before phrase columns."""
        detector = self._detector
        closeness = self._closeness(words.values).to_numpy()
        offsets = words.offsets.to_numpy()
        passage_words = detector.passage_words
        word_hits = [
            _max_hits_per_passage(
                closeness >= threshold, offsets, passage_words, words.values
            )
            for threshold in detector.word_thresholds
        ]
        if detector.phrases.toxic == detector.phrases.ordinary:
            return np.column_stack(
                [*word_hits, np.zeros((len(words), len(detector.phrase_thresholds)))]
            )
        windows, window_offsets = build_phrase_windows(words)
        savings = self._savings(windows)
        passage_strides = -(-passage_words // WORDS_PER_STRIDE)
        phrase_hits = [
            _max_hits_per_passage(savings >= threshold, window_offsets, passage_strides)
            for threshold in detector.phrase_thresholds
        ]
        return np.column_stack(word_hits + phrase_hits)


@dataclass(frozen=True)
class ToxicityModel:
    """A detector and the regression weights that convert a passage's hit counts to log-odds."""

    detector: Detector
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

        If either class has no examples, every text scores roughly the fraction of toxic labels, and below 0.5 if there are none.
        """
        valid_labels = labels.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).filter(col("label").isin(0, 1))
        sample = collect_balanced_sample(
            docs,
            valid_labels,
            settings.sample_rows,
            settings.sample_bytes,
            settings.seed,
        )
        model = cls.from_sample(sample, settings)
        release_memory()
        return model

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, settings: ToxicitySettings
    ) -> ToxicityModel:
        """Calibrate on out-of-fold hit counts, then train the final dictionaries on the full sample."""
        is_toxic = np.array([label == 1 for label, _ in sample.examples], bool)
        words = _tokenize_words(
            pa.array([text for _, text in sample.examples], pa.large_string())
        )
        distinct_words = _distinct_words(words)
        fold_ids = np.zeros(len(words), int)
        for class_mask in (is_toxic, ~is_toxic):
            fold_ids[class_mask] = np.arange(class_mask.sum()) % settings.folds

        def train_detector(train_mask: np.ndarray) -> Detector:
            words_by_class = (
                [distinct_words[row] for row in np.flatnonzero(train_mask & class_mask)]
                for class_mask in (is_toxic, ~is_toxic)
            )
            word_dicts = CompressionDictionaries.train(
                *words_by_class, settings.dictionary_bytes
            )
            toxic_words = word_dicts.toxic.decode().split(" ")
            phrase_dicts = train_phrase_dictionaries(
                words.filter(train_mask),
                is_toxic[train_mask],
                toxic_words,
                settings.dictionary_bytes,
            )
            release_memory()
            return Detector(word_dicts, phrase_dicts, settings.passage_words)

        candidate_thresholds = WORD_THRESHOLDS + PHRASE_THRESHOLDS
        hits = np.zeros((len(words), len(candidate_thresholds)))
        for fold in range(settings.folds):
            hits[fold_ids == fold] = HitCounter(train_detector(fold_ids != fold))(
                words.filter(fold_ids == fold)
            )
        lengths = np.minimum(words.value_lengths().to_numpy(), settings.passage_words)
        weights, selected_columns = _calibrate(
            hits,
            lengths,
            is_toxic,
            _compute_sample_weights(is_toxic, sample.label_counts),
        )
        thresholds = tuple(candidate_thresholds[index] for index in selected_columns)
        threshold_fields = {
            "word_thresholds": thresholds[:NUM_THRESHOLDS],
            "phrase_thresholds": thresholds[NUM_THRESHOLDS:],
        }
        return cls(train_detector(fold_ids >= 0)._replace(**threshold_fields), weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = _tokenize_words(texts)
        lengths = np.minimum(
            words.value_lengths().to_numpy(), self.detector.passage_words
        )
        hits = get_worker_cached(HitCounter, self.detector)(words)
        return np.where(
            lengths > 0, _sigmoid(_build_features(hits, lengths) @ self.weights), 0.0
        )

    def score(self, text_col: str = "text") -> Column:
        """Return a column of toxicity probabilities. Each depends only on its text, and is 0 for null or empty text."""

        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches_by_bytes(
                [pa.record_batch({"text": texts})], limit=WORD_SLICE_BYTES
            )
            return pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *(self.probabilities(batch["text"]) for batch in batches),
                    ]
                )
            )

        distribute_library(SparkSession.active())
        return arrow_udf(score, "double")(text_or_empty(text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` (text) that score strictly below ``threshold``, without a shuffle.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Texts of any length are scored in
    full, using about ten times their size in memory. All columns are preserved, and empty input gives empty output.
    """
    return docs.filter(model.score() < threshold)


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words with punctuation removed."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(PUNCTUATION_TO_SPACE[data])
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def _distinct_words(words: pa.ListArray) -> list[list[str]]:
    """Return each text's distinct words. Equal words share one string object to reduce the sample's memory use."""
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_ids_by_text = np.split(
        encoded.indices.to_numpy(), words.offsets.to_numpy()[1:]
    )[:-1]
    return [vocabulary[np.unique(word_ids)].tolist() for word_ids in word_ids_by_text]


def _max_hits_per_passage(
    is_hit: np.ndarray,
    offsets: np.ndarray,
    passage_size: int,
    windows: pa.Array | None = None,
) -> np.ndarray:
    """Return each text's maximum hit count over ``passage_size`` windows. With ``windows``, consecutive duplicate hits count once."""
    hit_positions = np.flatnonzero(is_hit)
    max_hits = np.zeros(len(offsets) - 1)
    rows = offsets.searchsorted(hit_positions, side="right") - 1
    hit_ids = (
        hit_positions
        if windows is None
        else windows.take(hit_positions).dictionary_encode().indices.to_numpy()
    )
    cumulative_hits = np.cumsum(np.diff(hit_ids, prepend=-1) != 0)
    last_hit = (
        hit_positions.searchsorted(
            np.minimum(hit_positions + passage_size, offsets[rows + 1])
        )
        - 1
    )
    np.maximum.at(max_hits, rows, cumulative_hits[last_hit] - cumulative_hits + 1)
    return max_hits


def _calibrate(
    hits: np.ndarray,
    lengths: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[tuple[float, ...], tuple[int, ...]]:
    """Return the best-fitting weights and columns of ``hits``, selecting word columns first and then phrase columns."""
    selected_columns = ()
    for columns in np.split(np.arange(hits.shape[1]), [len(WORD_THRESHOLDS)]):
        candidates = (
            (*selected_columns, *new_columns)
            for new_columns in combinations(columns, NUM_THRESHOLDS)
        )
        fits = (
            (
                *_fit_logistic(
                    _build_features(hits[:, candidate], lengths),
                    is_toxic,
                    sample_weights,
                ),
                candidate,
            )
            for candidate in candidates
        )
        _, weights, selected_columns = min(fits)
    return weights, selected_columns


def _build_features(hits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, log hit counts, and hit counts normalised by passage length."""
    log_hits = np.log1p(hits)
    return np.column_stack(
        [
            np.ones(len(hits)),
            log_hits,
            np.sqrt(hits / np.maximum(lengths, 1)[:, None]) * 10,
        ]
    )


def _compute_sample_weights(
    is_toxic: np.ndarray, label_counts: Mapping[int, int]
) -> np.ndarray:
    """Compute weights with mean 1 that reweight a balanced sample to the full table's label distribution."""
    weights = np.where(
        is_toxic,
        label_counts.get(1, 0) / max(is_toxic.sum(), 1),
        label_counts.get(0, 0) / max((~is_toxic).sum(), 1),
    )
    return weights * len(weights) / max(weights.sum(), 1)


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple]:
    """Fit a ridge logistic regression and return its loss and weights. The prior favours non-toxic when data is scarce."""
    prior = -np.eye(features.shape[1])[0]

    def compute_loss(weights: np.ndarray) -> float:
        margins = np.where(is_toxic, -1, 1) * (features @ weights)
        return float(
            sample_weights @ np.logaddexp(0, margins)
            + RIDGE_PENALTY * np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (probs - is_toxic)
        ) + RIDGE_PENALTY * (weights - prior)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step * step_size for step_size in (1, 0.3, 0.05)),
            key=compute_loss,
        )
        if np.abs(step).max() < 1e-6:
            break
    return compute_loss(weights), tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
