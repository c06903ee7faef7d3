"""Language identification with a byte-level recurrent network.

Texts are lowercased and split into fixed-length windows, so that thousands can be run through the
network in parallel. A bidirectional pass over each window gives language probabilities for every
byte, and a document's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendspark.llm.batches import slice_batches_by_bytes, lengths_to_offsets, utf8_bytes
from lendspark.llm.gru import GruNetwork
from lendspark.llm.sampling import collect_balanced_sample
from lendspark.llm.text import text_or_empty
from lendspark.workspace import distribute_library

UNDETERMINED = "und"
PADDING = ord(" ")
# Sized so that the arrays of one time step fit in the per-core CPU cache.
WINDOW_BATCH_SIZE = 768


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters. Training uses at most ``sample_rows`` texts and ``sample_bytes`` in total."""

    sample_rows: int = 4_000
    sample_bytes: int = 16 * 2**20
    window: int = 64
    hidden: int = 8
    embedded: int = 8
    steps: int = 300
    batch_windows: int = 96
    learning_rate: float = 0.04
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language labels of its outputs. ``languages`` is empty without training examples."""

    languages: tuple[str, ...]
    network: GruNetwork
    window: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageModel:
        """Train on a bounded sample of ``docs`` (doc_id, text, lang). Rows with a null doc_id or lang are ignored."""
        labels = docs.select("doc_id", col("lang").alias("label"))
        sample = collect_balanced_sample(
            docs, labels, settings.sample_rows, settings.sample_bytes, settings.seed
        )
        return cls.from_examples(sample.examples, settings)

    @classmethod
    def from_examples(
        cls, examples: Sequence[tuple[str, str]], settings: LanguageSettings
    ) -> LanguageModel:
        """Train on (language, text) pairs. Texts that contain no letters are ignored."""
        examples = [
            (language, text)
            for language, text in examples
            if any(map(str.isalpha, text))
        ]
        languages = tuple(sorted({language for language, _ in examples}))
        rng = np.random.default_rng(settings.seed)
        network = GruNetwork.random(
            len(languages), settings.hidden, settings.embedded, rng
        )
        if len(languages) > 1:
            labels = np.array([languages.index(language) for language, _ in examples])
            batches = _generate_training_batches(
                pa.array(text for _, text in examples), labels, settings, rng
            )
            learning_rates = np.linspace(
                settings.learning_rate, 0, settings.steps, endpoint=False
            )
            network = network.trained(batches, learning_rates.tolist())
        return cls(languages, network, settings.window)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language in ``docs`` (doc_id, text): lang_pred, and its mean probability as score.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken alphabetically. Duplicate rows and null ids are preserved. Texts are never truncated.
        Extra columns are ignored, and empty input produces no rows.
        """

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array([UNDETERMINED, *self.languages])
            for batch in slice_batches_by_bytes(batches):
                sums = np.zeros((len(batch), len(labels)))
                for row_indices, probabilities in self._positions(
                    pc.utf8_lower(batch["text"])
                ):
                    np.add.at(sums[:, 1:], row_indices, probabilities.sum(axis=0).T)
                score = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(sums.argmax(axis=1)),
                        "score": score,
                    }
                )

        return self._readable(docs).mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the byte spans that share a predicted language: doc_id, zero-based first_byte, n_bytes and lang.

        The spans cover the whole text. Texts that ``identify`` labels ``und`` have no spans.
        """

        def extract_spans(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_bytes(batches):
                texts, lowercased = batch["text"], pc.utf8_lower(batch["text"])
                # Lowercasing changes the byte length of a few characters, which would shift the offsets.
                texts = pc.if_else(
                    pc.equal(pc.binary_length(texts), pc.binary_length(lowercased)),
                    lowercased,
                    texts,
                )
                predictions = [
                    probs.argmax(axis=1).T[probs.any(axis=1).T]
                    for _, probs in self._positions(texts)
                ]
                if predictions:
                    labels = np.concatenate(predictions)
                    offsets = utf8_bytes(texts)[1]
                    boundaries = np.union1d(
                        np.flatnonzero(np.diff(labels)) + 1, offsets
                    )
                    row_indices = (
                        offsets.searchsorted(boundaries[:-1], side="right") - 1
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(row_indices),
                            "first_byte": boundaries[:-1] - offsets[row_indices],
                            "n_bytes": np.diff(boundaries),
                            "lang": pa.array(self.languages).take(
                                labels[boundaries[:-1]]
                            ),
                        }
                    )

        return self._readable(docs).mapInArrow(
            extract_spans, "doc_id long, first_byte long, n_bytes long, lang string"
        )

    def _readable(self, docs: DataFrame) -> DataFrame:
        """Select doc_id and text, replacing texts that cannot be classified with the empty string."""
        distribute_library(docs.sparkSession)
        can_classify = text_or_empty().rlike(r"\p{L}") & bool(self.languages)
        return docs.select(
            col("doc_id").cast("long"),
            when(can_classify, col("text")).otherwise("").alias("text"),
        )

    def _positions(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch of windows, each window's text index and per-byte probabilities (0 for padding)."""
        data, offsets = utf8_bytes(texts)
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // self.window))
        padded = np.full(window_offsets[-1] * self.window, PADDING, np.uint8)
        is_text = np.zeros(len(padded), bool)
        for padded_start, (start, end) in zip(
            window_offsets * self.window, pairwise(offsets)
        ):
            padded[padded_start : padded_start + end - start] = data[start:end]
            is_text[padded_start : padded_start + end - start] = True
        windows = padded.reshape(-1, self.window)
        is_text = is_text.reshape(-1, self.window)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(window_offsets))
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + WINDOW_BATCH_SIZE)
            probabilities = self.network.probabilities(
                np.ascontiguousarray(windows[batch_slice].T)
            )
            probabilities *= np.ascontiguousarray(is_text[batch_slice].T, np.float32)[
                :, None
            ]
            yield row_indices[batch_slice], probabilities


def _generate_training_batches(
    texts: pa.Array,
    labels: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of randomly positioned windows indefinitely, sampling all languages with equal probability."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    weights = 1 / np.bincount(labels)[labels]
    while True:
        row_indices = rng.choice(
            len(labels), settings.batch_windows, p=weights / weights.sum()
        )
        text_starts = offsets[row_indices]
        text_ends = offsets[row_indices + 1]
        window_starts = rng.integers(
            text_starts,
            np.maximum(text_ends - settings.window, text_starts),
            endpoint=True,
        )
        byte_indices = window_starts + np.arange(settings.window)[:, None]
        yield np.where(
            byte_indices < text_ends, data.take(byte_indices, mode="clip"), PADDING
        ), labels[row_indices]
