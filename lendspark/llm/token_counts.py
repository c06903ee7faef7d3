"""Exact token counts for every prefix of a text, computed by dynamic programming over a BPE vocabulary.

Truncating a text can change its last tokens, so a prefix's count cannot be derived from the full text's
encoding. However, a sequence of pieces is a BPE encoding if and only if each adjacent pair is unchanged when
encoded in isolation (Berglund and van der Merwe, 2023). So exactly one of the pieces ending at position
``i`` is compatible with the last piece of the preceding prefix, and ``count[i] = count[i - length] + 1``.

A token cannot span two bytes that are never adjacent in any vocabulary piece. A text therefore splits into
independent chunks, mostly words, and the recurrence runs once per distinct chunk.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, least, lit, size, transform, when
from sentencepiece import SentencePieceProcessor

from lendspark.llm.batches import slice_batches_by_bytes, get_worker_cached, utf8_bytes
from lendspark.llm.memo import WORD_SLICE_BYTES, MemoizedFunction
from lendspark.llm.text import text_or_empty
from lendspark.workspace import distribute_library

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
SPACE_MARK = "▁"
# Encodes to a byte token, so the text after it is encoded without any left context.
SENTINEL = "\x00"
# Gives mismatched counts if the model normalizes case, ligatures or whitespace, or adds no leading space.
NORMALIZATION_PROBE = "Thé  ﬁrst\tLINE,\n   １２ of e\u0301nd  "


class PrefixCounter:
    """Computes prefix token counts for a SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        self._endings = ahocorasick.Automaton()
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for piece in self._ids:
            self._endings.add_word(piece, piece)
            for byte_pair in pairwise(piece.encode()):
                self._joinable[byte_pair] = True
        self._endings.make_automaton()
        self._guard = processor.encode(SENTINEL)
        self._fits = lru_cache(maxsize=2**18)(self._stay_apart)
        self._memo = MemoizedFunction(
            lambda chunks: pa.array(map(self._increments, chunks), pa.list_(pa.int32()))
        )

        expected_counts = [
            len(processor.encode(NORMALIZATION_PROBE[:end]))
            for end in range(len(NORMALIZATION_PROBE) + 1)
        ]
        is_bpe = all(
            processor.get_score(piece_id).is_integer() for piece_id in regular_ids
        )
        if (
            not is_bpe
            or not processor.is_byte(self._guard[-1])
            or self.table(NORMALIZATION_PROBE) != expected_counts
        ):
            raise ValueError(
                "prefix counts need a BPE model with byte fallback and without text normalization"
            )

    def table(self, text: str) -> list[int]:
        """Return the prefix counts of a text: entry ``k`` is the token count of its first ``k`` characters."""
        return self.tables(pa.array([text]))[0].as_py()

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the prefix counts of each text. The leading space added by the model occupies entry 0."""
        prefixed_texts = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = utf8_bytes(prefixed_texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        increments = self._memo(
            pa.LargeStringArray.from_buffers(
                len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
            )
        )
        row_offsets = increments.offsets.to_numpy()[chunk_offsets.searchsorted(offsets)]
        counts = increments.values.to_numpy().copy()
        for start, end in pairwise(row_offsets):
            np.cumsum(counts[start:end], out=counts[start:end])
        counts[row_offsets[:-1]] = 0
        return pa.ListArray.from_arrays(row_offsets, counts)

    def _increments(self, chunk: str) -> list[int]:
        """Return each character's token count delta, which can be negative when it completes a long piece."""
        last_pieces = [""] * (len(chunk) + 1)
        is_compatible = self._fits
        for index, piece in self._endings.iter(chunk):
            if not last_pieces[index + 1] and is_compatible(
                last_pieces[index + 1 - len(piece)], piece
            ):
                last_pieces[index + 1] = piece
        counts = [0]
        for character, piece in zip(chunk, last_pieces[1:]):
            counts.append(
                counts[-len(piece)] + 1
                if piece
                else counts[-1] + len(character.encode())
            )
        return [after - before for before, after in pairwise(counts)]

    def _stay_apart(self, left: str, right: str) -> bool:
        expected_ids = [self._ids[piece] for piece in (left, right) if piece]
        return (
            self._library.encode(SENTINEL + left + right) == self._guard + expected_ids
        )


def count_tokens(
    docs_df: DataFrame, model_path: str, limit: int, keep_tables: bool = False
) -> DataFrame:
    """Compute n_bytes, n_tokens, over_limit and the truncation point for each row of ``docs_df`` (doc_id, text).

    ``fit_chars`` is the length of the longest prefix of at most ``limit`` tokens, and ``fit_tokens`` is its token
    count. ``keep_tables`` appends a ``prefix_counts`` column, which can be stored and queried for other limits
    with ``tokens_in_prefix`` and ``longest_prefix``. A null or empty text has 0 tokens and prefix counts
    [0]. Duplicate rows and null ids are preserved, and the limit is inclusive. Each text is counted in full
    by a single task, regardless of length. Extra columns are ignored, and empty input gives no rows.
    """
    if limit < 0:
        raise ValueError("the token limit must not be negative")
    distribute_library(docs_df.sparkSession)
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, limit=WORD_SLICE_BYTES):
            prefix_counts = get_worker_cached(
                PrefixCounter, model_broadcast.value
            ).tables(batch["text"])
            counts = prefix_counts.values.to_numpy()
            offsets = prefix_counts.offsets.to_numpy().astype(np.int64)
            cutoffs = offsets[1:] - 1
            n_tokens = counts[cutoffs].astype(np.int64)
            for row in np.flatnonzero(n_tokens > limit):
                cutoffs[row] = (
                    offsets[row]
                    + np.flatnonzero(counts[offsets[row] : offsets[row + 1]] <= limit)[
                        -1
                    ]
                )
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": n_tokens,
                "over_limit": n_tokens > limit,
                "fit_chars": cutoffs - offsets[:-1],
                "fit_tokens": counts[cutoffs].astype(np.int64),
            }
            yield pa.record_batch(
                columns | ({"prefix_counts": prefix_counts} if keep_tables else {})
            )

    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        count_partition,
        COUNTS_SCHEMA + (", prefix_counts array<int>" if keep_tables else ""),
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the exact token count of a text's first ``n_chars`` characters, or of the whole text if it is shorter."""
    return get(prefix_counts, least(lit(n_chars), size(prefix_counts) - 1).cast("int"))


def longest_prefix(prefix_counts: Column, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix within ``max_tokens``, or null if ``max_tokens`` is negative."""
    return array_max(
        transform(
            prefix_counts, lambda count, n_chars: when(count <= max_tokens, n_chars)
        )
    )
