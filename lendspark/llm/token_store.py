"""Storage for a tokenized corpus in seekable zstandard files, so readers decompress only the requested documents."""

import logging
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from lendspark.functions.running import exclusive_running_sum
from lendspark.llm.batches import (
    slice_batches_by_bytes,
    get_worker_cached,
    lengths_to_offsets,
)
from lendspark.llm.files import (
    MANIFEST,
    create_file,
    repartition_files,
    open_file,
    require_empty_folder,
)
from lendspark.llm.memo import WORD_SLICE_BYTES, MemoizedFunction
from lendspark.llm.seekable import TokenFileReader, TokenFileWriter
from lendspark.llm.tables import ROW_COLUMN
from lendspark.llm.text import text_or_empty
from lendspark.operators.series import Series
from lendspark.sources.filesystem import FileSystem
from lendspark.workspace import distribute_library, get_shuffle_partitions

LOG = logging.getLogger(__name__)
MANIFEST_SCHEMA = "file string, shard long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary, shard long"
LOCATION_COLUMNS = ["shard", "doc_id"]
TOKENS_PER_FILE = 2**27
TOKENS_PER_READ = 2**20
# Detects whether encoding word by word gives the same ids as encoding the full text, regardless of whitespace.
WHITESPACE_PROBE = " It's  a\tTest,\n\n12 \x0b3.5 \u0301e\r\nΟΔΟΣ\x0c- 's x "


class EncodedDocument(NamedTuple):
    """A tokenized document ready to be written to a token file."""

    shard: int
    doc_id: int | None
    ids: np.ndarray


class Encoder:
    """Encodes batches of texts. If the tokenizer drops whitespace, each distinct word is encoded only once."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([WHITESPACE_PROBE, *(token.content for token in added_tokens)])
        can_encode_by_word = self._encode_words(probe.split()).values.equals(
            self._encode_texts([probe]).values
        )
        self._memo = (
            MemoizedFunction(self._encode_words) if can_encode_by_word else None
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if self._memo is None:
            token_ids = self._encode_texts(texts.to_pylist())
            offsets = token_ids.offsets.to_numpy()
        else:
            words = pc.ascii_split_whitespace(texts)
            token_ids = self._memo(words.values)
            offsets = token_ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return np.split(token_ids.values.to_numpy(), offsets[1:-1])

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )


def write_token_store(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize ``docs_df`` (doc_id, text) into an empty directory in ascending doc_id order, and return the manifest.

    Every document ends with ``eos_id``; a null or empty text has only that token. All rows are written,
    including duplicates. Ties on doc_id are broken by a hash of the text, and null ids sort first.
    A file is closed once it reaches ``file_tokens`` tokens. Documents are never split, so a text of any
    length is a single frame. Extra columns are ignored, and empty input produces no token files.
    """
    texts_df = docs_df.select(
        lit(0).alias("shard"), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return _write_store(
        texts_df, ["doc_id"], store_dir, tokenizer_path, eos_id, file_tokens
    )


def write_token_shards(
    sharded_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Like ``write_token_store``, but in the order of ``sharded_df`` (row, shard, position). No file spans two shards."""
    doc_id = col(ROW_COLUMN)["doc_id"].cast("long").alias("doc_id")
    text = text_or_empty(f"{ROW_COLUMN}.text").alias("text")
    texts_df = sharded_df.select("shard", "position", doc_id, text)
    return _write_store(
        texts_df,
        ["shard", "position", "doc_id"],
        store_dir,
        tokenizer_path,
        eos_id,
        file_tokens,
    )


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    doc_ids: Collection[int] | None = None,
    shard: int | None = None,
) -> DataFrame:
    """Read documents from a token store, optionally filtered by id or shard. Other frames and files are skipped.

    Returns doc_id, start (the document's token offset in the store), n_tokens, ids as little-endian
    unsigned 32-bit integers, and shard. A frame that fails its checksum raises ``CorruptFileError``.
    """
    distribute_library(spark)
    store_dir = FileSystem(spark, store_dir).address(store_dir)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            min_id = entry["first_doc_id"]
            max_id = entry["last_doc_id"]
            if requested_ids is None or (
                min_id is not None
                and ((min_id <= requested_ids) & (requested_ids <= max_id)).any()
            ):
                with open_file(f"{store_dir}/{entry['file']}") as file:
                    for doc_batch in _read_file(
                        TokenFileReader(file), entry["start"], requested_ids
                    ):
                        yield doc_batch.append_column(
                            "shard", pa.repeat(entry["shard"], len(doc_batch))
                        )

    manifest_df = spark.read.parquet(f"{store_dir}/{MANIFEST}")
    return repartition_files(
        manifest_df if shard is None else manifest_df.filter(col("shard") == shard)
    ).mapInArrow(read_partition, DOCUMENTS_SCHEMA)


def _write_store(
    texts_df: DataFrame,
    sort_keys: list[str],
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int,
) -> DataFrame:
    spark = texts_df.sparkSession
    distribute_library(spark)
    store_dir = require_empty_folder(spark, store_dir)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_cached(Encoder, tokenizer_broadcast.value)
        eos = np.array([eos_id], np.uint32)
        width = 2 if max(encoder.vocabulary_size - 1, eos_id) < 2**16 else 4
        documents = (
            EncodedDocument(shard, doc_id, np.concatenate([token_ids, eos]))
            for batch in slice_batches_by_bytes(batches, limit=WORD_SLICE_BYTES)
            for shard, doc_id, token_ids in zip(
                *batch.select(LOCATION_COLUMNS).to_pydict().values(),
                encoder.encode(batch["text"]),
            )
        )
        for shard, shard_docs in groupby(documents, attrgetter("shard")):
            for file_index, first_doc in enumerate(shard_docs):
                file_name = f"tokens-{shard:09d}-{TaskContext.get().partitionId():07d}-{file_index:05d}.zst"
                yield _write_file(
                    store_dir,
                    file_name,
                    chain([first_doc], shard_docs),
                    width,
                    file_tokens,
                )

    sort_cols = [*sort_keys, xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    manifest_df = (
        Series.of(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA), [], ["file"])
        .running(start=exclusive_running_sum("n_tokens"))
        .rows
    )
    manifest_df.write.parquet(f"{store_dir}/{MANIFEST}")
    LOG.info("wrote the token store %s", store_dir)
    return spark.read.parquet(f"{store_dir}/{MANIFEST}")


def _write_file(
    store_dir: str,
    file_name: str,
    documents: Iterator[EncodedDocument],
    width: int,
    file_tokens: int,
) -> pa.RecordBatch:
    """Write documents until the file reaches ``file_tokens`` tokens, and return its manifest row."""
    doc_ids, n_tokens = [], 0
    with create_file(store_dir, file_name) as stream:
        writer = TokenFileWriter(stream, width)
        for shard, doc_id, token_ids in documents:
            writer.add(doc_id, token_ids)
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                break
        writer.finish()
    id_range = pc.min_max(pa.array(doc_ids, pa.int64()))
    columns = [
        [file_name],
        [shard],
        [id_range["min"]],
        [id_range["max"]],
        [len(doc_ids)],
        [n_tokens],
    ]
    return pa.record_batch(
        columns,
        ["file", "shard", "first_doc_id", "last_doc_id", "n_documents", "n_tokens"],
    )


def _read_file(
    reader: TokenFileReader, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        positions = positions[
            pc.is_in(reader.doc_ids, pa.array(requested_ids)).to_numpy(
                zero_copy_only=False
            )
        ]
    for batch_positions in np.split(
        positions,
        np.flatnonzero(np.diff(reader.starts[positions] // TOKENS_PER_READ)) + 1,
    ):
        documents = [reader.ids(position) for position in batch_positions]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(batch_positions),
                "start": token_offset + reader.starts[batch_positions],
                "n_tokens": pa.array(map(len, documents), pa.int64()),
                "ids": pa.array(
                    (token_ids.astype("<u4").tobytes() for token_ids in documents),
                    pa.binary(),
                ),
            }
        )
