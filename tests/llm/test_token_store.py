"""Test that token files round-trip the tokenizer's output and that simulated corruption is detected."""

import io
import zlib
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendspark.llm.files import create_file, resolve_tokenizer_path
from lendspark.llm.queries import STORE_TOKENIZER, token_files
from lendspark.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from lendspark.llm.token_store import Encoder, read_token_store, write_token_store
from tests.llm.support import corpus, generate_text, stored

TEXT_FRAGMENTS = [
    "a",
    "It",
    "'s",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "é",
    "Σ",
    "İ",
    "12",
    "!",
    "😀",
    "<|endoftext|>",
]
DOCUMENTS = {5: [7, 8, 9] * 40, None: [1], -2: [65_535, 1]}


def make_small_token_file():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 2)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def read_all(content):
    reader = TokenFileReader(pa.BufferReader(bytes(content)))
    return {
        doc_id: reader.ids(index).tolist()
        for index, doc_id in enumerate(reader.doc_ids.to_pylist())
    }


@pytest.mark.parametrize("name", [STORE_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text())

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    def check_encoding(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ] == expected

    check_encoding()


def test_standard_zstd_reader_returns_raw_token_ids():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_token_file(), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(DOCUMENTS.values(), [])
    assert read_all(make_small_token_file()) == DOCUMENTS


def test_corrupted_or_truncated_file_never_returns_wrong_ids():
    content = make_small_token_file()
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 0x41]) + content[offset + 1 :],
        ):
            with suppress(CorruptFileError):
                assert read_all(corrupted) == DOCUMENTS


def test_corrupted_frame_does_not_affect_other_frames():
    reader = TokenFileReader(pa.BufferReader(b"\0" + make_small_token_file()[1:]))
    assert reader.ids(2).tolist() == DOCUMENTS[-2]
    with pytest.raises(CorruptFileError):
        reader.ids(0)


def test_failed_write_leaves_no_file_and_retry_overwrites(tmp_path):
    with suppress(InterruptedError), create_file(tmp_path.as_uri(), "tokens") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "tokens").exists()
    for content in (b"first", b"second"):
        with create_file(tmp_path.as_uri(), "tokens") as stream:
            stream.write(content)
    assert (tmp_path / "tokens").read_bytes() == b"second"


def test_edge_case_rows_round_trip_through_multiple_files(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER)
    store_dir = str(tmp_path / "a store")
    rows = [
        (None, "no id"),
        (-3, ""),
        (1, None),
        (4, "twice"),
        (4, "twice"),
        (9, generate_text(9, 40_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10, 50)]
    assert (
        write_token_store(
            corpus(spark, rows[::-1]),
            store_dir,
            tokenizer_path,
            70_000,
            file_tokens=200,
        ).count()
        > 8
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes(), 0))
        start += len(ids)
    assert (
        sorted(read_token_store(spark, store_dir).collect(), key=lambda row: row.start)
        == expected
    )
    subset_df = read_token_store(spark, store_dir, [4, 33, 99])
    assert sorted(subset_df.collect()) == [row for row in expected if row[0] in (4, 33)]
    with pytest.raises(FileExistsError):
        write_token_store(corpus(spark, rows), store_dir, tokenizer_path, 1)


def test_rows_with_duplicate_ids_are_ordered_deterministically(spark, tmp_path):
    rows = [(1, "one text"), (1, "another"), (1, None), (1, "a third text")]
    stores = []
    for name, input_rows in {"forwards": rows, "backwards": rows[::-1]}.items():
        write_token_store(
            corpus(spark, input_rows),
            str(tmp_path / name),
            resolve_tokenizer_path(STORE_TOKENIZER),
            1,
        )
        stores.append(sorted(read_token_store(spark, str(tmp_path / name)).collect()))
    assert stores[0] == stores[1] and len(stores[0]) == 4


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        corpus(spark, []), str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER), 1
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_query_matches_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORE_TOKENIZER))
    expected = []
    start = 0
    for row in sorted(stored(small_data, "documents"), key=lambda row: row["doc_id"]):
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(token_files(spark, small_data).collect()) == expected
