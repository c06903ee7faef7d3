"""Test that each prefix table entry matches the token count from encoding that prefix directly."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lendspark.llm.files import resolve_tokenizer_path
from lendspark.llm.queries import COUNT_TOKENIZER, token_counts
from lendspark.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from tests.llm.support import corpus, generate_text, stored

TEXT_FRAGMENTS = [
    "inter",
    "nation",
    "al",
    "a",
    "aaaa",
    " ",
    "     ",
    "▁",
    "\n",
    ";\r",
    "\x00",
    "==",
    "é",
    "你好",
    "🦩",
    "<s>",
    "7",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(COUNT_TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(Path(resolve_tokenizer_path(COUNT_TOKENIZER)).read_bytes())


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=3))
def test_prefix_counts_match_sentencepiece(library, counter, texts):
    expected = [
        [len(library.encode(text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]
    assert counter.tables(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize("text", [" " * 70 + "x", "=" * 70, "a" * 70, "ab" * 35])
def test_prefix_counts_match_sentencepiece_on_repeated_characters(
    library, counter, text
):
    assert counter.table(text) == [
        len(library.encode(text[:end])) for end in range(len(text) + 1)
    ]


def test_prefix_lookups_handle_non_monotonic_counts(spark, library):
    text = "An international understanding"
    counts = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_tokens(
        corpus(spark, [(1, text)]),
        resolve_tokenizer_path(COUNT_TOKENIZER),
        limit=2,
        keep_tables=True,
    )
    prefix_counts = counts_df.prefix_counts
    lookup_cols = (
        longest_prefix(prefix_counts, 2),
        longest_prefix(prefix_counts, 0),
        *(tokens_in_prefix(prefix_counts, n) for n in (11, 99)),
    )
    assert counts_df.select("fit_chars", "fit_tokens", *lookup_cols).first() == (
        16,
        2,
        16,
        0,
        counts[11],
        counts[-1],
    )


def test_count_tokens_handles_edge_case_rows(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 30_000)),
        (5, "x" * 100_000),
    ]
    tokenizer_path = resolve_tokenizer_path(COUNT_TOKENIZER)
    result = (
        count_tokens(corpus(spark, rows), tokenizer_path, 4096)
        .select("doc_id", "n_bytes", "n_tokens")
        .collect()
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, result)) == Counter(expected)
    assert count_tokens(corpus(spark, []), tokenizer_path, 1).collect() == []


def test_query_matches_sentencepiece(spark, medium_data, library):
    texts = {row["doc_id"]: row["text"] for row in stored(medium_data, "documents")}
    rows = token_counts(spark, medium_data).collect()
    assert len(rows) == len(texts) and any(row.over_limit for row in rows)
    for row in rows:
        assert row.n_tokens == len(
            library.encode(texts[row.doc_id])
        ) and row.over_limit == (row.n_tokens > 4096)
        assert (
            row.fit_tokens
            == len(library.encode(texts[row.doc_id][: row.fit_chars]))
            <= 4096
        )
