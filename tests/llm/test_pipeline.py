"""Test the pipeline stage by stage and end to end. The documents, insults and benchmark are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendspark.llm.files import resolve_tokenizer_path
from lendspark.llm.mixing import MixSettings, cyclic_weights, plan_mix
from lendspark.llm.queries import STORE_TOKENIZER, write_and_checksum_shards
from lendspark.llm.token_store import read_token_store
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    ORIGINAL_QUESTION,
    corpus,
    generate_toxic_text,
    generate_text,
    table,
    split_words,
)

CLEAN_ROWS = [
    (seed, generate_text(seed, 64), "en", "a" if seed < 130 else None)
    for seed in range(30, 150)
]
LONG = generate_text(1, 40_000)
REPEATED = (5, generate_text(5, 20), None, None)
EDGE_CASE_ROWS = {
    "null text": (1, None, None, None),
    "empty text": (2, "", "en", None),
    "null id": (None, generate_text(3, 20), None, None),
    "very long": (4, LONG, None, None),
    "first repeat": REPEATED,
    "second repeat": REPEATED,
    "same id": (5, f"zz {generate_text(6, 20)}", None, None),
    "toxic": (6, f"{generate_text(7, 40_000)} {generate_toxic_text(7)}", None, None),
    "near copy": (7, f"{LONG} more", None, None),
    "leak": (8, f"{generate_text(8, 40_000)} {ORIGINAL_QUESTION}", None, None),
}
DROPPED_BY_STAGE = {
    "toxicity": {"toxic"},
    "near_duplicates": {"second repeat", "same id", "near copy"},
    "decontamination": {"leak"},
    "mixing": {"null text", "empty text"},
}
STAGES = dict(corpus_pipeline.STAGES)


def write_input_tables(spark, data_dir, documents, labels, benchmark):
    corpus(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, benchmark, BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORE_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    toxic_rows = [
        (seed, generate_toxic_text(seed), None, "a") for seed in [*range(30), 200]
    ]
    duplicate_rows = [
        (201, CLEAN_ROWS[0][1], None, "a"),
        (202, CLEAN_ROWS[-1][1] + " more", None, None),
        CLEAN_ROWS[1],
    ]
    other_rows = [
        (203, f"{generate_text(203, 30_000)} {ORIGINAL_QUESTION}", None, "a"),
        (204, None, None, "a"),
        (None, "", None, None),
    ]
    labels = [(seed, int(seed < 30)) for seed in range(150)]
    documents = CLEAN_ROWS + toxic_rows + duplicate_rows + other_rows
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents,
        labels,
        [(1, ORIGINAL_QUESTION)],
    )


def test_pipeline_drops_bad_documents_and_mixes_clean_ones(spark, folder):
    rows = sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda row: row.start
    )
    ids = sorted(row.doc_id for row in rows)
    # The null source has weight 2 but is capped at three times its 20 documents, leaving 60 for source "a".
    assert ids[60:] == sorted([*range(130, 150)] * 3)
    assert len(set(ids[:60])) == 60 and set(ids[:60]) < set(range(30, 130))
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert all(
        (first.doc_id < 130) != (second.doc_id < 130)
        for first, second in zip(rows[::2], rows[1::2])
    )
    upsampled_ids = [row.doc_id for row in rows if row.doc_id >= 130]
    assert upsampled_ids == upsampled_ids[:20] * 3


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_stage_drops_only_expected_edge_case_rows(spark, folder, name):
    docs = corpus(spark, EDGE_CASE_ROWS.values())
    result_df = STAGES[name](spark, docs, folder)
    expected_df = corpus(
        spark,
        [
            row
            for case, row in EDGE_CASE_ROWS.items()
            if case not in DROPPED_BY_STAGE[name]
        ],
    )
    assert result_df.dtypes == docs.dtypes and Counter(result_df.collect()) == Counter(
        expected_df.collect()
    )


def test_token_files_stage_writes_all_edge_case_rows(spark, folder):
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS.values())
    written_df = STAGES["token_files"](
        spark, corpus(spark, EDGE_CASE_ROWS.values()), folder
    )
    assert Counter(written_df.select("doc_id", "n_tokens").collect()) == Counter(
        zip(doc_ids, map(len, encode_texts(texts)))
    )


def test_token_shards_match_mix_quotas(spark, tmp_path):
    sources = ["hot"] * 200 + ["small"] * 30 + [None] * 60 + ["tiny"]
    docs = corpus(
        spark,
        [
            (seed, generate_text(seed, 5 + seed % 20), None, source)
            for seed, source in enumerate(sources)
        ],
    )
    settings = MixSettings(block_size=8, blocks_per_shard=110)
    mix = plan_mix(docs, cyclic_weights(docs), settings=settings)
    write_and_checksum_shards(mix.texts(), str(tmp_path), settings)
    texts = [row.text for row in mix.texts().collect()]
    word_counts = {
        np.array(ids, "<u4").tobytes(): len(split_words(text))
        for text, ids in zip(texts, encode_texts(texts))
    }
    quotas, surplus = defaultdict(dict), Counter()
    for quota in mix.quotas().collect():
        quotas[quota.shard][quota.source] = quota.blocks * settings.block_size
    assert len(quotas) == 5
    for shard in sorted(quotas):
        surplus.subtract(quotas[shard])
        for row in read_token_store(spark, str(tmp_path), shard=shard).collect():
            surplus[sources[row.doc_id]] += word_counts[bytes(row.ids)]
        # A source's last document in a shard is not split, and the source's final block may be partial.
        assert all(
            -settings.block_size < extra < max(word_counts.values())
            for extra in surplus.values()
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, folder, name):
    assert STAGES[name](spark, corpus(spark, []), folder).collect() == []


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
