"""Test line deduplication against a reference that counts the documents containing each line."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from lendspark.llm.line_dedup import (
    LineDedupSettings,
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from lendspark.llm.queries import repeated_lines
from lendspark.llm.queries_sql import REPEATED_LINES
from lendspark.workspace import configured
from tests.llm.support import assert_equals_sql, corpus, generate_text
from tests.support import LARGE_DATA_CONF

BOILERPLATE_LINE = "all rights are reserved"
SMALL_BATCH_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
}


def reference_dedup_lines(rows, settings):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        if (
            len(normalize(line)) < settings.min_chars
            or len(doc_ids) < settings.min_documents
        ):
            return True
        return doc_id == (max if settings.keep_largest_id else min)(
            doc_ids - {None}, default=None
        )

    def filter_lines(doc_id, text):
        return text and "\n".join(
            line for line in text.split("\n") if should_keep(doc_id, line)
        )

    return [(doc_id, filter_lines(doc_id, text)) for doc_id, text in rows]


def make_edge_case_rows():
    rng = random.Random(3)
    pool = [generate_text(seed, 6) for seed in range(45)] + [
        "",
        "short",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
    ]
    pool += [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\r",
        f"\u00a0{BOILERPLATE_LINE}",
    ] * 3
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randrange(1, 8))))
        for doc_id in range(-9, 30)
    ]
    return rows + [
        rows[0],
        (0, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
        (None, pool[1]),
        (40, None),
        (41, ""),
        (42, "\n\n"),
    ]


@pytest.mark.parametrize(
    ("settings", "session"),
    [
        (LineDedupSettings(keep_largest_id=True), {}),
        (LineDedupSettings(), SMALL_BATCH_CONF),
        (
            LineDedupSettings(min_chars=0, min_documents=2, keep_largest_id=True),
            SMALL_BATCH_CONF,
        ),
    ],
    ids=["largest id", "smallest id across batches", "every repeat across batches"],
)
def test_edge_case_rows_match_reference(spark, settings, session):
    docs = corpus(spark, make_edge_case_rows()).withColumn("n_chars", length("text"))
    with configured(spark, session):
        result_df = drop_repeated_lines(docs, settings)
        rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        reference_dedup_lines(make_edge_case_rows(), settings)
    )
    assert all(
        row.flips == "flips" and (row.text is None or row.n_chars == len(row.text))
        for row in rows
    )


def test_bitmaps_are_run_length_encoded_regardless_of_text_length(spark):
    long_text = "\n".join(["first", *[BOILERPLATE_LINE] * 200_000, "last"])
    docs = corpus(
        spark,
        [
            (1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
            (2, long_text),
            (3, f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}"),
            (4, BOILERPLATE_LINE),
        ],
    )
    bitmaps = build_keep_bitmaps(docs)
    assert {row.doc_id: row.flips for row in bitmaps.collect()} == {
        2: [1, 200_001],
        3: [0, 1, 2, 3],
        4: [0, 1],
    }
    result_df = apply_bitmaps(docs.union(corpus(spark, [(4, "rewritten")])), bitmaps)
    assert sorted(
        result_df.select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    ) == [
        (1, 2, 0, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (2, 200_002, 200_000, "first\nlast"),
        (3, 3, 2, "own"),
        (4, 1, 0, "rewritten"),
        (4, 1, 1, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_equals_sql(
        repeated_lines(spark, medium_data), medium_data, "documents", REPEATED_LINES
    )
