"""Test that benchmark leaks are detected despite changed case, numbers, names and units. All questions are synthetic."""

import random
import re
from collections import Counter

import pytest

from lendspark.llm.benchmark_index import BenchmarkIndex, MatchSettings
from lendspark.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lendspark.llm.queries import benchmark_leaks
from lendspark.workspace import configured
from tests.llm.plain_leaks import reference_leaks
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    ORIGINAL_QUESTION,
    QUESTION_TEMPLATE,
    assert_no_python_udfs,
    collect_by_id,
    corpus,
    generate_text,
    stored,
    table,
)
from tests.support import LARGE_DATA_CONF

SHORT_QUESTION = "which river flows through the city"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "yes or no"),
]
BENCHMARK.append((6, "Continue: 2 3 5 7 11 13 17 19 23 29"))
DOCUMENTS = {
    1: f"{generate_text(1, 40)} {ORIGINAL_QUESTION} {generate_text(2, 40)}",
    2: ORIGINAL_QUESTION.upper(),
    3: re.sub(r"[.?]", "", ORIGINAL_QUESTION.lower()).replace(" ", "\n "),
    4: QUESTION_TEMPLATE.format(
        "Maria", "Li", "1,200.5", "miles", "Maria", "seven", "Maria"
    ),
    5: f"{generate_text(3, 60_000)} {ORIGINAL_QUESTION}",
    6: f"ask {SHORT_QUESTION}, please",
    7: "continue 2, 3, 5, 7, 11, 13, 17, 19, 23, 29",
    9: "Pages 1 2 3 4 5 6 7 8 9 10",
    10: QUESTION_TEMPLATE.format("Maria", "Li", 4, "miles", "Omar", 9, "Zoe"),
    11: QUESTION_TEMPLATE.format("Maria", "Maria", 4, "miles", "Maria", 9, "Maria"),
    12: " ".join(ORIGINAL_QUESTION.split()[:9]),
    13: "yes or no",
    14: None,
    15: "",
    16: generate_text(4, 500),
}


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_flags_only_verbatim_copies_and_consistent_substitutions(spark, settings):
    with configured(spark, settings):
        flagged_df = flag_contaminated(
            corpus(spark, DOCUMENTS.items()), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        )
        assert_no_python_udfs(flagged_df)
        result = collect_by_id(flagged_df)
    assert len(result) == len(DOCUMENTS)
    actual = {
        doc_id: (row.n_items, row.item_id, row.verbatim)
        for doc_id, row in result.items()
        if row.contaminated
    }
    short_item_leaks = {6: (1, 2, True), 7: (1, 6, True), 13: (1, 5, True)}
    assert actual == {
        **dict.fromkeys([1, 2, 3, 5], (2, 1, True)),
        4: (2, 1, False),
        **short_item_leaks,
    }


def test_matches_short_unspaced_and_arithmetic_items(spark):
    fruit_template = "{} buys {} apples and {} pears at the market and asks how many pieces of fruit that makes in all."
    cases = {
        "What is the capital of France?": {
            "Canberra is the capital of Australia, and it lies inland.": False,
            "he asked: what is the capital of France?": True,
            "What Is The Capital Of France": True,
            "So what is the capital of Spain?": True,
        },
        "Sketch the flag of Peru": {
            "Lima, the flag of Chile": False,
            "now SKETCH the flag of Peru!": True,
        },
        fruit_template.format("Tom", 2, 2): {
            fruit_template.format("Tom", 3, 5): True,
            fruit_template.format("Eva", 7, 7): True,
        },
        "If x = 12 + 7 * 3 - 4 / 9, what is x?": {
            "If x=5+8*6-2/11, what is x?": True,
            "If x = 5 - 8 + 6 * 2 + 11, what is x?": False,
        },
        "name three noble gases": {
            "Please name three noble gases today.": True,
            "name three gases": False,
        },
        "小明有三个苹果，他吃了一个还剩几个？": {
            "请看这道题小明有三个苹果，他吃了一个还剩几个？答案是二": True,
            "小红喜欢苹果，也喜欢梨。": False,
        },
        "Define entropy.": {
            "Task one: define entropy. Then rest.": True,
            "We define entropy as disorder.": False,
        },
        "Straße und Maß": {"STRASSE UND MASS": True},
    }
    examples = [
        (text, item_id, is_leak)
        for item_id, labels in enumerate(cases.values())
        for text, is_leak in labels.items()
    ]
    docs = corpus(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(examples)]
    )
    leaks = find_leaks(
        docs, table(spark, list(enumerate(cases)), BENCHMARK_SCHEMA)
    ).collect()
    assert {examples[row.doc_id][0]: row.item_id for row in leaks} == {
        text: item_id for text, item_id, is_leak in examples if is_leak
    }


def test_shared_instruction_causes_no_false_positives_or_join_fan_out(spark):
    instruction = "read the following question with care and then pick the one answer that fits it best"
    questions = [generate_text(seed, 10 if seed < 700 else 2) for seed in range(800)]
    addition_items = [
        f"{instruction} what is {number} plus {number + 1}" for number in range(800)
    ]
    benchmark = table(
        spark,
        list(
            enumerate(
                [f"{instruction} {question}" for question in questions] + addition_items
            )
        ),
        BENCHMARK_SCHEMA,
    )
    clean = [
        f"{instruction} {questions[seed].split()[0]} {generate_text(seed, 30, 'vwxyz')}"
        for seed in range(800)
    ]
    leaked = [
        f"{instruction} {questions[5]}",
        questions[6],
        addition_items[7],
        f"{instruction} what is 5000 plus 2",
    ]
    leaks_df = find_leaks(corpus(spark, list(enumerate(leaked + clean))), benchmark)
    assert sorted(row[:3] for row in leaks_df.collect()) == [
        (0, 5, 1),
        (1, 6, 1),
        (2, 807, 1),
        (3, 800, 800),
    ]
    probes = BenchmarkIndex.of(benchmark, MatchSettings()).probes
    assert (
        max(row[1] for row in probes.groupBy("window").count().collect())
        <= MatchSettings().max_sharing
    )


def test_generated_cases_match_reference(spark):
    rng = random.Random(8)
    pools = [
        ["Tom", "Ann", "Eva", "Omar"],
        ["2", "3", "40", "seven"],
        ["km", "miles", "cups"],
        ["How", "If", "+"],
    ]
    pools += [generate_text(0, 30).replace(".", "").split()] * 7
    shared_prefix = rng.choices(pools[-1], k=10)

    def sample_words(count):
        return [rng.choice(rng.choice(pools)) for _ in range(count)]

    def make_variant(item):
        substitutions = {
            old: new
            for pool in pools[:3]
            for old, new in zip(pool, rng.sample(pool, len(pool)))
        }
        randomized = [
            next((rng.choice(pool) for pool in pools[:3] if word in pool), word)
            for word in item
        ]
        mutated = rng.choice(
            [list(item), [substitutions.get(word, word) for word in item], randomized]
        )
        if rng.random() < 0.3:
            mutated.insert(rng.randrange(len(item)), "extra")
        if rng.random() < 0.4:
            mutated = mutated[rng.randrange(len(item)) :][: rng.randrange(7, 20)]
        return " ".join(
            sample_words(rng.randrange(4)) + mutated + sample_words(rng.randrange(4))
        )

    items = [
        shared_prefix * (i % 3 == 0) + sample_words(rng.choice([3, 6, 9, 14, 22, 35]))
        for i in range(30)
    ]
    texts = [" ".join(item) for item in [*items, shared_prefix]] + [
        make_variant(items[1] + items[2]) for _ in range(12)
    ]
    docs = [(doc_id, make_variant(rng.choice(texts).split())) for doc_id in range(400)]
    leaks_df = find_leaks(
        corpus(spark, docs), table(spark, list(enumerate(texts)), BENCHMARK_SCHEMA)
    )
    expected = reference_leaks(docs, list(enumerate(texts)))
    assert sorted(
        leaks_df.select("doc_id", "item_id", "matched_tokens", "verbatim").collect()
    ) == sorted(expected)
    assert (
        min(Counter(leak[3] for leak in expected).values()) > 30
        and len({leak[0] for leak in expected}) < 350
    )


def test_locates_leak_for_item_with_null_id(spark):
    leak = find_leaks(
        corpus(spark, [(1, DOCUMENTS[1])]),
        table(spark, [(None, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA),
    ).first()
    assert (leak.item_id, leak.first_token, leak.matched_tokens, leak.coverage) == (
        None,
        41,
        22,
        1.0,
    )


def test_drop_contaminated_preserves_schema_and_duplicate_rows(spark):
    docs = corpus(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (2, "clean"),
            (2, "clean"),
            (None, "clean"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.dtypes == docs.dtypes
    assert Counter(clean_df.collect()) == Counter(docs.collect()[2:])


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            corpus(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            corpus(spark, [(1, ORIGINAL_QUESTION)]), table(spark, [], BENCHMARK_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, medium_data):
    items = [row["text"].upper() for row in stored(medium_data, "benchmark")]
    documents = stored(medium_data, "documents")
    expected_ids = {
        row["doc_id"]
        for row in documents
        if any(item in row["text"].upper() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, medium_data).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids
