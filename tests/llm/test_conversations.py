"""Test chunked conversation repair against a reference search over edit sequences. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendspark.llm import viterbi
from lendspark.llm.conversations import ConversationRepair, RepairSettings
from lendspark.llm.queries import repaired_conversations
from lendspark.llm.viterbi import (
    START,
    EditCosts,
    update_head_vector,
    compute_head_vector,
    trace,
)
from lendspark.workspace import configured
from tests.llm.plain_repair import find_min_cost_repair, reference_repair
from tests.llm.support import generate_text, stored, table
from tests.support import LARGE_DATA_CONF

MESSAGE_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
COSTS, GUESS = EditCosts(), (0, 0, 0, 0)
SYMBOL_STRATEGY = st.text("suaoSUAO-", max_size=12)


def make_edge_case_messages():
    rng = random.Random(11)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [None, "", " \t", "Yes.", "Yes.", "why? \n", "cut off", "\u00a0", "终。"]
    rows = []
    for conv_id in [None, *range(30)]:
        for i in range(rng.choice([1, 2, 3, 8, 25])):
            turn = rng.choice([2 * i] * 6 + [None, 0])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice(texts + [f"Line {i}!"] * 12),
                )
            )
    rows += rng.choices(rows, k=40)
    rows += [(40, turn, "user", f"Monologue {turn}.") for turn in range(151)]
    rows += [(41, turn, "tool", f"Output {turn}.") for turn in range(70)] + [
        (42, 5, "user", "Again.")
    ] * 50
    return rows + [
        (43, None, "user", generate_text(1, 200_000) + "."),
        (43, None, "assistant", "Long indeed."),
    ]


def reference_repairs(rows):
    by_conversation = defaultdict(list)
    for conv_id, *message in rows:
        by_conversation[conv_id].append(message)
    return {
        conv_id: reference_repair(messages)
        for conv_id, messages in by_conversation.items()
    }


def assert_repaired(repaired_df, expected):
    lines = Counter(
        (row.conv_id, row.turn, f"{row.role}:{row.text}")
        for row in repaired_df.collect()
    )
    assert lines == Counter(
        (key, *line)
        for key, result in expected.items()
        for line in enumerate(result[2])
    )


@settings(deadline=None, max_examples=500)
@given(SYMBOL_STRATEGY)
def test_trace_minimizes_cost_and_breaks_ties_lexicographically(symbols):
    errors = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    cost, audit, _ = find_min_cost_repair(
        [(symbol.lower(), "") for symbol in symbols], errors
    )
    result = trace(symbols, COSTS.at_end(), START, True, COSTS)
    assert (result.cost, "".join(step.edit for step in result.steps)) == (cost, audit)


@given(SYMBOL_STRATEGY, SYMBOL_STRATEGY)
def test_head_vector_update_matches_full_recompute(symbols, next_symbols):
    tail = compute_head_vector(next_symbols, COSTS.at_end(), COSTS)
    assert update_head_vector(
        symbols, tail, GUESS, compute_head_vector(symbols, GUESS, COSTS), COSTS
    ) == compute_head_vector(symbols, tail, COSTS)


def test_head_vector_update_stops_early_on_well_formed_chunk(monkeypatch):
    symbols = "ua" * 500
    calls = []
    original_step_back = viterbi._step_back
    head = compute_head_vector(symbols, GUESS, COSTS)
    monkeypatch.setattr(
        viterbi,
        "_step_back",
        lambda *args: calls.append(args) or original_step_back(*args),
    )
    assert (
        update_head_vector(symbols, COSTS.at_end(), GUESS, head, COSTS) == head
        and len(calls) <= 8
    )


@pytest.mark.parametrize(
    ("size", "session"),
    [(256, {}), (3, {}), (2, LARGE_DATA_CONF)],
    ids=["whole", "chunks", "chunks of split groups"],
)
def test_edge_case_conversations_match_reference(spark, size, session):
    rows = make_edge_case_messages()
    expected = reference_repairs(rows)
    with configured(spark, session):
        repair = ConversationRepair.of(
            table(spark, rows, MESSAGE_SCHEMA), RepairSettings(chunk_messages=size)
        )
        for i, result_df in enumerate([repair.report(), repair.digests()]):
            assert Counter(map(tuple, result_df.collect())) == Counter(
                (key, *expected[key][i]) for key in expected
            )
        assert_repaired(repair.repaired(), expected)


def test_edit_log_records_each_edit(spark):
    rows = [
        (1, 0, "assistant", "Hello."),
        *[(1, 1, "user", "Hi.")] * 2,
        (1, 2, "tool", "Done."),
        (1, 3, "user", " "),
    ]
    edits_df = (
        ConversationRepair.of(table(spark, rows, MESSAGE_SCHEMA))
        .edits()
        .orderBy("order")
        .drop("conv_id", "order")
    )
    assert edits_df.collect() == [
        ("I", None, None, None, "user", "", 1),
        ("K", 0, None, "assistant", "assistant", "Hello.", 1),
        ("K", 1, None, "user", "user", "Hi.", 2),
        ("R", 2, None, "tool", "assistant", "Done.", 1),
        ("D", 3, "blank", "user", "user", " ", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    repair = ConversationRepair.of(table(spark, [], MESSAGE_SCHEMA))
    assert (
        repair.report().collect()
        == repair.digests().collect()
        == repair.repaired().collect()
        == []
    )


def test_job_matches_reference_on_sample_data(spark, medium_data):
    rows = [
        tuple(row[name] for name in MESSAGE_SCHEMA)
        for row in stored(medium_data, "conversations")
    ]
    assert_repaired(repaired_conversations(spark, medium_data), reference_repairs(rows))
