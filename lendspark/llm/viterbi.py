"""Minimum-cost edits that make the roles in a chunk of messages match ``(system? (user assistant)+)?``.

Roles are matched by a four-state automaton. A *cost vector* holds the minimum cost from each state to the
end of the conversation. Adding a constant to it does not affect which edits are chosen, so vectors are
normalised relative to the first state. Only a few dozen such vectors exist, so each step is memoised.

Each message is encoded as one symbol: its role's initial (``s``, ``u`` or ``a``), or ``o`` for any other
role. The symbol is uppercase if the text is truncated, and ``-`` if the message must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
UNUSABLE = "-"
CostVector = tuple[int, ...]


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated message. ``KEEP`` itself costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def at_end(self) -> CostVector:
        """Return the terminal cost vector: the cost of inserting messages to complete the last exchange."""
        return 0, 2 * self.insert, self.insert, 0


class EditStep(NamedTuple):
    """An edit operation, the index of its message within the chunk, and the role it assigns."""

    edit: str
    message: int | None
    role: str | None


class Trace(NamedTuple):
    """A chunk's edits, the resulting state, and the constant that the chunk adds to the conversation's cost."""

    steps: tuple[EditStep, ...]
    state: int
    cost: int


def compute_head_vector(symbols: str, tail: CostVector, costs: EditCosts) -> CostVector:
    """Compute the cost vector at the start of a chunk from the one at its end."""
    for symbol in reversed(symbols):
        tail = _step_back(tail, symbol, costs)[0]
    return tail


def update_head_vector(
    symbols: str,
    tail: CostVector,
    old_tail: CostVector,
    old_head: CostVector,
    costs: EditCosts,
) -> CostVector:
    """Recompute the head vector for a corrected tail, stopping early once it matches the previous run up to a constant."""
    for symbol in reversed(symbols):
        if tail == old_tail:
            return old_head
        tail = _step_back(tail, symbol, costs)[0]
        old_tail = _step_back(old_tail, symbol, costs)[0]
    return tail


@lru_cache(maxsize=1024)
def trace(
    symbols: str, tail: CostVector, state: int, is_last: bool, costs: EditCosts
) -> Trace:
    """Trace the minimum-cost edit path from ``state``, breaking ties by the sort order of the edit codes."""
    vectors, cost_offsets = [tail], []
    for symbol in reversed(symbols):
        vector, cost_offset = _step_back(vectors[-1], symbol, costs)
        vectors.append(vector)
        cost_offsets.append(cost_offset)
    steps = []
    for index, symbol in enumerate(symbols):
        before, after, cost_offset, edit = (
            vectors[-1 - index],
            vectors[-2 - index],
            cost_offsets[-1 - index],
            INSERT,
        )
        while edit == INSERT:
            role, state_after_role = _next_speaker(state)
            candidates = [
                (cost + after[next_state] - cost_offset, edit, next_state)
                for edit, cost, next_state in _consuming_transitions(
                    state, symbol, costs
                )
            ]
            _, edit, state = min(
                [
                    *candidates,
                    (costs.insert + before[state_after_role], INSERT, state_after_role),
                ]
            )
            steps.append(
                EditStep(
                    edit,
                    None if edit == INSERT else index,
                    role if edit in (INSERT, REROLE) else None,
                )
            )
    while is_last and state in (AFTER_SYSTEM, AFTER_USER):
        role, state = _next_speaker(state)
        steps.append(EditStep(INSERT, None, role))
    return Trace(tuple(steps), state, sum(cost_offsets))


def _next_speaker(state: int) -> tuple[str, int]:
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _consuming_transitions(
    state: int, symbol: str, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield (edit, cost, next state) for each edit that consumes a message."""
    yield DELETE, costs.delete, state
    if symbol != UNUSABLE:
        (role, next_state), penalty = (
            _next_speaker(state),
            costs.truncated * symbol.isupper(),
        )
        yield REROLE, costs.rerole + penalty, next_state
        if symbol.lower() == role[0]:
            yield KEEP, penalty, next_state
        elif symbol.lower() == "s" and state == START:
            yield KEEP, penalty, AFTER_SYSTEM


@cache
def _step_back(
    after: CostVector, symbol: str, costs: EditCosts
) -> tuple[CostVector, int]:
    """Return the normalised cost vector before a message, and the constant subtracted to normalise it."""
    min_costs = [
        min(
            cost + after[next_state]
            for _, cost, next_state in _consuming_transitions(state, symbol, costs)
        )
        for state in STATES
    ]
    for _ in STATES:
        min_costs = [
            min(min_costs[state], costs.insert + min_costs[_next_speaker(state)[1]])
            for state in STATES
        ]
    return tuple(cost - min_costs[START] for cost in min_costs), min_costs[START]
