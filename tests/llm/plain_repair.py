"""Reference implementation of conversation repair, without chunking or cost vectors."""

import hashlib
import heapq
import re
from itertools import pairwise

ROLES = {"u": "user", "a": "assistant"}


def find_message_errors(messages):
    """Yield the first error of each (role, text) message, or None if it is valid."""
    seen = set()
    for role, text in messages:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        yield next((error for error, failed in checks.items() if failed), None)
        seen.add((role, text))


def find_min_cost_repair(messages, errors):
    """Return (cost, audit, repaired lines) via best-first search over edit sequences, validating roles by regex."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        transitions = [(3, "I", 0, role, "") for role in ROLES.values()]
        if position < len(messages):
            heapq.heappush(heap, (cost + 4, audit + "D", position + 1, initials, lines))
            if errors[position] in (None, "truncated"):
                (original_role, text), penalty = messages[position], 3 * bool(
                    errors[position]
                )
                transitions += [
                    (penalty, "K", 1, original_role, text),
                    *((3 + penalty, "R", 1, role, text) for role in ROLES.values()),
                ]
        for edit_cost, edit, consumed, role, text in transitions:
            output = initials + (role[:1] or "?"), (*lines, f"{role}:{text}")
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, position + consumed, *output)
            )


def reference_repair(rows):
    """Repair one conversation's (turn, role, text) rows and return its report, (audit, hash) and repaired lines."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turns = {row[1] for row in rows} - {None}
    errors = list(find_message_errors(messages))
    cost, audit, lines = find_min_cost_repair(messages, errors)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal_transitions = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(messages)
    )
    report = (
        gaps,
        *map(errors.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
    )
    return report, (audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines
