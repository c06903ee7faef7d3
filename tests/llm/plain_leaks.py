"""Brute-force reference for template and slot matching of documents against items. Assumes space-separated tokens."""

import re
from collections import Counter, defaultdict

from lendspark.llm.templates import (
    COMMON_WORDS,
    NAME,
    NUMBER,
    NUMBER_WORDS_PATTERN,
    PLACEHOLDERS,
    UNIT,
    UNITS_PATTERN,
)


def readings(text):
    """Tokenize the text and return its literal tokens and its template tokens."""
    words = re.sub(r"\+(?! \d)", "", text).split()
    template = []
    for word in words:
        if word.istitle() and word not in COMMON_WORDS:
            template.append(NAME)
        elif re.fullmatch(rf"\d+|{NUMBER_WORDS_PATTERN}", word):
            template.append(NUMBER)
        else:
            template.append(
                UNIT
                if template[-1:] == [NUMBER] and re.fullmatch(UNITS_PATTERN, word)
                else word.lower()
            )
    return tuple(word.upper() for word in words), tuple(template)


def windows(tokens, width):
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def count_literal_tokens(tokens):
    return sum(token not in PLACEHOLDERS for token in tokens)


def consistency_score(replacements):
    """Score the consistency of a set of (slot kind, item values, document value) replacements."""
    score = 1
    for kind, weight in {NAME: 1, UNIT: 0.5, NUMBER: 0.25}.items():
        pairs = [pair[1:] for pair in replacements if pair[0] == kind]
        splits, merges = (
            len(pairs) - len({pair[side] for pair in pairs}) for side in (0, 1)
        )
        score -= weight * (splits + merges * (kind == NAME)) / max(len(pairs), 1)
    return score


def matched_tokens(document, is_template, pattern, literals, window_counts):
    """Return the number of pattern tokens matched in the document, or 0 if the match is not a leak."""

    def meets_threshold(count, total):
        return count >= (
            min(max(13, total / 2), total) if is_template else min(13, total / 2)
        )

    width = min(len(pattern), 8)
    spans = [
        (window, set(range(start, start + width)))
        for start, window in enumerate(windows(pattern, width))
    ]
    shared = [span for window, span in spans if window_counts[is_template, window] > 5]
    distinctive = set(range(len(pattern))).difference(*shared)
    anchors = [
        span
        for window, span in spans
        if span not in shared and 2 * count_literal_tokens(window) >= width
    ]
    doc_windows, matched = dict(enumerate(windows(document[is_template], width))), set()
    for shift in range(-len(pattern), len(doc_windows)):
        hits = [
            span
            for start, (window, span) in enumerate(spans)
            if doc_windows.get(start + shift) == window
        ]
        covered = set().union(*hits)
        is_candidate = (
            any(span in anchors for span in hits)
            if anchors and distinctive
            else len(hits) == len(spans)
        )
        slots = {
            (
                pattern[n],
                tuple(literal[n] for literal in literals),
                document[0][n + shift],
            )
            for n in covered
        }
        if is_candidate and (not is_template or consistency_score(slots) >= 0.78):
            matched |= covered
    has_enough_literals = (
        not is_template
        or count_literal_tokens(pattern[position] for position in matched) >= 5
    )
    covers_distinctive = meets_threshold(
        len(matched & distinctive), len(distinctive)
    ) and (len(matched & distinctive) >= 8 or distinctive <= matched)
    return (
        len(matched)
        if has_enough_literals
        and covers_distinctive
        and (len(distinctive) >= 8 or meets_threshold(len(matched), len(pattern)))
        else 0
    )


def reference_leaks(docs, items):
    """Return a (doc_id, item_id, matched token count, is verbatim) tuple for each leak."""
    patterns = defaultdict(list)
    window_counts = Counter()
    for item_id, text in items:
        literal, template = readings(text)
        patterns[False, literal].append((item_id, literal, template))
        if len(template) > count_literal_tokens(template) >= 5 + (template[0] == NAME):
            patterns[True, template].append((item_id, literal, template))
    for (is_template, pattern), members in patterns.items():
        for window in windows(pattern, min(len(pattern), 8)):
            window_counts[is_template, window] += len(
                {literal for _, literal, _ in members}
            )
    leaks = []
    for doc_id, text in docs:
        by_template = defaultdict(list)
        document = readings(text)
        for (is_template, pattern), members in patterns.items():
            item_ids, literals, templates = zip(*members)
            if count := matched_tokens(
                document, is_template, pattern, literals, window_counts
            ):
                by_template[templates[0]].append(
                    (doc_id, min(item_ids), count, not is_template)
                )
        for candidates in by_template.values():
            leaks += [
                leak
                for leak in candidates
                if leak[2:] == max(other[2:] for other in candidates)
            ]
    return leaks
