"""Quality filtering by weak supervision (Ratner et al., "Data Programming", 2016).

Each rule (labeling function) votes for a document, votes against it or abstains. No labels are needed:
expectation-maximization uses the agreement between rules over the whole corpus to estimate each rule's
accuracy and its coverage of good and bad documents, so abstentions are informative too. Documents are
filtered on the posterior probability that they are good. A single unreliable rule therefore cannot
reject a document that the others accept, as it would if every rule had to pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lendspark.functions.numeric import inclusive_range
from lendspark.llm.text import (
    WHITESPACE_CLASS,
    WORD_PATTERN,
    count_matches,
    extract_matches,
    text_or_empty,
)
from lendspark.workspace import materialize

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"
# Fitting collects one row per distinct vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
VOTES = (-1, 0, 1)
# Accuracy assumed for every rule when initializing EM.
INITIAL_ACCURACY = 0.75
# Smoothing added to every rate, so the likelihood ratio is defined for a vote never observed in one class.
MIN_RATE = 1e-6
# Weight bounds in log-odds. A rule that the others do not corroborate keeps a small weight, and no rule is ever certain.
LEAST_WEIGHT = math.log(1.25)
MOST_WEIGHT = math.log(99)
VotePatternCounts = Sequence[tuple[tuple[int, ...], int]]


class VoteRates(NamedTuple):
    """The probability of each of a rule's votes, conditional on the document being good or bad."""

    if_good: Mapping[int, float]
    if_bad: Mapping[int, float]

    @classmethod
    def of(
        cls, good_counts: Mapping[int, float], bad_counts: Mapping[int, float]
    ) -> VoteRates:
        """Estimate rates from expected vote counts. A rule that votes both ways shares one accuracy across both classes."""
        correct = good_counts[1] + bad_counts[-1]
        incorrect = good_counts[-1] + bad_counts[1]

        def estimate_rates(counts: Mapping[int, float], label: int) -> dict[int, float]:
            if all(good_counts[vote] + bad_counts[vote] for vote in (-1, 1)):
                class_fraction = (counts[-1] + counts[1]) / (correct + incorrect)
                counts = {
                    label: correct * class_fraction,
                    0: counts[0],
                    -label: incorrect * class_fraction,
                }
            return {
                vote: count / (sum(counts.values()) or 1) + MIN_RATE
                for vote, count in counts.items()
            }

        return cls(estimate_rates(good_counts, 1), estimate_rates(bad_counts, -1))

    def weight(self, vote: int) -> float:
        """Return the vote's contribution to the log-odds that a document is good."""
        log_ratio = min(
            max(math.log(self.if_good[vote] / self.if_bad[vote]), -MOST_WEIGHT),
            MOST_WEIGHT,
        )
        return vote * max(vote * log_ratio, LEAST_WEIGHT) if vote else log_ratio


@dataclass(frozen=True)
class LabelModel:
    """A generative label model: the prior probability that a document is good, and each rule's vote rates."""

    good_share: float
    rates: Mapping[str, VoteRates]

    @classmethod
    def fit(
        cls, votes_df: DataFrame, max_iter: int = 200, tolerance: float = 1e-7
    ) -> LabelModel:
        """Fit by EM on a DataFrame with one vote column (-1, 0 or 1) per rule. All rows are used, aggregated by vote pattern."""
        if len(votes_df.columns) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can vote")
        pattern_counts = sorted(
            (tuple(row[:-1]), row[-1])
            for row in votes_df.groupBy(*votes_df.columns).count().collect()
        )
        posteriors = [
            _sigmoid(sum(pattern) * _log_odds(INITIAL_ACCURACY))
            for pattern, _ in pattern_counts
        ]
        for _ in range(max_iter):
            model = cls._explaining(votes_df.columns, pattern_counts, posteriors)
            prev_posteriors = posteriors
            posteriors = [model._chance(pattern) for pattern, _ in pattern_counts]
            if math.dist(prev_posteriors, posteriors) < tolerance:
                break
        return model

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule when it does not abstain."""

        def compute_accuracy(rates: VoteRates) -> float:
            correct = (
                self.good_share * rates.if_good[1]
                + (1 - self.good_share) * rates.if_bad[-1]
            )
            incorrect = (
                self.good_share * rates.if_good[-1]
                + (1 - self.good_share) * rates.if_bad[1]
            )
            return correct / (correct + incorrect)

        return {rule: compute_accuracy(rates) for rule, rates in self.rates.items()}

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given a struct column of its votes."""
        vote_weights = (
            lit(list(map(rates.weight, VOTES)))[votes[rule] + 1]
            for rule, rates in self.rates.items()
        )
        return 1 / (1 + exp(-sum(vote_weights, lit(_log_odds(self.good_share)))))

    def _chance(self, pattern: tuple[int, ...]) -> float:
        return _sigmoid(
            _log_odds(self.good_share)
            + sum(map(VoteRates.weight, self.rates.values(), pattern))
        )

    @classmethod
    def _explaining(
        cls,
        rule_names: Sequence[str],
        pattern_counts: VotePatternCounts,
        posteriors: Sequence[float],
    ) -> LabelModel:
        """Run the M-step: return the most likely model, given each pattern's posterior probability of being good."""
        good_counts = [
            count * posterior
            for (_, count), posterior in zip(pattern_counts, posteriors)
        ]
        bad_counts = [
            count * (1 - posterior)
            for (_, count), posterior in zip(pattern_counts, posteriors)
        ]

        def count_votes(
            rule_index: int, doc_counts: Sequence[float]
        ) -> dict[int, float]:
            vote_counts = dict.fromkeys(VOTES, 0.0)
            for (pattern, _), count in zip(pattern_counts, doc_counts):
                vote_counts[pattern[rule_index]] += count
            return vote_counts

        rates = {
            name: VoteRates.of(count_votes(i, good_counts), count_votes(i, bad_counts))
            for i, name in enumerate(rule_names)
        }
        return cls(
            (sum(good_counts) + 1) / (sum(good_counts) + sum(bad_counts) + 2), rates
        )


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Compute the counts used by the rules for each row of ``docs_df`` (doc_id, text). All are 0 for a null text."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs_df.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": extract_matches(text, WORD_PATTERN),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    window_starts = inclusive_range(lit(1), size(words) - REPEAT_WINDOW + 1)
    window_hashes = transform(
        window_starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_non_letters": count_matches(text, rf"[^\p{{L}}\p{{M}}{WHITESPACE_CLASS}]"),
        "n_capital_runs": count_matches(text, r"\p{Lu}\p{Lu}+"),
        "n_short_words": count_matches(text, r" \p{Ll}{1,3}+(?=[ ,.])"),
        "n_sentences": count_matches(
            text, rf"[.?!](?<=\p{{Ll}}.)(?![^{WHITESPACE_CLASS}])"
        ),
    }
    return tokenized_df.withColumn("windows", window_hashes).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a rule's vote column: -1 where ``bad`` is true, else 1 where ``good`` is true, else 0 (abstain)."""
    always_false = lit(False)
    return (
        when(always_false if bad is None else bad, -1)
        .when(always_false if good is None else good, 1)
        .otherwise(0)
    )


def prose_rules() -> dict[str, Column]:
    """Return rules over the ``compute_text_statistics`` columns, for prose in cased, space-delimited scripts."""

    def per_word(col_name: str) -> Column:
        return try_divide(col_name, "n_words")

    non_letter_ratio = try_divide("n_non_letters", "word_chars")
    return {
        "letters": vote(good=non_letter_ratio < 0.1, bad=non_letter_ratio > 0.13),
        "function_words": vote(
            good=per_word("n_short_words") > 0.12, bad=per_word("n_short_words") < 0.06
        ),
        "sentences": vote(bad=per_word("n_sentences") < 0.01),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "shouting": vote(bad=per_word("n_capital_runs") > 0.3),
        "word_length": vote(bad=~per_word("word_chars").between(3, 10)),
        "repeated_lines": vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=per_word("n_repeat_words") > 0.2),
    }


def score_quality(
    docs_df: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Return statistics, votes, p_good, base_failed and kept for each row of ``docs_df`` (doc_id, text), and the model.

    A text that is too short or too repetitive is marked ``base_failed``: it is never kept and is excluded
    from fitting. This includes null and empty texts. Duplicate rows get the same score and each counts in the
    fit, a null doc_id is passed through, and a posterior equal to ``threshold`` is kept. Texts are never
    truncated, extra columns are ignored, and empty input returns no rows. Raises ``ValueError`` if there are
    more than ``MAX_RULES`` rules.
    """
    n_words = col("n_words")
    votes = struct(
        *(rule.alias(name) for name, rule in (rules or prose_rules()).items())
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    votes_df = materialize(compute_text_statistics(docs_df)).withColumns(
        {"votes": votes, "base_failed": base_failed}
    )
    model = LabelModel.fit(votes_df.filter(~col("base_failed")).select("votes.*"))
    scored_df = votes_df.withColumn("p_good", model.posterior(col("votes")))
    return (
        scored_df.withColumn(
            "kept", ~col("base_failed") & (col("p_good") >= threshold)
        ),
        model,
    )


def _count_repeated_words(window_hashes: Column) -> Column:
    """Count the words covered by windows with a duplicate hash. Most texts have no duplicates and skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_hash = get(sorted_windows, index - 1)["hash"]
            next_hash = get(sorted_windows, index + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return struct(
            (acc["words"] + end - greatest(start, acc["end"])).alias("words"),
            end.alias("end"),
        )

    indexed_windows = transform(
        window_hashes,
        lambda window_hash, start: struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )
    # Bind the sorted array to a lambda argument so it is sorted once, not once per element that references it.
    duplicate_starts = transform(
        array(sort_array(indexed_windows)), find_duplicate_starts
    )[0]
    covered_words = aggregate(
        duplicate_starts,
        struct(lit(0).alias("words"), lit(0).alias("end")),
        accumulate_coverage,
    )["words"]
    return when(
        size(array_distinct(window_hashes)) < size(window_hashes), covered_words
    ).otherwise(0)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
